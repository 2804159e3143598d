import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kneepoint.llm import queries
from kneepoint.llm.html_extraction import (
    BlockClassifier,
    extract_page_text,
    fit_block_classifier,
)
from kneepoint.llm.min_cut import solve_min_cut
from tests.llm.corpus import to_multiset, read_table_columns

# All pages and user comments below are synthetic.
FIRST_PARAGRAPH = "The harbour was rebuilt after the storm, and the first boats came back in early spring."
SECOND_PARAGRAPH = "Fishermen say that the new wall should hold for a century, if it is looked after well."
BOILERPLATE_TEXT = "I have lived in this town for many years and never saw anything like it before, truly."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
STORY_HTML = f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}"
H2_STORY_HTML = STORY_HTML.replace("h1>", "h2>")
EXPECTED_TEXT = f"Harbour {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"

LAYOUTS = [
    f"<header><h1>Site</h1>{MENU_HTML}</header><article>{STORY_HTML}</article><footer>{BOILERPLATE_TEXT}</footer>",
    f'<main><article>{STORY_HTML}<div class="ad-slot">{BOILERPLATE_TEXT}</div><form>{BOILERPLATE_TEXT}</form></article>'
    f'<section id="comments">{f"<article><p>{BOILERPLATE_TEXT}</article>" * 9}</section></main>',
    f'<body class="has-sidebar"><div class="cookieNotice">{BOILERPLATE_TEXT}</div>'
    f'<div id="content">{STORY_HTML}</div><div class="sidebar"><p>{BOILERPLATE_TEXT}</div><p>{BOILERPLATE_TEXT}',
    f"<form><div>{MENU_HTML}</div><main>{STORY_HTML}</main><aside>{BOILERPLATE_TEXT}</aside></form>",
    f"<div>{MENU_HTML}</div><div><div>{STORY_HTML}</div></div><div>{MENU_HTML}<ul><li>Contact us</ul></div>",
    f"<table><tr><td>{MENU_HTML}<td>{STORY_HTML}<tr><td>{MENU_HTML}</table>",
    f'<article class="post tag-social"><header><h1>Harbour</h1><time>May 3</time></header>'
    f"<p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}<p hidden>{BOILERPLATE_TEXT}<div>{MENU_HTML}</div></article>",
    f'<div id="main-header"><h1>Site</h1></div><div class="post category-ads">{STORY_HTML}'
    f'<div class="comments"><h1>Comments</h1><p>{BOILERPLATE_TEXT}</div></div>',
    f"<title>{BOILERPLATE_TEXT}</title><script>a = '<p>{BOILERPLATE_TEXT}</p>'</script><style>p {{}}</style>"
    f"<!-- {BOILERPLATE_TEXT} --><![bogus[x]]><article>{STORY_HTML}<noscript>{BOILERPLATE_TEXT}</noscript>",
    f'<article class="post comments-open">{H2_STORY_HTML}</article>',
    f'<div class="layout sidebar-right"><article>{H2_STORY_HTML}</article><aside>{BOILERPLATE_TEXT}</aside></div>',
    f'<form><div class="content">{H2_STORY_HTML}</div><div class="sidebar"><p>{BOILERPLATE_TEXT}</div></form>',
    f'<div>{H2_STORY_HTML}</div><div class="sidebar"><article><p>{BOILERPLATE_TEXT}</article></div>',
    f"<main><article>{STORY_HTML}</article><section><h2>Comments</h2><article><p>{BOILERPLATE_TEXT}</article>",
    f"<article>{STORY_HTML}<section><h2>3 comments</h2><article><p>{BOILERPLATE_TEXT}</article></section>",
    f"<div>{STORY_HTML}</div><div><h3>Leave a reply:</h3><div><p>{BOILERPLATE_TEXT}</div></div>",
    f'<header><h1>Site</h1></header><article class="post ad-free">{H2_STORY_HTML}</article>',
    f'<header><h1>Site</h1></header><div class="ad-supported">{H2_STORY_HTML}</div>',
    f'<header><h1>Site</h1></header><div class="widget Blog">{H2_STORY_HTML}</div>'
    f'<div class="sidebar"><div class="widget"><p>{BOILERPLATE_TEXT}</div></div>',
    "<article><h1>Harbour</h1>"
    + "".join(
        f'<div class="page-widget-container"><p>{p}</div>'
        for p in (FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH)
    ),
    f'<article><h1>Harbour</h1><p>{FIRST_PARAGRAPH}<section id="discussion"><p>Yes.<p>{SECOND_PARAGRAPH}</section>',
    f'<article><h1>Harbour</h1><p>{FIRST_PARAGRAPH}<section id="side-effects"><h2>Yes.</h2><p>{SECOND_PARAGRAPH}',
    f'<article><h1>Harbour</h1><p>{FIRST_PARAGRAPH}<section id="social-impact"><h2>Yes.</h2><p>{SECOND_PARAGRAPH}',
    f"<article><article>{H2_STORY_HTML}</article></article><div>{BOILERPLATE_TEXT}</div>",
    f'<div>{BOILERPLATE_TEXT}</div><article class="post comments-allowed">{H2_STORY_HTML}</article>',
    f"<div><div>{H2_STORY_HTML}</div></div><div><article><p>{BOILERPLATE_TEXT}</article></div>",
    f'<article>{STORY_HTML}<ol class="commentlist">{f"<li><p>{BOILERPLATE_TEXT}" * 30}</ol></article>',
    f"<article>{STORY_HTML}<h3>Responses</h3>{f'<article><p>{BOILERPLATE_TEXT}</article>' * 3}</article>",
    f"<article><h1>Harbour</h1><p>{'<span>' * 40}{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</article>"
    f'<div class="ad">{"<b>" * 40}{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}',
]


@pytest.fixture(scope="module")
def fitted(spark, fleet):
    return fit_block_classifier(queries.read_corpus_table(spark, fleet, "pages"))


@pytest.mark.parametrize("seed", range(3))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(60):
        scores = [rng.randint(-9, 9) for _ in range(8)]
        edges = [(*rng.sample(range(8), 2), rng.randint(0, 6)) for _ in range(12)]
        costs = {
            labels: sum(
                abs(score)
                for score, label in zip(scores, labels)
                if label != (score > 0)
            )
            + sum(cost for a, b, cost in edges if labels[a] != labels[b])
            for labels in product([False, True], repeat=8)
        }
        best_labels = min(costs, key=lambda labels: (costs[labels], sum(labels)))
        assert tuple(solve_min_cut(scores, edges)) == best_labels


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_same_article_from_every_layout(fitted, page):
    assert fitted != BlockClassifier()
    assert extract_page_text(page) == EXPECTED_TEXT
    assert extract_page_text(page, fitted) == EXPECTED_TEXT


def test_classifies_ambiguous_block_by_its_neighbours():
    assert extract_page_text("<p>Yes") == ""
    assert (
        extract_page_text(f"<p>{FIRST_PARAGRAPH}<p>Yes<p>{SECOND_PARAGRAPH}")
        == f"{FIRST_PARAGRAPH} Yes {SECOND_PARAGRAPH}"
    )


def test_keeps_article_headings_regardless_of_text():
    assert (
        extract_page_text(
            f"<div><h1>Sea</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
        )
        == f"Sea {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    page = f'<article><h2 id="related-work">Related work</h2><p>{FIRST_PARAGRAPH}'
    page += f"<section><h2>Comments</h2><p>{SECOND_PARAGRAPH}"
    assert (
        extract_page_text(page)
        == f"Related work {FIRST_PARAGRAPH} Comments {SECOND_PARAGRAPH}"
    )


def test_returns_empty_text_for_boilerplate_only_page():
    assert (
        extract_page_text(
            f'<div class="cookie-notice"><div class="content"><p>{BOILERPLATE_TEXT}'
        )
        == ""
    )
    assert (
        extract_page_text(
            f'<article></article><div class="sidebar"><article><p>{BOILERPLATE_TEXT}'
        )
        == ""
    )
    assert extract_page_text(f"<form><p>{BOILERPLATE_TEXT}</form>") == ""


def test_handles_inline_markup_entities_and_whitespace():
    page = (
        "<article><p> Caf&eacute;\n<b>un</b>like &lt;p&gt;<br>&#x1F600;&nbsp;&amp;amp;"
    )
    assert extract_page_text(f"{page} <a href=x>a") == "Café unlike <p> 😀 &amp; a"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^<>]*>|[<&#;!-]", "".join(LAYOUTS)) + ["<![", "x"]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracted_text_matches_article_element(spark, corpus, fleet):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table_columns(fleet, "pages", "page_id", "url", "html")
    rows = [(*row, extract_article_text(row[2])) for row in pages]
    rows += [
        (None, None, None, ""),
        (-1, "u", "", ""),
        *[(-2, "u", "<article>😀", "😀")] * 2,
    ]
    rows += [
        (
            -3,
            "deep",
            "<div>" * 5000 + f"<p><b>{FIRST_PARAGRAPH}" * 5000,
            " ".join([FIRST_PARAGRAPH] * 5000),
        )
    ]
    result_df = queries.html_extraction(spark, corpus(pages=[row[:3] for row in rows]))
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
