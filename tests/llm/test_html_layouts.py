"""Word-level precision and recall on synthetic combinations of page, body and boilerplate."""

from itertools import product

import pytest

from kneepoint.llm import queries
from kneepoint.llm.html_extraction import (
    BlockClassifier,
    extract_page_text,
    fit_block_classifier,
)
from tests.llm.corpus import prose

# Placeholders: {body} is the article, {other} a boilerplate sentence and {links} a navigation menu.
PAGE_TEMPLATES = [
    '<div id="page"><div id="masthead">{links}</div><div id="primary">{body}{extra}</div>'
    '<div id="secondary" class="widget-area"><p>{other}</div><div id="colophon">{links}</div>',
    '<nav class="navbar">{links}</nav><div class="container"><div class="row"><div class="col-8">'
    '{body}{extra}</div><div class="col-4">{links}</div></div></div><footer><p>{other}</footer>',
    '<form id="form1"><table><tr><td class="leftmenu">{links}<td>{body}{extra}</table></form>',
    '<div class="app"><div role="banner">{links}</div><div role="main">{body}</div>{extra}'
    '<div role="contentinfo">{other}</div></div>',
    '<div class="x1a"><div class="x2b">{links}</div><div class="x3c">{body}</div>{extra}</div>',
    '<div class="wrapper sidebar-left menu-collapsed"><header>{links}</header><main>{body}{extra}'
    '</main></div><div class="gdprBar"><p>{other}<button>OK</button></div>',
]
BODY_TEMPLATES = [
    '<article class="hentry"><header><h1>{0}</h1></header><div><p>{1}<p>{2}<h2>{3}</h2><p>{4}</div>'
    "</article>",
    '<h1 class="title">{0}</h1><div class="story-text"><p>{1}<blockquote>{2}</blockquote>'
    "<h3>{3}</h3><p>{4}</div>",
    "<div><h2>{0}</h2>{1}<br><br>{2}<h4>{3}</h4>{4}</div>",
    '<div itemprop="articleBody" class="share-enabled"><h1>{0}</h1><section id="intro"><p>{1}'
    '</section><ul><li>{2}</ul><section id="search-strategy"><h2>{3}</h2><p>{4}</section></div>',
]
BOILERPLATE_TEMPLATES = [
    "",
    '<div id="disqus_thread"><p>{other}<p>{other}<p>{other}<p>{other}<p>{other}</div>',
    '<section><article><a href="/a">More news</a><p>{other}</article></section>',
    '<div class="AdUnit_wrapper">{other}</div><div class="newsletterBox"><p>{other}</div>',
    "<div><h2>12 Responses to this</h2><ul><li><p>{other}<li><p>{other}</ul></div>",
]


def precision_and_recall(classifier: BlockClassifier) -> tuple[float, float]:
    num_correct = num_extracted = num_expected = 0
    for seed, (page, body, boilerplate) in enumerate(
        product(PAGE_TEMPLATES, BODY_TEMPLATES, BOILERPLATE_TEMPLATES)
    ):
        parts = [
            " ".join(prose((seed, n), n)) + "." * (n > 9) for n in (6, 45, 20, 2, 30)
        ]
        boilerplate_text = " ".join(prose(seed, 16)) + "."
        links = "".join(
            f'<div><a href="/{word}">{word}</a></div>' for word in prose(-seed, 6)
        )
        values = {
            "body": body.format(*parts),
            "extra": boilerplate.format(other=boilerplate_text),
        }
        extracted_words = extract_page_text(
            page.format(**values, other=boilerplate_text, links=links), classifier
        ).split()
        expected_words = " ".join(parts).split()
        num_correct += sum(word in expected_words for word in extracted_words)
        num_extracted = num_extracted + len(extracted_words)
        num_expected = num_expected + len(expected_words)
    return num_correct / num_extracted, num_correct / num_expected


@pytest.mark.parametrize("is_fitted", [False, True])
def test_extraction_meets_precision_and_recall_thresholds(spark, fleet, is_fitted):
    pages_df = queries.read_corpus_table(spark, fleet, "pages")
    classifier = fit_block_classifier(pages_df) if is_fitted else BlockClassifier()
    precision, recall = precision_and_recall(classifier)
    assert precision >= 0.95
    assert recall >= 0.99
