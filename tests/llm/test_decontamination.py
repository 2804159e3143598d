import random
import re
from functools import partial

import pytest

from kneepoint.llm import decontamination, frames, queries
from tests.llm.corpus import to_multiset, prose, read_table_columns

QUESTION_TEMPLATE = (
    "{} drives {} {} to visit {} and then {} walks another {} {} along the river."
    " How far is the trip if {} returns the first {} by bus?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Ann", "Tom", 3, "miles", "Ann", 12
)
GERMAN_TEXT = "Die große Straße führt außen um den weißen Fluß und schließt dort süß ab"
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, GERMAN_TEXT),
    (3, "name the largest moon of saturn"),
]
BENCHMARK += [(8, "Who wrote Hamlet?"), (9, "Compute 48213 * 77190")]
BENCHMARK += [(4, "yes"), (5, None), (6, ""), (None, " ".join(prose("no id", 20)))]
BENCHMARK += [(7, "2 3 5 7 11 13 17 19 23 29 31 37 41 43")]


def pad_passage(passage: str, before: int = 30) -> str:
    return " ".join([*prose(passage, before), passage, *prose(before, 30)])


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_detects_copies_and_consistent_variants(
    spark, corpus, monkeypatch, broadcast_limit
):
    limited_broadcast = partial(frames.broadcast_if_few, limit=broadcast_limit)
    monkeypatch.setattr(decontamination, "broadcast_if_few", limited_broadcast)
    clean = (False, None, False)
    cases = {
        pad_passage(BENCHMARK_ITEM): (True, 1, False),
        pad_passage(BENCHMARK_ITEM.upper().replace(" ", " -\n")): (True, 1, False),
        pad_passage(GERMAN_TEXT.upper()): (True, 2, False),
        pad_passage("Name the largest moon of Saturn."): (True, 3, False),
        pad_passage(BENCHMARK[-1][1]): (True, 7, False),
        pad_passage(BENCHMARK[-2][1]): (True, None, False),
        QUESTION_TEMPLATE.format(
            "Zoë", 7.5, "km", "Raj", "Zoë", "two", "km", "Raj", 7.5
        ): (True, 1, True),
        QUESTION_TEMPLATE.format(
            "Zoë", 7, "km", "Raj", "Lee", 2, "km", "Max", 7
        ): clean,
        QUESTION_TEMPLATE.format(
            "Zoë", 7, "km", "Zoë", "Zoë", 2, "km", "Zoë", 7
        ): clean,
        QUESTION_TEMPLATE.format(
            "Zoë", 7, "km", "Raj", "Zoë", 2, "kg", "Raj", 9
        ): clean,
        pad_passage("along the river how far is the trip"): clean,
        pad_passage("name the largest moon of"): clean,
        pad_passage(" ".join(map(str, range(50)))): clean,
        pad_passage("Yes!"): (True, 4, False),
        "who wrote HAMLET": (True, 8, False),
        pad_passage("Compute 48213 * 77190"): (True, 9, False),
        "Who wrote Emma? Compute 2 * 3": clean,
        "": clean,
        None: clean,
    }
    folder = corpus(documents=list(enumerate(cases)), benchmark=BENCHMARK)
    result_df = queries.benchmark_decontamination(spark, folder)
    flags_df = result_df.select("doc_id", "contaminated", "item_id", "reparameterised")
    assert to_multiset(flags_df) == to_multiset(
        (doc_id, *expected) for doc_id, expected in enumerate(cases.values())
    )


def test_detects_variants_of_heavily_parameterised_items(spark, corpus):
    def make_number_sequence(start: int) -> str:
        return " ".join(map(str, range(start, start + 30)))

    benchmark = [
        (1, "Tom pays $5, Ann pays $7 and Bob pays $9"),
        (None, f"add {make_number_sequence(0)}"),
    ]
    benchmark += [(3, make_number_sequence(500))]
    clean = (False, None, 0.0, False)
    cases = {
        pad_passage("Raj pays €2, Zoë pays €4 and Lee pays €6"): (True, 1, 1.0, True),
        pad_passage(f"add {make_number_sequence(100)}", before=500): (
            True,
            None,
            1.0,
            True,
        ),
        pad_passage(benchmark[0][1]): (True, 1, 1.0, False),
        pad_passage(make_number_sequence(500)): (True, 3, 1.0, False),
        pad_passage("Raj pays €2, Raj pays €4 and Lee pays €6"): clean,
        pad_passage("Raj pays €2, Zoë pays €4"): clean,
        pad_passage(make_number_sequence(100)): clean,
    }
    folder = corpus(documents=list(enumerate(cases)), benchmark=benchmark)
    result_df = queries.benchmark_decontamination(spark, folder).drop("n_items")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *expected) for doc_id, expected in enumerate(cases.values())
    )


def test_variable_length_values_match_regex_reference(spark, corpus):
    # Exclude the item's original values so that no variant is detected by verbatim overlap.
    names = ["Maria", "Mary Ann", "Jean-Luc", "Ana Lucia Costa", "Raj", "Mary"]
    numbers = [
        "7",
        "1,250",
        "eighty-five",
        "one hundred",
        "two hundred and six",
        "3 million",
    ]
    pools = [names, numbers, ["km", "yards"], names, numbers]
    slots = [0, 1, 2, 3, 0, 4, 2, 3, 1]
    regex_groups = [
        (
            f"(?P=v{slot})"
            if slot in slots[:i]
            else f"(?P<v{slot}>{'|'.join(pools[slot])})"
        )
        for i, slot in enumerate(slots)
    ]
    pattern = re.compile(": " + QUESTION_TEMPLATE.rstrip("?").format(*regex_groups))
    rng, texts = random.Random(4), []
    for _ in range(300):
        values = [rng.choice(pool) for pool in pools]
        slot_values = [
            values[s] if rng.random() < 0.9 else rng.choice(pools[s]) for s in slots
        ]
        texts.append(
            pad_passage(
                "Question: " + QUESTION_TEMPLATE.format(*slot_values),
                rng.randrange(490, 520),
            )
        )
    expected = [
        bool(match) and match["v0"] != match["v3"]
        for match in map(pattern.search, texts)
    ]
    assert 100 < sum(expected) < 200

    folder = corpus(documents=list(enumerate(texts)), benchmark=[(1, BENCHMARK_ITEM)])
    result_df = queries.benchmark_decontamination(spark, folder).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(result_df) == to_multiset(enumerate(expected))


def test_detects_items_at_any_offset_in_long_and_duplicate_rows(spark, corpus):
    rows = [
        (before, pad_passage(GERMAN_TEXT, before))
        for before in (0, *range(496, 514), 60_000)
    ]
    rows += [(None, GERMAN_TEXT), (1, GERMAN_TEXT), (1, GERMAN_TEXT)]
    clean_rows = [(None, "clean"), (1, "clean"), (1, "clean"), (2, None)]
    folder = corpus(documents=rows + clean_rows, benchmark=BENCHMARK)
    result_df = queries.benchmark_decontamination(spark, folder).select(
        "doc_id", "n_items", "coverage"
    )
    assert to_multiset(result_df) == to_multiset(
        (r[0], 1, 1.0) for r in rows
    ) + to_multiset((r[0], 0, 0.0) for r in clean_rows)

    docs_df, benchmark_df = (
        queries.read_corpus_table(spark, folder, t) for t in ("documents", "benchmark")
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)


def test_contamination_flags_match_substring_search(spark, fleet):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.upper()))

    items = [
        normalize(text) for (text,) in read_table_columns(fleet, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_table_columns(fleet, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    result_df = queries.benchmark_decontamination(spark, fleet).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(result_df) == to_multiset(expected)
