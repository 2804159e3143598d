import hashlib
import math
import zlib
from collections import Counter

import pytest

from kneepoint.llm import importance, queries
from kneepoint.llm.importance import (
    ResamplingConfig,
    compute_importance_scores,
    resample,
)
from tests.llm.corpus import to_multiset, prose, read_table_columns, extract_terms

EDGE_CASE_TEXTS = [
    None,
    "",
    "\n\n--\n",
    "one",
    "One\ntwo\n\n***\nthree\r\nFOUR five_six\n\nÉé İ 😀 x\n",
    "a\nb\nc\nd\ne\n" * 30,
    "same line\n" * 500,
    " ".join(prose("long", 200_000)),
    "x" * 100_000,
]


def reference_scores(
    rows: list[tuple], target_texts: list[str | None], rules: ResamplingConfig
) -> list[tuple]:
    """Compute expected scores from whole-text n-gram features, without splitting into lines."""

    def hash_ngrams(text: str | None) -> list[int]:
        terms = extract_terms(text)
        return [
            zlib.crc32(" ".join(terms[i : i + length]).encode()) % rules.buckets
            for length in range(1, rules.longest_run + 1)
            for i in range(len(terms) - length + 1)
        ]

    features = [hash_ngrams(text) for _, text in rows]
    source_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + rules.buckets
    target_total = target_counts.total() + rules.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for (doc_id, _), doc_features in zip(rows, features):
        weight = sum(map(log_ratios.get, doc_features)) // max(len(doc_features), 1)
        hash_key = f"{rules.seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append((doc_id, len(doc_features), weight, weight + gumbel_noise))
    eligible = [
        i
        for i, (_, text) in enumerate(rows)
        if len(extract_terms(text)) >= rules.min_words
    ]
    eligible.sort(key=lambda i: (-scored[i][3], rows[i][0] is None, rows[i][0]))
    ranks = {
        i: rank
        for rank, i in enumerate(eligible[: rules.percent * len(eligible) // 100], 1)
    }
    return [(*row, ranks.get(i)) for i, row in enumerate(scored)]


def test_query_matches_reference_scores(spark, corpus, lab):
    rows = read_table_columns(lab, "documents", "doc_id", "text") + list(
        enumerate(EDGE_CASE_TEXTS, -20)
    )
    rows += [rows[0], rows[0], (None, rows[1][1])]
    items = read_table_columns(lab, "benchmark", "item_id", "text")
    items += [items[0], (None, None), (7, EDGE_CASE_TEXTS[4])]
    actual = queries.importance_resampling(
        spark, corpus(documents=rows, benchmark=items)
    )
    assert {dtype for _, dtype in actual.dtypes} == {"bigint"}
    assert to_multiset(actual) == to_multiset(
        reference_scores(rows, [text for _, text in items], queries.RESAMPLING_CONFIG)
    )


@pytest.mark.parametrize(
    "rules",
    [ResamplingConfig(1, 7, 0, 100), ResamplingConfig(4, 100_000, 3, 60, seed=-3)],
    ids=["1", "4"],
)
def test_ngrams_of_any_length_span_short_and_empty_lines(documents, rules):
    rows = list(enumerate(EDGE_CASE_TEXTS[:7]))
    for seed in range(40):
        separators = prose(seed, 1, " \n")[0] * 10
        rows.append(
            (100 + seed, "".join(map(str.__add__, prose(seed % 9, 30), separators)))
        )
    target_texts = [text for _, text in rows[::5]]
    actual = compute_importance_scores(
        documents(rows), documents(list(enumerate(target_texts))), rules
    )
    assert to_multiset(actual) == to_multiset(
        reference_scores(rows, target_texts, rules)
    )


def test_breaks_ties_by_id_and_allows_empty_target(documents):
    rows = [(doc_id, "the same\nwords") for doc_id in range(4000)]
    rules = ResamplingConfig(min_words=1)
    expected = reference_scores(rows, [], rules)
    assert len({score for *_, score, rank in expected if rank}) < 1000
    assert to_multiset(
        compute_importance_scores(documents(rows), documents([]), rules)
    ) == to_multiset(expected)


def test_duplicate_lines_are_hashed_once(documents):
    docs = documents(
        [(n, f"all rights reserved\nown {n}\nall rights reserved") for n in range(50)]
    )
    segments = importance._segment_texts(docs.select("text"), ResamplingConfig())
    assert to_multiset(segments.lines.select("occurrences", "n_words")) == {
        (100, 3): 1,
        (1, 2): 50,
    }
    assert to_multiset(segments.seams.selectExpr("length(buckets) / 2")) == {(2,): 50}


def test_resampling_favors_documents_similar_to_target(documents):
    def make_rows(ids: range, alphabet: str) -> list[tuple]:
        return [(n, " ".join(prose(n, 40, alphabet))) for n in ids]

    docs = documents(make_rows(range(100), "ab") + make_rows(range(100, 400), "xy"))
    sampled_df = resample(
        docs,
        documents(make_rows(range(1000, 1200), "ab")),
        ResamplingConfig(1, percent=10),
    )
    assert sampled_df.columns == docs.columns
    ids = [row.doc_id for row in sampled_df.collect()]
    assert len(ids) == 40
    assert sum(doc_id < 100 for doc_id in ids) >= 36
