import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kneepoint.llm import lexical_search, queries
from kneepoint.llm.arrays import lengths_to_offsets
from kneepoint.llm.lexical_search import (
    Bm25Params,
    build_index,
    combine_indexes,
    search,
)
from kneepoint.llm.range_maximum import MAX_IMPACT, SHARD_DOCS, PostingLists
from tests.llm.corpus import to_multiset, prose, read_table_columns, extract_terms


def brute_force_search(
    rows: list[tuple], items: list[tuple], k: int, bm25: Bm25Params
) -> list[tuple]:
    """Return the top-k BM25 hits for each query item by scoring every document."""
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    lengths = [counts.total() for _, counts in docs]
    b = bm25.b_percent
    total_length = sum(lengths)
    length_norms = [
        bm25.k1_tenths * (100 - b + b * n * len(docs) // total_length) for n in lengths
    ]
    results = []
    for item_id, text in set(items):
        terms = extract_terms(text)
        scores = [
            (
                doc_id,
                sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + norm))
                    for t in terms
                    if tf[t]
                ),
            )
            for (doc_id, tf), norm in zip(docs, length_norms)
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        results += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[:k], 1)
            if hit[1] > 0
        ]
    return results


def build_posting_lists(impacts: np.ndarray) -> PostingLists:
    """Build posting lists from a term-document impact matrix, where 0 means no posting."""
    terms, doc_indices = np.nonzero(impacts)
    return PostingLists(
        lengths_to_offsets((impacts > 0).sum(axis=1)),
        doc_indices,
        impacts[terms, doc_indices],
    )


def test_sparse_tables_return_maximum_of_every_range():
    impacts = np.random.default_rng(1).integers(1, MAX_IMPACT, (2, 37), endpoint=True)
    starts, ends = np.triu_indices(38)
    max_impacts, doc_indices = build_posting_lists(impacts).best_postings(
        starts + 37, ends + 37
    )
    assert max_impacts.tolist() == [
        impacts[1, a:b].max(initial=0) for a, b in zip(starts, ends)
    ]
    assert (impacts[1, doc_indices] == max_impacts)[starts < ends].all()


@settings(deadline=None, max_examples=150)
@given(
    seed=st.integers(0, 2**32),
    terms=st.integers(1, 12),
    docs=st.sampled_from([1, 2, 33, 500, SHARD_DOCS]),
    highest=st.sampled_from([1, 3, MAX_IMPACT]),
    k=st.integers(1, 30),
    floor=st.sampled_from([1, 9, MAX_IMPACT]),
)
def test_interval_splitting_matches_exhaustive_scoring(
    seed, terms, docs, highest, k, floor
):
    rng = np.random.default_rng(seed)
    has_posting = rng.random((terms, docs)) < rng.choice([0.01, 0.3, 1], (terms, 1))
    impacts = rng.integers(1, highest, (terms, docs), endpoint=True) * has_posting
    query_terms = rng.permutation(terms)[: rng.integers(1, terms, endpoint=True)]
    weights = rng.integers(0, 4, len(query_terms))
    scores = weights @ impacts[query_terms]
    top_k = [i for i in np.argsort(-scores, kind="stable")[:k] if scores[i] >= floor]
    hits = build_posting_lists(impacts).search(query_terms, weights, k, floor)
    assert (hits.places.tolist(), hits.scores.tolist()) == (
        top_k,
        scores[top_k].tolist(),
    )


def test_score_upper_bounds_prune_most_documents():
    rng = np.random.default_rng(2)
    densities = np.array([0.9, 0.5, 0.05, 0.02, 0.01])
    has_posting = rng.random((5, SHARD_DOCS)) < densities[:, None]
    posting_lists = build_posting_lists(
        rng.integers(300_000, 900_000, has_posting.shape) * has_posting
    )
    hits = posting_lists.search(
        np.arange(5), (-1000 * np.log(densities)).astype(np.int64), 10
    )
    assert len(hits.places) == 10
    assert hits.scored < SHARD_DOCS / 10


def test_query_matches_brute_force_search(spark, corpus, lab):
    items = read_table_columns(lab, "benchmark", "item_id", "text")[:30]
    items += [items[0], (0, "the the of"), (None, "ÉTÉ Snake_Case")]
    items += [(50, None), (51, "?"), (52, "zq")]
    edge_cases = [
        None,
        "",
        "--",
        "ÉtÉ été 😀",
        "SNAKE-case\n",
        " ".join(prose(1, 300_000, "ethofa")),
    ]
    rows = read_table_columns(lab, "documents", "doc_id", "text") + list(
        enumerate(edge_cases, -9)
    )
    rows += [
        (None, edge_cases[4]),
        (-5, edge_cases[4]),
        *((5000 - n, items[1][1]) for n in range(50)),
    ]
    actual = queries.lexical_search(spark, corpus(documents=rows, benchmark=items))
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_search(rows, items, queries.SEARCH_TOP_K, queries.BM25_PARAMS)
    )


@pytest.mark.parametrize(
    "bm25", [Bm25Params(), Bm25Params(0, 100)], ids=["usual", "full_of_ties"]
)
def test_ranking_is_global_across_shards_and_query_blocks(documents, monkeypatch, bm25):
    monkeypatch.setattr(lexical_search, "_QUERIES_PER_BLOCK", 4)
    rng = random.Random(3)
    vocabulary = prose("terms", 60)

    def generate_text() -> str:
        return " ".join(rng.choices(vocabulary, range(60), k=rng.randint(1, 9)))

    rows = [(doc_id, generate_text()) for doc_id in rng.sample(range(10**12), 12_000)]
    items = [(item_id, generate_text()) for item_id in range(10)]
    index = build_index(
        documents(rows[:9000]).union(documents(rows[9000:]).repartition(24))
    )
    assert index.filter("term IS NULL").count() == 3 + 24
    actual = search(
        index, documents(items).withColumnRenamed("doc_id", "item_id"), 7, bm25
    )
    assert to_multiset(actual) == to_multiset(brute_force_search(rows, items, 7, bm25))


def test_combined_incremental_indexes_match_full_corpus_ranking(
    spark, documents, lab, tmp_path
):
    rows = read_table_columns(lab, "documents", "doc_id", "text")
    items = read_table_columns(lab, "benchmark", "item_id", "text")
    first_batch = rows[::2]
    second_batch = [*rows[1::2], rows[0], (None, rows[0][1]), (7, None)]
    build_index(documents(first_batch)).write.parquet(str(tmp_path / "index"))
    saved_index = spark.read.parquet(str(tmp_path / "index"))
    index = combine_indexes(
        saved_index, build_index(documents([])), build_index(documents(second_batch))
    )
    actual = search(index, spark.read.parquet(f"{lab}/benchmark.parquet"), k=5)
    expected = brute_force_search(first_batch + second_batch, items, 5, Bm25Params())
    assert expected and to_multiset(actual) == to_multiset(expected)
