"""Ranked BM25 search over a document-partitioned inverted index.

Each task indexes its own documents in *shards* of bounded size, so indexing needs no shuffle and no
posting list is longer than a shard, however common its term. A search joins the query terms to the
posting lists, and :mod:`~kneepoint.llm.range_maximum` finds each shard's top documents for a block
of queries. Scores are integers, so they do not depend on summation order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kneepoint.execution import materialize
from kneepoint.functions.sql import literal, over
from kneepoint.llm.arrays import (
    TERM_PATTERN,
    lengths_to_offsets,
    find_run_starts,
    split_batches,
    split_terms,
)
from kneepoint.llm.frames import with_row_index, materialize_in_small_batches
from kneepoint.llm.range_maximum import SHARD_DOCS, PostingLists

_SHARD_BYTES = 12 << 20
_QUERIES_PER_BLOCK = 256

# One in this many shards is searched first. The k-th best scores become pruning thresholds for the rest.
_LEADING_SHARDS = 8

# Each shard has one row per term, plus a null-term row that lists its documents by local index.
_INDEX_SCHEMA = """shard long, term string, places array<short>, counts array<int>,
    doc_ids array<long>, lengths array<long>"""
_HITS_SCHEMA = pa.schema({"query": "int64", "doc_id": "int64", "score": "int64"})


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters, scaled to integers.

    Attributes:
        k1_tenths: Term frequency saturation ``k1``, in tenths. Higher values saturate more slowly.
        b_percent: Document length normalization ``b``, as a percentage.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent lie between 0 and 100"
            )


def build_index(docs: DataFrame) -> DataFrame:
    """Build and materialize a reusable inverted index of ``docs`` (``doc_id``, ``text``).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Every row is a separate document, including duplicates and rows with a null id. Null and empty
    texts have no terms, and other columns are ignored. A very long text is indexed in one piece as
    its own shard, which takes about ten times its size in memory.
    """
    row_id_expr = "monotonically_increasing_id() AS row"
    rows_df = docs.selectExpr(row_id_expr, "bigint(doc_id) AS doc_id", "text")
    return materialize_in_small_batches(
        rows_df.mapInArrow(_index_partition, _INDEX_SCHEMA)
    )


def combine_indexes(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Merge several indexes into one that ranks the same as an index built from all their documents.

    An index is a plain table with no corpus statistics, so each incremental batch can be indexed
    and saved as Parquet once, then merged later. Only the shard ids are renumbered; no postings are
    moved or rewritten. An empty index adds nothing, and a document present in two indexes is
    counted twice.
    """
    index_dfs, shard_offset = [], 0
    for index in (first, *others):
        index_dfs.append(index.withColumn("shard", col("shard") + shard_offset))
        shard_offset += (
            index.filter("term IS NULL")
            .selectExpr("coalesce(max(shard) + 1, 0)")
            .first()[0]
        )
    return reduce(DataFrame.unionByName, index_dfs)


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, bm25: Bm25Params = Bm25Params()
) -> DataFrame:
    """Return the top ``k`` documents in ``index`` for each of the ``queries`` (``item_id``, ``text``).

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``, and matches exhaustive
    scoring. Only positive scores are returned. Ties are broken by ascending id, nulls last. Given
    ``N`` documents with terms and ``L`` terms in total, each occurrence of a term in the query adds
    ``weight * impact``::

        weight = floor(1000 * ln((2 * N + 2) / (2 * document frequency + 1)))
        norm   = 100 - b_percent + (b_percent * document length * N) div L
        impact = (10**9 * term frequency) div (1000 * term frequency + k1_tenths * norm)

    Queries with no indexed term return no rows, as does any query on an empty index. Queries are
    deduplicated, different texts with the same id are ranked separately, and ids may be null.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries_df = with_row_index(
        queries.select("item_id", "text").distinct(), ["item_id", "text"], "query"
    )
    lowercase_expr = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    terms_expr = f"explode(regexp_extract_all({lowercase_expr}, {literal(TERM_PATTERN)}, 0)) AS term"
    query_terms_df = materialize(
        queries_df.selectExpr("query", terms_expr).groupBy("query", "term").count()
    )

    shards_df = index.filter("term IS NULL").select("shard", "doc_ids", "lengths")
    lengths_df = shards_df.selectExpr("explode(lengths) AS n")
    n_docs, n_terms = lengths_df.selectExpr("count_if(n > 0)", "sum(n)").first()
    # The query terms are materialized, so Spark knows their size and broadcasts them only if small.
    postings_df = materialize(
        index.drop("doc_ids", "lengths").join(query_terms_df, "term", "left_semi")
    )
    idf_expr = (
        f"floor(1000 * ln({2 * n_docs + 2}D / (2 * sum(size(counts)) + 1))) AS weight"
    )
    weighted_df = query_terms_df.join(
        postings_df.groupBy("term").agg(expr(idf_expr)), "term"
    )
    weighted_df = materialize(
        weighted_df.selectExpr("query", "term", "weight * count AS weight")
    )

    last_block = max(queries_df.count() - 1, 0) // _QUERIES_PER_BLOCK
    shards_df = shards_df.selectExpr(
        "*", f"explode(sequence(0L, {last_block})) AS block"
    )
    search_fn = partial(_search_shard, k=k, bm25=bm25, n_docs=n_docs, n_terms=n_terms)

    def search_shards(shard_filter: str, terms_df: DataFrame) -> DataFrame:
        by_term = terms_df.groupBy(
            "term", expr(f"query div {_QUERIES_PER_BLOCK} AS block")
        )
        term_queries_df = materialize(
            by_term.agg(expr("collect_list((query, weight, floor)) AS askers"))
        )
        postings = (
            postings_df.filter(shard_filter)
            .join(term_queries_df, "term")
            .groupBy("shard", "block")
        )
        cogrouped = postings.cogroup(
            shards_df.filter(shard_filter).groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda left, right: search_fn(left, right),
            "query long, doc_id long, score long",
        )

    is_leading_shard = f"pmod(xxhash64(shard), {_LEADING_SHARDS}) = 0"
    leading_hits_df = materialize(
        _top_k_per_query(
            search_shards(is_leading_shard, weighted_df.selectExpr("*", "1L AS floor")),
            k,
        )
    )
    thresholds_df = leading_hits_df.filter(f"rank = {k}").selectExpr(
        "query", "score AS floor"
    )
    remaining_hits_df = search_shards(
        f"NOT {is_leading_shard}",
        weighted_df.join(thresholds_df, "query", "left").fillna(1, "floor"),
    )
    top_k_df = _top_k_per_query(
        leading_hits_df.drop("rank").union(remaining_hits_df), k
    )
    return top_k_df.join(queries_df.drop("text"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _top_k_per_query(hits_df: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query.

    Spark also applies the rank limit before the shuffle, so each task sends ``k`` rows per query.
    """
    rank_expr = (
        f"row_number() {over(['query'], ['score DESC', 'doc_id NULLS LAST'])} AS rank"
    )
    return hits_df.selectExpr("*", rank_expr).filter(f"rank <= {k}")


def _index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_rows, n_bytes = [], 0, 0
    for batch in split_batches(batches):
        if buffered and (
            n_rows + len(batch) > SHARD_DOCS or n_bytes + batch.nbytes > _SHARD_BYTES
        ):
            yield from _index_shard(pa.concat_batches(buffered))
            buffered, n_rows, n_bytes = [], 0, 0
        buffered.append(batch)
        n_rows = n_rows + len(batch)
        n_bytes = n_bytes + batch.nbytes
    if buffered:
        yield from _index_shard(pa.concat_batches(buffered))


def _index_shard(docs: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Build one shard's index rows. Local indices follow id order, so both break ties the same way."""
    shard = docs["row"][0]
    docs = docs.sort_by("doc_id")
    vocabulary, codes, offsets = split_terms(docs["text"])
    lengths = np.diff(offsets)
    term_doc_keys = codes.astype(np.int64) * SHARD_DOCS + np.repeat(
        np.arange(len(docs)), lengths
    )
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    term_ids, doc_indices = np.divmod(term_doc_keys, SHARD_DOCS)
    term_starts = find_run_starts(term_ids)
    to_term_lists = partial(
        pa.ListArray.from_arrays, np.append(term_starts, len(term_doc_keys))
    )
    to_single_list = partial(pa.ListArray.from_arrays, [0, len(docs)])
    postings = {
        "term": vocabulary.take(term_ids[term_starts]).cast(pa.string()),
        "places": to_term_lists(doc_indices.astype(np.int16)),
        "counts": to_term_lists(counts.astype(np.int32)),
    }
    doc_metadata = {
        "doc_ids": to_single_list(docs["doc_id"]),
        "lengths": to_single_list(lengths),
    }
    table = pa.concat_tables(
        map(pa.table, (postings, doc_metadata)), promote_options="default"
    )
    return table.add_column(0, "shard", pa.repeat(shard, len(table))).to_batches(
        1 << 15
    )


def _search_shard(
    postings: pa.Table,
    shard: pa.Table,
    k: int,
    bm25: Bm25Params,
    n_docs: int,
    n_terms: int,
) -> pa.Table:
    if not len(postings):
        return _HITS_SCHEMA.empty_table()
    b = bm25.b_percent
    norms = np.array(
        [
            100 - b + b * length * n_docs // n_terms
            for length in shard["lengths"][0].as_py()
        ]
    )
    doc_indices, counts = (
        pc.list_flatten(postings[name]).to_numpy().astype(np.int64)
        for name in ("places", "counts")
    )
    impacts = 10**9 * counts // (1000 * counts + bm25.k1_tenths * norms[doc_indices])
    offsets = lengths_to_offsets(pc.list_value_length(postings["places"]).to_numpy())
    posting_lists = PostingLists(offsets, doc_indices, impacts)

    queries_by_term = postings["askers"].combine_chunks()
    query_terms = pa.Table.from_struct_array(queries_by_term.flatten())
    query_terms = query_terms.append_column(
        "list", queries_by_term.value_parent_indices()
    ).sort_by("query")
    query_ids, weights, thresholds, list_indices = (
        column.to_numpy() for column in query_terms.columns
    )
    doc_ids = shard["doc_ids"][0].values
    hit_tables = []
    for start, end in pairwise([*find_run_starts(query_ids), len(query_ids)]):
        top_indices, scores, _ = posting_lists.search(
            list_indices[start:end], weights[start:end], k, thresholds[start]
        )
        columns = [
            np.full(len(top_indices), query_ids[start]),
            doc_ids.take(top_indices),
            scores,
        ]
        hit_tables.append(pa.table(columns, schema=_HITS_SCHEMA))
    return pa.concat_tables(hit_tables).combine_chunks()
