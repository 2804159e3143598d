"""Select documents that resemble a target dataset by importance resampling (Xie et al., 2023).

The corpus and target are each modelled as a distribution over hashed word n-grams. A document's
weight is the mean log ratio of the two over its n-grams. Adding Gumbel noise and taking the highest
scores produces a weighted sample.

Duplicate lines are common, so texts are split on newlines and each distinct line is hashed once.
Its counts are multiplied by its occurrences, and its log ratio (``gain``) is added to each document
containing it. The few cross-line n-grams (``seams``) are computed per document and added separately.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, desc, expr

from kneepoint.execution import without_broadcast
from kneepoint.llm.arrays import (
    as_terms,
    lengths_to_offsets,
    iter_text_slices,
    to_utf8_buffer,
)
from kneepoint.llm.frames import (
    DOCUMENT_KEY,
    select_with_document_key,
    with_row_index,
    materialize_in_small_batches,
)

# Lines above this fraction of all occurrences are broadcast, which bounds them to under 100,000.
_FREQUENT_LINE_FRACTION = 1e-5


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for weighting and sampling documents.

    Attributes:
        longest_run: Maximum n-gram length. Features are all space-joined n-grams up to this length.
        buckets: Number of CRC-32 hash buckets. One log ratio per bucket is held on the driver.
        min_words: Documents with fewer terms are scored but never sampled.
        percent: Percentage of eligible documents to sample, with the count rounded down.
        seed: Combined with each ``doc_id`` to generate deterministic noise.
    """

    longest_run: int = 2
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 25
    seed: int = 0

    def __post_init__(self) -> None:
        if self.longest_run < 1 or not 0 < self.buckets <= 1 << 22:
            raise ValueError(
                "longest_run must be positive, and buckets between 1 and 2**22"
            )

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest integer dtype that can hold a bucket index."""
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")


class _SegmentTables(NamedTuple):
    """Materialized line and cross-line features. Both have ``occurrences`` and packed ``buckets``."""

    lines: DataFrame
    seams: DataFrame


def compute_importance_scores(
    docs: DataFrame,
    target: DataFrame,
    resampling: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``.

    Each bucket gets the log ratio of its relative frequency in the ``text`` of ``target`` to that
    in the corpus, both with add-one smoothing. The log ratios, their per-document mean (the weight)
    and the noise are scaled by 1000 and rounded down. Sampled rows are ranked from 1, with ties
    broken by ascending id, nulls last. All other rows have a null rank.

    A null or empty text has no features and weight 0. A null id gets the same noise as an empty id.
    Duplicate rows are counted and ranked as separate documents. An empty target is treated as
    uniform, an empty corpus returns no rows, and other columns are ignored. Each line is hashed in
    one piece, which takes about twenty times its size in memory.
    """
    scored_df = _score_documents(docs, target, resampling)
    return scored_df.select("doc_id", "n_features", "weight", "score", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    resampling: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`compute_importance_scores`, with all columns.

    Rows with the same id and text are all kept if any of them is sampled.
    """
    sampled_keys_df = (
        _score_documents(docs, target, resampling)
        .filter("rank IS NOT NULL")
        .select(DOCUMENT_KEY)
    )
    keyed_df = select_with_document_key(docs, "struct(*) AS _row")
    return keyed_df.join(sampled_keys_df, DOCUMENT_KEY, "left_semi").select("_row.*")


def _score_documents(
    docs: DataFrame, target: DataFrame, resampling: ResamplingConfig
) -> DataFrame:
    corpus_segments = _segment_texts(
        select_with_document_key(docs, "doc_id", "text"), resampling
    )
    target_segments = _segment_texts(target.select("text"), resampling)
    corpus_counts, target_counts = (
        _count_buckets(segments, resampling) + 1
        for segments in (corpus_segments, target_segments)
    )
    ratios = (target_counts * float(corpus_counts.sum())) / (
        corpus_counts * float(target_counts.sum())
    )
    log_ratios = np.floor(1000 * np.log(ratios)).astype(np.int64)

    digest_expr = (
        f"sha2(concat('{resampling.seed}:', coalesce(string(doc_id), '')), 256)"
    )
    uniform_expr = f"(bigint(conv(left({digest_expr}, 8), 16, 10)) + 0.5D) / {2**32}D"
    mean_expr = "(gain - pmod(gain, n_features)) div n_features"
    scored_df = (
        _compute_document_totals(
            corpus_segments, _sum_bucket_gains(log_ratios, resampling.bucket_type)
        )
        .selectExpr("*", f"if(n_features = 0, 0, {mean_expr}) AS weight")
        .selectExpr("*", f"weight + floor(-1000 * ln(-ln({uniform_expr}))) AS score")
        .selectExpr("*", f"n_words < {resampling.min_words} AS is_short")
    )
    sort_keys = ["is_short", desc("score"), *DOCUMENT_KEY, "row"]
    ranked_df = with_row_index(
        materialize_in_small_batches(scored_df), sort_keys, "place"
    )
    sample_size = resampling.percent * ranked_df.filter("NOT is_short").count() // 100
    is_sampled = f"place < {sample_size} AND NOT is_short"
    return ranked_df.withColumn("rank", expr(f"if({is_sampled}, place + 1, NULL)"))


def _segment_texts(texts: DataFrame, resampling: ResamplingConfig) -> _SegmentTables:
    """Compute the features of each distinct line, and each text's ``line_ids`` and cross-line features."""
    lines_expr = r"array_remove(split(coalesce(text, ''), '\n'), '')"
    line_id_expr = "unhex(md5(line))"
    lines_df = (
        texts.selectExpr(f"explode({lines_expr}) AS line")
        .groupBy("line")
        .agg(count("*").alias("occurrences"))
        .withColumn("found", _make_feature_udf(_hash_line_ngrams, resampling)("line"))
        .selectExpr(f"{line_id_expr} AS line_id", "occurrences", "found.*")
    )
    cross_line_df = texts.withColumn(
        "found", _make_feature_udf(_hash_cross_line_ngrams, resampling)("text")
    ).selectExpr(
        "* EXCEPT (text, found)",
        "monotonically_increasing_id() AS row",
        f"transform({lines_expr}, line -> {line_id_expr}) AS line_ids",
        "1L AS occurrences",
        "found.*",
    )
    return _SegmentTables(
        materialize_in_small_batches(lines_df),
        materialize_in_small_batches(cross_line_df),
    )


def _count_buckets(
    segments: _SegmentTables, resampling: ResamplingConfig
) -> np.ndarray:
    """Count the features in each hash bucket across all texts."""
    bucket_dfs = [df.select("buckets", "occurrences") for df in segments]
    count_partition = partial(_count_partition_buckets, resampling=resampling)
    partial_counts_df = DataFrame.union(*bucket_dfs).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals_df = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n"))
    totals_table = materialize_in_small_batches(totals_df).toArrow()
    counts = np.zeros(resampling.buckets, np.int64)
    counts[totals_table["bucket"].to_numpy()] = totals_table["n"].to_numpy()
    return counts


def _compute_document_totals(corpus: _SegmentTables, gain_col: Column) -> DataFrame:
    """Sum ``n_words``, ``n_features`` and ``gain`` over each text's lines and cross-line n-grams.

    Frequent lines use a broadcast join so that hot keys do not skew the shuffle join.
    """
    metric_cols = ["n_words", "n_features", "gain"]
    lines_df, cross_line_df = (
        df.withColumn("sums", gain_col).select("*", "sums.*") for df in corpus
    )
    lines_df = materialize_in_small_batches(
        lines_df.select("line_id", "occurrences", *metric_cols)
    )
    (total_occurrences,) = lines_df.selectExpr("coalesce(sum(occurrences), 0)").first()
    is_frequent = col("occurrences") > max(
        total_occurrences * _FREQUENT_LINE_FRACTION, 1
    )
    frequent_df = broadcast(lines_df.filter(is_frequent))
    doc_lines_df = corpus.seams.selectExpr("row", "explode(line_ids) AS line_id")
    infrequent_df = without_broadcast(
        doc_lines_df.join(frequent_df, "line_id", "left_anti")
    )
    line_metrics_df = doc_lines_df.join(frequent_df, "line_id").union(
        infrequent_df.join(lines_df, "line_id")
    )
    id_cols = [*DOCUMENT_KEY, "doc_id"]
    return (
        cross_line_df.select("row", *metric_cols, *id_cols)
        .unionByName(
            line_metrics_df.select("row", *metric_cols), allowMissingColumns=True
        )
        .groupBy("row")
        .agg(
            *[F.sum(c).alias(c) for c in metric_cols],
            *[F.max(c).alias(c) for c in id_cols],
        )
    )


def _make_feature_udf(
    hash_ngrams: Callable[[bytes, int], tuple[int, list[int]]],
    resampling: ResamplingConfig,
) -> Callable[[str], Column]:
    """Build a UDF that applies ``hash_ngrams`` to each text and returns ``n_words`` and ``buckets``."""

    def hash_slice(texts: pa.Array) -> pa.StructArray:
        buffer, offsets = to_utf8_buffer(texts)
        word_counts, feature_counts, hashes = [], [], []
        for start, end in pairwise(offsets.tolist()):
            n_words, text_hashes = hash_ngrams(
                buffer[start:end], resampling.longest_run
            )
            word_counts.append(n_words)
            feature_counts.append(len(text_hashes))
            hashes += text_hashes
        packed = (np.array(hashes, np.int64) % resampling.buckets).astype(
            resampling.bucket_type
        )
        buckets = [
            part.tobytes()
            for part in np.split(packed, lengths_to_offsets(feature_counts)[1:-1])
        ]
        columns = [pa.array(word_counts, pa.int64()), pa.array(buckets, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_words", "buckets"])

    @arrow_udf("n_words long, buckets binary")
    def hash_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_slice(texts[rows]) for rows in iter_text_slices(texts)]
        )

    return hash_features


def _hash_line_ngrams(line: bytes, longest_run: int) -> tuple[int, list[int]]:
    """Return a line's term count and n-gram hashes, computing each CRC incrementally from its prefix."""
    terms = as_terms(line).split()
    ngram_hashes = list(map(zlib.crc32, terms))
    all_hashes = ngram_hashes.copy()
    for prefix_length in range(1, longest_run):
        ngram_hashes = list(
            map(
                zlib.crc32,
                terms[prefix_length:],
                map(zlib.crc32, repeat(b" "), ngram_hashes),
            )
        )
        all_hashes += ngram_hashes
    return len(terms), all_hashes


def _hash_cross_line_ngrams(text: bytes, longest_run: int) -> tuple[int, list[int]]:
    """Hash the n-grams that span a newline. The term count is 0, as terms are already counted per line."""
    context_size, prev_terms, hashes = longest_run - 1, [], []
    for line in map(as_terms, text.split(b"\n") if context_size else ()):
        next_terms = line.split(None, context_size)[:context_size]
        hashes += (
            zlib.crc32(b" ".join(prev_terms[-n_prev:] + next_terms[:n_next]))
            for n_prev in range(1, len(prev_terms) + 1)
            for n_next in range(1, min(len(next_terms), longest_run - n_prev) + 1)
        )
        prev_terms = (prev_terms + line.rsplit(None, context_size)[-context_size:])[
            -context_size:
        ]
    return 0, hashes


def _count_partition_buckets(
    batches: Iterable[pa.RecordBatch], resampling: ResamplingConfig
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(resampling.buckets, np.int64)
    for batch in batches:
        buckets, offsets = _unpack_buckets(batch["buckets"], resampling.bucket_type)
        np.add.at(
            counts,
            buckets,
            np.repeat(batch["occurrences"].to_numpy(), np.diff(offsets)),
        )
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})


def _sum_bucket_gains(log_ratios: np.ndarray, bucket_type: np.dtype) -> Column:
    """Return a struct of ``n_features`` and ``gain`` (the summed log ratios) for the ``buckets`` column."""

    @arrow_udf("n_features long, gain long")
    def sum_log_ratios(packed: pa.Array) -> pa.Array:
        buckets, offsets = _unpack_buckets(packed, bucket_type)
        sums = np.diff(lengths_to_offsets(log_ratios[buckets])[offsets])
        return pa.StructArray.from_arrays(
            [np.diff(offsets), sums], ["n_features", "gain"]
        )

    return sum_log_ratios("buckets")


def _unpack_buckets(
    packed: pa.Array, bucket_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    buffer, offsets = to_utf8_buffer(packed)
    return np.frombuffer(buffer, bucket_type), offsets // bucket_type.itemsize
