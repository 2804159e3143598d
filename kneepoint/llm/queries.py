"""Queries that run each corpus operator on a folder of tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from kneepoint.llm.decontamination import find_contamination
from kneepoint.llm.embedding_dedup import embedding_groups
from kneepoint.llm.html_extraction import fit_block_classifier, main_text
from kneepoint.llm.importance import ResamplingConfig, compute_importance_scores
from kneepoint.llm.language_id import fit_language_profiles
from kneepoint.llm.lexical_search import Bm25Params, build_index, search
from kneepoint.llm.line_dedup import dedup_lines
from kneepoint.llm.mixing import MixConfig, plan_mix
from kneepoint.llm.secret_scan import DEFAULT_RULES, ScanConfig, find_secrets
from kneepoint.llm.simhash import simhash_groups
from kneepoint.llm.substring_dedup import dedup_substrings
from kneepoint.llm.token_files import read_token_files, write_token_files
from kneepoint.llm.toxicity import build_labelled_texts, train_toxicity
from kneepoint.session import new_folder

MIN_COSINE = 0.98
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_WORDS = 35
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEARCH_TOP_K = 20
BM25_PARAMS = Bm25Params(k1_tenths=12, b_percent=25)
RESAMPLING_CONFIG = ResamplingConfig(
    longest_run=2, buckets=10_000, min_words=20, percent=25, seed=7
)

# DuckDB reference implementations of three of the queries.
_SQL_DIR = Path(__file__).with_name("sql")
EMBEDDING_GROUPS_SQL = (_SQL_DIR / "embedding_groups.sql").read_text(encoding="utf-8")
SUBSTRING_REMOVAL_SQL = (_SQL_DIR / "substring_removal.sql").read_text(encoding="utf-8")
RANKED_SEARCH_SQL = (_SQL_DIR / "ranked_search.sql").read_text(encoding="utf-8")


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``folder`` without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and group among vectors with the same label."""
    return embedding_groups(read_corpus_table(spark, folder, "embeddings"), MIN_COSINE)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, folder, "documents")
    groups = simhash_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and read back a summary of each document."""
    return export_tokens(read_corpus_table(spark, folder, "documents"))


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``output_dir`` defaults to a new folder under the session's shared folder.
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    shard_dir = output_dir or new_folder(spark)
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(docs, shard_dir, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    tokenized_docs = read_token_files(spark, shard_dir)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, folder, "documents"), MIX_CONFIG)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate runs of lines of any length, keeping the first occurrence in the corpus."""
    return dedup_lines(read_corpus_table(spark, folder, "documents"), min_lines=1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds of labels from training."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = _is_in_fold(0, folds=5)
    model = train_toxicity(build_labelled_texts(docs, labels.filter(~held_out)))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages = read_corpus_table(spark, folder, "pages")
    text = main_text("html", fit_block_classifier(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", expr("bigint(length(text))")
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of duplicate words removed and a hash of the remaining text."""
    deduped_docs = dedup_substrings(
        read_corpus_table(spark, folder, "documents"), REPEAT_WORDS
    )
    return deduped_docs.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds when fitting profiles."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _is_in_fold(2, folds=4)
    prediction = fit_language_profiles(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score")


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-k documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return search(build_index(docs), benchmark, SEARCH_TOP_K, BM25_PARAMS)


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance score against the benchmark, and its rank if sampled."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return compute_importance_scores(docs, benchmark, RESAMPLING_CONFIG)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a hash of rule matches, and all spans."""
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    count_exprs = [
        f"bigint(size(filter(secrets, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
        for rule in DEFAULT_RULES
    ]
    docs = read_corpus_table(spark, folder, "documents")
    return find_secrets(docs, ScanConfig(whole_matches=True)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans('filter(secrets, s -> s.bits IS NULL)')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check fold membership by the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return expr(f"crc32(string(doc_id)) % {folds} <=> {fold}")
