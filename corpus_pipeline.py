"""Pipeline from raw documents to token shards: language filter, dedup, decontamination, mixing.

Every stage takes a session, the output of the previous stage and the input table directory. All
stages but the last preserve the ``documents`` schema. Empty input produces empty output.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from kneepoint.execution import materialize
from kneepoint.llm import queries
from kneepoint.llm.decontamination import drop_contaminated
from kneepoint.llm.language_id import filter_by_language, fit_language_profiles
from kneepoint.llm.mixing import mix_sources
from kneepoint.llm.simhash import drop_near_duplicates


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in ``lang``.

    The ``lang`` column is only used to fit the profiles: it may be null and is not modified.
    If ``languages`` is given, texts predicted to be in any other language are also dropped.
    """
    return filter_by_language(docs, fit_language_profiles(docs), languages)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source, including null, gets its target share."""
    return mix_sources(docs, queries.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return the position, length and checksum of every row in them.

    Upsampled documents are written once per copy. A null text produces only the end token id.
    """
    return queries.export_tokens(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as a Parquet table."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
