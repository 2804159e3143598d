"""Batch and streaming readers for the input tables, always using their fixed schemas."""

from collections.abc import Mapping, Sequence
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kneepoint.folder import HadoopFolder
from kneepoint.schema import TABLE_SCHEMAS
from kneepoint.sinks import Table


class TableProvider(Protocol):
    """A source that exposes its data as the input tables, such as a report tree."""

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the named input table."""


# A source is one of: a folder of ``<table>.parquet`` files or folders, or a job's output folder;
# several folders, searched in order for each table; DataFrames by table name; or a provider.
Source = (
    str | PathLike | Sequence[str | PathLike] | Mapping[str, DataFrame] | TableProvider
)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the named input table from ``source``."""
    if isinstance(source, Mapping):
        return source[name]
    if not isinstance(source, PathLike | Sequence):
        return source.table(spark, name)
    for folder in [source] if isinstance(source, str | PathLike) else source:
        if HadoopFolder(spark, folder).has(f"{name}.parquet"):
            return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            )
        if (table := Table(spark, f"{folder}/{name}")).exists():
            return as_input_table(table.read(), name)
    raise FileNotFoundError(f"there is no table {name} in {source}")


def as_input_table(df: DataFrame, name: str) -> DataFrame:
    """Project job output to an input table's columns, dropping ledger runs with no start time."""
    valid_df = df.filter("started_at IS NOT NULL") if name == "run_results" else df
    return valid_df.select(StructType.fromDDL(TABLE_SCHEMAS[name]).names)


def stream_table(
    spark: SparkSession, source: Source, name: str, **options: str
) -> DataFrame:
    """Read the named input table as a stream of incoming Parquet files.

    If ``source`` maps names to DataFrames, they must already be streaming, for example from Kafka.
    """
    if isinstance(source, Mapping):
        return source[name]
    if isinstance(source, list | tuple) and len(source) == 1:
        (source,) = source
    if not isinstance(source, str | PathLike):
        raise TypeError(
            "a stream reads one folder of tables, report trees or streaming frames"
        )
    # File streams reject a single file's path, but accept a glob matching a file or a folder.
    path_glob = f"{source}/{name}[.]parquet"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(path_glob)
    )
