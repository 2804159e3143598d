"""Helpers that control DataFrame materialization, partitioning and query planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kneepoint.folder import HadoopFolder
from kneepoint.session import (
    default_settings,
    new_folder,
    get_shared_dir,
    get_task_count,
)

# By default, Spark keeps shuffle files until garbage collection happens to run on the driver.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new folder as Parquet, with shuffle file cleanup enabled."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        writer.parquet(path)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Like :func:`checkpoint_reliably`, but gives downstream plans accurate size statistics.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Reusable context manager like :func:`materialize` that deletes its tables on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, new_folder(spark))
        self._cleared = self._made = 0

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table and read it back in this instance's session."""
        path = f"{self._folder.path}/{self._made}"
        self._made += 1
        write_parquet(df, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table_index in range(self._cleared, self._made):
            self._folder.remove(str(table_index))
        self._cleared = self._made


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin. Use before work that costs far more than the shuffle."""
    return df.repartition(get_task_count(df.sparkSession))


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, for cases where it would repeat expensive parsing."""
    flagged_df = df.selectExpr("*", f"explode(array({condition})) AS _passes")
    return flagged_df.filter("_passes").drop("_passes")


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, so that both sides are shuffled.

    Spark estimates exploded data at its pre-explode size and would otherwise broadcast it.
    """
    return df.hint("merge")
