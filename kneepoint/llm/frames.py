"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from kneepoint.execution import materialize
from kneepoint.functions.sql import array
from kneepoint.session import default_settings

# Identifies a document even when ids are null or duplicated, and sorts by id with nulls last.
DOCUMENT_KEY = ["_id", "_digest"]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_SIZE = "4m"
_MAX_LONG = 2**63 - 1
# monotonically_increasing_id() stores the row number in this many low bits, the partition id above.
_ROW_BITS = 33


def select_with_document_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the :data:`DOCUMENT_KEY` columns along with the given SQL expressions."""
    return docs.selectExpr(
        f"coalesce(bigint(doc_id), {_MAX_LONG}) AS _id",
        "xxhash64(text, doc_id IS NULL) AS _digest",
        *columns,
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    Both the JVM and the Python worker retain off-heap buffers sized for the largest batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _SMALL_BATCH_SIZE)


def materialize_in_small_batches(rows: DataFrame) -> DataFrame:
    """Materialize Python UDF output with the :func:`use_small_batches` limit for this step only."""
    with default_settings(
        rows.sparkSession, {_ARROW_BATCH_BYTES_CONF: _SMALL_BATCH_SIZE}
    ):
        return materialize(rows)


def broadcast_if_few(rows: DataFrame, limit: int = 500_000) -> DataFrame:
    """Hint a broadcast join if there are at most ``limit`` rows, and a sort-merge join otherwise.

    This triggers a count, so ``rows`` should be materialized. Row size must be bounded.
    """
    return broadcast(rows) if rows.count() <= limit else rows.hint("merge")


def drop_repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-key columns of the rows whose ``keys`` occur exactly once.

    Uses a single aggregation and no join, so partial aggregation collapses hot keys before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    key_counts = rows.groupBy(*keys).agg(
        count("*").alias("_count"), *[F.min(name).alias(name) for name in value_cols]
    )
    return key_counts.filter("_count = 1").select(*value_cols)


def with_monotonic_rank(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a rank that increases with ``order_by``, with gaps. Each task sorts only its own range."""
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_rows.withColumn(output_col, monotonically_increasing_id())


def with_row_index(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Materialize the rows and add a consecutive, zero-based index ordered by ``order_by``.

    Only per-partition row counts are collected to the driver.
    """
    ranked = materialize(with_monotonic_rank(rows, order_by, output_col))
    partition_id = f"int(shiftright({output_col}, {_ROW_BITS}))"
    partition_sizes = dict(ranked.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = f"{array(f'{offset}L' for offset in offsets)}[{partition_id}]"
    return ranked.withColumn(
        output_col, expr(f"{partition_offset} + ({output_col} & {2**_ROW_BITS - 1})")
    )


def bounded_sample(rows: DataFrame, hash_cols: Sequence[str], limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, chosen by hashing ``hash_cols``."""
    uniform_hash = pmod(xxhash64(*hash_cols), lit(2**40)) / 2**40
    # Filter first so that the partitions send only about `limit` rows in total to the final top-k.
    return (
        rows.filter(uniform_hash < limit / max(rows.count(), 1))
        .orderBy(uniform_hash)
        .limit(limit)
    )
