"""Skew-resistant windows and many-to-many joins for groups that may be too large for one task.

A window or a join shuffles all rows of a key to the same task. These operators produce the same
results but split each key into blocks, so that a hot key holding a third of the data is still
distributed across the cluster.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.execution import without_broadcast
from kneepoint.functions.sql import (
    FULL_PARTITION_FRAME,
    PRECEDING_ROWS_FRAME,
    alias_columns,
    all_not_null,
    over,
    struct,
)

AggregateType = Literal["sum", "min", "max"]

_COMBINE_TEMPLATES = {
    "sum": "coalesce({outside}, 0) + coalesce({inside}, 0)",
    "min": "least({outside}, {inside})",
    "max": "greatest({outside}, {inside})",
}
_NUM_SALTS = 64


class BlockWindowColumn(NamedTuple):
    """Specification of a window column that can be computed block by block.

    ``function`` is evaluated over ``frame`` twice: on each row's ``value`` within a block
    (``inside``), and on each block's ``summary`` across blocks (``outside``). ``combined`` is the
    template that merges the two results.
    """

    function: str
    value: str
    frame: str
    summary: str
    combined: str


def before(agg_func: AggregateType, value: str) -> BlockWindowColumn:
    """Define a running aggregate that excludes the current row. An empty sum is 0."""
    return BlockWindowColumn(
        agg_func,
        value,
        PRECEDING_ROWS_FRAME,
        agg_func + "({value})",
        _COMBINE_TEMPLATES[agg_func],
    )


def group_aggregate(agg_func: AggregateType, value: str) -> BlockWindowColumn:
    """Define an aggregate over the whole group."""
    return BlockWindowColumn(
        agg_func, value, FULL_PARTITION_FRAME, agg_func + "({value})", "{outside}"
    )


def group_array_union(array_expr: str) -> BlockWindowColumn:
    """Define the unordered union of a group's arrays, which must have low cardinality."""
    flatten_distinct = "array_distinct(flatten({}))".format
    block_union = flatten_distinct("collect_set({value})")
    group_union = flatten_distinct("{outside}")
    return BlockWindowColumn(
        "collect_set", array_expr, FULL_PARTITION_FRAME, block_union, group_union
    )


def position() -> BlockWindowColumn:
    """Define the 1-based row number within the group."""
    return before("sum", "1")._replace(combined=f"int({_COMBINE_TEMPLATES['sum']} + 1)")


def previous(value: str) -> BlockWindowColumn:
    """Define a lag column holding the previous row's ``value``, which must not be null."""
    return BlockWindowColumn(
        "lag", value, "", "max_by({value}, {order})", "coalesce({inside}, {outside})"
    )


def lead_value(value: str) -> BlockWindowColumn:
    """Define a lead column holding the next row's ``value``, which must not be null."""
    return BlockWindowColumn(
        "lead", value, "", "min_by({value}, {order})", "coalesce({inside}, {outside})"
    )


def with_block_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    **columns: BlockWindowColumn,
) -> DataFrame:
    """Add window ``columns`` partitioned by ``keys``, without sorting a whole group in one task.

    Each block is aggregated to one row, the window runs over those rows, and the result is joined
    back and combined with a window within each block.

    Args:
        keys: The partition keys. Must not be null.
        block: A non-null expression that splits a group into blocks, non-decreasing in ``order``.
    """
    block_keys = [*keys, "_block"]
    # Apply the join's implicit null filters up front so that both branches reuse one shuffle.
    df = df.withColumn("_block", expr(block)).filter(all_not_null(block_keys))
    summary_exprs = {}
    cross_block_exprs = {}
    output_exprs = {}
    for name, column in columns.items():
        summary_exprs[name] = column.summary.format(
            value=column.value, order=struct(*order)
        )
        cross_block_exprs[name] = (
            f"{column.function}({name}) {over(keys, ['_block'], column.frame)}"
        )
        in_block_expr = (
            f"{column.function}({column.value}) {over(block_keys, order, column.frame)}"
        )
        output_exprs[name] = column.combined.format(
            inside=in_block_expr, outside=f"_outside.{name}"
        )
    cross_block_df = (
        df.groupBy(*block_keys)
        .agg(*map(expr, alias_columns(summary_exprs)))
        .selectExpr(*block_keys, f"{struct(**cross_block_exprs)} AS _outside")
    )
    joined = without_broadcast(df).join(cross_block_df, block_keys)
    return joined.selectExpr(
        "* EXCEPT (_block, _outside)", *alias_columns(output_exprs)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str, value: str
) -> DataFrame:
    """Add the lag column ``previous``, like :func:`with_block_window_columns` but without a join.

    Only the first row of each block needs a value from another block, so only those rows share a
    cross-block window partition.
    """
    block_keys = [*keys, "_block"]
    cross_block_window = over([*keys, "if(previous IS NULL, NULL, _block)"], ["_block"])
    return (
        df.selectExpr("*", f"{block} AS _block", f"{value} AS _value")
        .selectExpr(
            "*",
            f"lag(_value) {over(block_keys, order)} AS previous",
            f"last(_value) {over(block_keys, order, FULL_PARTITION_FRAME)} AS _last",
        )
        .withColumn(
            "previous", expr(f"coalesce(previous, lag(_last) {cross_block_window})")
        )
        .drop("_block", "_value", "_last")
    )


def log_bucket(value: str, per_doubling: int) -> str:
    """Build a log-scale bucket expression for loads and latencies that span orders of magnitude."""
    return f"floor(signum({value}) * log2(1 + abs({value}) * 1000) * {per_doubling})"


def rank_distinct_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's distinct values with the counts needed to compute exact ranks.

    ``copies`` counts a value's rows, ``smaller`` the group's rows below it, and ``total`` all the
    group's rows. Group the result by ``keys`` and use :func:`value_at_rank` or :func:`median`.
    """
    value_counts = df.groupBy(*keys, value).agg(expr("count(*) AS copies"))
    window_columns = {
        "smaller": before("sum", "copies"),
        "total": group_aggregate("sum", "copies"),
    }
    return with_block_window_columns(
        value_counts, keys, [value], log_bucket(value, per_doubling=8), **window_columns
    )


def value_at_rank(value: str, rank: str) -> str:
    """Build an aggregate over :func:`rank_distinct_values` for the value at a 1-based ascending rank."""
    return f"min({value}) FILTER (WHERE smaller + copies >= {rank})"


def median(value: str) -> str:
    """Build an aggregate over :func:`rank_distinct_values` for the exact median.

    For an even count, this is the mean of the two middle values.
    """
    lower = value_at_rank(value, "(total + 1) div 2")
    upper = value_at_rank(value, "total div 2 + 1")
    return f"({lower} + {upper}) / 2"


def break_partitioning(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` to discard its partitioning before or after a potentially skewed join.

    Adaptive query execution splits a skewed join only if neither side is already partitioned by the
    join key, as it is after aggregating on that key, and no later step relies on that partitioning.
    """
    return df.hint("rebalance")


def filter_groups(df: DataFrame, groups: DataFrame, keep: bool = True) -> DataFrame:
    """Semi-join ``df`` with ``groups``, or anti-join if ``keep`` is false, and rebalance the result."""
    join_type = "left_semi" if keep else "left_anti"
    return break_partitioning(
        df.join(break_partitioning(groups), groups.columns, join_type)
    )


def fan_out_join(
    requests: DataFrame, df: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a salted inner join for keys that have many rows in both ``requests`` and ``df``.

    Such a join has output skew, which adaptive query execution cannot detect. Requests are salted
    by ``spread_by``, and rows of ``df`` are replicated only for the salts in use for their join
    key, so the replicated rows never outnumber the output rows.
    """
    salted_requests = requests.withColumn(
        "_salt", expr(f"pmod(xxhash64({spread_by}), {_NUM_SALTS})")
    )
    salts_by_key = break_partitioning(
        salted_requests.groupBy(*on).agg(expr("collect_set(_salt) AS _salts"))
    )
    replicated_df = df.join(salts_by_key, list(on)).selectExpr(
        "* EXCEPT (_salts)", "explode(_salts) AS _salt"
    )
    return salted_requests.join(without_broadcast(replicated_df), [*on, "_salt"]).drop(
        "_salt"
    )
