"""Fleet-wide estimates from mergeable sketches: KLL for quantiles, HyperLogLog for distinct counts.

Rows are pre-aggregated into sketches per campaign. Only the sketches are joined with the campaigns
and merged per storage model, so a dominant campaign or model yields one small row instead of a
skewed task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions.sql import literal
from kneepoint.operators.fleet import with_storage_model
from kneepoint.schema import CONDITION_KEYS

# 2^14 registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14


def month_label(timestamp: str) -> str:
    """Build an expression that formats a timestamp as yyyy-MM."""
    return f"left(string({timestamp}), 7)"


def build_quantile_sketches(
    df: DataFrame,
    campaigns: DataFrame,
    keys: Sequence[str],
    value: str,
    sketch_size: int,
) -> DataFrame:
    """Build a KLL ``sketch`` of ``value`` per model and ``keys``.

    The count (``samples``) and maximum (``largest``) are exact. The sketch's normalized rank error
    is at most about ``2.5 / sketch_size``.
    """
    per_campaign = df.groupBy("campaign_id", *keys).agg(
        expr("count(*) AS samples"),
        expr(f"max({value}) AS largest"),
        expr(f"kll_sketch_agg_double({value}, {sketch_size}) AS sketch"),
    )
    return (
        with_storage_model(per_campaign, campaigns)
        .groupBy("model_id", *keys)
        .agg(*_merged(sketch_size))
    )


def rollup_sketches_by_period(
    monthly_sketches: DataFrame, sketch_size: int
) -> DataFrame:
    """Roll up :func:`build_quantile_sketches` output per ``month`` and overall (``period`` 'all')."""
    return _aggregate_monthly_and_overall(monthly_sketches, *_merged(sketch_size))


def quantile_expr(probability: float) -> str:
    """Build an expression for the approximate quantile of ``sketch`` at ``probability``."""
    return f"kll_sketch_get_quantile_double(sketch, {literal(probability)})"


def estimate_load_point_coverage(runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate the distinct (conditions, target) pairs measured per model, monthly and overall."""
    load_point_hash = f"xxhash64({', '.join(CONDITION_KEYS)}, target_iops)"
    per_campaign = (
        runs.filter("iops > 0 AND target_iops <> 'max'")
        .groupBy("campaign_id", expr(f"{month_label('started_at')} AS month"))
        .agg(
            expr(f"hll_sketch_agg({load_point_hash}, {_LOG2_REGISTERS}) AS sketch"),
            expr("min(started_at) AS first_started_at"),
            expr("max(started_at) AS last_started_at"),
        )
    )
    return _aggregate_monthly_and_overall(
        with_storage_model(per_campaign, campaigns),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS load_points"),
        expr("min(first_started_at) AS first_started_at"),
        expr("max(last_started_at) AS last_started_at"),
    )


def _aggregate_monthly_and_overall(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    return (
        df.groupingSets([["model_id", "month"], ["model_id"]], "model_id", "month")
        .agg(*agg_exprs)
        .selectExpr(
            "model_id", "coalesce(month, 'all') AS period", "* EXCEPT (model_id, month)"
        )
    )


def _merged(sketch_size: int) -> list[Column]:
    return [
        expr("sum(samples) AS samples"),
        expr("max(largest) AS largest"),
        expr(f"kll_merge_agg_double(sketch, {sketch_size}) AS sketch"),
    ]
