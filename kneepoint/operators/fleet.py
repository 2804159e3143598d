"""Cross-curve metrics: rollups, sizing tables, rankings and performance regressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions import layout
from kneepoint.functions.numeric import ratio
from kneepoint.functions.sql import alias_columns, literal, over, struct
from kneepoint.operators import skew
from kneepoint.schema import CONDITION_KEYS, CURVE_KEYS, RATIO_KEYS

_WORKLOAD_KEYS = ["random_sequential", "block_size_kb"]


def with_scenario_parts(df: DataFrame) -> DataFrame:
    """Filter to valid scenarios and insert the parsed name parts after the ``scenario`` column."""
    leading_columns = df.columns[: df.columns.index("scenario") + 1]
    return df.filter(layout.IS_VALID_SCENARIO).selectExpr(
        *leading_columns,
        *alias_columns(layout.parse_scenario()),
        *df.columns[len(leading_columns) :],
    )


def with_storage_model(
    df: DataFrame, campaigns: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join the campaign's ``model_id`` and ``extra_columns``, dropping rows without a model."""
    campaign_models = campaigns.filter("model_id IS NOT NULL").select(
        "campaign_id", "model_id", *extra_columns
    )
    return df.join(campaign_models, "campaign_id")


def rollup_by_workload(curve_peaks: DataFrame) -> DataFrame:
    """Roll up peaks by access pattern and block size (level 0), pattern (1) and overall (2)."""
    return (
        with_scenario_parts(curve_peaks)
        .rollup(*_WORKLOAD_KEYS)
        .agg(
            expr("bit_count(grouping_id()) AS rollup_level"),
            expr("count(*) AS curves"),
            expr("count(DISTINCT campaign_id) AS campaigns"),
            expr("avg(iops) AS mean_max_iops"),
            expr("max(iops) AS best_max_iops"),
            expr("avg(resp_time) AS mean_latency_at_max"),
            expr("max(throughput) AS best_throughput"),
        )
        .selectExpr(
            "rollup_level",
            "coalesce(random_sequential, 'all') AS random_sequential",
            "coalesce(block_size_kb, -1) AS block_size_kb",
            "* EXCEPT (rollup_level, random_sequential, block_size_kb)",
        )
    )


def build_sizing_matrix(cutoffs: DataFrame, read_ratios: Sequence[int]) -> DataFrame:
    """Pivot ``cutoff_iops`` into one column for each of ``read_ratios``."""
    aggregations = {
        **{
            f"read_{r}": f"max(if(read_ratio = {r}, cutoff_iops, NULL))"
            for r in read_ratios
        },
        "curves": "count(*)",
        "lowest_cutoff": "min(cutoff_iops)",
    }
    return (
        with_scenario_parts(cutoffs)
        .groupBy("campaign_id", *RATIO_KEYS, *_WORKLOAD_KEYS, "cutoff_ms")
        .agg(*map(expr, alias_columns(aggregations)))
    )


def rank_top_models(
    cutoffs: DataFrame, campaigns: DataFrame, models: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` catalogued models per condition by exact median ``cutoff_iops``."""
    group_keys = [*CONDITION_KEYS, "model_id"]
    model_cutoffs = with_storage_model(
        cutoffs.filter("cutoff_iops IS NOT NULL"), campaigns
    )
    median_expr = skew.median("cutoff_iops")
    # Round so that floating-point error from interpolation does not break ties between medians.
    rank_window = over(CONDITION_KEYS, ["round(median_cutoff, 3) DESC", "model_id"])
    return (
        skew.rank_distinct_values(model_cutoffs, group_keys, "cutoff_iops")
        .groupBy(*group_keys)
        .agg(expr("max(total) AS curves"), expr(f"{median_expr} AS median_cutoff"))
        .join(models.select("model_id", "model_name"), "model_id")
        .selectExpr("*", f"row_number() {rank_window} AS place")
        .filter(f"place <= {top_n}")
        .select(
            *CONDITION_KEYS,
            "place",
            "model_id",
            "model_name",
            "curves",
            "median_cutoff",
        )
    )


def compute_peak_changes(
    peak_loads: DataFrame, campaigns: DataFrame, min_ratio: float
) -> DataFrame:
    """Compare each peak load with the previous campaign's for the same model and condition."""
    order_by = ["created_at", "campaign_id"]
    return (
        skew.with_block_window_columns(
            with_storage_model(peak_loads, campaigns, "created_at"),
            ["model_id", *CONDITION_KEYS],
            order_by,
            "date(created_at)",
            previous=skew.previous(struct("campaign_id", "max_iops")),
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            *CURVE_KEYS,
            "model_id",
            "max_iops",
            "previous.campaign_id AS previous_campaign_id",
            "previous.max_iops AS previous_max_iops",
            "max_iops / previous.max_iops AS iops_ratio",
            f"max_iops / previous.max_iops < {literal(min_ratio)} AS regressed",
        )
    )


def compute_data_reduction_gains(summaries: DataFrame, cutoff_column: str) -> DataFrame:
    """Compare peak load and ``cutoff_column`` with the baseline of the same campaign and scenario.

    The baseline is the curve whose deduplication and compression ratios are both 1.
    """
    is_baseline = "dedup_ratio = 1 AND compression_ratio = 1"

    def ratio_to_baseline(column: str) -> str:
        baseline = f"max(if({is_baseline}, {column}, NULL)) {over(['campaign_id', 'scenario'])}"
        return ratio(column, baseline)

    return summaries.selectExpr(
        *CURVE_KEYS,
        "max_iops",
        cutoff_column,
        f"{ratio_to_baseline('max_iops')} AS max_iops_ratio",
        f"{ratio_to_baseline(cutoff_column)} AS cutoff_ratio",
    ).filter(f"NOT ({is_baseline})")
