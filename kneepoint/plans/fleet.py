"""Jobs for curve diagnostics and analysis across campaigns and storage models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kneepoint.functions.numeric import cutoff_column
from kneepoint.operators import diagnosis, fleet
from kneepoint.operators.points import get_curve_points, get_peak_loads, get_curve_peaks
from kneepoint.operators.polyline import unpivot_cutoffs, summarize_curves
from kneepoint.plans.inputs import load_report_runs
from kneepoint.settings import READ_RATIOS, THRESHOLDS
from kneepoint.sources import Source, read_table


def summary_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up curve peaks by access pattern and block size, with subtotals and a grand total."""
    columns = ["resp_time", "throughput"]
    points = get_curve_points(read_table(spark, source, "run_results"), columns)
    return fleet.rollup_by_workload(get_curve_peaks(points, columns))


def cutoff_pivot_by_read_ratio(
    spark: SparkSession,
    source: Source,
    *,
    thresholds: Sequence[float] = THRESHOLDS,
    read_ratios: Sequence[int] = READ_RATIOS,
) -> DataFrame:
    """Build a sizing matrix: sustainable load per workload and threshold, pivoted by read ratio."""
    summaries = summarize_curves(
        get_curve_points(read_table(spark, source, "run_results")), thresholds
    )
    return fleet.build_sizing_matrix(
        unpivot_cutoffs(summaries, thresholds), read_ratios
    )


def model_leaderboard(
    spark: SparkSession, source: Source, *, threshold: float = 2, places: int = 3
) -> DataFrame:
    """Rank the top storage models per condition by typical sustainable load at ``threshold``."""
    points = get_curve_points(load_report_runs(spark, source))
    return fleet.rank_top_models(
        unpivot_cutoffs(summarize_curves(points, [threshold]), [threshold]),
        read_table(spark, source, "campaigns"),
        read_table(spark, source, "storage_models"),
        places,
    )


def campaign_regressions(
    spark: SparkSession, source: Source, *, min_ratio: float = 0.9
) -> DataFrame:
    """Compare peak loads with the previous campaign on the same model and flag regressions."""
    peaks = get_peak_loads(read_table(spark, source, "run_results"))
    return fleet.compute_peak_changes(
        peaks, read_table(spark, source, "campaigns"), min_ratio
    )


def data_reduction_effect(
    spark: SparkSession, source: Source, *, threshold: float = 2
) -> DataFrame:
    """Compare peak load and cutoff with deduplication and compression against irreducible data."""
    summaries = summarize_curves(
        get_curve_points(read_table(spark, source, "run_results")), [threshold]
    )
    return fleet.compute_data_reduction_gains(summaries, cutoff_column(threshold))


def thread_sizing_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Check each curve for too many host threads (high latency) or too few (flat latency)."""
    runs = read_table(spark, source, "run_results")
    return diagnosis.recommend_thread_sizing(
        runs, read_table(spark, source, "campaigns")
    )


def bottleneck_at_peak(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the latency component and the node that limit each curve at its peak load."""
    return diagnosis.find_peak_bottlenecks(read_table(spark, source, "run_results"))


def node_imbalance(spark: SparkSession, source: Source) -> DataFrame:
    """Measure load imbalance across storage nodes in each campaign."""
    return diagnosis.compute_relative_node_load(
        read_table(spark, source, "run_results")
    )
