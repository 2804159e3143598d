"""Jobs that analyse the per-second storage logs of each run."""

from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kneepoint.operators import telemetry
from kneepoint.schema import FILE_KEYS
from kneepoint.settings import THRESHOLDS
from kneepoint.sinks import Output
from kneepoint.sources import Source, logs, read_table, results


def node_stat_means(spark: SparkSession, source: Source) -> DataFrame:
    """Average each node's counters over the active seconds of each run."""
    return telemetry.node_means(read_table(spark, source, "node_log_lines"))


def node_stats_wide(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    nodes_per_table: int = 64,
) -> DataFrame:
    """Pivot node means to one row per run, with a column for each node and counter.

    Overwrites the ``node_means`` and ``wide`` tables. Nodes beyond the first ``nodes_per_table``
    go to ``wide_2`` and so on, each with one row per run. ``column_groups`` lists the current
    tables and their nodes. Returns the values of all the wide tables in long format.
    """
    output = Output(spark, output_dir)
    means = output.store("node_means", node_stat_means(spark, source))
    node_rows = means.select("node").distinct().orderBy("node").toLocalIterator()
    node_groups = list(batched((row.node for row in node_rows), nodes_per_table)) or [
        ()
    ]
    table_names = [
        "wide",
        *(f"wide_{number}" for number in range(2, len(node_groups) + 1)),
    ]
    for name, nodes in zip(table_names, node_groups):
        output.table(name).replace(telemetry.pivot_node_means(means, nodes))
    column_groups = pa.table(
        {
            "group_no": range(1, len(node_groups) + 1),
            "name": table_names,
            "nodes": node_groups,
        }
    )
    column_groups = spark.createDataFrame(
        column_groups, "group_no int, name string, nodes array<string>"
    )
    return telemetry.unpivot_node_means(
        means, output.store("column_groups", column_groups)
    )


def latency_breakdown_means(spark: SparkSession, source: Source) -> DataFrame:
    """Average storage latency and its components over the active seconds of each run."""
    return telemetry.compute_latency_means(
        read_table(spark, source, "latency_log_lines")
    )


def log_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Check each log for completeness, expecting one sample per second of the test."""
    node_lines = read_table(spark, source, "node_log_lines").filter(logs.IS_NODE_LOG)
    latency_lines = read_table(spark, source, "latency_log_lines")
    node_log_stats = telemetry.compute_log_delivery_stats(
        node_lines, logs.IS_NODE_SAMPLE
    )
    latency_log_stats = telemetry.compute_log_delivery_stats(
        latency_lines, logs.IS_LATENCY_SAMPLE
    )
    expected = read_table(spark, source, "campaigns").selectExpr(
        "campaign_id", "bigint(test_duration) + test_warmup AS expected_samples"
    )
    is_complete = "samples >= expected_samples AND lost_lines = 0"
    return (
        node_log_stats.selectExpr("'node' AS log_kind", "*")
        .union(latency_log_stats.selectExpr("'latency'", "*"))
        .join(expected, "campaign_id", "left")
        .selectExpr(
            "log_kind",
            *FILE_KEYS,
            "distinct_lines",
            "repeated_rows",
            "lost_lines",
            "samples",
            "expected_samples",
            f"if(expected_samples IS NULL, NULL, {is_complete}) AS is_complete",
            "max_delay_seconds",
        )
    )


def host_storage_reconciliation(
    spark: SparkSession, source: Source, *, tolerance_pct: float = 10
) -> DataFrame:
    """Reconcile host load with node load to detect external traffic and missing logs."""
    totals = results.totals(read_table(spark, source, "report_files"))
    lines = read_table(spark, source, "node_log_lines")
    return telemetry.reconcile_loads(totals, lines, tolerance_pct)


def warmup_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much the warm-up period biases each run's mean storage latency."""
    lines = read_table(spark, source, "latency_log_lines")
    return telemetry.compute_warmup_effect(
        lines, read_table(spark, source, "campaigns")
    )


def stall_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect mid-run intervals in which a node served no I/O. These are excluded from run means."""
    return telemetry.detect_stalls(read_table(spark, source, "node_log_lines"))


def flush_latency_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each run's latency increase during the seconds in which a node flushed writes."""
    latency_lines = read_table(spark, source, "latency_log_lines")
    return telemetry.compute_flush_effect(
        latency_lines, read_table(spark, source, "node_log_lines")
    )


def tail_latency_by_run(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of each run's per-second latency to expose tail latency."""
    return telemetry.compute_tail_latency(
        read_table(spark, source, "latency_log_lines"), THRESHOLDS
    )
