"""Assemble one result row per run from its raw output files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions import layout
from kneepoint.functions.sql import alias_columns, struct
from kneepoint.operators.telemetry import compute_active_means
from kneepoint.schema import COUNTERS, FILE_KEYS, FOLDER_KEYS, LATENCIES, METRICS
from kneepoint.sources import logs


def assemble_runs(
    totals: DataFrame,
    latency_lines: DataFrame,
    node_lines: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Join each run folder's totals with its log averages, keeping runs with missing sources.

    ``nodes`` holds all counters for each node, sorted by node number. Logs are used only for
    campaigns on clustered storage. Logs from other campaigns are rare and are discarded after
    aggregation, because joining the campaign settings to every line would cost more than parsing
    the unused logs.
    """
    latencies = logs.with_latencies(
        _distinct_sample_lines(latency_lines, logs.IS_LATENCY_SAMPLE)
    )
    counters = logs.with_counters(
        _distinct_sample_lines(
            node_lines, f"{logs.IS_NODE_SAMPLE} AND {logs.IS_NODE_LOG}"
        ),
        COUNTERS,
    )
    latency_means = compute_active_means(
        latencies, FOLDER_KEYS, "storage_latency", LATENCIES
    )
    node_means = compute_active_means(
        counters, [*FOLDER_KEYS, "node"], "storage_iops", COUNTERS
    )
    return assemble_runs_from_means(totals, latency_means, node_means, campaigns)


def assemble_runs_from_means(
    totals: DataFrame,
    latency_means: DataFrame,
    node_means: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Assemble runs like :func:`assemble_runs`, but from pre-aggregated logs.

    Nodes with a null node number or no ``samples`` are ignored.
    """
    node_expr = f"if(node IS NOT NULL AND samples > 0, {struct('node', *COUNTERS)}, NULL) AS node"
    sources = [
        totals.filter(layout.IN_RUN_FOLDER).selectExpr(
            *FOLDER_KEYS, f"{struct(*METRICS)} AS metrics"
        ),
        latency_means.selectExpr(*FOLDER_KEYS, f"{struct(*LATENCIES)} AS latencies"),
        node_means.selectExpr(*FOLDER_KEYS, node_expr),
    ]
    aggregations = {
        "metrics": "any_value(metrics, true)",
        "latencies": "any_value(latencies, true)",
        "mean_cpu": "avg(node.cpu)",
        "total_storage_iops": "sum(node.storage_iops)",
        "nodes": "nullif(sort_array(collect_list(node)), array())",
    }
    campaign_flags = campaigns.selectExpr(
        "campaign_id", "lower(storage_type) = 'clustered' AS has_logs"
    )

    def null_unless_has_logs(*names: str) -> list[str]:
        return [f"if(has_logs, {name}, NULL) AS {name}" for name in names]

    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            sources,
        )
        .groupBy(*FOLDER_KEYS)
        .agg(*map(expr, alias_columns(aggregations)))
        .selectExpr("*", "metrics.*", "latencies.*")
        .join(campaign_flags, "campaign_id", "left")
        .selectExpr(
            *FOLDER_KEYS,
            *alias_columns(layout.parse_run_folder()),
            *METRICS,
            *null_unless_has_logs(*LATENCIES),
            "if(has_logs AND nodes IS NOT NULL, size(nodes), 0) AS node_count",
            *null_unless_has_logs("mean_cpu", "total_storage_iops", "nodes"),
        )
    )


def _distinct_sample_lines(lines: DataFrame, is_sample: str) -> DataFrame:
    """Return distinct sample lines in run folders. A block without samples yields a null row."""
    blocks = logs.group_lines_into_blocks(
        lines.filter(layout.IN_RUN_FOLDER), ["line_text"], is_sample
    )
    node_expr = f"if(size(lines) > 0, {logs.NODE_NUMBER_EXPR}, NULL) AS node"
    return blocks.selectExpr("*", node_expr).selectExpr(
        *FILE_KEYS, "node", "inline_outer(lines)"
    )
