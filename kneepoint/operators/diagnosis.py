"""Curve diagnostics: load host thread sizing, storage bottlenecks and node load imbalance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions.numeric import HAS_MEASUREMENTS, ratio
from kneepoint.functions.sql import array, literal, struct
from kneepoint.operators.points import (
    get_curve_points,
    deduplicate_runs,
    max_by_expr,
    get_curve_peaks,
)
from kneepoint.schema import CURVE_KEYS, LATENCY_COMPONENTS

# Above this peak latency (ms), the hosts are only queueing work. A ratio of peak to minimum
# latency of at least the growth threshold indicates that the storage was saturated.
_OVERLOAD_LATENCY_MS = 100
_SATURATION_GROWTH_RATIO = 2


def recommend_thread_sizing(runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Recommend decreasing, increasing or keeping the load hosts' thread count for each curve."""
    advice_expr = f"""CASE
        WHEN peak.resp_time > {_OVERLOAD_LATENCY_MS} THEN 'fewer_threads'
        WHEN peak.resp_time / min_latency < {_SATURATION_GROWTH_RATIO} THEN 'more_threads'
        ELSE 'keep'
    END"""
    thread_counts = campaigns.selectExpr(
        "campaign_id", "bigint(server_count) * server_threads AS threads"
    )
    return (
        get_curve_points(runs, ["resp_time", "queue_depth"])
        .filter(HAS_MEASUREMENTS)
        .groupBy(*CURVE_KEYS)
        .agg(
            expr("count(*) AS points"),
            expr("min(resp_time) AS min_latency"),
            expr(f"{max_by_expr('iops', ['resp_time', 'queue_depth'])} AS peak"),
        )
        .filter("points > 1")
        .join(thread_counts, "campaign_id", "left")
        .selectExpr(
            *CURVE_KEYS,
            "peak.resp_time AS peak_latency",
            "min_latency",
            "peak.resp_time / min_latency AS latency_growth",
            f"{advice_expr} AS advice",
            "threads",
            f"{ratio('peak.queue_depth', 'threads')} AS queue_fill",
        )
    )


def find_peak_bottlenecks(runs: DataFrame) -> DataFrame:
    """Find the largest latency component and the node with the highest CPU at each curve's peak."""
    components = array(
        struct(latency=f"breakdown.{name}", precedence=str(-index), name=literal(name))
        for index, name in enumerate(LATENCY_COMPONENTS)
    )
    ranked_node = struct(cpu="n.cpu", precedence="-place", node="n.node")
    nodes = f"transform(nodes, (n, place) -> {ranked_node})"
    columns = ["breakdown", "nodes"]
    return (
        get_curve_peaks(get_curve_points(runs, columns), ["run_id", *columns])
        .selectExpr(
            "*",
            f"array_max(filter({components}, part -> part.latency > 0)) AS top",
            f"array_max(filter({nodes}, n -> n.cpu IS NOT NULL)) AS busiest",
        )
        .selectExpr(
            *CURVE_KEYS,
            "run_id",
            "top.name AS top_component",
            "top.latency AS top_latency",
            f"{ratio('top.latency', 'breakdown.storage_latency')} AS top_share",
            "busiest.node AS busiest_node",
            "busiest.cpu AS busiest_cpu",
        )
    )


def compute_relative_node_load(runs: DataFrame) -> DataFrame:
    """Aggregate load per campaign and node, relative to the mean of each run's active nodes."""
    node_loads = f"transform(nodes, n -> {struct(node='n.node', cpu='n.cpu', load='n.storage_iops')})"
    active_nodes = (
        f"filter({node_loads}, n -> n.node IS NOT NULL AND n.load > 0) AS serving"
    )
    return (
        deduplicate_runs(runs.filter("size(nodes) > 1"), "campaign_id", active_nodes)
        .selectExpr(
            "*",
            "aggregate(serving, 0D, (total, n) -> total + n.load) AS total_load",
            "array_max(serving.load) AS top_load",
            "size(serving) AS node_count",
        )
        .selectExpr("* EXCEPT (serving)", "inline(if(node_count > 1, serving, NULL))")
        .selectExpr("*", "load / (total_load / node_count) AS relative_load")
        .groupBy("campaign_id", "node")
        .agg(
            expr("count(*) AS observations"),
            expr("count_if(load = top_load) AS times_busiest"),
            expr("avg(relative_load) AS mean_relative_load"),
            expr("max(relative_load) AS max_relative_load"),
            expr("avg(cpu) AS mean_cpu"),
        )
    )
