"""Per-run metrics computed from the per-second storage logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.execution import without_broadcast
from kneepoint.functions.sql import alias_columns, array, literal, over, struct
from kneepoint.functions.times import interval_to_seconds
from kneepoint.operators import skew
from kneepoint.schema import COUNTERS, FILE_KEYS, FOLDER_KEYS, LATENCIES
from kneepoint.sources import logs

PERCENTILES = (50, 95, 99)


def compute_active_means(
    samples: DataFrame, keys: Sequence[str], load_column: str, columns: Sequence[str]
) -> DataFrame:
    """Average ``columns`` by ``keys``, excluding samples where ``load_column`` is 0.

    Logging starts before a test and ends after it, and those idle seconds would dilute the means.
    A sample with a null ``load_column`` still counts towards the other columns.
    """
    aggregations = {
        "samples": "count(*)",
        "active_samples": "count_if(is_active)",
        **{name: f"avg({name}) FILTER (WHERE is_active)" for name in columns},
    }
    flagged = samples.selectExpr("*", f"{load_column} IS DISTINCT FROM 0 AS is_active")
    return flagged.groupBy(*keys).agg(*map(expr, alias_columns(aggregations)))


def node_means(lines: DataFrame, counters: Sequence[str] = COUNTERS) -> DataFrame:
    """Average ``counters``, which must include ``storage_iops``, per folder and node."""
    samples = logs.node_samples(lines, counters)
    return compute_active_means(
        samples, [*FOLDER_KEYS, "node"], "storage_iops", counters
    )


def compute_latency_means(lines: DataFrame) -> DataFrame:
    """Average storage latency and its components per folder."""
    return compute_active_means(
        logs.latency_samples(lines), FOLDER_KEYS, "storage_latency", LATENCIES
    )


def pivot_node_means(means: DataFrame, nodes: Sequence[str]) -> DataFrame:
    """Pivot :func:`node_means` to one row per folder with columns like ``01_cpu`` for ``nodes``."""
    map_entry = f"if(array_contains({array(map(literal, ['', *nodes]))}, node), (node, counters), NULL)"
    means = means.selectExpr(*FOLDER_KEYS, "node", f"{struct(*COUNTERS)} AS counters")
    by_node = f"map_from_entries(collect_list({map_entry})) AS by_node"
    pivot_columns = {
        f"{node}_{name}": f"by_node[{literal(node)}].{name}"
        for node in nodes
        for name in COUNTERS
    }
    return (
        means.groupBy(*FOLDER_KEYS)
        .agg(expr(by_node))
        .selectExpr(*FOLDER_KEYS, *alias_columns(pivot_columns))
    )


def unpivot_node_means(means: DataFrame, groups: DataFrame) -> DataFrame:
    """Return :func:`pivot_node_means` in long format for all nodes of the numbered ``groups``."""
    group_numbers = f"explode(sequence(1, {max(groups.count(), 1)})) AS group_no"
    folders = means.select(FOLDER_KEYS).distinct().selectExpr("*", group_numbers)
    folder_nodes = folders.join(groups, "group_no", "left").selectExpr(
        *FOLDER_KEYS, "explode(nodes) AS node"
    )
    cells = array(
        struct(column_name=f"concat(node, '_{name}')", cell_value=name)
        for name in COUNTERS
    )
    return folder_nodes.join(means, [*FOLDER_KEYS, "node"], "left").selectExpr(
        *FOLDER_KEYS, f"inline({cells})"
    )


def compute_log_delivery_stats(lines: DataFrame, is_sample: str) -> DataFrame:
    """Compute line, duplicate, loss and sample counts and the maximum delivery delay per file."""
    bitmaps = lines.groupBy(*FILE_KEYS, expr(logs.LINE_BITMAP_INDEX)).agg(
        expr(f"bit_or({logs.LINE_BIT_MASK}) AS seen"),
        expr(f"bit_or(if({is_sample}, {logs.LINE_BIT_MASK}, 0L)) AS sampled"),
        expr("count(*) AS delivered"),
        expr("max(line_no) AS last_line_no"),
        expr("max(received_at - logged_at) AS delay"),
    )
    distinct_lines = "sum(bit_count(seen))"
    return bitmaps.groupBy(*FILE_KEYS).agg(
        expr(f"{distinct_lines} AS distinct_lines"),
        expr(f"sum(delivered) - {distinct_lines} AS repeated_rows"),
        expr(f"max(last_line_no) - {distinct_lines} AS lost_lines"),
        expr("sum(bit_count(sampled)) AS samples"),
        expr(f"{interval_to_seconds('max(delay)')} AS max_delay_seconds"),
    )


def detect_stalls(lines: DataFrame) -> DataFrame:
    """Find sequences of idle samples between two busy samples of a node log.

    Every sample is labelled with the last busy sample before it. Grouping by that label gives one
    group per stall: its idle samples and the busy sample that ends it.
    """
    samples = logs.node_samples(lines, ["storage_iops"], timed=True)
    labelled = skew.with_block_window_columns(
        samples.filter("storage_iops IS NOT NULL").selectExpr(
            "*", "storage_iops = 0 AS idle"
        ),
        FILE_KEYS,
        ["line_no"],
        "line_block",
        last_busy=skew.before("max", "if(idle, NULL, struct(line_no, storage_iops))"),
        after_idle=skew.previous("idle"),
    )
    return (
        labelled.filter("last_busy IS NOT NULL AND (idle OR after_idle)")
        .groupBy(*FILE_KEYS, "node", expr("last_busy.line_no AS follows"))
        .agg(
            expr("min(line_no) AS first_line_no"),
            expr("max(line_no) FILTER (WHERE idle) AS last_line_no"),
            expr("count_if(idle) AS idle_samples"),
            expr("min_by(logged_at, line_no) AS started_at"),
            expr("max(last_busy.storage_iops) AS iops_before"),
            expr("max(storage_iops) FILTER (WHERE NOT idle) AS iops_after"),
        )
        .filter("iops_after IS NOT NULL")
        .selectExpr(
            *FILE_KEYS,
            "first_line_no",
            f"* EXCEPT ({', '.join(FILE_KEYS)}, first_line_no, follows)",
        )
    )


def compute_warmup_effect(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute mean storage latency per folder during warm-up, in steady state and overall."""
    block_keys = [*FILE_KEYS, "line_block"]
    timeline = logs.build_latency_timeline(lines)
    # Join the warm-up end time by block to avoid skew: a long run is spread over several tasks.
    steady_from = (
        f"min(began_at) {over(FOLDER_KEYS)} + make_dt_interval(0, 0, 0, test_warmup)"
    )
    warmup_ends = (
        timeline.groupBy(*block_keys)
        .agg(expr("min(logged_at) AS began_at"))
        .join(campaigns.select("campaign_id", "test_warmup"), "campaign_id")
        .repartition(*FOLDER_KEYS)
        .selectExpr(*block_keys, f"{steady_from} AS steady_from")
    )
    return (
        without_broadcast(timeline.filter("is_sample"))
        .join(warmup_ends, block_keys)
        .selectExpr(
            *FOLDER_KEYS,
            "logged_at < steady_from AS warming",
            "if(storage_latency > 0, storage_latency, NULL) AS latency",
        )
        .groupBy(*FOLDER_KEYS)
        .agg(
            expr("count(latency) FILTER (WHERE warming) AS warmup_samples"),
            expr("count(latency) FILTER (WHERE NOT warming) AS steady_samples"),
            expr("avg(latency) FILTER (WHERE warming) AS warmup_latency"),
            expr("avg(latency) FILTER (WHERE NOT warming) AS steady_latency"),
            expr("avg(latency) AS overall_latency"),
        )
        .selectExpr("*", "overall_latency / steady_latency AS bias_ratio")
    )


def compute_flush_effect(latency_lines: DataFrame, node_lines: DataFrame) -> DataFrame:
    """Compute mean storage latency per folder for seconds with and without a write flush.

    Node samples are aggregated to one flag per second before the join, so they need no
    deduplication and a latency sample matches at most one row regardless of the node count.
    """
    join_keys = [*FOLDER_KEYS, "logged_at"]
    flushes = (
        logs.parse_node_lines(node_lines, ["cp_time"])
        .groupBy(*join_keys)
        .agg(expr("max(cp_time) > 0 AS flushing"))
        .filter("flushing IS NOT NULL")
    )
    return (
        without_broadcast(logs.get_active_latency_samples(latency_lines, timed=True))
        .join(flushes, join_keys)
        .groupBy(*FOLDER_KEYS)
        .agg(
            expr("count_if(flushing) AS flush_samples"),
            expr("count_if(NOT flushing) AS quiet_samples"),
            expr("avg(storage_latency) FILTER (WHERE flushing) AS flush_latency"),
            expr("avg(storage_latency) FILTER (WHERE NOT flushing) AS quiet_latency"),
        )
        .selectExpr("*", "flush_latency / quiet_latency AS slowdown")
    )


def compute_tail_latency(lines: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute exact nearest-rank latency percentiles and seconds over each threshold per folder."""
    aggregations = {
        "samples": "max(total)",
        **{
            f"p{p}": skew.value_at_rank(
                "storage_latency", f"({p} * total + 99) div 100"
            )
            for p in PERCENTILES
        },
        "worst": "max(storage_latency)",
        **{
            f"over_{ms}ms": f"sum(if(storage_latency > {ms}, copies, 0))"
            for ms in thresholds
        },
    }
    ranked = skew.rank_distinct_values(
        logs.get_active_latency_samples(lines), FOLDER_KEYS, "storage_latency"
    )
    return ranked.groupBy(*FOLDER_KEYS).agg(*map(expr, alias_columns(aggregations)))


def reconcile_loads(
    totals: DataFrame, node_lines: DataFrame, tolerance_pct: float
) -> DataFrame:
    """Reconcile host-reported and node-reported IOPS, with the outcome in ``verdict``."""
    storage_totals = (
        node_means(node_lines, ["storage_iops"])
        .groupBy(*FOLDER_KEYS)
        .agg(
            expr("count(storage_iops) AS nodes"),
            expr("sum(storage_iops) AS storage_iops"),
        )
    )
    verdict = f"""CASE
        WHEN host_iops IS NULL OR host_iops <= 0 THEN 'no_host_load'
        WHEN storage_iops IS NULL THEN 'no_storage_data'
        WHEN iops_ratio > {literal((100 + tolerance_pct) / 100)} THEN 'storage_higher'
        WHEN iops_ratio < {literal((100 - tolerance_pct) / 100)} THEN 'storage_lower'
        ELSE 'agree'
    END"""
    return (
        totals.join(storage_totals, FOLDER_KEYS, "full")
        .selectExpr(
            *FOLDER_KEYS,
            "iops AS host_iops",
            "int(coalesce(nodes, 0)) AS node_count",
            "storage_iops",
            "if(iops > 0, storage_iops / iops, NULL) AS iops_ratio",
        )
        .selectExpr("*", f"{verdict} AS verdict")
    )
