"""Streaming storage-side metrics from log lines that arrive as rows or in report trees.

Log lines are never kept in streaming state or dropped as late data. Means and counts are merged
from the partial aggregates of :mod:`~kneepoint.streaming.totals`, so no batch rereads earlier lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kneepoint.execution import filter_without_pushdown, without_broadcast
from kneepoint.functions.sql import alias_columns, literal
from kneepoint.functions.times import slot_start
from kneepoint.schema import FILE_KEYS, FOLDER_KEYS, LEDGER_COUNTERS
from kneepoint.settings import THRESHOLDS
from kneepoint.sinks import CAMPAIGN_RANGE
from kneepoint.sources import Source, logs
from kneepoint.streaming.runner import StreamingJob, StreamOptions
from kneepoint.streaming.totals import TimePartitionedTable, IncrementalAggregator

_LINE_KEY = [*FILE_KEYS, "line_no"]
_SLOT_SECONDS = 10
_SLOTS_PER_WINDOW = 3


def stream_node_stats(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the ``minutes`` table with each node's mean load per run and minute."""
    job = StreamingJob(spark, source, output_dir, options)
    samples_df = logs.parse_node_lines(
        job.read("node_log_lines"), LEDGER_COUNTERS
    ).selectExpr(
        *_LINE_KEY,
        "node",
        f"{slot_start('logged_at', 60)} AS minute_start",
        *LEDGER_COUNTERS,
    )
    aggregations = {
        "active_samples": ("count", "1"),
        **{name: ("avg", name) for name in LEDGER_COUNTERS},
        "max_cpu": ("max", "cpu"),
    }
    group_keys = [*FOLDER_KEYS, "node", "minute_start"]
    aggregator = IncrementalAggregator(
        job, "partials", group_keys, "minute_start", aggregations
    )
    minutes_table = job.current_table("minutes", group_keys)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        minutes_table.upsert(
            aggregator.of(aggregator.add(job.held(batch_df), tag)), tag
        )

    active_df = filter_without_pushdown(samples_df, "storage_iops IS DISTINCT FROM 0")
    return job.run(active_df, "append", write_batch, minutes_table)


def stream_latency_breaches(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
    threshold: float = max(THRESHOLDS),
    min_slow_samples: int = 10,
) -> DataFrame:
    """Maintain the ``breaches`` table of 30-second windows with many samples above ``threshold``.

    Windows slide every ten seconds, so bursts are not missed at window boundaries. Counts never
    decrease, so a stored breach never needs to be retracted.
    """
    job = StreamingJob(spark, source, output_dir, options)
    window_keys = [*FOLDER_KEYS, "span_start"]
    slot_aggregations = {
        "samples": ("count", "1"),
        "slow_samples": ("count_if", f"storage_latency > {literal(threshold)}"),
        "total_latency": ("sum", "storage_latency"),
        "max_latency": ("max", "storage_latency"),
    }
    window_aggregations = {
        "samples": "sum(samples)",
        "slow_samples": "sum(slow_samples)",
        "mean_latency": "sum(total_latency) / sum(samples)",
        "max_latency": "max(max_latency)",
    }
    aggregator = IncrementalAggregator(
        job, "partials", [*FOLDER_KEYS, "slot"], "slot", slot_aggregations
    )
    breaches_table = job.current_table("breaches", window_keys)
    max_offset = _SLOTS_PER_WINDOW - 1
    window_starts_expr = f"{_explode_slots_expr(-max_offset, 0)} AS span_start"

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        slots_df = aggregator.add(job.held(batch_df), tag)
        required_slots_df = slots_df.selectExpr(
            *FOLDER_KEYS, f"{_explode_slots_expr(-max_offset, max_offset)} AS slot"
        )
        breaches_df = (
            aggregator.of(job.held(required_slots_df.distinct()))
            .selectExpr("*", window_starts_expr)
            .groupBy(*window_keys)
            .agg(*map(expr, alias_columns(window_aggregations)))
            .filter(f"slow_samples >= {min_slow_samples}")
        )
        affected_windows_df = without_broadcast(
            slots_df.selectExpr(*FOLDER_KEYS, window_starts_expr)
        )
        breaches_table.upsert(
            breaches_df.join(affected_windows_df, window_keys, "left_semi"), tag
        )

    samples_df = _read_nonzero_latency_samples(job).selectExpr(
        *_LINE_KEY,
        f"{slot_start('logged_at', _SLOT_SECONDS)} AS slot",
        "storage_latency",
    )
    return job.run(samples_df, "append", write_batch, breaches_table)


def stream_latency_with_node_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join latency and node samples from the same second and append them to the ``pairs`` table.

    Either side may arrive first, so samples are buffered in the ``received`` table. Each batch
    reads only the earlier batches whose time range extends to its own timestamps.
    """
    job = StreamingJob(spark, source, output_dir, options)
    load_cols = ["cpu", "storage_iops", "disk_util"]
    join_keys = [*FOLDER_KEYS, "logged_at"]
    latency_line_keys = ["latency_file", "latency_line_no"]
    node_line_keys = ["node_file", "node_line_no"]
    pair_keys = [*FOLDER_KEYS, *latency_line_keys, *node_line_keys]
    received_table = TimePartitionedTable(job.output, "received", "logged_at")
    pairs_table = job.output.table("pairs", partition_by=[CAMPAIGN_RANGE])

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        incoming_df = job.held(batch_df.distinct())
        keys_df = job.held(incoming_df.select(join_keys).distinct())
        samples_df = incoming_df.withColumn("is_new", lit(True))
        if received_table.exists():
            existing_df = received_table.matching(keys_df).withColumn(
                "is_new", lit(False)
            )
            by_sample = samples_df.unionByName(existing_df).groupBy(
                *incoming_df.columns
            )
            samples_df = job.held(by_sample.agg(expr("every(is_new) AS is_new")))
        latency_df = samples_df.filter("node IS NULL").selectExpr(
            *join_keys,
            *latency_line_keys,
            "storage_latency",
            "is_new AS is_new_latency",
        )
        node_df = samples_df.filter("node IS NOT NULL").drop(
            *latency_line_keys, "storage_latency"
        )
        new_pairs_df = latency_df.join(node_df, join_keys).filter(
            "is_new OR is_new_latency"
        )
        # Commit the pairs before marking their samples as received, so a failure loses no pairs.
        pairs_table.append(
            new_pairs_df.select(
                *pair_keys, "logged_at", "storage_latency", "node", *load_cols
            ),
            tag,
        )
        received_table.append(samples_df.filter("is_new").drop("is_new"), keys_df, tag)

    def rename_line_keys(samples_df: DataFrame, line_keys: list[str]) -> DataFrame:
        renamed_df = samples_df.withColumnsRenamed(
            dict(zip(["file_name", "line_no"], line_keys))
        )
        return renamed_df.drop("line_text", "received_at")

    combined_df = rename_line_keys(
        _read_nonzero_latency_samples(job), latency_line_keys
    ).unionByName(
        rename_line_keys(
            logs.parse_node_lines(job.read("node_log_lines"), load_cols), node_line_keys
        ),
        allowMissingColumns=True,
    )
    return job.run(combined_df, "append", write_batch, pairs_table)


def _read_nonzero_latency_samples(job: StreamingJob) -> DataFrame:
    samples_df = logs.parse_latency_lines(job.read("latency_log_lines"))
    return filter_without_pushdown(
        samples_df.drop("line_text", "received_at"), "storage_latency > 0"
    )


def _explode_slots_expr(first_offset: int, last_offset: int) -> str:
    shifted_slot_expr = f"slot + step * INTERVAL {_SLOT_SECONDS} SECONDS"
    return f"explode(transform(sequence({first_offset}, {last_offset}), step -> {shifted_slot_expr}))"
