"""Streaming updates to the ledger, curves and work lists, tolerating late or duplicate results."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kneepoint.operators.points import get_curve_points
from kneepoint.operators.polyline import summarize_curves
from kneepoint.operators.sampling import adaptive_results, next_targets
from kneepoint.schema import CURVE_KEYS, POINT_KEYS, RATIO_KEYS, SWEEP_KEYS
from kneepoint.settings import THRESHOLDS, SamplingRules
from kneepoint.sources import Source
from kneepoint.sources.results import validate_result_files, load_valid_results
from kneepoint.streaming.runner import StreamingJob, StreamOptions


def stream_result_ingest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append incoming result files to ``ledger`` or ``quarantine`` and return counts for both."""
    job = StreamingJob(spark, source, output_dir, options)
    ledger_table = job.output.table("ledger", partition_by=RATIO_KEYS)
    quarantine_table = job.output.table("quarantine")

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        ledger_table.append(load_valid_results(batch_df), tag)
        quarantine_table.append(batch_df.filter("status <> 'loaded'"), tag)

    validated_df = validate_result_files(job.read("report_files"))
    rejected_df = job.run(validated_df, "append", write_batch, quarantine_table)
    return (
        ledger_table.read()
        .withColumn("status", lit("loaded"))
        .unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("campaign_id", "status")
        .agg(
            expr("count(*) AS files"),
            expr("sum(size_bytes) AS total_bytes"),
            expr("count_if(iops > 0) AS successful_runs"),
            expr("max(started_at) AS newest_started_at"),
        )
    )


def stream_latest_points(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the ``points`` table with the latest valid measurement for each target load."""
    job = StreamingJob(spark, source, output_dir, options)
    metric_cols = ["iops", "throughput", "resp_time"]
    points_df = get_curve_points(job.read("run_results"), metric_cols)
    points_df = points_df.select(*POINT_KEYS, "run_id", "started_at", *metric_cols)
    return job.keep_current(points_df, job.current_table("points", POINT_KEYS))


def stream_live_cutoffs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Maintain the ``summaries`` table with each curve's cutoffs and peak."""
    job = StreamingJob(spark, source, output_dir, options)

    def summarize(points_df: DataFrame) -> DataFrame:
        return summarize_curves(points_df, thresholds).drop(
            "max_latency", "iops_at_max_latency"
        )

    points_df = get_curve_points(job.read("run_results"))
    return _maintain_derived_table(job, points_df, CURVE_KEYS, summarize, "summaries")


def stream_next_targets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
    rules: SamplingRules = SamplingRules(),
) -> DataFrame:
    """Maintain the ``work_list`` table with the next target load for each adaptive sweep."""
    job = StreamingJob(spark, source, output_dir, options)
    results_df = adaptive_results(job.read("run_results"))
    return _maintain_derived_table(
        job, results_df, SWEEP_KEYS, partial(next_targets, rules=rules), "work_list"
    )


def _maintain_derived_table(
    job: StreamingJob,
    latest_runs_df: DataFrame,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    table_name: str,
) -> DataFrame:
    """Maintain a table with one row per group, updated when a target's latest run changes.

    Streaming state holds one run per target, so large groups do not cause skew. After each batch,
    the changed groups are recomputed with the batch operator from their campaigns' partitions of
    the stored runs.
    """
    targets_table = job.current_table("targets", [*group_keys, "target_iops"])
    derived_table = job.current_table(table_name, group_keys)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        changes_df = job.held(batch_df)
        targets_table.upsert(changes_df, tag)
        derived_table.upsert(
            transform(targets_table.read_matching(changes_df.select(*group_keys))), tag
        )

    return job.run(latest_runs_df, "update", write_batch, derived_table)
