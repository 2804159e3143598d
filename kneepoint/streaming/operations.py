"""Streaming campaign monitoring: alerts, status and test rig utilization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kneepoint.functions.numeric import IS_SUCCESSFUL
from kneepoint.functions.sql import CUMULATIVE_FRAME, alias_columns, over
from kneepoint.functions.times import slot_start
from kneepoint.operators.notifications import route
from kneepoint.schema import SWEEP_TARGET_KEYS
from kneepoint.sinks import CAMPAIGN_RANGE
from kneepoint.sources import Source
from kneepoint.streaming.runner import StreamingJob, StreamOptions
from kneepoint.streaming.state import first_deliveries
from kneepoint.streaming.totals import IncrementalAggregator

_NEXT_STATUS_EXPR = """CASE message_type
    WHEN 'START' THEN 'running'
    WHEN 'RESUME' THEN 'running'
    WHEN 'SUSPEND' THEN 'suspended'
    WHEN 'FINISH' THEN 'finished'
    WHEN 'ERROR' THEN 'aborted'
END"""


def stream_retry_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Queue an alert in the ``outbox`` table as soon as a target load exhausts its retries.

    Each such target gets a warning. The unthrottled run also gets an error, as the sweep needs it.
    Streaming state holds one bit per failed attempt and a failure count per target.
    """
    job = StreamingJob(spark, source, output_dir, options)
    alert_keys = [*SWEEP_TARGET_KEYS, "alert_type", "service"]
    outbox_table = job.output.table("outbox", partition_by=["service", CAMPAIGN_RANGE])
    alert_types_expr = (
        "if(target_iops = 'max', array('WARNING', 'ERROR'), array('WARNING'))"
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        retry_limits_df = job.lookup("campaigns").select("campaign_id", "max_retry")
        alerts_df = (
            job.held(batch_df)
            .join(retry_limits_df, "campaign_id")
            .filter("failures >= max_retry")
            .selectExpr(
                *SWEEP_TARGET_KEYS, f"explode({alert_types_expr}) AS alert_type"
            )
        )
        deliveries_df = route(alerts_df, job.lookup("channels"), "alert_type")
        outbox_table.append_missing(
            job.held(deliveries_df.select(*alert_keys, "address")), alert_keys, tag
        )

    failed_df = (
        job.read("run_results")
        .filter(f"NOT {IS_SUCCESSFUL}")
        .select("run_id", *SWEEP_TARGET_KEYS)
    )
    by_target = first_deliveries(failed_df, "run_id").groupBy(*SWEEP_TARGET_KEYS)
    return job.run(
        by_target.agg(expr("count(*) AS failures")), "update", write_batch, outbox_table
    )


def stream_campaign_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the ``status`` table of running, suspended, finished and aborted campaigns.

    Streaming state holds one bit per message and one row per campaign, so batches read no tables.
    """
    job = StreamingJob(spark, source, output_dir, options)
    messages_df = job.read("messages").selectExpr(
        "message_id", "campaign_id", "sent_at", "upper(message_type) AS message_type"
    )
    messages_df = messages_df.selectExpr("*", f"{_NEXT_STATUS_EXPR} AS new_status")
    latest_change_expr = (
        "max(if(new_status IS NULL, NULL, struct(sent_at, message_id, new_status)))"
    )
    counted_types = {"reports": "REPORT", "warnings": "WARNING", "errors": "ERROR"}
    aggregations = {
        "status": f"coalesce({latest_change_expr}.new_status, 'unknown')",
        "status_since": f"{latest_change_expr}.sent_at",
        **{
            name: f"count_if(message_type = '{kind}')"
            for name, kind in counted_types.items()
        },
        "last_message_at": "max(sent_at)",
    }
    by_campaign = first_deliveries(messages_df, "message_id").groupBy("campaign_id")
    status_table = job.current_table("status", ["campaign_id"])
    return job.keep_current(
        by_campaign.agg(*map(expr, alias_columns(aggregations))), status_table
    )


def stream_test_sessions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
    max_pause_minutes: int = 30,
) -> DataFrame:
    """Sessionize each campaign's runs to show when its test rig was in use.

    The job maintains the ``slots`` table, one row per tumbling window of ``max_pause_minutes``.
    Runs in a slot always share a session, so sessions are derived from the slots alone. A late run
    can still merge two sessions, and a large campaign's runs are never sent to a single task.
    """
    job = StreamingJob(spark, source, output_dir, options)
    slot_expr = f"{slot_start('started_at', 60 * max_pause_minutes)} AS slot_start"
    runs_df = job.read("run_results").selectExpr(
        "run_id",
        "campaign_id",
        "started_at",
        slot_expr,
        f"{IS_SUCCESSFUL} AS succeeded",
    )
    aggregations = {
        "first_at": ("min", "started_at"),
        "last_at": ("max", "started_at"),
        "runs": ("count", "1"),
        "failed_runs": ("count_if", "NOT succeeded"),
    }
    group_keys = ["campaign_id", "slot_start"]
    aggregator = IncrementalAggregator(
        job, "partials", group_keys, "slot_start", aggregations, identity=["run_id"]
    )
    slots_table = job.current_table("slots", group_keys)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        slots_table.upsert(aggregator.of(aggregator.add(job.held(batch_df), tag)), tag)

    window_spec = ["campaign_id"], ["slot_start"]
    pause_expr = f"first_at - lag(last_at) {over(*window_spec)}"
    gap_count_expr = f"count_if(pause > INTERVAL {max_pause_minutes} MINUTES)"
    return (
        job.run(runs_df, "append", write_batch, slots_table)
        .selectExpr("*", f"{pause_expr} AS pause")
        .selectExpr(
            "*", f"{gap_count_expr} {over(*window_spec, CUMULATIVE_FRAME)} AS session"
        )
        .groupBy("campaign_id", "session")
        .agg(
            expr("min(first_at) AS session_start"),
            expr("max(last_at) AS last_started_at"),
            expr("sum(runs) AS runs"),
            expr("sum(failed_runs) AS failed_runs"),
        )
        .drop("session")
    )
