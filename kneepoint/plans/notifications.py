"""Jobs that generate alerts and enqueue messages. Downstream outbox consumers handle sending."""

from pyspark.sql import DataFrame, SparkSession

from kneepoint.execution import materialize
from kneepoint.operators import notifications
from kneepoint.operators.notifications import ALERT, DELIVERY
from kneepoint.settings import SamplingRules
from kneepoint.sinks import Output
from kneepoint.sources import Source, read_table


def raise_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    rules: SamplingRules = SamplingRules(),
) -> DataFrame:
    """Generate errors, warnings, notices and completion reports for the recorded sweeps.

    Appends only new alerts to the ``alerts`` table and returns the full table.
    """
    alerts = Output(spark, output_dir).table("alerts")
    return alerts.append_missing(
        _get_due_alerts(spark, source, rules).drop("last_run"), ALERT
    ).read()


def deliver_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    rules: SamplingRules = SamplingRules(),
) -> DataFrame:
    """Convert sweep alerts to messages and enqueue them for each subscribed service.

    A completed sweep's report links to its chart image and chart page. Appends only new
    deliveries, including their ``outgoing_text``, to the ``outbox`` table, which is partitioned
    by service.
    """
    channels, campaigns = (
        read_table(spark, source, name) for name in ("channels", "campaigns")
    )
    alerts = materialize(_get_due_alerts(spark, source, rules))
    deliveries = notifications.alert_deliveries(alerts, channels, campaigns)
    outbox = Output(spark, output_dir).table("outbox", partition_by=["service"])
    return outbox.append_missing(deliveries, DELIVERY).read().drop("outgoing_text")


def route_messages(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Create one delivery for each message and each channel subscribed to its type.

    Appends only new deliveries to the ``outbox`` table, which is partitioned by service.
    """
    content_columns = ["message_type", "sent_at", "title", "message_body"]
    messages = read_table(spark, source, "messages").selectExpr(
        "message_id",
        "campaign_id",
        *content_columns,
        "coalesce(array_size(attachments), 0) AS attachment_count",
    )
    channels = read_table(spark, source, "channels")
    key_columns = ["message_id", "service"]
    deliveries = notifications.route(
        messages.distinct(), channels, "message_type"
    ).select(
        *key_columns, "campaign_id", "address", *content_columns, "attachment_count"
    )
    outbox = Output(spark, output_dir).table("outbox", partition_by=["service"])
    return outbox.append_missing(deliveries, key_columns).read()


def attachment_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return the upload name and link for each message attachment."""
    messages = read_table(spark, source, "messages")
    return notifications.upload_links(messages, read_table(spark, source, "campaigns"))


def compose_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Render the text of each delivery, with attachment links formatted for its service."""
    messages = (
        read_table(spark, source, "messages").drop("attachments", "sent_at").distinct()
    )
    channels = read_table(spark, source, "channels")
    deliveries = notifications.route(messages, channels, "message_type")
    composed = notifications.with_outgoing_text(
        deliveries, attachment_links(spark, source)
    )
    return composed.select("message_id", "service", "address", "title", "outgoing_text")


def _get_due_alerts(
    spark: SparkSession, source: Source, rules: SamplingRules
) -> DataFrame:
    targets = materialize(
        notifications.target_histories(read_table(spark, source, "run_results"))
    )
    return notifications.sweep_alerts(
        targets, read_table(spark, source, "campaigns"), rules
    )
