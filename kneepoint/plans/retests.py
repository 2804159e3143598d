"""Jobs that select loads to retest and merge the retest results."""

from pyspark.sql import DataFrame, SparkSession

from kneepoint.functions import layout
from kneepoint.functions.sql import literal, struct
from kneepoint.operators.attempts import compute_latency_drift
from kneepoint.operators.planning import open_retests
from kneepoint.operators.points import get_curve_points, upsert_points
from kneepoint.operators.polyline import spikes
from kneepoint.operators.thinning import simplify_curves
from kneepoint.plans.inputs import load_report_runs
from kneepoint.rendering.csv_files import csv_files, names_and_cells
from kneepoint.schema import CONDITION_KEYS, PATTERN_FILE, POINT_KEYS
from kneepoint.sinks import CAMPAIGN_RANGE, Output
from kneepoint.sources import Source, read_table, results
from kneepoint.sources.patterns import PATTERN_HEADER, parse_pattern_lines


def retest_patterns_from_spikes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    min_ratio: float = 1.5,
    into: str | None = None,
) -> DataFrame:
    """Find points whose latency spikes above both neighbours, usually a sign of interference.

    Publishes the ``patterns`` tree with one retest list per campaign. Lines are grouped by ratio
    pair, because each change of ratios requires regenerating the test data.
    """
    output = Output(spark, output_dir)
    points = get_curve_points(load_report_runs(spark, source))
    spike_points = spikes(points, min_ratio).select(
        *POINT_KEYS, "run_id", "iops", "resp_time", "spike_ratio"
    )
    spike_points = output.store("spikes", spike_points)
    path = layout.join_path(layout.CAMPAIGN_DIR, literal(PATTERN_FILE))
    columns = dict(zip(PATTERN_HEADER, [*CONDITION_KEYS, "target_iops"]))
    pattern_files = csv_files(
        spike_points,
        path,
        struct(*CONDITION_KEYS, "iops", "run_id"),
        *names_and_cells(columns),
    )
    output.publish("patterns", pattern_files, into)
    return spike_points


def thin_retest_points(
    spark: SparkSession, source: Source, *, tolerance: float = 0.05
) -> DataFrame:
    """Simplify each curve to the loads that preserve its shape, so a retest needs fewer runs."""
    points = get_curve_points(read_table(spark, source, "run_results"))
    return simplify_curves(points, tolerance).select(
        *POINT_KEYS, "depth", "run_id", "iops", "resp_time"
    )


def unmeasured_retests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requested retests that have not been measured since their list was saved."""
    lines = parse_pattern_lines(read_table(spark, source, "pattern_files"))
    return open_retests(lines, read_table(spark, source, "run_results"))


def retest_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each retested load's latency drift and the spread across all its measurements."""
    return compute_latency_drift(read_table(spark, source, "run_results"))


def retest_merge_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming result files into the stored points and return each point's ``outcome``.

    Syncs the ``points`` table with the ledger, then upserts only the results that are newer than
    the stored ones, in a single commit. The ``merge`` table stores the latest merge's outcomes.
    """
    output = Output(spark, output_dir)
    value_columns = ["started_at", "iops", "resp_time"]
    table = output.table("points", POINT_KEYS, [CAMPAIGN_RANGE])
    ledger_points = get_curve_points(read_table(spark, source, "run_results")).select(
        *POINT_KEYS, *value_columns
    )
    if table.exists():
        stored_points = table.read().selectExpr(
            *POINT_KEYS, f"{struct(*value_columns)} AS known"
        )
        is_new_or_updated = f"known IS NULL OR started_at >= known.started_at AND {struct(*value_columns)} != known"
        ledger_points = (
            ledger_points.join(stored_points, POINT_KEYS, "left")
            .filter(is_new_or_updated)
            .drop("known")
        )
    table.upsert(ledger_points)
    validated_files = results.validate_result_files(
        read_table(spark, source, "report_files")
    )
    incoming = get_curve_points(
        results.load_valid_results(validated_files), order=["started_at"]
    )
    merged = output.store("merge", upsert_points(table.read(), incoming, value_columns))
    table.upsert(merged.filter("outcome IN ('inserted', 'updated')").drop("outcome"))
    return merged
