"""Point-in-time curve snapshots as of each monthly delivery of runs.

Any number of deliveries can be backfilled in one pass: a point is valid from the month it was
loaded until the month a newer one supersedes it, and is included in every delivery in between.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.execution import without_broadcast
from kneepoint.functions.sql import CUMULATIVE_FRAME, over, struct
from kneepoint.functions.times import truncate_to_month
from kneepoint.operators.points import get_curve_points, deduplicate_runs
from kneepoint.operators.polyline import summarize_curves
from kneepoint.operators.skew import break_partitioning
from kneepoint.schema import CURVE_KEYS, LEDGER_ORDER, POINT_KEYS

DELIVERY_CURVE_KEYS = [*CURVE_KEYS, "load_month"]
DELIVERY_POINT_KEYS = [*DELIVERY_CURVE_KEYS, "target_iops"]


def with_load_month(runs: DataFrame) -> DataFrame:
    """Add ``load_month``, which identifies each run's monthly delivery."""
    return runs.selectExpr("*", f"{truncate_to_month('loaded_at')} AS load_month")


def get_points_per_delivery(runs: DataFrame) -> DataFrame:
    """Return the curve points computed independently for each delivery."""
    return get_curve_points(runs, curve=DELIVERY_CURVE_KEYS)


def summarize_as_of_delivery(new_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Return one summary per curve and delivery in ``new_runs``, as of the end of that delivery.

    ``points`` is the output of :func:`get_points_per_delivery` for these and all prior deliveries.
    """
    new_run_counts = (
        deduplicate_runs(new_runs, *DELIVERY_CURVE_KEYS)
        .groupBy(*DELIVERY_CURVE_KEYS)
        .agg(expr("count(*) AS new_runs"))
    )
    curve_months = new_run_counts.groupBy(*CURVE_KEYS).agg(
        expr("collect_list(load_month) AS months")
    )
    latest_point_expr = f"max({struct(*LEDGER_ORDER, 'iops', 'resp_time')})"
    valid_months_expr = (
        "filter(months, m -> m >= load_month AND (until IS NULL OR m < until))"
    )
    snapshot_points = (
        points.join(break_partitioning(curve_months), CURVE_KEYS)
        .repartition(*POINT_KEYS)
        .selectExpr(
            "*",
            f"{latest_point_expr} {over(POINT_KEYS, ['load_month'], CUMULATIVE_FRAME)} AS newest",
            f"lead(load_month) {over(POINT_KEYS, ['load_month'])} AS until",
        )
        .selectExpr(
            *POINT_KEYS, "newest.*", f"explode({valid_months_expr}) AS load_month"
        )
    )
    summaries = without_broadcast(
        summarize_curves(snapshot_points, curve=DELIVERY_CURVE_KEYS)
    )
    return new_run_counts.join(summaries, DELIVERY_CURVE_KEYS, "left").fillna(
        0, ["points"]
    )
