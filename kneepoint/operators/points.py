"""Reduce runs to curve points.

A recurring regression test measures the same few loads all year, so a curve has far more runs than
points (one per target load). Every operator that sorts a curve therefore starts from
:func:`get_curve_points`, which drops superseded runs before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions.sql import struct
from kneepoint.operators.skew import log_bucket
from kneepoint.schema import CURVE_KEYS, LEDGER_ORDER, POINT_KEYS

# Exclude unthrottled runs: queueing dominates their latency, so it does not represent the curve.
IS_POINT = "iops IS NOT NULL AND target_iops <> 'max'"

# Sort curves in load blocks, each about a sixth of its load wide, so no task sorts a whole long curve.
LOAD_BLOCK = log_bucket("iops", per_doubling=4)


def deduplicate_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """Select ``run_id`` and ``columns``, dropping duplicates caused by repeated delivery."""
    return runs.selectExpr("run_id", *columns).distinct()


def newest(columns: Sequence[str], order: Sequence[str] = LEDGER_ORDER) -> str:
    """Build an aggregate returning a struct of ``order`` and ``columns`` from the latest row."""
    return f"max_by({struct(*dict.fromkeys([*order, *columns]))}, {struct(*order)})"


def max_by_expr(
    value: str, columns: Sequence[str], order: Sequence[str] = LEDGER_ORDER
) -> str:
    """Build an aggregate returning a struct of ``columns`` from the row with the largest ``value``.

    Ties go to the earliest row.
    """
    sort_key = f"if({value} IS NULL, NULL, {struct(f'-{value}', *order)})"
    return f"min_by({struct(*dict.fromkeys([value, *columns]))}, {sort_key})"


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    """Return the latest row per key, using an aggregate that combines map-side and works on streams."""
    latest = df.groupBy(*keys).agg(expr(f"{newest(columns, order)} AS newest"))
    return latest.selectExpr(*keys, "newest.*")


def get_curve_points(
    runs: DataFrame,
    columns: Sequence[str] = ("resp_time",),
    curve: Sequence[str] = CURVE_KEYS,
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    """Return ``iops`` and ``columns`` of the latest run with a measured load per curve and target."""
    return get_latest_records(
        runs.filter(IS_POINT), [*curve, "target_iops"], ["iops", *columns], order
    )


def get_points_with_history(runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`get_curve_points`, but also count the runs that each point ``superseded``."""
    value_columns = ["iops", *columns]
    return (
        deduplicate_runs(
            runs.filter(IS_POINT), *POINT_KEYS, "started_at", *value_columns
        )
        .groupBy(*POINT_KEYS)
        .agg(
            expr(f"{newest(value_columns)} AS newest"),
            expr("count(*) - 1 AS superseded"),
        )
        .selectExpr(*POINT_KEYS, "newest.*", "superseded")
    )


def upsert_points(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Upsert incoming points, keeping the newer one per target and recording the ``outcome``.

    ``columns`` must include ``started_at`` and are all taken from the newer point. Ties keep the
    stored point.
    """
    outcome = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN incoming IS NULL THEN 'kept'
        WHEN incoming.started_at > stored.started_at THEN 'updated'
        ELSE 'stale'
    END"""
    return (
        stored.selectExpr(*POINT_KEYS, f"{struct(*columns)} AS stored")
        .join(
            incoming.selectExpr(*POINT_KEYS, f"{struct(*columns)} AS incoming"),
            POINT_KEYS,
            "full",
        )
        .selectExpr("*", f"{outcome} AS outcome")
        .selectExpr("*", "if(outcome IN ('kept', 'stale'), stored, incoming) AS winner")
        .selectExpr(*POINT_KEYS, "outcome", "winner.*")
    )


def get_curve_peaks(
    points: DataFrame,
    columns: Sequence[str] = (),
    curve: Sequence[str] = CURVE_KEYS,
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    """Return each curve's number of ``points``, and ``iops`` and ``columns`` at its peak load."""
    peak = expr(f"{max_by_expr('iops', columns, order)} AS peak")
    curve_peaks = points.groupBy(*curve).agg(expr("count(*) AS points"), peak)
    return curve_peaks.selectExpr(*curve, "points", "peak.*")


def get_peak_loads(runs: DataFrame) -> DataFrame:
    """Return ``max_iops`` for every curve with a positive peak load."""
    points = get_curve_points(runs, columns=())
    return (
        points.groupBy(*CURVE_KEYS)
        .agg(expr("max(iops) AS max_iops"))
        .filter("max_iops > 0")
    )
