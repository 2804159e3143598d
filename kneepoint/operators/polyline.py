"""Polyline analysis of curves: threshold crossings, cutoffs, summaries and spikes.

A curve's *polyline* connects its points with non-null latency, ordered by achieved load and then
time. Its *cutoff* for a threshold is the lowest load at which the polyline meets that threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions.numeric import interpolate_crossing, cutoff_column
from kneepoint.functions.sql import alias_columns, array, literal, struct
from kneepoint.operators import skew
from kneepoint.operators.points import LOAD_BLOCK, max_by_expr
from kneepoint.schema import CURVE_KEYS, LEDGER_ORDER
from kneepoint.settings import THRESHOLDS

_LAST_BLOCK = 2**63 - 1


def build_segments(
    points: DataFrame,
    curve: Sequence[str] = CURVE_KEYS,
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    """Number the points along the polyline (``seq_no``) and attach the ``previous`` one to each.

    Points with null latency are kept but sorted last, where they produce no crossings. Input that
    already has a ``previous`` column is returned unchanged, so one materialized result can be
    reused by all the operators below.
    """
    if "previous" in points.columns:
        return points
    sort_keys, block, point_struct = _polyline_window_spec(order)
    window_columns = {
        "seq_no": skew.position(),
        "previous": skew.previous(point_struct),
    }
    return skew.with_block_window_columns(
        points, curve, sort_keys, block, **window_columns
    )


def _build_unnumbered_segments(
    points: DataFrame,
    curve: Sequence[str] = CURVE_KEYS,
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    if "previous" in points.columns:
        return points
    return skew.with_previous(points, curve, *_polyline_window_spec(order))


def _polyline_window_spec(order: Sequence[str]) -> tuple[list[str], str, str]:
    """Return the polyline's sort keys, its block expression and the struct used for ``previous``."""
    block = f"if(resp_time IS NULL, {_LAST_BLOCK}, {LOAD_BLOCK})"
    return (
        ["resp_time IS NULL", "iops", *order],
        block,
        struct("iops", "resp_time", *order),
    )


def build_polyline(points: DataFrame) -> DataFrame:
    """Return the rows of :func:`build_segments` that have a non-null latency."""
    return build_segments(points).filter("resp_time IS NOT NULL")


def _crossing_expr(threshold: str) -> str:
    return interpolate_crossing(
        threshold, "previous.iops", "previous.resp_time", "iops", "resp_time"
    )


def cutoff_columns(thresholds: Sequence[float]) -> dict[str, float]:
    """Map the summary's cutoff column names to their thresholds, dropping duplicates."""
    return {cutoff_column(threshold): threshold for threshold in thresholds}


def summarize_curves(
    points: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
    peak_columns: Sequence[str] = (),
    curve: Sequence[str] = CURVE_KEYS,
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    """Aggregate points into one summary row per curve.

    Each row holds the number of ``points``, a cutoff column per threshold, ``max_iops`` with
    ``latency_at_max_iops``, ``max_latency`` with ``iops_at_max_latency``, and the ``peak_columns``
    of the point with the highest load. Ties go to the earliest point. ``curve`` may add columns to
    the curve key, to summarize several versions of each curve at once.
    """
    cutoff_exprs = {
        name: f"min({_crossing_expr(literal(threshold))})"
        for name, threshold in cutoff_columns(thresholds).items()
    }
    agg_exprs = {
        "points": "count(*)",
        **cutoff_exprs,
        "peak": max_by_expr("iops", ["resp_time", *peak_columns], order),
        "slowest": max_by_expr("resp_time", ["iops"], order),
    }
    return (
        _build_unnumbered_segments(points, curve, order)
        .groupBy(*curve)
        .agg(*map(expr, alias_columns(agg_exprs)))
        .selectExpr(
            *curve,
            "points",
            *cutoff_exprs,
            "peak.iops AS max_iops",
            "peak.resp_time AS latency_at_max_iops",
            "slowest.resp_time AS max_latency",
            "slowest.iops AS iops_at_max_latency",
            *[f"peak.{name}" for name in peak_columns],
        )
    )


def unpivot_cutoffs(
    summaries: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Unpivot the summaries' cutoff columns into rows of ``cutoff_ms`` and ``cutoff_iops``."""
    columns = cutoff_columns(thresholds)
    if not columns:
        raise ValueError("at least one threshold is needed")
    cutoff_structs = array(
        struct(cutoff_ms=literal(ms), cutoff_iops=name) for name, ms in columns.items()
    )
    return summaries.selectExpr(
        f"* EXCEPT ({', '.join(columns)})", f"inline({cutoff_structs})"
    )


def compute_campaign_cutoffs(points: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each curve's cutoffs for the thresholds configured on its campaign.

    If there is no cutoff, ``crossing_state`` says whether the curve is below, above or on the
    threshold.
    """
    thresholds = campaigns.selectExpr(
        "campaign_id", "array_distinct(cutoff_latency) AS thresholds"
    )
    crossing_state = """CASE
        WHEN cutoff_iops IS NOT NULL THEN 'crossed'
        WHEN latency < cutoff_ms THEN 'below'
        WHEN latency > cutoff_ms THEN 'above'
        ELSE 'on'
    END"""
    return (
        _build_unnumbered_segments(points.filter("resp_time IS NOT NULL"))
        .join(thresholds, "campaign_id")
        .selectExpr("*", "explode(thresholds) AS cutoff_ms")
        .groupBy(*CURVE_KEYS, "cutoff_ms")
        .agg(
            expr(f"min({_crossing_expr('cutoff_ms')}) AS cutoff_iops"),
            expr("min(resp_time) AS latency"),
            expr("max(iops) AS max_iops"),
        )
        .selectExpr(
            *CURVE_KEYS,
            "cutoff_ms",
            "cutoff_iops",
            f"{crossing_state} AS crossing_state",
            "max_iops",
        )
    )


def find_crossings(
    points: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Find every segment that meets a threshold and number the crossings along the curve."""
    threshold_array = array(map(literal, cutoff_columns(thresholds).values()))
    crossings = (
        build_segments(points.filter("resp_time IS NOT NULL"))
        .selectExpr("*", f"explode({threshold_array}) AS cutoff_ms")
        .selectExpr("*", f"{_crossing_expr('cutoff_ms')} AS crossing_iops")
        .filter("crossing_iops IS NOT NULL")
    )
    numbered_crossings = skew.with_block_window_columns(
        crossings,
        [*CURVE_KEYS, "cutoff_ms"],
        ["seq_no"],
        LOAD_BLOCK,
        crossing_no=skew.position(),
    )
    return numbered_crossings.selectExpr(
        *CURVE_KEYS,
        "cutoff_ms",
        "crossing_no",
        "previous.run_id AS from_run_id",
        "run_id AS to_run_id",
        "crossing_iops",
        "if(resp_time > previous.resp_time, 'up', 'down') AS direction",
    )


def spikes(points: DataFrame, min_ratio: float) -> DataFrame:
    """Return the points whose latency exceeds ``min_ratio`` times that of both adjacent points."""
    window_columns = {
        "before": skew.previous("resp_time"),
        "after": skew.lead_value("resp_time"),
    }
    line_points = points.filter("resp_time IS NOT NULL")
    return (
        skew.with_block_window_columns(
            line_points,
            CURVE_KEYS,
            ["iops", *LEDGER_ORDER],
            LOAD_BLOCK,
            **window_columns,
        )
        .filter(
            "before IS NOT NULL AND after IS NOT NULL AND greatest(before, after) > 0"
        )
        .selectExpr(
            "* EXCEPT (before, after)",
            "try_divide(resp_time, greatest(before, after)) AS spike_ratio",
        )
        .filter(f"spike_ratio > {literal(min_ratio)}")
    )
