"""Curve simplification with the Douglas-Peucker algorithm (1973).

A *span* is the segment between two selected points. It is split at the interior point whose
latency has the largest relative deviation from the straight line between its endpoints.
Each pass splits all spans of all curves with one aggregation and one join, regardless of length.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.execution import materialize
from kneepoint.functions.numeric import HAS_MEASUREMENTS, interpolate
from kneepoint.functions.sql import literal, struct
from kneepoint.operators.points import get_latest_records
from kneepoint.operators.skew import break_partitioning
from kneepoint.schema import CURVE_KEYS

_DECIMALS = 9
_SPAN_KEYS = [*CURVE_KEYS, "span_start", "span_end"]
_VALUE_COLUMNS = ["iops", "resp_time", "target_iops", "run_id"]
_COORDINATES = struct("iops", "resp_time")


def simplify_curves(points: DataFrame, tolerance: float) -> DataFrame:
    """Return the points that approximate each curve within ``tolerance``, with their ``depth``.

    A curve's endpoints have depth 0; any other point is one level deeper than its span's deeper
    endpoint. Runs eagerly, with one pass per depth.
    """
    candidates = get_latest_records(
        points.filter(HAS_MEASUREMENTS), [*CURVE_KEYS, "iops"], _VALUE_COLUMNS[1:]
    )
    endpoints = candidates.groupBy(*CURVE_KEYS).agg(
        expr(f"min({_COORDINATES}) AS span_start"),
        expr(f"max({_COORDINATES}) AS span_end"),
    )
    passes = [materialize(candidates.join(break_partitioning(endpoints), CURVE_KEYS))]
    is_endpoint = "iops IN (span_start.iops, span_end.iops)"
    while not (interior_points := passes[-1].filter(f"NOT {is_endpoint}")).isEmpty():
        passes.append(materialize(_split_spans(interior_points, tolerance)))
    selected = (
        df.filter(is_endpoint).selectExpr(
            *CURVE_KEYS, *_VALUE_COLUMNS, f"{depth} AS depth"
        )
        for depth, df in enumerate(passes)
    )
    return reduce(DataFrame.union, selected)


def _split_spans(interior_points: DataFrame, tolerance: float) -> DataFrame:
    """Split each span at its point of maximum deviation, dropping spans within ``tolerance``."""
    endpoint_columns = [
        "span_start.iops",
        "span_start.resp_time",
        "span_end.iops",
        "span_end.resp_time",
    ]
    deviation = f"bround(abs(resp_time - {interpolate('iops', *endpoint_columns)}) / resp_time, {_DECIMALS})"
    split_points = (
        interior_points.selectExpr("*", f"{deviation} AS deviation")
        .filter(f"deviation > {literal(tolerance)}")
        .groupBy(*_SPAN_KEYS)
        .agg(expr(f"max_by({_COORDINATES}, struct(deviation, -iops)) AS split"))
    )
    return interior_points.join(
        break_partitioning(split_points), _SPAN_KEYS
    ).selectExpr(
        *CURVE_KEYS,
        *_VALUE_COLUMNS,
        "if(iops < split.iops, span_start, split) AS span_start",
        "if(iops < split.iops, split, span_end) AS span_end",
    )
