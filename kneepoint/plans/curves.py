"""Jobs that clean, interpolate and fit curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kneepoint.operators.fitting import fit_polynomials, fitted_series
from kneepoint.operators.interpolation import GRID_CONTEXT, knots, resample
from kneepoint.operators.points import get_curve_points, get_points_with_history
from kneepoint.operators.polyline import compute_campaign_cutoffs, find_crossings
from kneepoint.schema import CURVE_KEYS, POINT_KEYS
from kneepoint.settings import THRESHOLDS, FitRules
from kneepoint.sinks import Output
from kneepoint.sources import Source, read_table


def clean_curve_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest valid measurement per target load and the number it superseded."""
    metric_columns = ["iops", "throughput", "resp_time"]
    points = get_points_with_history(
        read_table(spark, source, "run_results"), metric_columns[1:]
    )
    return points.select(
        *POINT_KEYS, "run_id", "started_at", *metric_columns, "superseded"
    )


def latency_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Find the load at which each curve first reaches each of its campaign's latency thresholds."""
    points = get_curve_points(read_table(spark, source, "run_results"))
    return compute_campaign_cutoffs(
        points, read_table(spark, source, "campaigns")
    ).drop("max_iops")


def threshold_crossings(
    spark: SparkSession, source: Source, *, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Find each curve's threshold crossings. Repeated crossings suggest a spike or a cold start."""
    return find_crossings(
        get_curve_points(read_table(spark, source, "run_results")), thresholds
    )


def resample_curves(
    spark: SparkSession, source: Source, *, grid_size: int = 100
) -> DataFrame:
    """Resample curves at evenly spaced loads to align those measured at different loads."""
    points = get_curve_points(read_table(spark, source, "run_results"))
    return resample(knots(points, GRID_CONTEXT), grid_size)


def best_polynomial_fit(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    rules: FitRules = FitRules(),
) -> DataFrame:
    """Return the degree and error of each curve's best-fit polynomial.

    Overwrites the ``fits`` table, whose load ranges and coefficients are all that
    :func:`kneepoint.operators.fitting.fitted_series` needs.
    """
    fits = fit_polynomials(
        get_curve_points(read_table(spark, source, "run_results")), rules
    )
    stored = Output(spark, output_dir).store("fits", fits)
    return stored.select(*CURVE_KEYS, "knots", "degree", "sse", "shown")


def fitted_curve_series(
    spark: SparkSession, source: Source, *, rules: FitRules = FitRules()
) -> DataFrame:
    """Return the fitted chart series for each curve whose fit is good enough to display."""
    fits = fit_polynomials(
        get_curve_points(read_table(spark, source, "run_results")), rules
    )
    return fitted_series(fits.filter("shown"), rules)
