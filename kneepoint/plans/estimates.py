"""Fleet-wide modelling and approximation jobs: regression, clustering and sketches."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kneepoint.functions import layout
from kneepoint.operators import forecast, shapes, sketches
from kneepoint.operators.cpu_model import fit_cpu_cost_regression
from kneepoint.operators.points import get_curve_points
from kneepoint.schema import CURVE_KEYS
from kneepoint.sinks import Output
from kneepoint.sources import Source, logs, read_table

# Sketch sizes for normalized rank errors of about 0.04% and 0.5%, respectively.
_FINE_SKETCH_SIZE = 8192
_COARSE_SKETCH_SIZE = 512


def cpu_cost_model(spark: SparkSession, source: Source) -> DataFrame:
    """Regress node CPU on load per model and scenario, and estimate where CPU saturates."""
    lines = read_table(spark, source, "node_log_lines")
    samples = logs.node_samples(lines, ["cpu", "storage_iops"])
    return fit_cpu_cost_regression(samples, read_table(spark, source, "campaigns"))


def predict_peak_iops(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Predict the peak load of each planned condition from other campaigns only.

    Overwrites the tables ``model`` (applied to new campaigns by :func:`score_campaigns`),
    ``predictions`` and ``errors`` (the error on held-out campaigns).
    """
    output = Output(spark, output_dir)
    runs = read_table(spark, source, "run_results")
    items = output.store(
        "items", forecast.with_actual_peaks(_load_item_features(spark, source), runs)
    )
    model = output.store("model", forecast.train(items))
    predictions = output.store("predictions", forecast.score_held_out(items, model))
    output.table("errors").replace(forecast.compute_held_out_errors(predictions))
    return predictions.select(*CURVE_KEYS, "actual_iops", "predicted_iops")


def score_campaigns(
    spark: SparkSession, source: Source, *, model_dir: str
) -> DataFrame:
    """Predict peak loads for new campaigns using the model stored in ``model_dir``."""
    model = Output(spark, model_dir).table("model").read()
    return forecast.score_new(_load_item_features(spark, source), model).select(
        *CURVE_KEYS, "predicted_iops"
    )


def cluster_curve_shapes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    clusters: int = 5,
) -> DataFrame:
    """Cluster curves by shape, such as flat, sharp knee or slow cold start.

    Overwrites the tables ``shapes`` and ``centres``, which holds the cluster centroids.
    """
    output = Output(spark, output_dir)
    points = get_curve_points(read_table(spark, source, "run_results"))
    features = output.store("shapes", shapes.extract_shape_features(points))
    clustered, centroids = shapes.cluster_shapes(features, clusters)
    cluster_ids = pa.array(range(len(centroids)), pa.int32())
    centroid_columns = {
        "cluster_no": cluster_ids,
        **dict(zip(shapes.SHAPE_COLUMNS, centroids.T)),
    }
    output.table("centres").replace(spark.createDataFrame(pa.table(centroid_columns)))
    return clustered


def latency_percentiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of per-second storage latency for each model and scenario."""
    lines = read_table(spark, source, "latency_log_lines").filter(layout.IN_RUN_FOLDER)
    scenario = f"{layout.parse_condition_folder()['scenario']} AS scenario"
    latency_sketches = sketches.build_quantile_sketches(
        logs.get_active_latency_samples(lines).selectExpr("*", scenario),
        read_table(spark, source, "campaigns"),
        ["scenario"],
        "storage_latency",
        _FINE_SKETCH_SIZE,
    )
    percentiles = [f"{sketches.quantile_expr(p / 100)} AS p{p}" for p in (50, 95, 99)]
    return latency_sketches.selectExpr(
        "model_id", "scenario", "samples", "largest AS worst", *percentiles
    )


def node_load_quantiles_approx(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate median and p95 node load per model, by month and over all time.

    Overwrites the ``sketches`` table, which has one small row per model and month. The all-time
    rows are merged from those sketches without rescanning the logs.
    """
    lines = read_table(spark, source, "node_log_lines")
    samples = logs.node_samples(lines, ["storage_iops"], timed=True).filter(
        "storage_iops > 0"
    )
    monthly_sketches = sketches.build_quantile_sketches(
        samples.selectExpr("*", f"{sketches.month_label('logged_at')} AS month"),
        read_table(spark, source, "campaigns"),
        ["month"],
        "storage_iops",
        _COARSE_SKETCH_SIZE,
    )
    stored = Output(spark, output_dir).store("sketches", monthly_sketches)
    return sketches.rollup_sketches_by_period(stored, _COARSE_SKETCH_SIZE).selectExpr(
        "model_id",
        "period",
        "samples",
        "largest AS max_iops",
        *[f"{sketches.quantile_expr(p / 100)} AS p{p}_iops" for p in (50, 95)],
    )


def distinct_load_points_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate test coverage as distinct load points per model, by month and over all time."""
    runs = read_table(spark, source, "run_results")
    return sketches.estimate_load_point_coverage(
        runs, read_table(spark, source, "campaigns")
    )


def _load_item_features(spark: SparkSession, source: Source) -> DataFrame:
    campaigns = read_table(spark, source, "campaigns")
    return forecast.build_item_features(
        campaigns, read_table(spark, source, "storage_models")
    )
