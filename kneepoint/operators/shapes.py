"""Cluster curves by shape with deterministic k-means.

Spark's built-in k-means initialization depends on partitioning, so its results vary between Spark
clusters. Here the initial centroids are sampled from all curves by hash and all sums are exact, so
the same input always gives the same clusters. Each initial centroid and each iteration costs one
small aggregation.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions.numeric import HAS_MEASUREMENTS, zero_below
from kneepoint.functions.sql import alias_columns, array, literal, struct
from kneepoint.operators.interpolation import knots, resample
from kneepoint.schema import CURVE_KEYS

SHAPE_COLUMNS = [f"shape_{step}" for step in range(1, 6)]

_EPSILON = 1e-9
# Stop iterating once at most this fraction of the curves would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005


def extract_shape_features(points: DataFrame) -> DataFrame:
    """Compute the log ratio of latency at each fifth of a curve's load range to its initial latency.

    This normalizes away a system's absolute speed and keeps how its latency changes with load.
    """
    grid = resample(
        knots(points.filter(HAS_MEASUREMENTS)).filter("knots > 2"),
        len(SHAPE_COLUMNS) + 1,
    )

    def latency_at(step: int) -> str:
        return f"max(resp_time) FILTER (WHERE grid_no = {step})"

    feature_exprs = {
        name: zero_below(f"ln({latency_at(step)} / {latency_at(0)})", _EPSILON)
        for step, name in enumerate(SHAPE_COLUMNS, 1)
    }
    return grid.groupBy(*CURVE_KEYS).agg(*map(expr, alias_columns(feature_exprs)))


def cluster_shapes(
    shapes: DataFrame, num_clusters: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the shapes with ``cluster_no`` and ``distance`` to the cluster mean, plus the means.

    ``shapes`` is scanned once per iteration, so it should be materialized or checkpointed.
    """
    centroids = _init_centroids(shapes, num_clusters)
    if len(centroids) == 0:
        return shapes.selectExpr("*", "0 AS cluster_no", "0D AS distance"), centroids
    means, _ = _update_centroids(shapes, centroids, centroids)
    while True:
        next_means, reassigned_fraction = _update_centroids(shapes, means, centroids)
        # Stop on convergence, or before an update that would leave a cluster empty.
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE or len(next_means) < len(
            means
        ):
            break
        centroids, means = means, next_means
    squared_distances = array(map(_squared_distance_expr, means))
    assignments = shapes.selectExpr("*", f"{_nearest(centroids)} AS cluster_no")
    distance = zero_below(f"sqrt({squared_distances}[cluster_no])", _EPSILON)
    return assignments.selectExpr("*", f"{distance} AS distance"), means


def _squared_distance_expr(centre: np.ndarray) -> str:
    return " + ".join(
        f"pow({name} - {literal(value)}, 2)"
        for name, value in zip(SHAPE_COLUMNS, centre)
    )


def _nearest(centroids: np.ndarray) -> str:
    candidates = [
        struct(far=_squared_distance_expr(c), number=str(i))
        for i, c in enumerate(centroids)
    ]
    return f"array_min({array(candidates)}).number"


def _update_centroids(
    shapes: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the new cluster means and the fraction of curves reassigned since ``prev_centroids``."""
    cluster_stats = (
        shapes.selectExpr(
            "*",
            f"{_nearest(centroids)} AS now",
            f"{_nearest(prev_centroids)} AS before",
        )
        .groupBy("now")
        .agg(
            expr("count(*) AS curves"),
            expr("count_if(now <> before) AS moved"),
            *[
                expr(f"double(sum(cast({name} AS decimal(18, 15))))")
                for name in SHAPE_COLUMNS
            ],
        )
    )
    totals = np.array(sorted(cluster_stats.collect())).reshape(
        -1, 3 + len(SHAPE_COLUMNS)
    )
    cluster_sizes = totals[:, 1]
    reassigned_counts = totals[:, 2]
    feature_sums = totals[:, 3:]
    return feature_sums / cluster_sizes[:, None], reassigned_counts.sum() / max(
        cluster_sizes.sum(), 1
    )


def _init_centroids(shapes: DataFrame, num_clusters: int) -> np.ndarray:
    """Sample distinct shapes, weighted by squared distance to the nearest chosen centroid (k-means++).

    The last centroid is always the farthest shape, so that a rare outlier is not missed.
    """
    # Weighted sampling: divide an exponential variate by each weight and take the minimum.
    exponential_variate = (
        f"-ln((pmod(xxhash64({', '.join(SHAPE_COLUMNS)}), {2**52}) + 0.5D) / {2**52})"
    )
    centroids: list[np.ndarray] = []
    while len(centroids) < num_clusters:
        min_sq_distance = (
            f"array_min({array(map(_squared_distance_expr, centroids))})"
            if centroids
            else "1D"
        )
        sort_key = (
            f"{exponential_variate} / gap"
            if len(centroids) < num_clusters - 1
            else "-gap"
        )
        candidates = shapes.selectExpr(
            *SHAPE_COLUMNS, f"{min_sq_distance} AS gap"
        ).filter("gap > 0")
        (selected,) = candidates.selectExpr(
            f"min({struct(sort_key, *SHAPE_COLUMNS)})"
        ).first()
        if selected is None:
            break
        centroids.append(np.array(selected[1:]))
    return np.reshape(centroids, (-1, len(SHAPE_COLUMNS)))
