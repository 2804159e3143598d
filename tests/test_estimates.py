"""Tests that approximate and ML jobs meet their accuracy guarantees."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from kneepoint.definitions import build_job_sql
from kneepoint.operators.shapes import SHAPE_COLUMNS, cluster_shapes
from kneepoint.plans import estimates
from kneepoint.schema import CURVE_KEYS
from kneepoint.sinks import Output
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_records, run_sql
from tests.support.rows import (
    make_campaign,
    make_curve_runs,
    log_lines,
    node_line,
    read_rows,
    run,
    run_folder_path,
)
from tests.support.stored import column, read_stored_rows

PERIODS_SQL = "unnest([strftime({}, '%Y-%m'), 'all']) AS period"


@pytest.fixture
def long_run(tables):
    """Logs with far more distinct values than a sketch retains."""
    values = np.random.default_rng(5).lognormal(8, 1, 60_000).round(2)
    return tables(
        campaigns=[make_campaign()],
        latency_log_lines=log_lines(
            run_folder_path(1), "l.log", [f"-total- {v}us" for v in values]
        ),
        node_log_lines=log_lines(
            run_folder_path(1), "n-01_sysstat-x.log", list(map(node_line, values))
        ),
        run_results=[run(target % 25_000, 1) for target in range(40_000)],
    )


@pytest.fixture(params=["fleet", "awkward", "long_run"])
def sketched_tables(request):
    return request.getfixturevalue(request.param)


def test_latency_percentiles_are_within_rank_error_bounds(spark, sketched_tables):
    exact = run_sql(
        sketched_tables,
        f"""SELECT model_id, scenario, list_sort(list(storage_latency)) AS sorted
        FROM ({build_job_sql("parse_latency_samples")})
        JOIN ({build_job_sql("run_folders")}) USING (folder) JOIN campaigns USING (campaign_id)
        WHERE storage_latency > 0 AND model_id IS NOT NULL GROUP BY ALL""",
    )
    groups = {
        (row["model_id"], row["scenario"]): row["sorted"] for row in to_records(exact)
    }
    for row in estimates.latency_percentiles_approx(spark, sketched_tables).collect():
        values = groups.pop((row.model_id, row.scenario))
        assert (row.samples, row.worst) == (len(values), values[-1])
        assert row.p50 <= row.p95 <= row.p99
        for quantile, estimate in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )
    assert not groups


def test_node_load_quantiles_are_within_rank_error_bounds(spark, sketched_tables, out):
    exact = run_sql(
        sketched_tables,
        f"""SELECT model_id, period, list_sort(list(storage_iops)) AS sorted
        FROM (SELECT *, {PERIODS_SQL.format("logged_at")} FROM ({build_job_sql("parse_node_samples")}))
        JOIN campaigns USING (campaign_id)
        WHERE storage_iops > 0 AND model_id IS NOT NULL GROUP BY ALL""",
    )
    groups = {
        (row["model_id"], row["period"]): row["sorted"] for row in to_records(exact)
    }
    for row in estimates.node_load_quantiles_approx(
        spark, sketched_tables, out
    ).collect():
        values = groups.pop((row.model_id, row.period))
        assert (row.samples, row.max_iops) == (len(values), values[-1])
        for quantile, estimate in {0.5: row.p50_iops, 0.95: row.p95_iops}.items():
            min_rank = max(math.floor((quantile - 0.02) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.02) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not groups
    assert all(
        len(sketch) < 20_000
        for sketch in column(read_stored_rows(spark, out, "sketches"), "sketch")
    )


def test_approx_distinct_load_points_are_close_to_exact_counts(spark, sketched_tables):
    exact = run_sql(
        sketched_tables,
        f"""SELECT model_id, period, min(started_at) AS first, max(started_at) AS last,
            count(DISTINCT (dedup_ratio, compression_ratio, scenario, target_iops)) AS points
        FROM (SELECT *, {PERIODS_SQL.format("started_at")} FROM run_results)
        JOIN campaigns USING (campaign_id)
        WHERE iops > 0 AND target_iops <> 'max' AND model_id IS NOT NULL GROUP BY ALL""",
    )
    groups = {(row["model_id"], row["period"]): row for row in to_records(exact)}
    for row in estimates.distinct_load_points_approx(spark, sketched_tables).collect():
        expected = groups.pop((row.model_id, row.period))
        assert (row.first_started_at, row.last_started_at) == (
            expected["first"],
            expected["last"],
        )
        assert abs(row.load_points - expected["points"]) <= max(
            3, 0.05 * expected["points"]
        )
    assert not groups


def test_predictions_halve_constant_baseline_error_on_held_out_campaigns(
    spark, fleet, out
):
    rows = estimates.predict_peak_iops(spark, fleet, out).collect()
    items = to_records(run_sql(fleet, build_job_sql("init_test_matrix")))
    planned_keys = {
        tuple(item[key] for key in CURVE_KEYS)
        for item in items
        if item["random_sequential"]
    }
    assert sorted(row[:4] for row in rows) == sorted(planned_keys)
    assert all(0 < row.predicted_iops < math.inf for row in rows)

    actual, predicted = np.log([row[4:] for row in rows if row.actual_iops]).T
    error = np.abs(predicted - actual).mean()
    assert error <= np.abs(actual - actual.mean()).mean() / 2
    overall = next(
        row for row in read_stored_rows(spark, out, "errors") if row["fold"] is None
    )
    assert overall["mean_log_error"] == pytest.approx(error)

    full_model_rows = estimates.score_campaigns(spark, fleet, model_dir=out).collect()
    scored = {row[:4]: row.predicted_iops for row in full_model_rows}
    assert (
        np.abs(np.log([scored[row[:4]] / row[4] for row in rows if row[4]])).mean()
        < error
    )


def test_campaign_labels_do_not_leak_into_its_predictions(spark, fleet, tables):
    rows = {
        name: read_rows(fleet, name)
        for name in ("run_results", "campaigns", "storage_models")
    }
    for row in rows["run_results"]:
        if row["campaign_id"] == 1 and row["iops"]:
            row["iops"] *= 50
    before_df, after_df = (
        estimates.predict_peak_iops(spark, source)
        .filter("campaign_id = 1")
        .drop("actual_iops")
        for source in (fleet, tables(**rows))
    )
    assert_same_rows(after_df, before_df, tolerance=0)


def test_predictions_with_a_single_measured_campaign(spark, tables):
    source = tables(
        campaigns=[make_campaign(n) for n in range(1, 40)],
        run_results=[run("max", 5000)],
    )
    rows = estimates.predict_peak_iops(spark, source).collect()
    predicted = {row.campaign_id: row.predicted_iops for row in rows}
    assert predicted.pop(1) is None
    assert list(predicted.values()) == pytest.approx([5000] * 38, rel=1e-3)


def assert_converged(rows: list[dict]) -> None:
    shapes = np.array([[row[name] for name in SHAPE_COLUMNS] for row in rows])
    labels = np.array([row["cluster_no"] for row in rows])
    assert set(labels) == {0, 1, 2, 3, 4}
    centroids = np.array([shapes[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(shapes)), labels]
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98


def test_shape_clustering_converges_and_is_deterministic(spark, any_tables, out):
    expected = []
    for key, points in brute_force.curves(read_rows(any_tables, "run_results")):
        if (
            len(knots := brute_force.knots(list(filter(brute_force.measured, points))))
            > 2
        ):
            resampled = np.interp(
                np.linspace(knots[0][0], knots[-1][0], 6), *zip(*knots)
            )
            expected.append(
                key
                | dict(
                    zip(SHAPE_COLUMNS, np.log(resampled[1:] / resampled[0]).tolist())
                )
            )
    clustered_df = estimates.cluster_curve_shapes(spark, any_tables, out)
    assert_same_rows(clustered_df.drop("cluster_no", "distance"), expected)
    assert_converged(to_records(clustered_df))
    assert column(read_stored_rows(spark, out, "centres"), "cluster_no") == [
        0,
        1,
        2,
        3,
        4,
    ]

    shapes_df = Output(spark, out).table("shapes").read()
    assert_same_rows(
        cluster_shapes(shapes_df.repartition(5), 5)[0], clustered_df, tolerance=0
    )


def test_single_outlier_shape_gets_its_own_cluster(spark):
    shape_exprs = [
        f"if(id = 4321, 9, pmod(hash(id, '{n}'), 1000) / 1000D) AS {n}"
        for n in SHAPE_COLUMNS
    ]
    rows = to_records(
        cluster_shapes(spark.range(6000).selectExpr("id", *shape_exprs), 5)[0]
    )
    assert_converged(rows)
    [outlier_cluster] = [row["cluster_no"] for row in rows if row["id"] == 4321]
    assert column(rows, "cluster_no").count(outlier_cluster) == 1


def test_fewer_distinct_shapes_than_clusters(spark, tables):
    runs = [
        r
        for n in range(6)
        for r in make_curve_runs((1, 1), (2, 1), (3, 1 + n % 2), campaign_id=n)
    ]
    clustered_df = estimates.cluster_curve_shapes(spark, tables(run_results=runs))
    assert column(clustered_df, "cluster_no") == [0, 0, 0, 1, 1, 1]
    assert column(clustered_df, "distance") == [0] * 6
