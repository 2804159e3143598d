from random import Random

import pytest
from kneepoint.plans import curves, retests
from kneepoint.sources import read_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import make_campaign, make_curve_runs, at_minute, read_rows, run

CROSSING_CASES_1_MS = {
    "rises through": ([(0, 0), (2, 2)], 1.0, "crossed"),
    "falls through": ([(10, 3), (30, 0.5)], 26.0, "crossed"),
    "touches and lingers": ([(1, 0.5), (2, 1), (3, 1), (4, 2)], 2.0, "crossed"),
    "crosses three times": ([(1, 0), (2, 2), (3, 0), (4, 2)], 1.5, "crossed"),
    "jumps at one load": ([(7, 0.5), (7, 5)], 7.0, "crossed"),
    "skips a point without latency": ([(0, 0), (1, None), (4, 2)], 2.0, "crossed"),
    "stays below": ([(1, 0.1), (2, 0.2)], None, "below"),
    "stays above": ([(1, 5), (2, 6)], None, "above"),
    "lies flat on it": ([(1, 1), (2, 1)], None, "on"),
    "has a single point": ([(1, 1)], None, "on"),
}


def test_latency_cutoffs_match_hand_computed_values(spark, tables):
    points_by_case = {
        name: points for name, (points, *_) in CROSSING_CASES_1_MS.items()
    }
    runs = [
        row
        for name, points in points_by_case.items()
        for row in make_curve_runs(*points, scenario=name)
    ]
    actual_df = curves.latency_cutoffs(
        spark, tables(run_results=runs, campaigns=[make_campaign()])
    )
    assert {
        row.scenario: [row.cutoff_iops, row.crossing_state]
        for row in actual_df.collect()
    } == {name: expected for name, (_, *expected) in CROSSING_CASES_1_MS.items()}


def test_zero_iops_retest_supersedes_earlier_run_but_failed_retest_does_not(
    spark, tables
):
    later_start = {"started_at": at_minute(5)}
    runs = [
        run(100, None, **later_start),
        run(100, 99, 1),
        run(200, 0, **later_start),
        run(200, 199, 1),
    ]
    points = curves.clean_curve_points(spark, tables(run_results=runs * 2)).collect()
    assert sorted((p.target_iops, p.iops, p.superseded) for p in points) == [
        ("100", 99, 0),
        ("200", 0, 1),
    ]


def test_polynomial_fits_match_high_precision_reference(spark, any_tables):
    expected_fits, expected_series = [], []
    for key, points in brute_force.curves(read_rows(any_tables, "run_results")):
        if len(knots := brute_force.knots(points)) > 2:
            degree, error, values = brute_force.fit_best_polynomial(points)
            fit = {
                "knots": len(knots),
                "degree": degree,
                "sse": error,
                "shown": error < 100,
            }
            expected_fits.append(key | fit)
            expected_series += [
                key | {"grid_no": grid_no, "degree": degree, "fitted_resp_time": value}
                for grid_no, value in enumerate(values if error < 100 else [])
            ]
    assert_same_rows(
        curves.best_polynomial_fit(spark, any_tables), expected_fits, tolerance=1e-7
    )
    actual_df = curves.fitted_curve_series(spark, any_tables).drop("iops")
    assert_same_rows(actual_df, expected_series, tolerance=1e-6)


def test_downsampling_matches_brute_force(spark, any_tables):
    expected = brute_force.downsample_runs(read_rows(any_tables, "run_results"))
    assert_same_rows(retests.thin_retest_points(spark, any_tables), expected)


def test_downsampling_long_noisy_curve_matches_brute_force(spark, tables):
    rng = Random(3)
    runs = make_curve_runs(
        *[(load, 1 + abs(load % 60 - 30) + rng.random()) for load in range(1, 150)]
    )
    runs += make_curve_runs((1, 1), (2, 5), (3, 1), campaign_id=2)
    source = tables(run_results=runs)
    actual_df = retests.thin_retest_points(spark, source)
    assert_same_rows(
        actual_df, brute_force.downsample_runs(read_rows(source, "run_results"))
    )
