"""Compare the skew operators, which split hot keys into blocks, with standard windows and joins."""

import inspect

import pytest
from pyspark.sql.functions import expr, median

from kneepoint.functions.sql import PRECEDING_ROWS_FRAME, over
from kneepoint.jobs import discover_jobs
from kneepoint.operators import skew
from tests.support.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which about half of the rows share one key."""
    return spark.range(2000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 37) AS key",
        "if(id % 11 = 0, NULL, pmod(hash(id), 400) / 8 - 10) AS value",
    )


@pytest.mark.parametrize("block", ["0", "id div 64", "id"])
def test_block_window_matches_standard_window(rows, block):
    ordered_window = over(["key"], ["id"])
    preceding_window = over(["key"], ["id"], PRECEDING_ROWS_FRAME)
    columns = {
        "place": (skew.position(), f"row_number() {ordered_window}"),
        "last": (skew.previous("id"), f"lag(id) {ordered_window}"),
        "next": (skew.lead_value("id"), f"lead(id) {ordered_window}"),
        "low": (skew.before("min", "value"), f"min(value) {preceding_window}"),
        "high": (skew.before("max", "value"), f"max(value) {preceding_window}"),
        "total": (skew.group_aggregate("sum", "value"), f"sum(value) {over(['key'])}"),
    }
    specs = {name: spec for name, (spec, _) in columns.items()}
    expected_df = rows.selectExpr(
        "*", *[f"{sql} AS {name}" for name, (_, sql) in columns.items()]
    )
    assert_same_rows(
        skew.with_block_window_columns(rows, ["key"], ["id"], block, **specs),
        expected_df,
    )
    expected_lag_df = expected_df.selectExpr(*rows.columns, "last AS previous")
    assert_same_rows(
        skew.with_previous(rows, ["key"], ["id"], block, "id"), expected_lag_df
    )


def test_medians_are_exact(rows):
    ranked_df = skew.rank_distinct_values(
        rows.filter("value IS NOT NULL"), ["key"], "value"
    )
    actual_df = ranked_df.groupBy("key").agg(expr(f"{skew.median('value')} AS middle"))
    assert_same_rows(
        actual_df, rows.groupBy("key").agg(median("value").alias("middle"))
    )


def test_fan_out_join_matches_inner_join(rows):
    requests_df = rows.filter("id < 150").selectExpr(
        "id AS request", "key + id % 3 div 2 * 30 AS key"
    )
    lookup_df = rows.filter("id < 300")
    actual_df = skew.fan_out_join(requests_df, lookup_df, ["key"], "request")
    assert_same_rows(actual_df, requests_df.join(lookup_df, "key"))


def test_building_lazy_job_triggers_no_spark_jobs(spark, awkward):
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
    for name, job in discover_jobs().items():
        params = list(inspect.signature(job).parameters.values())[2:]
        is_lazy = all(
            p.name != "output_dir" and p.default is not p.empty for p in params
        )
        if is_lazy and name != "thin_retest_points":
            job(spark, awkward)
            assert max(tracker.getJobIdsForGroup(), default=-1) == last_job_id, name


def test_curve_crossovers_use_fixed_partition_count_to_prevent_coalescing(spark, lab):
    crossovers_df = discover_jobs()["curve_crossovers"](spark, lab)
    plan = crossovers_df._jdf.queryExecution().executedPlan().toString().splitlines()
    fixed_exchanges = [
        node for node in plan if "REPARTITION_BY_NUM" in node and "block" in node
    ]
    assert any("hashpartitioning(comparison_id" in node for node in fixed_exchanges)
    assert any("hashpartitioning(campaign_id" in node for node in fixed_exchanges)
