import pytest

from kneepoint.definitions import build_job_sql
from kneepoint.plans import notifications, sweeps
from kneepoint.settings import SamplingRules
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_records, run_sql
from tests.support.rows import make_campaign, read_rows, run
from tests.support.stored import column, read_stored_rows


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (sweeps.auto_mode_replay, brute_force.replay),
        (sweeps.auto_mode_next_target, brute_force.next_targets),
        (sweeps.descent_stop, brute_force.descent_stops),
        (sweeps.largest_curve_gaps, brute_force.largest_gaps),
    ],
)
def test_job_matches_brute_force(spark, any_tables, job, expected):
    assert_same_rows(
        job(spark, any_tables), expected(read_rows(any_tables, "run_results"))
    )


@pytest.mark.parametrize(
    "rules",
    [
        SamplingRules(min_tests=1, max_tests=1),
        SamplingRules(
            min_tests=6, max_tests=12, overshoot_pct=0, floor_iops=12_345, gap_ms=2
        ),
    ],
)
def test_replay_applies_custom_sampling_rules(spark, fleet, rules):
    expected = brute_force.replay(read_rows(fleet, "run_results"), rules)
    assert_same_rows(sweeps.auto_mode_replay(spark, fleet, rules=rules), expected)


def test_replay_matches_hand_computed_sweep(spark, tables):
    latencies = {
        8000: 40,
        8400: 90,
        4000: 2,
        2000: 1,
        1000: 0.99,
        8200: 60,
        6000: 3,
        8300: 70,
    }
    runs = [
        run("max", 8010, 45),
        *(run(iops, iops, ms) for iops, ms in latencies.items()),
    ]
    steps = (
        sweeps.auto_mode_replay(spark, tables(run_results=runs))
        .orderBy("step_no")
        .collect()
    )
    assert [(step.phase, step.target_iops) for step in steps] == [
        ("seed", "max"),
        ("seed", "8000"),
        ("seed", "8400"),
        ("descend", "4000"),
        ("descend", "2000"),
        ("descend", "1000"),
        ("bisect", "8200"),
        ("bisect", "6000"),
        ("bisect", "7000"),
    ]
    assert steps[-1].run_id is None


def test_seed_targets_match_brute_force(spark, any_tables):
    expected = {}
    for row in read_rows(any_tables, "run_results"):
        if row["target_iops"] == "max" and (row["iops"] or 0) > 0:
            at_max = brute_force.round_load(row["iops"])
            above_max = brute_force.round_load(at_max * 1.05)
            expected[row["run_id"]] = {
                "run_id": row["run_id"],
                "iops": row["iops"],
                "at_max": at_max,
                "above_max": None if above_max == at_max else above_max,
                "first_half": max(100, brute_force.round_load(at_max / 2)),
            }
    assert_same_rows(sweeps.seed_targets(spark, any_tables), list(expected.values()))


def test_alerts_match_brute_force_and_are_idempotent(spark, any_tables, out):
    expected = brute_force.alerts(
        read_rows(any_tables, "run_results"),
        read_rows(any_tables, "campaigns"),
        to_records(run_sql(any_tables, build_job_sql("incremental_mode_plan"))),
    )
    notifications.raise_alerts(spark, any_tables, out)
    alerts = (
        notifications.raise_alerts(spark, any_tables, out).drop("alert_text").collect()
    )
    assert sorted(map(tuple, alerts)) == sorted(expected)


def test_alert_text_includes_scenario_name(spark, tables):
    source = tables(
        run_results=[run("max", None)], campaigns=[make_campaign(max_retry=1)]
    )
    texts = column(notifications.raise_alerts(spark, source), "alert_text")
    assert len(texts) == 2
    assert all("rand-bs4k-read100" in text for text in texts)


def test_work_list_is_overwritten_on_rerun(spark, tables, out):
    max_run = run("max", 5000, 9)
    sweeps.auto_mode_next_target(spark, tables(run_results=[max_run]), out)
    sweeps.auto_mode_next_target(
        spark, tables(run_results=[max_run, run(5000, 4990, 8)]), out
    )
    assert column(read_stored_rows(spark, out, "work_list"), "next_target") == ["5200"]


def test_incremental_plan_reports_sweeps_without_max_iops(spark, tables, out):
    runs = [
        run("max", 45_300, test_mode="inc"),
        run("max", 0, test_mode="inc", sweep_id=2),
        run(10_000, 10_000, test_mode="inc", sweep_id=3),
    ]
    campaign = make_campaign(inc_iops_start=10_000, inc_iops_step=10_000)
    plan_df = sweeps.incremental_mode_plan(
        spark, tables(run_results=runs, campaigns=[campaign]), out
    )
    assert column(plan_df, "target") == list(range(10_000, 60_001, 10_000))
    skip_reasons = {
        row["sweep_id"]: row["reason"]
        for row in read_stored_rows(spark, out, "no_maximum")
    }
    assert skip_reasons == {2: "failed", 3: "not_run"}


def test_sampling_rules_reject_inconsistent_limits():
    with pytest.raises(ValueError, match="min_tests"):
        SamplingRules(min_tests=30)
