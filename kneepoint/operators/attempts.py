"""Run-level ledger analysis: retries, progress, latency drift and data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions import layout
from kneepoint.functions.numeric import HAS_MEASUREMENTS, IS_SUCCESSFUL
from kneepoint.functions.sql import array, literal, over, struct
from kneepoint.functions.times import time_bucket, interval_to_seconds
from kneepoint.operators import skew
from kneepoint.operators.points import deduplicate_runs
from kneepoint.schema import LEDGER_ORDER, POINT_KEYS, SWEEP_KEYS, SWEEP_TARGET_KEYS
from kneepoint.settings import MAX_RETRIES

_SECONDS_PER_HOUR = 3600
_BYTES_PER_MIB = 1024 * 1024


def count_attempts(runs: DataFrame) -> DataFrame:
    """Count ``attempts`` and ``failures`` per sweep and target, with first and last start times."""
    return (
        deduplicate_runs(
            runs, *SWEEP_TARGET_KEYS, "started_at", f"{IS_SUCCESSFUL} AS succeeded"
        )
        .groupBy(*SWEEP_TARGET_KEYS)
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(NOT succeeded) AS failures"),
            expr("min(started_at) AS first_started_at"),
            expr("max(started_at) AS last_started_at"),
        )
    )


def classify_retry_outcomes(runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return :func:`count_attempts` with a ``status``: ok, recovered, exhausted or pending."""
    status_expr = f"""CASE
        WHEN failures = 0 THEN 'ok'
        WHEN failures < attempts THEN 'recovered'
        WHEN attempts >= coalesce(max_retry, {MAX_RETRIES}) THEN 'exhausted'
        ELSE 'pending'
    END"""
    return (
        count_attempts(runs)
        .join(campaigns.select("campaign_id", "max_retry"), "campaign_id", "left")
        .selectExpr(
            *SWEEP_TARGET_KEYS,
            "attempts",
            "failures",
            f"{status_expr} AS status",
            "first_started_at",
            "last_started_at",
        )
    )


def compute_cumulative_progress(runs: DataFrame) -> DataFrame:
    """Compute a sweep's attempts, targets, failures, best IOPS and elapsed time as of each run."""
    first_attempts = (
        runs.groupBy(*SWEEP_TARGET_KEYS)
        .agg(expr(f"min({struct(*LEDGER_ORDER)}).run_id AS run_id"))
        .selectExpr("run_id", "1 AS new_target")
    )
    attempts = deduplicate_runs(
        runs, *SWEEP_KEYS, "started_at", "iops", f"int(NOT {IS_SUCCESSFUL}) AS failed"
    )
    return skew.with_block_window_columns(
        attempts.join(first_attempts, "run_id", "left"),
        SWEEP_KEYS,
        LEDGER_ORDER,
        time_bucket("started_at", _SECONDS_PER_HOUR),
        attempt_no=skew.position(),
        targets=skew.before("sum", "new_target"),
        failures=skew.before("sum", "failed"),
        best_iops=skew.before("max", "iops"),
        began_at=skew.group_aggregate("min", "started_at"),
    ).selectExpr(
        "run_id",
        *SWEEP_KEYS,
        "attempt_no",
        "targets + coalesce(new_target, 0) AS targets_so_far",
        "failures + failed AS failures_so_far",
        "greatest(best_iops, iops) AS best_iops_so_far",
        f"{interval_to_seconds('started_at - began_at')} AS elapsed_seconds",
    )


def compute_latency_drift(runs: DataFrame) -> DataFrame:
    """Compare the last two latencies of each retested load, with overall min, median and max."""
    valid_runs = runs.filter(f"{HAS_MEASUREMENTS} AND target_iops <> 'max'")
    retest_flags = valid_runs.groupBy(*POINT_KEYS).agg(
        expr("min(run_id) < max(run_id) AS twice")
    )
    retested_runs = skew.filter_groups(
        valid_runs, retest_flags.filter("twice").select(POINT_KEYS)
    )
    measurements = deduplicate_runs(
        retested_runs, *POINT_KEYS, "started_at", "resp_time"
    )
    recency_window = over(POINT_KEYS, [f"{name} DESC" for name in LEDGER_ORDER])
    # Spark also applies the row_number limit before the shuffle, so full histories aren't shuffled.
    latest_latencies = (
        measurements.selectExpr("*", f"row_number() {recency_window} AS age")
        .filter("age <= 2")
        .groupBy(*POINT_KEYS)
        .agg(
            expr("max(resp_time) FILTER (WHERE age = 1) AS latest_resp_time"),
            expr("max(resp_time) FILTER (WHERE age = 2) AS previous_resp_time"),
        )
        .filter("previous_resp_time IS NOT NULL")
    )
    latency_stats = (
        skew.rank_distinct_values(measurements, POINT_KEYS, "resp_time")
        .groupBy(*POINT_KEYS)
        .agg(
            expr("max(total) AS measurements"),
            expr("min(resp_time) AS min_resp_time"),
            expr(f"{skew.median('resp_time')} AS median_resp_time"),
            expr("max(resp_time) AS max_resp_time"),
        )
    )
    return latest_latencies.join(latency_stats, POINT_KEYS).selectExpr(
        *POINT_KEYS,
        "measurements",
        "latest_resp_time",
        "previous_resp_time",
        "latest_resp_time / previous_resp_time AS drift_ratio",
        "min_resp_time",
        "median_resp_time",
        "max_resp_time",
    )


def with_failed_checks(runs: DataFrame) -> DataFrame:
    """Add ``failed_checks``, the names of the data quality checks that each run fails."""
    scenario_parts = layout.parse_scenario()
    is_comparable = f"iops > 0 AND {layout.IS_VALID_SCENARIO}"
    expected_throughput = f"(iops * blocksize / {_BYTES_PER_MIB})"
    failure_conditions = {
        "no_load": f"NOT {IS_SUCCESSFUL}",
        "bad_scenario": f"NOT {layout.IS_VALID_SCENARIO}",
        "no_latency": "iops > 0 AND (resp_time IS NULL OR resp_time <= 0)",
        "block_size": f"{is_comparable} AND blocksize <> 1024D * {scenario_parts['block_size_kb']}",
        "read_mix": f"{is_comparable} AND abs(read_pct - {scenario_parts['read_ratio']}) > 1",
        "throughput": f"iops > 0 AND abs(throughput - {expected_throughput}) > 0.01D + 0.01D * {expected_throughput}",
    }
    failed_checks = array(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in failure_conditions.items()
    )
    return runs.selectExpr("*", f"array_compact({failed_checks}) AS failed_checks")
