"""Jobs that track sweep progress and plan target loads."""

from pyspark.sql import DataFrame, SparkSession

from kneepoint.functions.numeric import round_load
from kneepoint.operators import attempts, planning, sampling
from kneepoint.operators.points import deduplicate_runs
from kneepoint.settings import SamplingRules
from kneepoint.sinks import Output
from kneepoint.sources import Source, read_table


def auto_mode_replay(
    spark: SparkSession, source: Source, *, rules: SamplingRules = SamplingRules()
) -> DataFrame:
    """Replay each adaptive sweep, returning the target load, phase and matching run per step."""
    results = sampling.adaptive_results(read_table(spark, source, "run_results"))
    return sampling.trace_steps(sampling.trace_sweeps(results, rules))


def auto_mode_next_target(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    rules: SamplingRules = SamplingRules(),
) -> DataFrame:
    """Return the next target load for each adaptive sweep, or mark the sweep as finished.

    Overwrites the ``work_list`` table.
    """
    results = sampling.adaptive_results(read_table(spark, source, "run_results"))
    return Output(spark, output_dir).store(
        "work_list", sampling.next_targets(results, rules)
    )


def seed_targets(
    spark: SparkSession, source: Source, *, rules: SamplingRules = SamplingRules()
) -> DataFrame:
    """Derive rounded targets from each unthrottled run: at, above and at half of its load."""
    unthrottled = read_table(spark, source, "run_results").filter(
        "target_iops = 'max' AND iops > 0"
    )
    return (
        deduplicate_runs(unthrottled, "iops")
        .selectExpr("*", f"{round_load('iops')} AS at_max")
        .selectExpr(
            "*",
            f"nullif({sampling.overshoot_load('at_max', rules)}, at_max) AS above_max",
            f"{sampling.half_load('at_max', rules)} AS first_half",
        )
    )


def descent_stop(
    spark: SparkSession, source: Source, *, rules: SamplingRules = SamplingRules()
) -> DataFrame:
    """Return the stopping point and stop reason of each adaptive sweep's load-halving phase."""
    results = sampling.adaptive_results(read_table(spark, source, "run_results"))
    return sampling.descent_stops(results, rules)


def largest_curve_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find each sweep's largest latency gap and load gap, and the load that would split each."""
    return sampling.widest_gaps(read_table(spark, source, "run_results"))


def incremental_mode_plan(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Plan the loads for each fixed-step sweep, from the start value to just above its maximum.

    Overwrites the ``work_list`` table, and ``no_maximum`` with the sweeps that cannot be planned.
    """
    output = Output(spark, output_dir)
    runs = read_table(spark, source, "run_results")
    output.table("no_maximum").replace(planning.sweeps_without_maximum(runs))
    plan = planning.fixed_step_plan(runs, read_table(spark, source, "campaigns"))
    return output.store("work_list", plan)


def retry_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count attempts and failures per tested load, and identify where retries were exhausted."""
    runs = read_table(spark, source, "run_results")
    return attempts.classify_retry_outcomes(
        runs, read_table(spark, source, "campaigns")
    )


def sweep_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sweep's cumulative test count, loads covered and maximum load after each run."""
    return attempts.compute_cumulative_progress(
        read_table(spark, source, "run_results")
    )
