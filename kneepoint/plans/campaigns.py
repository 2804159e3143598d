"""Jobs that plan campaigns and resume them after an interruption."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kneepoint.operators import planning
from kneepoint.schema import CONDITION_KEYS
from kneepoint.settings import SamplingRules
from kneepoint.sinks import Output
from kneepoint.sources import Source, read_table
from kneepoint.sources.patterns import parse_pattern_lines

_RETEST_COLUMNS = [*CONDITION_KEYS, "target_iops", "rebuild"]


def init_test_matrix(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    dedup_ratios: Sequence[int] | None = None,
    compression_ratios: Sequence[int] | None = None,
) -> DataFrame:
    """Expand each campaign's settings into an ordered list of test conditions.

    Ratio lists given here override the settings. Overwrites the ``plan`` table.
    """
    campaigns = read_table(spark, source, "campaigns")
    matrix = planning.campaign_matrix(campaigns, dedup_ratios, compression_ratios)
    return Output(spark, output_dir).store("plan", matrix)


def file_mode_plan(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the hand-written retest lists, flagging points that need new test data.

    Overwrites the tables ``work_list``, numbered in file order, and ``quarantine``, which keeps the
    text of the invalid lines. A ``ReportTree`` source reads the lists from their CSV files.
    """
    output = Output(spark, output_dir)
    lines = parse_pattern_lines(read_table(spark, source, "pattern_files"))
    line_columns = ["campaign_id", "row_no", "is_valid"]
    valid = (
        lines.filter("is_valid")
        .select(*line_columns, *_RETEST_COLUMNS)
        .sortWithinPartitions(line_columns)
    )
    valid = output.store("work_list", valid)
    invalid = output.store(
        "quarantine", lines.filter("NOT is_valid").select(*line_columns, "line")
    )
    return valid.unionByName(invalid.drop("line"), allowMissingColumns=True)


def remaining_work(
    spark: SparkSession,
    source: Source,
    *,
    tests_per_item: int = SamplingRules.min_tests,
) -> DataFrame:
    """Return planned conditions without a valid result, with the test time until each finishes."""
    campaigns = read_table(spark, source, "campaigns")
    runs = read_table(spark, source, "run_results")
    return planning.unfinished_items(campaigns, runs, tests_per_item)


def resume_campaigns(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return each interrupted campaign's pending work, in the mode of its last checkpoint.

    ``target_iops`` is null where a full sweep is required. Overwrites the tables ``work_list`` and
    ``no_checkpoint``, which lists the campaigns that cannot be resumed.
    """
    output = Output(spark, output_dir)
    _report_missing_checkpoints(source, output)
    pending_work = _get_pending_matrix_work(spark, source).unionByName(
        _get_pending_list_work(spark, source), allowMissingColumns=True
    )
    columns = [
        "campaign_id",
        "resume_no",
        "test_mode",
        *_RETEST_COLUMNS,
        "checkpoint_id",
    ]
    return output.store("work_list", pending_work.select(columns))


def resume_matrix_campaign(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`resume_campaigns`, but only for campaigns interrupted in their test matrix."""
    output = Output(spark, output_dir)
    _report_missing_checkpoints(source, output)
    columns = ["campaign_id", "item_no", "resume_no", *CONDITION_KEYS, "checkpoint_id"]
    return output.store(
        "work_list", _get_pending_matrix_work(spark, source).select(columns)
    )


def resume_file_campaign(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`resume_campaigns`, but only for campaigns interrupted in a retest list."""
    columns = ["campaign_id", "row_no", "resume_no", *_RETEST_COLUMNS, "checkpoint_id"]
    return Output(spark, output_dir).store(
        "work_list", _get_pending_list_work(spark, source).select(columns)
    )


def _get_pending_matrix_work(spark: SparkSession, source: Source) -> DataFrame:
    matrix = planning.campaign_matrix(read_table(spark, source, "campaigns"))
    return planning.resume_matrix(matrix, read_table(spark, source, "checkpoints"))


def _get_pending_list_work(spark: SparkSession, source: Source) -> DataFrame:
    lines = parse_pattern_lines(read_table(spark, source, "pattern_files"))
    return planning.resume_list(lines, read_table(spark, source, "checkpoints"))


def _report_missing_checkpoints(source: Source, output: Output) -> None:
    campaigns = read_table(output.spark, source, "campaigns").select("campaign_id")
    checkpointed = (
        read_table(output.spark, source, "checkpoints").select("campaign_id").distinct()
    )
    output.table("no_checkpoint").replace(
        campaigns.join(checkpointed, "campaign_id", "left_anti")
    )
