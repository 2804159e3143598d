"""Test that micro-batch cost scales with the batch's input, not with the stream's history."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from kneepoint.schema import LATENCY_LOG
from kneepoint.sinks import CAMPAIGN_RANGE, Output, Table
from kneepoint.streaming import StreamOptions, logs, operations, results
from kneepoint.streaming.runner import StreamingJob
from kneepoint.streaming.totals import TimePartitionedTable, IncrementalAggregator
from tests.support.plans import count_scanned_files, get_pushed_filters
from tests.support.rows import (
    append_table_file,
    make_curve_runs,
    log_lines,
    at_minute,
    node_line,
    read_tree,
    run,
    run_folder_path,
)
from tests.support.stored import column, read_stored_rows

NODE_LINES = log_lines(
    run_folder_path(1), "n-01_sysstat-x.log", [node_line(n + 1) for n in range(660)]
)
LATENCY_LINES = log_lines(run_folder_path(1), LATENCY_LOG, ["-total- 9ms"] * 660)


def make_line_batch(lines: list[dict], batch_id: int) -> list[dict]:
    """Return one minute of lines starting mid-minute, plus two overlapping the previous batch."""
    return lines[60 * batch_id + 28 : 60 * batch_id + 90]


def make_message_batch(batch_id: int) -> list[dict]:
    message = {"campaign_id": 1, "sent_at": at_minute(0), "message_type": "REPORT"}
    return [
        message | {"message_id": message_id} for message_id in (batch_id, batch_id + 1)
    ]


def make_run_batch(batch_id: int) -> list[dict]:
    return [
        run(1, 1, run_id=n, started_at=at_minute(30 * n))
        for n in (batch_id, batch_id + 1)
    ]


@pytest.fixture
def opened_per_batch(monkeypatch, out):
    """Record how many files each micro-batch scans in the job's own tables after pruning."""
    scan_counts = []
    original_write = DataFrameWriter.parquet
    original_run = StreamingJob.run

    def counting_write(writer, *args, **kwargs):
        scan_counts[-1] += count_scanned_files(writer._df, below=out)
        original_write(writer, *args, **kwargs)

    def counting_run(stream, df, mode, write_batch, result):
        return original_run(
            stream,
            df,
            mode,
            lambda *args: (scan_counts.append(0), write_batch(*args)),
            result,
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", counting_write)
    monkeypatch.setattr(StreamingJob, "run", counting_run)
    return scan_counts


@pytest.mark.parametrize(
    ("job", "figure", "total", "most_files"),
    [
        (logs.stream_node_stats, "active_samples", 602, 3),
        (logs.stream_latency_with_node_load, "storage_latency", 602 * 9, 1),
        (operations.stream_test_sessions, "runs", 11, 3),
        (operations.stream_campaign_status, "reports", 11, 0),
    ],
)
def test_scanned_file_count_is_constant_after_first_batch(
    spark, tmp_path, out, opened_per_batch, job, figure, total, most_files
):
    for batch_id in range(10):
        append_table_file(
            tmp_path, "node_log_lines", make_line_batch(NODE_LINES, batch_id)
        )
        append_table_file(
            tmp_path, "latency_log_lines", make_line_batch(LATENCY_LINES, batch_id)
        )
        append_table_file(tmp_path, "messages", make_message_batch(batch_id))
        append_table_file(tmp_path, "run_results", make_run_batch(batch_id))
    result_df = job(spark, tmp_path, out, options=StreamOptions(files_per_batch=1))
    assert sum(column(result_df, figure)) == total
    assert opened_per_batch[1:] == [most_files] * 9


def test_late_line_does_not_scan_partial_aggregates_of_intervening_days(
    spark, tmp_path, out, opened_per_batch
):
    def make_line(line_no: int, day: int) -> dict:
        return NODE_LINES[line_no - 1] | {"logged_at": at_minute(24 * 60 * day)}

    on_time_batches = [
        [make_line(1, 0)],
        [make_line(10, 4)],
        [make_line(20, 8)],
        [make_line(30, 12)],
    ]
    late_and_duplicate_batch = [make_line(40, 13), make_line(3, 0), make_line(1, 0)]
    intervening_day_batch = [make_line(50, 14), make_line(22, 8)]
    for batch in (*on_time_batches, late_and_duplicate_batch, intervening_day_batch):
        append_table_file(tmp_path, "node_log_lines", batch)
    stats_df = logs.stream_node_stats(
        spark, tmp_path, out, options=StreamOptions(files_per_batch=1)
    )
    assert column(stats_df, "storage_iops") == [2, 10, 21, 30, 40, 50]
    # A late line's day is scanned twice (bitmap and sums), in addition to the two new files.
    assert opened_per_batch == [1, 1, 1, 1, 4, 4]


def test_multi_year_backfill_uses_few_partitions_without_data_loss(spark, out):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2025-03-09 02:30:00' - make_dt_interval(0, id * id) AS at"
    )
    df = spark.range(296).selectExpr(timestamp_expr, "id")
    table = TimePartitionedTable(Output(spark, out), "rows", "at")
    table.append(df, df.select("at"), "backlog")
    all_rows_df = table.matching(df.select("at"))
    assert column(all_rows_df, "id") == list(range(296))
    assert count_scanned_files(all_rows_df, below=out) <= 18
    boundary_df = table.matching(df.filter("id IN (0, 295)").select("at"))
    assert (column(boundary_df, "id"), count_scanned_files(boundary_df, below=out)) == (
        [0, 295],
        2,
    )
    assert table.matching(df.select("at").filter("false")).isEmpty()


def test_stores_one_partial_aggregate_per_minute_and_bitmap_word(spark, tmp_path, out):
    for batch in (NODE_LINES[::2], NODE_LINES, NODE_LINES[::-1]):
        append_table_file(tmp_path, "node_log_lines", batch)
        stats_df = logs.stream_node_stats(spark, tmp_path, out)
    assert column(stats_df, "storage_iops") == [
        30,
        *(60 * n + 29.5 for n in range(1, 11)),
        660,
    ]
    partials = read_stored_rows(spark, out, "partials")
    assert len(partials) <= 2 * (12 + 660 // 64)
    assert sum((row["seen"] % 2**64).bit_count() for row in partials) == 660


def test_updating_one_campaign_does_not_rewrite_others(spark, tmp_path, out):
    runs = [
        row
        for n in range(300)
        for row in make_curve_runs((1, 1), (2, 3), campaign_id=n)
    ]
    append_table_file(tmp_path, "run_results", runs)
    results.stream_live_cutoffs(spark, tmp_path, out)
    files_before = {
        path: content for path, content in read_tree(out).items() if "commit=" in path
    }
    append_table_file(tmp_path, "run_results", [run(3, 9, 5, campaign_id=150)])
    summaries_df = results.stream_live_cutoffs(spark, tmp_path, out)
    assert column(summaries_df, "max_iops") == [2] * 299 + [9]

    assert files_before.items() <= read_tree(out).items()
    for table_name in ("targets", "summaries"):
        last_commit_df = spark.read.parquet(
            Output(spark, out).table(table_name).paths()[-1]
        )
        assert column(last_commit_df, "campaign_id") == [150]


def test_periodic_compaction_bounds_scanned_file_count(
    spark, tmp_path, out, opened_per_batch
):
    for batch_id in range(5):
        retest = run(
            1, 100 - batch_id, 1, run_id=batch_id, started_at=at_minute(batch_id)
        )
        append_table_file(tmp_path, "run_results", [retest])
    options = StreamOptions(files_per_batch=1, compact_after=2)
    summaries_df = results.stream_live_cutoffs(spark, tmp_path, out, options=options)
    assert column(summaries_df, "max_iops") == [96]
    assert opened_per_batch[1:3] == opened_per_batch[3:]
    assert len(Output(spark, out).table("targets").paths()) == 1


def test_failure_between_compactions_causes_no_data_loss_or_duplicates(
    spark, tmp_path, out, monkeypatch
):
    for batch_id in range(2):
        append_table_file(
            tmp_path,
            "run_results",
            [run(batch_id + 1, batch_id + 1, 1, run_id=batch_id)],
        )
    options = StreamOptions(files_per_batch=1, compact_after=1)
    original_compact, compacted = Table.compact, []

    def compact_once_then_fail(table: Table) -> None:
        if compacted:
            raise OSError("the disk is gone")
        compacted.append(original_compact(table))

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "compact", compact_once_then_fail)
        results.stream_live_cutoffs(spark, tmp_path, out, options=options)
    summaries_df = results.stream_live_cutoffs(spark, tmp_path, out, options=options)
    assert column(summaries_df, "points") == column(summaries_df, "max_iops") == [2]
    assert len(read_stored_rows(spark, out, "targets")) == 2


def test_lookup_pushes_down_campaign_filter_to_sorted_files(spark, out):
    df = spark.range(300).selectExpr("299 - id AS campaign_id", "id AS value")
    table = (
        Output(spark, out).table("rows", ["campaign_id"], [CAMPAIGN_RANGE]).replace(df)
    )
    matched_df = table.read_matching(
        df.select("campaign_id").filter("campaign_id IN (150, 152)")
    )
    assert column(matched_df, "value") == [147, 149]
    assert count_scanned_files(matched_df, below=out) == 1
    assert "GreaterThanOrEqual(campaign_id,150)" in get_pushed_filters(matched_df)
    partition_rows = spark.read.parquet(
        f"{table.paths()[0]}/{CAMPAIGN_RANGE}=1"
    ).collect()
    assert [row.campaign_id for row in partition_rows] == list(range(100, 200))
    assert table.read_matching(df.select("campaign_id").filter("false")).isEmpty()


def test_aggregator_derives_grouping_columns_missing_from_input(spark, out):
    stream = StreamingJob(spark, {}, out, StreamOptions())
    derived = {"node": "upper(file_name)", "began": "TIMESTAMP_NTZ '2024-01-01'"}
    aggregator = IncrementalAggregator(
        stream, "sums", [*derived], "began", {"n": ("sum", "line_no")}, derived=derived
    )
    for tag, (start, end) in {"early": (0, 100), "overlapping": (50, 200)}.items():
        lines_df = spark.range(start, end).selectExpr(
            "chr(97 + id % 2) AS file_name", "id AS line_no"
        )
        groups_df = aggregator.add(lines_df, tag)
    assert dict(aggregator.of(groups_df).select("node", "n").collect()) == {
        "A": 9900,
        "B": 10000,
    }
