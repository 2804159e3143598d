"""Test streaming jobs with multiple micro-batches, out-of-order input and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest

from kneepoint.jobs import discover_jobs
from kneepoint.schema import TABLE_SCHEMAS
from kneepoint.sinks import Table
from kneepoint.streaming import StreamOptions, logs, results
from tests.support.compare import assert_matches_sql_definition
from tests.support.rows import (
    append_table_file,
    log_lines,
    at_minute,
    node_line,
    make_report_file,
    run_folder_path,
)
from tests.support.stored import column
from tests.support.waiting import wait_for

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STATIC_TABLES = ("campaigns", "channels")


@pytest.fixture
def after_next_commit(monkeypatch):
    """Return a function that registers a callback to run once after the next table commit."""

    def register_callback(callback) -> None:
        original_commit = Table._commit

        def commit_with_callback(*args):
            monkeypatch.setattr(Table, "_commit", original_commit)
            table = original_commit(*args)
            callback()
            return table

        monkeypatch.setattr(Table, "_commit", commit_with_callback)

    return register_callback


def simulate_crash() -> None:
    raise RuntimeError("lost before the batch was recorded as done")


@pytest.mark.parametrize("interval", [None, "1 second"])
def test_stream_suspends_between_batches_and_resumes(
    spark, tmp_path, out, after_next_commit, interval
):
    for target in (1, 2, 3):
        result_file = make_report_file(run_folder_path(target), "result.csv", "iops\n5")
        append_table_file(tmp_path, "report_files", [result_file])
    suspend_file = Path(tmp_path / "suspend")
    after_next_commit(suspend_file.touch)
    options = StreamOptions(
        files_per_batch=1, interval=interval, suspend_file=str(suspend_file)
    )
    partial_counts_df = results.stream_result_ingest(
        spark, tmp_path, out, options=options
    )
    assert column(partial_counts_df, "files") == [1]
    assert column(results.stream_result_ingest(spark, tmp_path, out), "files") == [3]


def test_idle_stream_stops_within_trigger_interval_and_resumes_without_duplicates(
    spark, tmp_path, out
):
    append_table_file(
        tmp_path,
        "report_files",
        [make_report_file(run_folder_path(1), "result.csv", "iops\n5")],
    )
    suspend_file = tmp_path / "suspend"
    options = StreamOptions(interval="4 seconds", suspend_file=str(suspend_file))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            results.stream_result_ingest, spark, tmp_path, out, options=options
        )
        wait_for(
            lambda: Path(out, "checkpoint", "commits", "0").exists() or future.done()
        )
        suspend_file.touch()
        requested_at = time.monotonic()
        wait_for(lambda: not spark.streams.active)
        assert time.monotonic() - requested_at < 4
        assert column(future.result(), "files") == [1]
    append_table_file(
        tmp_path,
        "report_files",
        [make_report_file(run_folder_path(2), "result.csv", "iops\n5")],
    )
    assert column(results.stream_result_ingest(spark, tmp_path, out), "files") == [2]


def test_late_line_is_aggregated_without_state_store(spark, tmp_path, out):
    lines = log_lines(
        run_folder_path(1), "n-01_sysstat-x.log", [node_line(n) for n in (10, 99, 30)]
    )
    latest_line = lines[1] | {"logged_at": at_minute(13 * 24 * 60)}
    for batch in ([lines[0], latest_line], [lines[2], lines[0]]):
        append_table_file(tmp_path, "node_log_lines", batch)
        stats_df = logs.stream_node_stats(spark, tmp_path, out)
    assert sorted(stats_df.select("storage_iops", "active_samples").collect()) == [
        (20, 2),
        (99, 1),
    ]
    assert sorted(file.split("/")[-3] for file in stats_df.inputFiles()) == [
        "commit=1",
        "commit=2",
    ]
    assert not Path(out, "checkpoint", "state").exists()


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    assert results.stream_live_cutoffs(spark, tmp_path).collect() == []


def test_stream_accepts_streaming_dataframes_as_source(spark, awkward):
    runs_df = spark.readStream.schema(TABLE_SCHEMAS["run_results"]).parquet(
        f"{awkward}/run_results.parquet"
    )
    points_df = results.stream_latest_points(spark, {"run_results": runs_df})
    assert_matches_sql_definition(points_df, "stream_latest_points", awkward)
