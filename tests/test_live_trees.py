"""Streaming tests for report trees with new and appended files. All file contents are synthetic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kneepoint.folder import HadoopFolder
from kneepoint.plans import trees
from kneepoint.schema import LATENCY_LOG
from kneepoint.sinks import Output, Table
from kneepoint.sources.tree import ReportTree
from kneepoint.streaming import StreamOptions, logs, operations, results
from kneepoint.streaming.trees import stream_report_tree
from tests.support.compare import assert_matches_sql_definition
from tests.support.rows import (
    SCENARIO_FOLDER,
    node_line,
    read_rows,
    read_tree,
    run_folder_path,
    write_tree,
)
from tests.support.stored import column, read_stored_rows
from tests.support.waiting import wait_for

FIRST = run_folder_path(100)
RETEST = run_folder_path(100, "20250302-100000")
OTHER = run_folder_path(200)
NODE_LOG_PATH = f"{FIRST}/rig-01_sysstat-x.log"


@pytest.fixture
def root(tmp_path) -> Path:
    (tmp_path / "lab [2] + more").mkdir()
    return tmp_path / "lab [2] + more"


def append(path: Path, text: str) -> None:
    with path.open("a") as file:
        file.write(text)


def test_run_state_advances_as_files_are_created_and_appended(spark, root, out):
    def run_stream() -> dict[str, tuple]:
        before = read_tree(root)
        runs_df = stream_report_tree(spark, ReportTree(root), out)
        assert read_tree(root) == before
        columns = [
            "run_state",
            "iops",
            "mean_cpu",
            "node_samples",
            "storage_latency",
            "is_point",
        ]
        return {row[0]: row[1:] for row in runs_df.select("folder", *columns).collect()}

    second_line = node_line(300, cpu=30)
    initial_files = {
        NODE_LOG_PATH: f"CPU NFS\n{node_line(100, cpu=10)}\n{second_line[:2]}",
        f"{FIRST}/{LATENCY_LOG}": "Policy\n",
        f"{OTHER}/totals.html": "",
        f"{RETEST}/totals.html": "t avg 101 0 0 0 1\n",
    }
    write_tree(root, initial_files)
    assert run_stream() == {
        FIRST: ("running", None, 10, 1, None, False),
        OTHER: ("measured", None, None, 0, None, False),
        RETEST: ("measured", 101, None, 0, None, True),
    }

    append(root / NODE_LOG_PATH, f"{second_line[2:]}\n{node_line(0, cpu=99)}\n")
    append(root / FIRST / LATENCY_LOG, "-total- 500us\n-total- 1.5ms\n")
    append(root / OTHER / "totals.html", "t avg 200 0 0 0 3\n")
    append(root / FIRST / "totals.html", "t avg 100 0 0 0 1")
    append(root / RETEST / "result.csv", "iops,1_CPU\n-,7")
    assert run_stream() == {
        FIRST: ("measured", 100, 20, 3, 1, True),
        OTHER: ("measured", 200, None, 0, None, True),
        RETEST: ("reported", None, 7, 0, None, False),
    }
    [summary] = read_stored_rows(spark, out, "summaries")
    assert (summary["points"], summary["cutoff_2ms"], summary["max_iops"]) == (
        2,
        150,
        200,
    )
    ingested_df = spark.read.parquet(f"{out}/arrivals/look-*/node_log_lines")
    assert column(ingested_df, "line_no") == [1, 2, 3, 4]

    paths_before = set(read_tree(out))
    run_stream()
    assert set(read_tree(out)) == paths_before


def test_folder_renames_retract_and_restore_runs(spark, root, out, monkeypatch):
    def run_stream() -> tuple[dict, list]:
        runs = stream_report_tree(spark, ReportTree(root), out).collect()
        peaks = [
            summary["max_iops"] for summary in read_stored_rows(spark, out, "summaries")
        ]
        return {
            run.folder: (run.iops, run.node_samples, run.is_point) for run in runs
        }, peaks

    loads = {FIRST: 100, RETEST: 150}
    write_tree(
        root, {f"{run}/totals.html": f"t avg {n} 0 0 0 1\n" for run, n in loads.items()}
    )
    write_tree(root, {f"{RETEST}/rig-01_sysstat-x.log": f"{node_line(150)}\n"})
    initial_state = {FIRST: (100, 0, False), RETEST: (150, 1, True)}, [150]
    assert run_stream() == initial_state

    original_upsert = Table.upsert

    def fail_on_summary_upsert(table, df, *args, **kwargs):
        if "max_iops" in df.columns:
            raise OSError("the disk is gone")
        return original_upsert(table, df, *args, **kwargs)

    (root / RETEST).rename(root / f"{RETEST}.bad")
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Table, "upsert", fail_on_summary_upsert)
        run_stream()
    assert run_stream() == ({FIRST: (100, 0, True)}, [100])

    (root / SCENARIO_FOLDER).rename(root / f"{SCENARIO_FOLDER}.001")
    assert run_stream() == ({}, [])

    (root / f"{SCENARIO_FOLDER}.001").rename(root / SCENARIO_FOLDER)
    (root / f"{RETEST}.bad").rename(root / RETEST)
    assert run_stream() == initial_state


def test_streaming_exported_tree_matches_sql_on_source_tables(spark, lab, tables, root):
    lines = {
        name: read_rows(lab, name) for name in ("node_log_lines", "latency_log_lines")
    }
    files = [
        row for row in read_rows(lab, "report_files") if row["file_text"] is not None
    ]
    source = tables(**lines, report_files=files, campaigns=read_rows(lab, "campaigns"))
    trees.export_report(spark, source, destination=str(root), level="log")
    tree = ReportTree(
        root, tables={"campaigns": spark.read.parquet(f"{lab}/campaigns.parquet")}
    )
    runs_df = stream_report_tree(
        spark, tree, options=StreamOptions(len(read_tree(root)) - 1)
    )
    assert_matches_sql_definition(runs_df, "stream_report_tree", source)


def test_reads_lines_exactly_once_across_restart_and_defers_partial_line_until_idle(
    spark, root, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    write_tree(root, {NODE_LOG_PATH: f"{node_line(10)}\n 5% 0 0 0 30"})
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(HadoopFolder, "rename", raise_interrupted)
        logs.stream_node_stats(spark, ReportTree(root), out)
    assert column(
        logs.stream_node_stats(spark, ReportTree(root), out), "storage_iops"
    ) == [10]
    os.utime(root / NODE_LOG_PATH, (0, time.time() - 3600))
    assert column(
        logs.stream_node_stats(spark, ReportTree(root), out), "storage_iops"
    ) == [20]


def test_running_stream_ingests_new_result_and_suspends_while_idle(
    spark, root, tmp_path, out
):
    suspend_file = tmp_path / "suspend"
    options = StreamOptions(interval="1 second", suspend_file=str(suspend_file))
    with ThreadPoolExecutor() as pool:
        tree = ReportTree(root)
        future = pool.submit(
            results.stream_latest_points, spark, tree, out, options=options
        )
        try:
            wait_for(lambda: Path(out, "checkpoint").exists() or future.done())
            write_tree(root, {f"{FIRST}/result.csv": "iops,resp_time\n99,1\n"})
            wait_for(
                lambda: Output(spark, out).table("points").exists() or future.done()
            )
        finally:
            suspend_file.touch()
        assert column(future.result(timeout=60), "iops") == [99]
    write_tree(
        root,
        {f"{RETEST}/result.csv": "iops\n101", f"{OTHER}.old/result.csv": "iops\n5"},
    )
    assert column(
        results.stream_latest_points(spark, ReportTree(root), out), "iops"
    ) == [101]


def test_tree_source_rejects_nested_output_and_message_streams(spark, root):
    with pytest.raises(ValueError, match="outside"):
        logs.stream_node_stats(spark, ReportTree(root), str(root / "live"))
    with pytest.raises(ValueError, match="no messages"):
        operations.stream_campaign_status(spark, ReportTree(root))
