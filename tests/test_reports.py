from datetime import datetime

import pytest

from kneepoint.plans import comparisons, reports
from kneepoint.schema import CURVE_KEYS
from kneepoint.sinks import Output, Table
from kneepoint.sources.tree import ReportTree
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    to_records,
)
from tests.support.rows import (
    SCENARIO_FOLDER,
    append_table_file,
    make_campaign,
    make_curve_runs,
    read_rows,
    read_tree,
    make_report_file,
    run,
    run_folder_path,
    write_tree,
)
from tests.support.stored import column, csv_rows, published, read_stored_rows

OTHER_FOLDER = "dedup1_comp1/rand-bs16k-read0"
RESULT_FILES = [
    make_report_file(folder, "result.csv", text)
    for folder, text in {
        run_folder_path(
            200, "20250301-100000"
        ): "resp_time,iops,01_CPU,target_iops\n3,200,80,999",
        run_folder_path(100, "20250301-110000"): "iops,resp_time,02_CPU\n100,1,40",
        run_folder_path("max", "20250301-090000"): "iops,resp_time\n210,50",
        run_folder_path(50, parent=OTHER_FOLDER): "iops,resp_time\n50,9",
        run_folder_path(70, parent="dedup3_comp1/seq-bs4k-read0"): "iops\n70",
    }.items()
]


@pytest.fixture
def stop_at(monkeypatch):
    """Return a helper that fails one commit to a table to simulate an interrupted job."""

    def inject_failure(table: str, after: int = 0) -> None:
        original_commit = Table._commit
        commit_counter = iter(range(after + 1))

        def fail_once(self, *args):
            if (
                self._folder.path.endswith(f"/{table}")
                and next(commit_counter, None) == after
            ):
                raise InterruptedError
            return original_commit(self, *args)

        monkeypatch.setattr(Table, "_commit", fail_once)

    return inject_failure


def test_report_files_contain_union_of_run_columns(spark, tables, out):
    reports.create_report(
        spark, tables(report_files=RESULT_FILES), out, thresholds=[1.5, 10]
    )
    files = {
        path: csv_rows(text) for path, text in published(spark, out, "report").items()
    }
    assert len(files) == 3 * 2 + 2 + 1

    points = files[f"campaign-1/{SCENARIO_FOLDER}/results.csv"]
    assert list(points[0]) == [
        "target_iops",
        "timestamp",
        "resp_time",
        "iops",
        "01_CPU",
        "02_CPU",
    ]
    assert [list(point.values()) for point in points] == [
        ["200", "20250301-100000", "3", "200", "80", ""],
        ["100", "20250301-110000", "1", "100", "", "40"],
    ]
    [summary] = files[f"campaign-1/{SCENARIO_FOLDER}/result_scenario.csv"]
    assert (summary["cutoff_1_5ms"], summary["cutoff_10ms"]) == ("125.0", "")
    assert summary["01_CPU"] == "80"
    rollup = files["campaign-1/dedup1_comp1/result_dedupcomp.csv"]
    assert [row["block_size_kb"] for row in rollup] == ["4", "16"]
    overall = files["campaign-1/results_all.csv"]
    assert [row["max_iops"] for row in overall] == ["200.0", "50.0", "70.0"]


@pytest.mark.parametrize("by_tree", [False, True])
def test_scoped_rerun_preserves_out_of_scope_results(
    spark, tables, out, tmp_path, by_tree
):
    reports.create_report(spark, tables(report_files=RESULT_FILES), out)
    before = published(spark, out, "report")
    retest_file = make_report_file(
        run_folder_path(60, parent=OTHER_FOLDER), "result.csv", "iops\n60"
    )
    if by_tree:
        root = write_tree(
            tmp_path / "tree", {f"{retest_file['folder']}/result.csv": "iops\n60"}
        )
        result_df = reports.create_report(
            spark, ReportTree(f"{root}/{OTHER_FOLDER}"), out
        )
    else:
        source = tables(report_files=[RESULT_FILES[0], retest_file])
        result_df = reports.create_report(spark, source, out, scope=OTHER_FOLDER + "/")
    assert column(result_df, "max_iops") == [60]

    after = published(spark, out, "report")
    assert after.keys() == before.keys()
    assert {
        path.removeprefix("campaign-1/")
        for path in after
        if after[path] != before[path]
    } == {
        f"{OTHER_FOLDER}/results.csv",
        f"{OTHER_FOLDER}/result_scenario.csv",
        "dedup1_comp1/result_dedupcomp.csv",
        "results_all.csv",
    }
    overall = csv_rows(after["campaign-1/results_all.csv"])
    assert [row["max_iops"] for row in overall] == ["200.0", "60.0", "70.0"]
    assert sorted(after) == column(read_stored_rows(spark, out, "report_files"), "path")


def test_initial_scoped_run_writes_nothing_outside_scope(spark, tables, tmp_path):
    source = tables(report_files=RESULT_FILES)
    reports.create_report(spark, source, scope="dedup3_comp1", into=str(tmp_path))
    assert {path.split("/")[1] for path in read_tree(tmp_path)} == {"dedup3_comp1"}
    assert len(read_tree(tmp_path)) == 3


def test_files_of_deleted_curve_are_retired(spark, tables, out, tmp_path):
    for files in (RESULT_FILES, RESULT_FILES[:-1]):
        reports.create_report(
            spark, tables(report_files=files), out, into=str(tmp_path / "tree")
        )
    retired = column(read_stored_rows(spark, out, "report_retired"), "path")
    assert [path.split("/")[1] for path in retired] == ["dedup3_comp1"] * 3
    assert not set(retired) & set(
        column(read_stored_rows(spark, out, "report_files"), "path")
    )


def test_tables_match_full_rebuild_after_retracting_runs(spark, tables, out):
    renamed = {
        run_folder_path(200, "20250302-100000") + ".old": "iops,resp_time\n250,4",
        run_folder_path(300) + "_bad": "iops,resp_time\n300,9",
        run_folder_path(400) + " (2)": "",
        run_folder_path(9, parent="dedup5_comp1/seq-bs4k-read0") + ".old": "iops\n9",
        run_folder_path(500) + ".old/deeper": "iops\n500",
    }
    files = RESULT_FILES + [
        make_report_file(f, "result.csv", text) for f, text in renamed.items()
    ]
    for _ in range(2):
        changes_df = reports.retract_excluded_runs(
            spark, tables(report_files=files), out
        )
        assert sorted(
            map(tuple, changes_df.filter("cutoff_ms = 2").drop(*CURVE_KEYS).collect())
        ) == [
            (2, 1, 0, 1, 1, 0, 9, None, None, None, None, None),
            (2, 3, 1, 1, 3, 2, 300, 200, 9, 3, 150, 150),
        ]
        assert column(read_stored_rows(spark, out, "points"), "iops") == [
            50,
            70,
            100,
            200,
        ]
        assert column(read_stored_rows(spark, out, "summaries"), "max_iops") == [
            50,
            70,
            200,
        ]


def read_report(spark, output_dir: str) -> tuple:
    """Return a stored report's points, summaries and the contents of its listed files."""
    on_disk = published(spark, output_dir, "report")
    listed_paths = column(Output(spark, output_dir).files("report"), "path")
    rows = (
        sorted(map(str, read_stored_rows(spark, output_dir, name)))
        for name in ("points", "summaries")
    )
    return *rows, {path: on_disk[path] for path in listed_paths}


def test_retraction_from_stored_report_matches_rebuild_after_interruptions(
    spark, tables, out, tmp_path, stop_at
):
    retest_file = make_report_file(
        run_folder_path(200, "20250302-100000"), "result.csv", "iops,resp_time\n300,4"
    )
    files = [*RESULT_FILES[:-1], RESULT_FILES[0] | {"campaign_id": 2}]
    excluded = [retest_file, RESULT_FILES[-1]]
    renamed_source = tables(
        report_files=files + [f | {"folder": f["folder"] + ".old"} for f in excluded]
    )
    reports.create_report(
        spark, tables(report_files=files + excluded), out, thresholds=[1.5]
    )
    reports.create_report(
        spark, renamed_source, str(tmp_path / "rebuilt"), thresholds=[1.5]
    )
    rebuilt = read_report(spark, str(tmp_path / "rebuilt"))

    for table in ("report_files", "points"):
        stop_at(table)
        with pytest.raises(InterruptedError):
            reports.retract_excluded_runs(spark, renamed_source, out)
        assert column(read_stored_rows(spark, out, "summaries"), "max_iops") == [
            50,
            200,
            200,
        ]
    reports.retract_excluded_runs(spark, renamed_source, out)
    assert read_report(spark, out) == rebuilt
    assert len(read_stored_rows(spark, out, "report_retired")) == 3
    last_commit_df = spark.read.parquet(Output(spark, out).table("points").paths()[-1])
    assert column(last_commit_df.filter("iops IS NOT NULL"), "iops") == [100, 200]

    before_rerun = read_tree(out)
    rerun_df = reports.retract_excluded_runs(spark, renamed_source, out).filter(
        "cutoff_ms = 1"
    )
    assert column(rerun_df, "max_iops_before") == [70, 300]
    assert read_tree(out) == before_rerun
    reports.create_report(
        spark, renamed_source, out, scope=OTHER_FOLDER, thresholds=[1.5]
    )
    assert read_report(spark, out) == rebuilt


def test_report_type_or_threshold_mismatch_raises_without_modifying_output(
    spark, tables, out
):
    source = tables(report_files=RESULT_FILES, run_results=make_curve_runs((1, 1)))
    reports.create_scenario_report(spark, source, f"{out}/scenarios")
    reports.create_report(spark, source, f"{out}/files")
    before = read_tree(out)
    with pytest.raises(ValueError, match="another kind"):
        reports.retract_excluded_runs(spark, source, f"{out}/scenarios")
    with pytest.raises(ValueError, match="thresholds"):
        reports.create_report(
            spark, source, f"{out}/files", scope=OTHER_FOLDER, thresholds=[9]
        )
    assert read_tree(out) == before


def test_scenario_report_partitions_points_by_condition_and_stores_all_peak_metrics(
    spark, tables, out
):
    nodes = [
        {
            "node": "01",
            "cpu": 80.0,
            "storage_iops": 1.0,
            "cache_hit": None,
            "disk_util": 5.0,
        }
    ]
    runs = make_curve_runs(
        (100, 1), (200, 3), nodes=nodes, breakdown={"disk_latency": 2}
    )
    initial_source = tables(run_results=runs + make_curve_runs((5, 5), campaign_id=2))
    reports.create_scenario_report(spark, initial_source, out)
    reports.create_scenario_report(spark, tables(run_results=runs), out)
    [summary] = read_stored_rows(spark, out, "summaries")
    assert (summary["cutoff_2ms"], summary["breakdown"]["disk_latency"]) == (150, 2)
    assert summary["nodes"] == nodes
    assert column(read_stored_rows(spark, out, "points"), "iops") == [100, 200]
    assert any(
        "compression_ratio=1/scenario=rand-bs4k-read100/" in path
        for path in read_tree(out)
    )


def test_index_page_and_rollup_use_report_sort_order(spark, tables, out):
    names = [
        "rand-bs4k-read100",
        "rand-bs4k-read9",
        "rand-bs16k-read0",
        "seq-bs4k-read0",
    ]
    runs = [
        row
        for name in reversed(names)
        for row in make_curve_runs((1, 1), scenario=name)
    ]
    source = tables(
        run_results=runs, campaigns=[make_campaign(graph_title="R&D <rig>")]
    )
    reports.create_dedupcomp_report(spark, source, out)
    files = published(spark, out, "report")

    rollup = csv_rows(files["campaign-1/dedup1_comp1/result_dedupcomp.csv"])
    assert [row["scenario"] for row in rollup] == names
    assert list(rollup[0])[:2] == ["dedup_ratio", "compression_ratio"]
    page = files["campaign-1/dedup1_comp1/graphlist.html"].decode()
    assert "<title>R&amp;D &lt;rig&gt; - Graph List</title>" in page
    assert (
        sorted(names, key=lambda name: page.index(f'href="{name}/results.xlsx"'))
        == names
    )
    assert "grid-row: 1; grid-column: 2" in page
    assert page.count("</html>") == 1


def test_completed_raw_log_report_is_rebuilt_on_rerun(spark, tables, out):
    def make_totals_file(load: int, latency: int) -> dict:
        return make_report_file(
            run_folder_path(load), "totals.html", f"t avg {load} 0 0 0 {latency}"
        )

    source = tables(
        report_files=[
            make_totals_file(100, 1),
            make_report_file(run_folder_path(5), "totals.html", ""),
        ]
    )
    [first] = (
        reports.report_from_raw_logs(spark, source, out).drop(*CURVE_KEYS).collect()
    )
    assert first == (2, 1, None, None, None, None, 100, 1, None, None, None)
    append_table_file(source, "report_files", [make_totals_file(200, 3)])
    [second] = reports.report_from_raw_logs(
        spark, source, out, thresholds=[1.5]
    ).collect()
    assert (second.runs, second.cutoff_1_5ms, second.max_iops) == (3, 125, 200)


def test_incremental_refresh_matches_full_rebuild(spark, awkward, tables, out, stop_at):
    runs = read_rows(awkward, "run_results")
    initial_runs = [row for row in runs if row["loaded_at"] <= datetime(2025, 3, 1)]
    reports.refresh_changed_reports(spark, tables(run_results=initial_runs), out)
    stop_at("summaries", after=1)
    with pytest.raises(InterruptedError):
        reports.refresh_changed_reports(spark, awkward, out, deliveries_per_step=3)
    history_df = reports.refresh_changed_reports(spark, awkward, out)
    assert_matches_sql_definition(history_df, "refresh_changed_reports", awkward)

    sorted_history = sorted(
        read_stored_rows(spark, out, "history"), key=lambda row: row["load_month"]
    )
    latest_by_curve = {
        tuple(row[key] for key in CURVE_KEYS): row for row in sorted_history
    }
    assert_same_rows(
        read_stored_rows(spark, out, "summaries"), list(latest_by_curve.values())
    )
    paths_before = set(read_tree(out))
    reports.refresh_changed_reports(spark, awkward, out)
    assert set(read_tree(out)) == paths_before


def test_late_arriving_rows_propagate_to_later_batches_across_restart(
    spark, tables, out, stop_at
):
    runs = [run(month, month, loaded_at=datetime(2025, month, 1)) for month in (1, 2)]
    reports.refresh_changed_reports(spark, tables(run_results=runs), out)
    updated_source = tables(
        run_results=[*runs, run(9, 9, loaded_at=datetime(2025, 1, 2))]
    )
    stop_at("points", after=1)
    with pytest.raises(InterruptedError):
        reports.refresh_changed_reports(
            spark, updated_source, out, deliveries_per_step=1
        )
    assert column(
        reports.refresh_changed_reports(spark, updated_source, out), "points"
    ) == [2, 3]
    assert column(read_stored_rows(spark, out, "summaries"), "points") == [3]


def test_compares_requested_campaigns(spark, tables, out):
    runs = make_curve_runs((0, 0), (100, 2)) + make_curve_runs(
        (0, 0), (300, 2), campaign_id=7
    )
    runs += make_curve_runs((5, 5), scenario="seq-bs4k-read0")
    request = {"campaigns": [7, 1], "legends": ["new", "old"], "colors": ["teal"]}
    source = tables(run_results=runs)
    rows = comparisons.compare_campaigns(
        spark, source, out, thresholds=[1], **request
    ).collect()
    assert {row.legend: (row.cutoff_iops, row.ratio_to_baseline) for row in rows} == {
        "new": (150, 1),
        "old": (50, 1 / 3),
    }
    files = published(spark, out, "compared")
    points = csv_rows(files.pop(f"comparison-1/{SCENARIO_FOLDER}/points.csv"))
    assert [point["color"] for point in points] == ["teal", "teal", "red", "red"]
    [cutoffs] = map(csv_rows, files.values())
    assert [(row["legend"], row["cutoff_iops"]) for row in cutoffs] == [
        ("new", "150.0"),
        ("old", "50.0"),
    ]


def test_rejects_comparisons_with_mismatched_campaigns_and_legends(spark, tables, out):
    with pytest.raises(ValueError, match="do not pair up"):
        comparisons.compare_campaigns(
            spark, tables(), campaigns=[1, 2], legends=["only"]
        )
    entries = [{"comparison_id": 4, "slot": 1, "campaign_id": 1, "legend": None}]
    source = tables(comparison_entries=entries, run_results=make_curve_runs((1, 1)))
    assert to_records(comparisons.create_comparison_report(spark, source, out)) == []
    assert read_stored_rows(spark, out, "refused") == entries


def test_comparison_index_has_a_title_and_links_to_charts_only(spark, tables, out):
    entries = [
        {"comparison_id": 4, "slot": n, "campaign_id": 1, "legend": "a"} for n in (1, 2)
    ]
    source = tables(comparison_entries=entries, run_results=make_curve_runs((1, 1)))
    comparisons.comparison_chart_series(spark, source, out, title="Old & new")
    page = published(spark, out, "comparisons")[
        "comparison-4/dedup1_comp1/graphlist.html"
    ].decode()
    assert (page.count("<iframe"), page.count("href="), page.count("results.html")) == (
        1,
        1,
        2,
    )
    assert "<title>Old &amp; new - Graph List</title>" in page
