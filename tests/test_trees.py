import io
import zipfile

import pytest

from kneepoint.plans import campaigns, curves, ingest, reports, trees
from kneepoint.schema import LATENCY_LOG
from kneepoint.session import default_settings
from kneepoint.sinks import Output
from kneepoint.sources.lines import read_lines
from kneepoint.sources.tree import ReportTree
from tests.support.compare import assert_same_rows, to_records
from tests.support.rows import (
    SCENARIO_FOLDER,
    START,
    make_campaign,
    log_lines,
    node_line,
    read_rows,
    read_tree,
    make_report_file,
    run_folder_path,
    write_tree,
)
from tests.support.stored import column, published, read_stored_rows

FOLDER = run_folder_path(200)

# Synthetic report tree, including an empty result file and placeholder image bytes.
BINARY_CONTENT = b"\x89PNG\xff\x00"
TREE_FILES = {
    "settings.json": '# Hall 2\n{\n  # seconds\n  "test_warmup": 1, "graph_title": "#2"\n}',
    f"{FOLDER}/totals.html": "<pre>\n10:05:00 avg 199.5 0.78 4096 100 1.25\n",
    f"{FOLDER}/result.csv": "iops,resp_time\n199.5,1.25\n",
    f"{FOLDER}/rig-01_sysstat-x.log": f"CPU NFS\n{node_line(100)}\r\n\n{node_line(300)}",
    f"{FOLDER}/{LATENCY_LOG}": "Policy\n------\n-total- 500us\n-total- 1.5ms\n",
    f"{run_folder_path(300)}/result.csv": "",
    f"{run_folder_path(50, parent='dedup1_comp1/seq-bs4k-read0')}/result.csv": "iops\n50",
    f"{run_folder_path(70, parent='dedup3_comp1/seq-bs4k-read0')}/result.csv": "iops\n70",
    f"{SCENARIO_FOLDER}/results.png": BINARY_CONTENT,
}


@pytest.fixture
def root(tmp_path) -> str:
    return write_tree(tmp_path / "my tree", TREE_FILES)


def test_assembles_run_results_from_raw_output(spark, root):
    [row] = ingest.assemble_run_results(spark, ReportTree(root)).collect()
    assert (row.campaign_id, row.folder, row.iops) == (1, FOLDER, 199.5)
    assert (row.storage_latency, row.total_storage_iops) == (1, 200)


def test_sample_timestamps_are_offset_from_run_start(spark, root):
    samples = (
        ingest.parse_node_samples(spark, ReportTree(root)).orderBy("line_no").collect()
    )
    assert [(s.line_no, (s.logged_at - START).seconds) for s in samples] == [
        (2, 0),
        (4, 1),
    ]


def test_empty_result_files_are_flagged_as_no_data(spark, root):
    statuses = column(ingest.ingest_result_tree(spark, ReportTree(root)), "status")
    assert statuses == ["loaded", "loaded", "loaded", "no_data"]


def test_tree_settings_override_defaults(spark, root):
    [settings] = ReportTree(root).table(spark, "campaigns").collect()
    assert (settings.test_warmup, settings.graph_title) == (1, "#2")
    assert (settings.max_retry, settings.cutoff_latency) == (3, [1, 2, 3, 4])
    assert settings.scenario_list == []


def test_report_accepts_root_ratio_or_scenario_folder(spark, root):
    source = ReportTree(root, f"{root}/dedup1_comp1/", f"{root}/{SCENARIO_FOLDER}")
    assert column(reports.create_report(spark, source), "campaign_id") == [
        1,
        1,
        1,
        2,
        2,
        3,
    ]


def test_exported_trees_get_distinct_campaign_ids_and_include_raw_runs(spark, tmp_path):
    old_root = write_tree(
        tmp_path / "old", {f"campaign-1/{FOLDER}/result.csv": "iops\n1"}
    )
    new_root = write_tree(
        tmp_path / "new", {f"campaign-1/{FOLDER}/totals.html": "10:05:00 avg 2"}
    )
    points_df = curves.clean_curve_points(spark, ReportTree(old_root, new_root))
    assert sorted(points_df.select("campaign_id", "iops").collect()) == [(1, 1), (2, 2)]
    write_tree(tmp_path / "new", {"campaign-2/settings.json": "{}"})
    with pytest.raises(ValueError, match="several campaigns"):
        ReportTree(new_root, old_root).table(spark, "campaigns")


def test_reads_retest_list_from_explicit_path(spark, root, tmp_path):
    text = "dedup_ratio,compression_ratio,scenario,iops\n1,1,rand_bs4k_read0,0\n"
    path = (
        write_tree(tmp_path / "lists", {"list.csv": text, "retest.csv": ""})
        + "/list.csv"
    )
    for tree in (ReportTree(path), ReportTree(root, retest_list=path)):
        plan_df = campaigns.file_mode_plan(spark, tree).select(
            "scenario", "target_iops"
        )
        assert plan_df.collect() == [("rand-bs4k-read0", "max")]


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = [f"{'é\r' * (i % 23)}{'%' * (i % 2)}" for i in range(200)]
    files = {
        "a b/+100%.log": "\n".join(lines),
        "b.log": "only\n",
        "b.txt": "no",
        "c.log": "",
    }
    root = f"file:{write_tree(tmp_path / '{odd} [name]', files)}"
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "48"}):
        lines_df = read_lines(spark, root, [""], "*.log", "%").drop("modified_us")
        plan = lines_df._jdf.queryExecution().sparkPlan().toString()
        assert sorted(lines_df.collect()) == [
            *(
                ("a b/+100%.log", i + 1, line, i // 2, i < 199)
                for i, line in enumerate(lines)
            ),
            ("b.log", 1, "only", 0, True),
        ]
    assert "FileScan text" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_report_from_exported_tree_matches_report_from_tables(spark, lab, tmp_path):
    trees.export_result_tree(spark, lab, tree_dir=str(tmp_path))
    tree_report_df = reports.create_report(spark, ReportTree(tmp_path)).drop(
        "target_at_max_iops"
    )
    table_report_df = reports.create_scenario_report(spark, lab)
    assert_same_rows(tree_report_df, table_report_df.select(tree_report_df.columns))


def test_cleanup_failed_runs_is_idempotent(spark, awkward, out, tmp_path):
    dry_run_rows = to_records(
        trees.cleanup_failed_runs(spark, awkward, out, dry_run=True)
    )
    assert read_tree(tmp_path) == {}
    assert_same_rows(trees.cleanup_failed_runs(spark, awkward, out), dry_run_rows)
    cleaned_df = Output(spark, out).table("report_files").read()
    removed_count = len(read_rows(awkward, "report_files")) - cleaned_df.count()
    assert removed_count == sum(column(dry_run_rows, "files")) > 0
    assert trees.cleanup_failed_runs(
        spark, {"report_files": cleaned_df}, dry_run=True
    ).isEmpty()


def test_rotation_fills_generation_gaps_and_is_idempotent_per_retest(
    spark, tables, out
):
    exhausted_folder = "dedup1_comp1/seq-bs4k-read0"
    unchanged_folders = [
        "",
        f"{SCENARIO_FOLDER}.001",
        f"{SCENARIO_FOLDER}.003/x",
        exhausted_folder,
    ]
    unchanged_folders += [
        f"{exhausted_folder}.{generation:03}" for generation in range(1, 1000)
    ]
    files = [
        make_report_file(folder, "f", folder) for folder in [FOLDER, *unchanged_folders]
    ]
    source = tables(report_files=files, campaigns=[make_campaign()])
    trees.retest_rotate_generations(spark, source, out, retest="spring")
    rotated_files = read_stored_rows(spark, out, "report_files")
    rotated_folder = FOLDER.replace(SCENARIO_FOLDER, f"{SCENARIO_FOLDER}.002")
    assert_same_rows(rotated_files, [files[0] | {"folder": rotated_folder}, *files[1:]])

    rerun_source = tables(
        report_files=[*rotated_files, files[0]], campaigns=[make_campaign()]
    )
    trees.retest_rotate_generations(spark, rerun_source, out, retest="spring")
    assert_same_rows(read_stored_rows(spark, out, "report_files"), rotated_files)

    next_retest_df = trees.retest_rotate_generations(spark, rerun_source, out)
    assert column(next_retest_df.filter("moved"), "generation") == [4]


def test_exports_each_tier_with_deduplicated_ordered_log_lines(spark, tables, out):
    lines = log_lines(FOLDER, "rig-01_sysstat-M.log", ["first", None, "third"])
    files = [
        make_report_file("", "results_all.csv", "all"),
        make_report_file(FOLDER, "notes.txt", "no"),
    ]
    source = tables(report_files=files, node_log_lines=lines[::-1] * 2)
    trees.export_report_tiers(spark, source, out)
    summary_files = {"campaign-1/results_all.csv": b"all"}
    log_files = {f"campaign-1/{FOLDER}/rig-01_sysstat-M.log": b"first\n\nthird\n"}
    assert published(spark, out, "summary") == summary_files
    assert published(spark, out, "log") == summary_files | log_files


def test_export_overwrites_existing_archive_and_preserves_binary_files(
    spark, root, tmp_path
):
    files_before = read_tree(root)
    destination = write_tree(tmp_path / "archives", {"campaign-1.zip": "earlier"})
    trees.export_report(spark, ReportTree(root), destination=destination, archive=True)
    archive = zipfile.ZipFile(io.BytesIO(read_tree(destination)["campaign-1.zip"]))
    assert {name: archive.read(name) for name in archive.namelist()} == {
        f"{SCENARIO_FOLDER}/results.png": BINARY_CONTENT
    }
    assert read_tree(root) == files_before


def test_export_rejects_unknown_level(spark, root):
    with pytest.raises(ValueError, match="level"):
        trees.export_report(spark, ReportTree(root), level="all")


def test_missing_root_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        trees.classify_report_folders(spark, ReportTree(tmp_path / "nowhere"))
