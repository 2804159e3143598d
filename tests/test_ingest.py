from kneepoint.plans import curves, ingest, retests, telemetry, trees
from kneepoint.plans.inputs import load_all_runs, load_raw_runs
from kneepoint.schema import COUNTERS, LATENCY_LOG
from kneepoint.sinks import Output
from tests.support.compare import assert_same_rows, to_records
from tests.support.plans import count_table_scans
from tests.support.rows import (
    SCENARIO_FOLDER,
    append_table_file,
    make_campaign,
    log_lines,
    at_minute,
    node_line,
    read_rows,
    read_tree,
    make_report_file,
    run,
    run_folder_path,
)
from tests.support.stored import column, csv_rows, read_stored_rows

FOLDER = run_folder_path(200)

# All benchmark output in this module, complete or truncated, is synthetic.
TOTALS_HTML = "<pre>\n10:05:00 avg 199.5 0.78 4096 100 1.25 1.25 0 9 0 0.3 0.2 4.5 3\n"
LATENCY_LINES = [
    "Policy",
    "-total- 500.00us 100us",
    "-total- 1.50ms 300us",
    "-total- 0ms 9ms",
]


def raw_output() -> dict:
    first_node_lines = [
        "CPU NFS",
        node_line(100, cpu=10),
        node_line(300, cpu=30),
        node_line(0, cpu=99),
    ]
    return {
        "campaigns": [make_campaign()],
        "report_files": [make_report_file(FOLDER, "totals.html", TOTALS_HTML)],
        "latency_log_lines": log_lines(FOLDER, LATENCY_LOG, LATENCY_LINES) * 2,
        "node_log_lines": log_lines(FOLDER, "rig-01_sysstat-x.log", first_node_lines)
        + log_lines(FOLDER, "rig-12_sysstat-x.log", [node_line(50, cpu=40)]),
    }


def test_run_assembly_is_idempotent_and_includes_all_node_means(
    spark, tables, out, tmp_path
):
    source = tables(**raw_output())
    ingest.assemble_run_results(spark, source, out)
    ingest.assemble_run_results(spark, source, out, csv_dir=str(tmp_path / "csv"))

    [row] = read_stored_rows(spark, out, "ledger")
    assert (row["iops"], row["storage_latency"], row["network_latency"]) == (
        199.5,
        1,
        0.2,
    )
    assert (row["mean_cpu"], row["total_storage_iops"]) == (30, 250)
    assert [(node["node"], node["cpu"]) for node in row["nodes"]] == [
        ("01", 20),
        ("12", 40),
    ]
    assert list(row["nodes"][0]) == ["node", *COUNTERS]
    assert any("dedup_ratio=1/compression_ratio=1/" in path for path in read_tree(out))

    [csv_row] = csv_rows(read_tree(tmp_path / "csv")[f"campaign-1/{FOLDER}/result.csv"])
    assert len(csv_row) == 2 + 13 + 13 + 2 * 27
    assert csv_row["timestamp"] == "20250301-100000"
    assert (csv_row["cpu_sys+u"], csv_row["12_cpu"]) == ("4.5", "40.0")


def test_wide_table_has_columns_for_discovered_nodes(spark, tables, out):
    telemetry.node_stats_wide(spark, tables(**raw_output()), out)
    [row] = read_stored_rows(spark, out, "wide")
    assert (len(row), row["01_cpu"], row["12_storage_iops"]) == (2 + 2 * 27, 20, 50)


def test_wide_pivot_keeps_all_cells_for_large_node_counts(spark, tables, out):
    lines = log_lines(run_folder_path(1), "rig-0000_sysstat-x.log", [node_line(0)])
    for node in range(1001):
        lines += log_lines(
            FOLDER, f"rig-{node:04}_sysstat-x.log", [node_line(5, cpu=node)]
        )
    cells_df = telemetry.node_stats_wide(spark, tables(node_log_lines=lines), out)
    assert cells_df.count() == 2 * 1001 * 27
    cpu_values = column(cells_df.filter("column_name LIKE '%cpu'"), "cell_value")
    assert cpu_values == [*range(1001), *[None] * 1001]
    last_group = max(
        read_stored_rows(spark, out, "column_groups"),
        key=lambda group: group["group_no"],
    )
    assert column(read_stored_rows(spark, out, last_group["name"]), "1000_cpu") == [
        1000,
        None,
    ]


def test_ingest_keeps_extra_columns_and_tracks_repaired_renamed_and_truncated_files(
    spark, tables, out
):
    valid = make_report_file(
        FOLDER, "result.csv", "01_CPU,iops,VA_latency\n7,199,n/a\n"
    )
    truncated = make_report_file(run_folder_path(300), "result.csv", "iops,resp")
    initial_rows = to_records(
        ingest.ingest_result_tree(spark, tables(report_files=[valid, truncated]), out)
    )
    assert column(read_stored_rows(spark, out, "ledger"), "extras") == [
        [("01_CPU", 7), ("VA_latency", None)]
    ]
    assert column(read_stored_rows(spark, out, "quarantine"), "file_text") == [
        "iops,resp"
    ]

    assert_same_rows(
        ingest.ingest_result_tree(spark, tables(report_files=[valid, truncated]), out),
        initial_rows,
    )
    assert len(Output(spark, out).table("ledger").read().inputFiles()) == 1

    other_campaign_file = valid | {"campaign_id": 2}
    repaired_source = tables(
        report_files=[
            valid,
            truncated | {"file_text": "iops\n299"},
            other_campaign_file,
        ]
    )
    assert column(ingest.ingest_result_tree(spark, repaired_source, out), "iops") == [
        199,
        199,
        299,
    ]

    invalid_source = tables(
        report_files=[valid | {"folder": FOLDER + ".old"}, truncated]
    )
    result_df = ingest.ingest_result_tree(spark, invalid_source, out).select(
        "campaign_id", "status", "iops"
    )
    expected = [(1, "excluded", None), (1, "no_data", None), (2, "loaded", 199)]
    assert sorted(result_df.collect()) == expected


def test_renamed_run_is_deleted_from_assembled_ledger(spark, tables, out):
    ingest.assemble_run_results(spark, tables(**raw_output()), out)
    renamed_source = tables(
        report_files=[make_report_file(FOLDER + ".old", "totals.html", TOTALS_HTML)]
    )
    assert ingest.assemble_run_results(spark, renamed_source, out).collect() == []


def test_assembly_scans_each_table_once(spark, lab):
    assert set(count_table_scans(load_raw_runs(spark, lab)).values()) == {1}


def test_every_run_passes_validation_or_is_quarantined(spark, awkward, out):
    failures_df = ingest.validate_run_results(spark, awkward, out)
    passed = column(read_stored_rows(spark, out, "passed"), "run_id")
    quarantined = column(read_stored_rows(spark, out, "quarantine"), "run_id")
    assert set(quarantined) == set(column(failures_df, "run_id"))
    run_ids = {row["run_id"] for row in read_rows(awkward, "run_results")}
    assert sorted(passed + quarantined) == sorted(run_ids)


def test_retest_upsert_is_idempotent(spark, tables, out):
    ledger = [
        run(target, target, 1, started_at=at_minute(0)) for target in (100, 200, 300)
    ]
    incoming_files = [
        make_report_file(
            run_folder_path(100, "20250301-100001"), "result.csv", "iops\n101"
        ),
        make_report_file(
            run_folder_path(200, "20250301-100000"), "result.csv", "iops\n201"
        ),
        make_report_file(
            run_folder_path(300, "20250302-100000"), "result.csv", "iops\n-"
        ),
        make_report_file(
            run_folder_path(400, "20250101-100000"), "result.csv", "iops\n401"
        ),
    ]
    source = tables(run_results=ledger, report_files=incoming_files)
    outcomes = [
        ["updated", "stale", "kept", "inserted"],
        ["stale", "stale", "kept", "stale"],
    ]
    for expected in outcomes:
        merged = (
            retests.retest_merge_upsert(spark, source, out)
            .orderBy("target_iops")
            .collect()
        )
        assert [point.outcome for point in merged] == expected
        assert column(read_stored_rows(spark, out, "points"), "iops") == [
            101,
            200,
            300,
            401,
        ]


def test_retest_upsert_picks_up_new_ledger_rows(spark, tables, out):
    source = tables(run_results=[run(100, 100), run(300, 300)])
    retests.retest_merge_upsert(spark, source, out)
    new_runs = [run(100, 150, started_at=at_minute(1)), run(200, 200), run(300, 301)]
    append_table_file(source, "run_results", new_runs)
    merged_df = retests.retest_merge_upsert(spark, source, out).select(
        "iops", "outcome"
    )
    assert sorted(merged_df.collect()) == [(150, "kept"), (200, "kept"), (301, "kept")]


def test_consolidates_all_stages_into_ledger_readable_by_curve_jobs(spark, tables, out):
    lines = [
        "target_iops,timestamp,iops,resp_time,7_CPU",
        "200,20250301-100000,1,1,1",
        "2k,1-1,2",
    ]
    lines += [
        "400,20250301-100000,3,3,3",
        "400,20250301-100000,399,9,50",
        "500,1-1,499",
    ]
    input_tables = raw_output()
    input_tables["report_files"] += [
        make_report_file(SCENARIO_FOLDER, "results.csv", "\n".join(lines)),
        make_report_file(run_folder_path(100), "result.csv", "iops\n4"),
        make_report_file(
            run_folder_path(300),
            "result.csv",
            "iops,storage_latency,01_x,02_x\n299,2,1,-",
        ),
        make_report_file(run_folder_path(600), "result.csv", "iops"),
    ]
    source = tables(
        **input_tables, run_results=[run(100, 5), *[run(100, 99, 0.75)] * 2]
    )
    result_df = ingest.consolidate_ledger(spark, source, out).select(
        "iops", "stage", "candidates", "storage_latency", "mean_cpu", "node_values"
    )
    assert sorted(result_df.collect()) == [
        (99, "ledger", 3, None, None, 0),
        (199.5, "raw", 2, 1, 30, 54),
        (299, "result_file", 1, 2, None, 1),
        (399, "published", 2, None, 50, 1),
        (499, "published", 1, None, None, 0),
    ]
    assert column(read_stored_rows(spark, out, "quarantine"), "reason") == [
        "bad_target",
        "no_data",
    ]
    assert column(curves.latency_cutoffs(spark, out), "cutoff_iops") == [149.25]
    assert column(curves.clean_curve_points(spark, out), "iops") == [
        99,
        199.5,
        299,
        399,
    ]


def test_ledger_round_trips_through_result_files(spark, lab, tables, tmp_path):
    export_dir = str(tmp_path / "exported")
    rebuild_dir = str(tmp_path / "rebuilt")
    exported_ids = set(
        column(trees.export_result_tree(spark, lab, export_dir), "run_id")
    )
    ingest.rebuild_ledger(spark, [export_dir, tables()], rebuild_dir)

    def drop_unexported_columns(rows) -> list[dict]:
        unexported_columns = ("run_id", "sweep_id", "test_mode")
        return [
            {k: v for k, v in row.items() if k not in unexported_columns}
            for row in rows
        ]

    runs_by_id = {row["run_id"]: row for row in read_rows(lab, "run_results")}
    expected = drop_unexported_columns(runs_by_id[run_id] for run_id in exported_ids)
    assert_same_rows(
        drop_unexported_columns(read_stored_rows(spark, rebuild_dir, "run_results")),
        expected,
        tolerance=0,
    )


def test_rebuild_falls_back_to_published_points_for_missing_result_files(spark, tables):
    lines = [
        "target_iops,timestamp,iops",
        "200,20250301-100000,1",
        ",,3",
        "5,20251301-000000,4",
    ]
    lines += ["300,20250301-110000,299"] * 2
    files = [
        make_report_file(FOLDER, "result.csv", "iops\n199"),
        make_report_file(FOLDER + ".old", "result.csv", "iops\n2"),
        make_report_file(SCENARIO_FOLDER, "results.csv", "\n".join(lines)),
    ]
    assert column(ingest.rebuild_ledger(spark, tables(report_files=files)), "iops") == [
        199,
        299,
    ]


def test_metric_projection_returns_same_runs_and_prunes_unused_columns(spark, awkward):
    projected_df = load_all_runs(spark, awkward, figures=["iops", "resp_time"])
    assert_same_rows(
        projected_df, load_all_runs(spark, awkward).select(projected_df.columns)
    )
    plan = projected_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        name for name in ("node_figures", "breakdown", "cache_hit") if name in plan
    ]
