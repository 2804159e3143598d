from kneepoint.plans import campaigns, notifications, retests
from kneepoint.sources.tree import ReportTree
from tests.support.compare import assert_matches_sql_definition, assert_same_rows
from tests.support.rows import (
    SCENARIO,
    START,
    make_campaign,
    make_curve_runs,
    read_rows,
    read_tree,
)
from tests.support.stored import column, read_stored_rows

RETEST_LIST_CSV = f"""dedup_ratio,compression_ratio,scenario,iops
1,1,rand_bs4k_read100,0
1,1,{SCENARIO},12k
1,1,{SCENARIO},500
1,5,{SCENARIO},500
"""


def checkpoint(campaign_id: int, test_mode: str) -> dict:
    completed_item = {
        "dedup_ratio": 1,
        "compression_ratio": 1,
        "scenario": SCENARIO,
        "iops": 0,
    }
    ids = {"checkpoint_id": campaign_id, "campaign_id": campaign_id}
    return ids | completed_item | {"saved_at": START, "test_mode": test_mode}


def test_explicit_ratios_override_campaign_settings(spark, tables, out):
    source = tables(
        campaigns=[make_campaign(compression_ratios=[7], read_ratios=[100, 0])]
    )
    campaigns.init_test_matrix(spark, source, out, dedup_ratios=[5, 2])
    plan = sorted(
        read_stored_rows(spark, out, "plan"), key=lambda item: item["item_no"]
    )
    columns = ["dedup_ratio", "compression_ratio", "read_ratio", "rebuild"]
    assert [tuple(item[name] for name in columns) for item in plan] == [
        (5, 7, 100, True),
        (5, 7, 0, False),
        (2, 7, 100, True),
        (2, 7, 0, False),
    ]


def test_invalid_retest_lines_are_quarantined_with_raw_text(spark, tables, out):
    files = [{"campaign_id": 1, "saved_at": START, "file_text": RETEST_LIST_CSV}]
    campaigns.file_mode_plan(spark, tables(pattern_files=files), out)
    assert column(read_stored_rows(spark, out, "work_list"), "row_no") == [1, 3, 4]
    assert column(read_stored_rows(spark, out, "quarantine"), "line") == [
        f"1,1,{SCENARIO},12k"
    ]


def test_resume_uses_test_mode_from_checkpoint(spark, tables, out):
    source = tables(
        campaigns=[
            make_campaign(campaign_id, read_ratios=[100, 0])
            for campaign_id in (1, 2, 3)
        ],
        pattern_files=[
            {"campaign_id": n, "saved_at": START, "file_text": RETEST_LIST_CSV}
            for n in (1, 2)
        ],
        checkpoints=[checkpoint(1, "inc"), checkpoint(2, "file")],
    )
    pending_df = campaigns.resume_campaigns(spark, source, out)
    rows = pending_df.select(
        "campaign_id", "resume_no", "scenario", "target_iops", "rebuild"
    ).collect()
    assert sorted(rows) == [
        (1, 1, "rand-bs4k-read0", None, False),
        (2, 1, SCENARIO, "500", False),
        (2, 2, SCENARIO, "500", True),
    ]
    assert read_stored_rows(spark, out, "no_checkpoint") == [{"campaign_id": 3}]
    assert_same_rows(campaigns.resume_campaigns(spark, source, out), pending_df)


def test_spike_retest_list_is_valid_file_mode_input(spark, tables, tmp_path):
    spiky_points = [(10, 1), (20, 5), (30, 1), (40, 4), (50, 1)]
    runs = make_curve_runs(*spiky_points, dedup_ratio=3) + make_curve_runs(
        *spiky_points
    )
    retests.retest_patterns_from_spikes(
        spark, tables(run_results=runs), into=str(tmp_path)
    )
    plan = (
        campaigns.file_mode_plan(spark, ReportTree(tmp_path))
        .orderBy("row_no")
        .collect()
    )
    assert [(row.dedup_ratio, row.target_iops, row.rebuild) for row in plan] == [
        (1, "2", True),
        (1, "4", False),
        (3, "2", True),
        (3, "4", False),
    ]


def test_rerun_does_not_queue_duplicate_deliveries(spark, awkward, tables, out):
    messages = read_rows(awkward, "messages")
    channels = read_rows(awkward, "channels")
    initial_source = tables(messages=messages[:30], channels=channels)
    notifications.route_messages(spark, initial_source, out)
    outbox_df = notifications.route_messages(spark, awkward, out)
    assert_matches_sql_definition(outbox_df, "route_messages", awkward)
    assert any("/service=chat/" in path for path in read_tree(out))
