"""Jobs that maintain report trees. They write copies and never modify their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kneepoint.execution import filter_without_pushdown
from kneepoint.functions import layout
from kneepoint.functions.layout import CAMPAIGN_DIR, join_path
from kneepoint.functions.sql import literal
from kneepoint.functions.times import format_stamp
from kneepoint.operators import folders
from kneepoint.operators.points import deduplicate_runs, get_latest_records
from kneepoint.rendering.pieces import whole_files
from kneepoint.rendering.sheets import for_sheets, with_result_text
from kneepoint.schema import (
    FILE_KEYS,
    FOLDER_KEYS,
    METRICS,
    RUN_FILE,
    STORAGE_SIDE_COLUMNS,
)
from kneepoint.sinks import Output
from kneepoint.sinks.archives import build_zip_chunks
from kneepoint.sources import Source, read_table
from kneepoint.sources.logs import group_lines_into_blocks


def classify_report_folders(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each folder as included in reports, archived or ignored."""
    return folders.classify_folders(read_table(spark, source, "report_files"))


def generation_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the peak of each archived generation with the scenario's current results."""
    return folders.compute_generation_peaks(read_table(spark, source, "report_files"))


def cleanup_failed_runs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Return the folders of runs that produced no metrics.

    Unless ``dry_run`` is set, overwrites the ``failed_folders`` table, and ``report_files`` with a
    copy of the source that excludes those folders.
    """
    files = read_table(spark, source, "report_files")
    failed = folders.failed_folders(files)
    if dry_run:
        return failed
    output = Output(spark, output_dir)
    failed = output.store("failed_folders", failed)
    output.table("report_files").replace(files.join(failed, FOLDER_KEYS, "left_anti"))
    return failed


def retest_rotate_generations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    retest: str = "",
) -> DataFrame:
    """Archive each scenario folder under its first unused generation number before a retest.

    Campaigns that merge retests into earlier results are skipped. The ``moves`` table persists the
    plan and ``report_files`` holds the copy with the new paths. An interrupted job resumes its
    plan; any other call starts a new retest. Pass a ``retest`` name as an idempotency key to
    archive only once across repeated calls.
    """
    output = Output(spark, output_dir)
    retest = retest or f"retest-{output.table('report_files').version + 1}"
    files = read_table(spark, source, "report_files")
    planned_moves = folders.plan_archive_moves(
        files, read_table(spark, source, "campaigns")
    )
    moves = output.table("moves").replace(planned_moves, tag=retest).read()
    output.table("report_files").replace(folders.apply_moves(files, moves), tag=retest)
    return moves


def export_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    destination: str | None = None,
    level: str = "summary",
    archive: bool = False,
) -> DataFrame:
    """Export the report tree files for one export level and return a manifest.

    Files keep their relative paths under one folder per campaign. Files whose content was never
    captured are listed but cannot be written.

    Args:
        destination: Target directory. Defaults to a new version of the tree named after the level.
        level: ``summary`` for pages, charts and tables, or ``log`` to add run results and logs.
        archive: Write one zip archive per campaign instead, overwriting any existing one.
    """
    if level not in folders.EXPORT_LEVELS:
        raise ValueError(
            f"level must be one of {sorted(folders.EXPORT_LEVELS)}, not {level!r}"
        )
    files = read_table(spark, source, "report_files")
    lines = read_table(spark, source, "node_log_lines").unionByName(
        read_table(spark, source, "latency_log_lines")
    )
    level_filter = folders.EXPORT_LEVELS[level]
    contents = _get_content_chunks(
        files.filter(level_filter), lines.filter(level_filter)
    )
    relative_path = join_path("folder", "file_name")
    path_exprs = (
        [f"concat({CAMPAIGN_DIR}, '.zip') AS path", f"{relative_path} AS member"]
        if archive
        else [f"{join_path(CAMPAIGN_DIR, relative_path)} AS path"]
    )
    chunks = contents.selectExpr(*path_exprs, "position", "content")
    Output(spark, output_dir).publish(
        level, build_zip_chunks(chunks) if archive else chunks, destination
    )
    return folders.list_export_files(files, lines, level)


def export_report_tiers(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    archive: bool = False,
) -> DataFrame:
    """Run :func:`export_report` for every level, writing each to a separate tree."""
    path = Output(spark, output_dir).path
    summary, log = (
        export_report(spark, source, path, level=level, archive=archive)
        for level in ("summary", "log")
    )
    return summary.unionByName(log)


def export_result_tree(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    tree_dir: str | None = None,
) -> DataFrame:
    """Export the ledger as one result file per run folder, in the format the report jobs read.

    Overwrites the ``report_files`` table. If ``tree_dir`` is set, also writes the files there. When
    several runs share a folder, only the most recently recorded one is written.
    """
    output = Output(spark, output_dir)
    folder_expr = f"{layout.run_dir(format_stamp('started_at'))} AS folder"
    runs = read_table(spark, source, "run_results").selectExpr("*", folder_expr)
    run_counts = (
        deduplicate_runs(runs, *FOLDER_KEYS)
        .groupBy(*FOLDER_KEYS)
        .agg(expr("count(*) AS runs"))
    )
    value_columns = [
        "target_iops",
        "started_at",
        "loaded_at",
        *METRICS,
        *STORAGE_SIDE_COLUMNS,
    ]
    latest_runs = get_latest_records(
        runs, FOLDER_KEYS, value_columns, order=["run_id"]
    ).join(run_counts, FOLDER_KEYS)
    summary_columns = ["runs", "run_id", "iops", "resp_time", "column_count"]
    files = with_result_text(
        for_sheets(filter_without_pushdown(latest_runs, layout.IN_RUN_FOLDER))
    ).selectExpr(
        *FOLDER_KEYS,
        f"{literal(RUN_FILE)} AS file_name",
        "loaded_at AS received_at",
        "bigint(octet_length(file_text)) AS size_bytes",
        "file_text",
        *summary_columns,
    )
    files = output.store("report_files", files)
    if tree_dir:
        path = join_path(CAMPAIGN_DIR, "folder", "file_name")
        output.publish("tree", whole_files(files, path, "file_text"), into=tree_dir)
    return files.select(*FOLDER_KEYS, *summary_columns)


def _get_content_chunks(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return file contents as chunks: one per fully captured file, otherwise one per line block."""
    content_expr = (
        "file_bytes" if "file_bytes" in files.columns else "binary(file_text)"
    )
    captured_files = files.filter(f"{content_expr} IS NOT NULL")
    file_chunks = captured_files.selectExpr(
        *FILE_KEYS, "0 AS position", f"{content_expr} AS content"
    )
    text_expr = r"concat(array_join(sort_array(lines).line_text, '\n', ''), '\n')"
    block_chunks = group_lines_into_blocks(lines, ["line_text"]).selectExpr(
        *FILE_KEYS, "line_block AS position", f"binary({text_expr}) AS content"
    )
    return file_chunks.unionByName(
        block_chunks.join(file_chunks.select(FILE_KEYS), FILE_KEYS, "left_anti")
    )
