"""Jobs that ingest raw test output and result files into typed, validated tables.

The files may be rows of the input tables, or a :class:`kneepoint.sources.tree.ReportTree`.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kneepoint.functions.figures import flatten_node_metrics, storage_summary_columns
from kneepoint.functions.layout import CAMPAIGN_DIR, join_path
from kneepoint.functions.sql import alias_columns, literal, struct
from kneepoint.operators.attempts import with_failed_checks
from kneepoint.operators.folders import compute_column_usage
from kneepoint.plans.inputs import load_all_runs, load_raw_runs, resolve_scope
from kneepoint.rendering.pieces import whole_files
from kneepoint.rendering.sheets import with_result_text
from kneepoint.schema import (
    CONDITION_KEYS,
    COUNTERS,
    CURVE_KEYS,
    FILE_KEYS,
    FOLDER_KEYS,
    LATENCIES,
    METRICS,
    RATIO_KEYS,
    RUN_FILE,
    STORAGE_SIDE_COLUMNS,
)
from kneepoint.sinks import CAMPAIGN_RANGE, Output, Table
from kneepoint.sources import Source, logs, read_table, results
from kneepoint.sources.ledger import RUN_KEYS, find_invalid_results
from kneepoint.sources.tables import as_input_table


def parse_totals_files(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each test's final metrics from the last line of its totals file."""
    totals = results.totals(read_table(spark, source, "report_files"))
    return totals.selectExpr("*", "(iops > 0) IS TRUE AS succeeded")


def parse_node_samples(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse each node log into one row of counters per second, including idle seconds.

    Overwrites the ``node_samples`` table.
    """
    samples = logs.node_samples(read_table(spark, source, "node_log_lines"), timed=True)
    typed_samples = samples.selectExpr(
        *FILE_KEYS, "line_no", "node", "logged_at", *COUNTERS
    )
    return Output(spark, output_dir).store("node_samples", typed_samples)


def parse_latency_samples(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse each latency log into one row per second, with latencies in milliseconds.

    Overwrites the ``latency_samples`` table.
    """
    samples = logs.latency_samples(
        read_table(spark, source, "latency_log_lines"), timed=True
    )
    typed_samples = samples.selectExpr(
        *FILE_KEYS, "line_no", "logged_at", "policy_name", *LATENCIES
    )
    return Output(spark, output_dir).store("latency_samples", typed_samples)


def assemble_run_results(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Build one result row per run from its totals, latency log and node logs.

    Writes the rows, with all node counters, to the ``ledger`` table, partitioned by ratios.
    Existing rows of the input campaigns are overwritten, so a renamed run leaves no stale row. If
    ``csv_dir`` is set, each row is also written there as the result file of its run folder.
    """
    output = Output(spark, output_dir)
    ledger = output.table("ledger", FOLDER_KEYS, [*RATIO_KEYS, CAMPAIGN_RANGE])
    source_tables = ["report_files", "latency_log_lines", "node_log_lines"]
    stored = _overwrite_source_trees(
        ledger, load_raw_runs(spark, source), source, *source_tables
    )
    if csv_dir:
        output.publish("results", _build_result_files(stored), into=csv_dir)
    return stored.drop("nodes")


def ingest_result_tree(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load per-run result files with varying headers and return each file's ingestion status.

    Valid files go to the ``ledger`` table, partitioned by ratios, with their storage-side columns
    in the ``extras`` map. The rest go to ``quarantine`` with their status and text. Both writes
    overwrite the input campaigns, removing stale rows of renamed, truncated or deleted files.
    """
    output = Output(spark, output_dir)
    validated = results.validate_result_files(read_table(spark, source, "report_files"))
    ledger = output.table("ledger", FOLDER_KEYS, [*RATIO_KEYS, CAMPAIGN_RANGE])
    loaded = _overwrite_source_trees(
        ledger, results.load_valid_results(validated), source, "report_files"
    )
    quarantine = output.table("quarantine", FOLDER_KEYS, [CAMPAIGN_RANGE])
    rejected = _overwrite_source_trees(
        quarantine, validated.filter("status <> 'loaded'"), source, "report_files"
    )
    return loaded.selectExpr(
        *FOLDER_KEYS,
        "'loaded' AS status",
        *CONDITION_KEYS,
        "target_iops",
        "started_at",
        *METRICS,
        "size(array_compact(map_values(extras))) AS extra_values",
    ).unionByName(rejected.select(*FOLDER_KEYS, "status"), allowMissingColumns=True)


def reload_published_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Load curve points from the published, cleaned CSV files, one row per line."""
    lines = results.parse_published_curve_lines(
        read_table(spark, source, "report_files")
    )
    return lines.selectExpr(*CURVE_KEYS, "row_no", "target_iops", "stamp", *METRICS)


def consolidate_ledger(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge and deduplicate runs from ledger rows, result files, raw output and CSV lines.

    Overwrites the tables ``run_results``, which includes each run's stage, latency breakdown and
    node metrics, and ``quarantine``, which holds the invalid files and lines. The output folder
    can be used as the source of any curve, sweep or comparison job.
    """
    output = Output(spark, output_dir)
    output.table("quarantine").replace(
        find_invalid_results(read_table(spark, source, "report_files"))
    )
    runs = _store_run_results(output, source, load_all_runs(spark, source))
    run_columns = [*RUN_KEYS, "started_at", "stage", "candidates", *METRICS]
    return runs.selectExpr(*run_columns, *alias_columns(storage_summary_columns()))


def rebuild_ledger(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Rebuild a lost ledger from the runs in the report trees.

    Like :func:`consolidate_ledger`, but reads only the files and keeps only the ledger's columns.
    """
    runs = as_input_table(
        load_all_runs(spark, source, with_ledger=False), "run_results"
    )
    return _store_run_results(Output(spark, output_dir), source, runs).drop(
        *STORAGE_SIDE_COLUMNS
    )


def result_column_union(spark: SparkSession, source: Source) -> DataFrame:
    """List all columns in each campaign's result files, with their completeness."""
    return compute_column_usage(read_table(spark, source, "report_files"))


def validate_run_results(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return each run's failed checks: metrics that are missing or inconsistent with its scenario.

    Overwrites the tables ``passed`` and ``quarantine``, which together hold every run once.
    """
    output = Output(spark, output_dir)
    runs = with_failed_checks(read_table(spark, source, "run_results"))
    passed = runs.filter("size(failed_checks) = 0").drop("failed_checks")
    output.table("passed").replace(passed.distinct())
    failed = output.store(
        "quarantine", runs.filter("size(failed_checks) > 0").distinct()
    )
    return failed.selectExpr(
        "run_id", "explode(failed_checks) AS failed_check", "campaign_id", "scenario"
    )


def _overwrite_source_trees(
    table: Table, new_rows: DataFrame, source: Source, *source_tables: str
) -> DataFrame:
    """Replace the stored rows of the report trees found in ``source_tables`` with ``new_rows``."""
    if not table.exists():
        return table.replace(new_rows).read()
    spark = new_rows.sparkSession
    campaign_ids = (
        read_table(spark, source, name).select("campaign_id") for name in source_tables
    )
    existing_rows = table.read_matching(reduce(DataFrame.union, campaign_ids))
    existing_rows = existing_rows.filter(resolve_scope(spark, source).covers("folder"))
    # If every row is superseded, overwrite the table so later reads need not scan the old rows.
    if existing_rows.count() == table.read().count():
        return table.replace(new_rows).read()
    return table.upsert(new_rows, removed=existing_rows).read()


def _store_run_results(output: Output, source: Source, runs: DataFrame) -> DataFrame:
    output.table("campaigns").replace(read_table(output.spark, source, "campaigns"))
    return output.store("run_results", runs)


def _build_result_files(runs: DataFrame) -> DataFrame:
    breakdown = (
        f"if(coalesce({', '.join(LATENCIES)}) IS NULL, NULL, {struct(*LATENCIES)})"
    )
    storage_columns = {
        "breakdown": breakdown,
        "node_figures": flatten_node_metrics(COUNTERS),
    }
    files = with_result_text(runs.selectExpr("*", *alias_columns(storage_columns)))
    return whole_files(
        files, join_path(CAMPAIGN_DIR, "folder", literal(RUN_FILE)), "file_text"
    )
