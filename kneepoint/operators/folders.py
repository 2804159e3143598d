"""Report tree maintenance: folder classification, failed runs, archiving and exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint import schema
from kneepoint.execution import repartition_evenly
from kneepoint.functions import layout
from kneepoint.functions.numeric import ratio
from kneepoint.functions.sql import alias_columns, literal, over
from kneepoint.functions.text import full_match, zip_cells_with_header, number
from kneepoint.functions.times import parse_stamp
from kneepoint.operators.points import get_curve_points, get_curve_peaks
from kneepoint.schema import CURVE_KEYS, FILE_KEYS, FOLDER_KEYS, RUN_FILE, TREE_ORDER
from kneepoint.sources.logs import LINE_BIT_MASK, LINE_BITMAP_INDEX
from kneepoint.sources.results import (
    parse_first_data_line,
    metric_exprs,
    parse_tree_runs,
)

_MAX_GENERATION = 999
_SCENARIO_FOLDER_EXPR = "substring_index(folder, '/', 2)"

_FOLDER_PATTERNS = {
    "root": "",
    "ratio": layout.RATIO_FOLDER,
    "scenario": layout.SCENARIO_FOLDER,
    "run": layout.RUN_FOLDER,
    "archived": layout.SCENARIO_FOLDER
    + layout.ARCHIVE_SUFFIX
    + layout.OPTIONAL_SUBPATH,
}


def _file_name_filter(*names: str) -> str:
    return f"file_name IN ({', '.join(map(literal, names))})"


# Filters that select the files included in each export level.
_SUMMARY_FILE_FILTERS = [
    _file_name_filter(schema.INDEX_PAGE, schema.CHART_PAGE, schema.CURVE_FILE),
    _file_name_filter(schema.SUMMARY_FILE, schema.RATIO_FILE, schema.CAMPAIGN_FILE),
    "file_name LIKE ANY ('%.xlsx', '%.png')",
]
_RUN_FILE_FILTERS = [
    _file_name_filter(schema.TOTALS_FILE, schema.RUN_FILE, schema.LATENCY_LOG),
    "(contains(file_name, 'sysstat') AND endswith(file_name, '.log'))",
]
EXPORT_LEVELS = {
    "summary": " OR ".join(_SUMMARY_FILE_FILTERS),
    "log": " OR ".join(_RUN_FILE_FILTERS + _SUMMARY_FILE_FILTERS),
}


def classify_folders(files: DataFrame) -> DataFrame:
    """Classify each folder by ``kind`` and parse that kind's attributes from its path."""
    cases = [
        f"WHEN {full_match('folder', pattern)} THEN '{kind}'"
        for kind, pattern in _FOLDER_PATTERNS.items()
    ]
    path_fields = layout.parse_run_folder()
    has_ratios = "kind NOT IN ('root', 'ignored')"
    attribute_exprs = {
        "dedup_ratio": f"if({has_ratios}, {path_fields['dedup_ratio']}, NULL)",
        "compression_ratio": f"if({has_ratios}, {path_fields['compression_ratio']}, NULL)",
        "scenario": f"if({has_ratios} AND kind <> 'ratio', {path_fields['scenario']}, NULL)",
        "generation": f"if(kind = 'archived', {layout.generation()}, NULL)",
        "target_iops": f"if(kind = 'run', {path_fields['target_iops']}, NULL)",
        "started_at": f"if(kind = 'run', {parse_stamp(path_fields['stamp'])}, NULL)",
    }
    return (
        files.groupBy(*FOLDER_KEYS)
        .agg(expr("count(*) AS files"))
        .selectExpr("*", f"CASE {' '.join(cases)} ELSE 'ignored' END AS kind")
        .selectExpr(*FOLDER_KEYS, "kind", *alias_columns(attribute_exprs), "files")
    )


def compute_column_usage(files: DataFrame) -> DataFrame:
    """Count the result files that contain and that populate each header column, per campaign."""
    return (
        parse_tree_runs(files)
        .selectExpr(
            "campaign_id", f"posexplode({zip_cells_with_header()}) AS (at, entry)"
        )
        .selectExpr("*", f"{number('entry.cell')} AS value")
        .groupBy("campaign_id", expr("entry.name AS column_name"))
        .agg(
            expr("count_if(at = 0) AS files_starting"),
            expr("count(*) AS files_with_column"),
            expr("count(value) AS files_with_number"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
        .selectExpr(
            "campaign_id",
            "column_name",
            # Each file has exactly one first column, so this counts files without a second scan.
            f"sum(files_starting) {over(['campaign_id'])} AS files_total",
            "* EXCEPT (campaign_id, column_name, files_starting)",
        )
        .filter("column_name <> ''")
    )


def failed_folders(files: DataFrame) -> DataFrame:
    """Return the folders whose result file has a data line but no metrics, with their size."""
    results = parse_first_data_line(
        repartition_evenly(files.filter(_file_name_filter(RUN_FILE))), FOLDER_KEYS
    )
    any_metric = f"coalesce({', '.join(metric_exprs().values())})"
    failed_keys = results.filter(f"cells IS NOT NULL AND {any_metric} IS NULL").select(
        FOLDER_KEYS
    )
    folder_sizes = files.groupBy(*FOLDER_KEYS).agg(
        expr("count(*) AS files"), expr("sum(size_bytes) AS total_bytes")
    )
    return folder_sizes.join(failed_keys, FOLDER_KEYS, "left_semi")


def plan_archive_moves(files: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Plan which scenario folders to archive before a retest, using the first unused generation."""
    base_name = "substring_index(old_folder, '.', 1)"
    folders = (
        files.groupBy("campaign_id", expr(f"{_SCENARIO_FOLDER_EXPR} AS old_folder"))
        .agg(expr("count(*) AS files"))
        .filter(
            full_match(
                "old_folder", f"{layout.SCENARIO_FOLDER}{layout.ARCHIVE_SUFFIX}?"
            )
        )
    )
    used_generations = f"collect_set({layout.generation('old_folder')}) {over(['campaign_id', base_name])}"
    next_generation = f"array_min(array_except(sequence(1, {_MAX_GENERATION}), taken))"
    new_folder = "concat_ws('.', old_folder, lpad(string(new_no), 3, '0'))"
    return (
        folders.selectExpr("*", f"{used_generations} AS taken")
        .join(campaigns.select("campaign_id", "merge_mode"), "campaign_id", "left")
        .selectExpr(
            "*",
            f"if(merge_mode = 'rename' AND old_folder = {base_name}, {next_generation}, NULL) AS new_no",
        )
        .selectExpr(
            "campaign_id",
            "old_folder",
            f"{new_folder} AS new_folder",
            "new_no IS NOT NULL AS moved",
            f"coalesce(new_no, {layout.generation('old_folder')}) AS generation",
            "files",
        )
    )


def apply_moves(files: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply the folder renames from :func:`plan_archive_moves` to files or log lines."""
    renames = moves.filter("moved").select("campaign_id", "old_folder", "new_folder")
    folder_expr = "coalesce(concat(new_folder, substring(folder, length(old_folder) + 1)), folder)"
    return (
        files.withColumn("old_folder", expr(_SCENARIO_FOLDER_EXPR))
        .join(renames, ["campaign_id", "old_folder"], "left")
        .withColumn("folder", expr(folder_expr))
        .select(files.columns)
    )


def compute_generation_peaks(files: DataFrame) -> DataFrame:
    """Compute the peak of each generation of a curve and its ratio to the current generation's."""
    generation_keys = [*CURVE_KEYS, "generation"]
    runs = parse_tree_runs(files, layout.RUN_FOLDER_OF_ANY_GENERATION)
    runs = runs.withColumn("generation", expr(layout.generation()))
    points = get_curve_points(runs, curve=generation_keys, order=TREE_ORDER)
    current_peak = f"max(if(generation = 0, iops, NULL)) {over(CURVE_KEYS)}"
    return get_curve_peaks(
        points, ["resp_time"], generation_keys, TREE_ORDER
    ).selectExpr(
        *generation_keys,
        "points",
        "iops AS max_iops",
        "resp_time AS latency_at_max_iops",
        f"{ratio('iops', current_peak)} AS ratio_to_current",
    )


def list_export_files(files: DataFrame, lines: DataFrame, level: str) -> DataFrame:
    """List the files included in an export level, with their size or log line count."""
    file_filter = EXPORT_LEVELS[level]
    log_line_counts = (
        lines.filter(file_filter)
        .groupBy(*FILE_KEYS, expr(LINE_BITMAP_INDEX))
        .agg(expr(f"bit_or({LINE_BIT_MASK}) AS seen"))
        .selectExpr(
            *FILE_KEYS, "bigint(NULL) AS size_bytes", "bit_count(seen) AS log_lines"
        )
    )
    return (
        files.filter(file_filter)
        .selectExpr(*FILE_KEYS, "size_bytes", "0 AS log_lines")
        .unionByName(log_line_counts)
        .groupBy(*FILE_KEYS)
        .agg(expr("max(size_bytes) AS size_bytes"), expr("sum(log_lines) AS log_lines"))
        .selectExpr(f"{literal(level)} AS export_level", "*")
    )
