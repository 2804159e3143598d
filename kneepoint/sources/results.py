"""Parse the totals, result and curve files of a report tree into typed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kneepoint.execution import repartition_evenly
from kneepoint.functions import layout
from kneepoint.functions.sql import alias_columns, literal, struct
from kneepoint.functions.text import (
    extract_group,
    get_cell_by_header,
    split_csv_cells,
    split_csv_lines,
    fields,
    has_data_line,
    last_line,
    full_match,
    zip_cells_with_header,
    number,
)
from kneepoint.functions.times import parse_stamp
from kneepoint.schema import (
    CONDITION_KEYS,
    CORE_HEADERS,
    CURVE_KEYS,
    CURVE_FILE,
    FOLDER_KEYS,
    METRIC_HEADERS,
    METRICS,
    RUN_FILE,
    TOTALS_FILE,
)

# A totals line starts with the clock time and the interval.
_FIRST_METRIC_FIELD = 2


def totals(files_df: DataFrame) -> DataFrame:
    """Parse the last line of each totals file into its metrics and ``field_count``."""
    last_line_expr = last_line("coalesce(file_text, '')")
    metrics = {
        name: number(f"get(fields, {index})")
        for index, name in enumerate(METRICS, _FIRST_METRIC_FIELD)
    }
    return (
        files_df.filter(f"file_name = {literal(TOTALS_FILE)}")
        .selectExpr(*FOLDER_KEYS, f"{fields(last_line_expr)} AS fields")
        .selectExpr(
            *FOLDER_KEYS, "size(fields) AS field_count", *alias_columns(metrics)
        )
    )


def parse_data_lines(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode the CSV in ``file_text`` into ``row_no``, ``line``, ``header`` and ``cells``."""
    return (
        files_df.selectExpr(*keep_cols, f"{split_csv_lines('file_text')} AS lines")
        .selectExpr("*", f"{split_csv_cells('get(lines, 0)')} AS header")
        .selectExpr(
            *keep_cols,
            "header",
            "posexplode(slice(lines, 2, size(lines))) AS (at, line)",
        )
        .selectExpr(
            *keep_cols,
            "at + 1 AS row_no",
            "line",
            "header",
            f"{split_csv_cells('line')} AS cells",
        )
    )


def parse_first_data_line(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Parse the CSV in ``file_text`` into ``header`` and first-row ``cells`` (null if no data)."""
    parsed_expr = struct(
        header=split_csv_cells("get(lines, 0)"), cells=split_csv_cells("get(lines, 1)")
    )
    # The generator blocks predicate pushdown, which would duplicate the parsing in later filters.
    return files_df.selectExpr(
        *keep_cols,
        f"inline(transform(array({split_csv_lines('file_text')}), lines -> {parsed_expr}))",
    )


def metric_exprs() -> dict[str, str]:
    """Build metric expressions for a parsed CSV line, by header name because headers vary."""
    return {
        name: number(get_cell_by_header(literal(header)))
        for name, header in METRIC_HEADERS.items()
    }


def extra_columns_expr() -> str:
    """Build a header-to-number map expression for the storage-side columns of a parsed CSV line."""
    core_headers = ", ".join(map(literal, CORE_HEADERS))
    extras_expr = f"map_from_entries(filter({zip_cells_with_header()}, pair -> pair.name NOT IN ({core_headers})))"
    return f"transform_values({extras_expr}, (name, cell) -> {number('cell')})"


def parse_tree_runs(
    files_df: DataFrame, folder_pattern: str = layout.RUN_FOLDER
) -> DataFrame:
    """Return one row per result file that has data and whose folder matches ``folder_pattern``.

    Condition, target and ``stamp`` come from the folder, which takes precedence over the file.
    """
    result_files_df = files_df.filter(
        f"file_name = {literal(RUN_FILE)} AND {full_match('folder', folder_pattern)}"
    )
    return (
        parse_first_data_line(
            repartition_evenly(result_files_df), [*FOLDER_KEYS, "received_at"]
        )
        .filter("cells IS NOT NULL")
        .selectExpr("*", *alias_columns(layout.parse_run_folder() | metric_exprs()))
    )


def excluded_runs(files_df: DataFrame) -> DataFrame:
    """Parse suffixed run folders like :func:`parse_tree_runs`, including files without data."""
    is_renamed = full_match("folder", layout.RENAMED_RUN_FOLDER)
    excluded_df = files_df.filter(f"file_name = {literal(RUN_FILE)} AND {is_renamed}")
    former_folder_expr = (
        f"{extract_group('folder', layout.RUN_FOLDER, group=0)} AS former_folder"
    )
    parsed_df = parse_first_data_line(
        excluded_df.selectExpr("*", former_folder_expr), [*FOLDER_KEYS, "former_folder"]
    )
    return parsed_df.selectExpr(
        "*", *alias_columns(layout.parse_run_folder("former_folder") | metric_exprs())
    )


def validate_result_files(files_df: DataFrame) -> DataFrame:
    """Assign each result file a ``status``: loaded, excluded, bad_stamp or no_data."""
    status_expr = f"""CASE
        WHEN NOT {layout.IN_RUN_FOLDER} THEN 'excluded'
        WHEN {parse_stamp(layout.parse_run_folder()["stamp"])} IS NULL THEN 'bad_stamp'
        WHEN {has_data_line("file_text")} THEN 'loaded'
        ELSE 'no_data'
    END"""
    result_files_df = files_df.filter(f"file_name = {literal(RUN_FILE)}")
    return result_files_df.selectExpr(
        *FOLDER_KEYS, f"{status_expr} AS status", "size_bytes", "file_text"
    )


def load_valid_results(validated_df: DataFrame) -> DataFrame:
    """Parse the valid files from :func:`validate_result_files` into typed rows with ``extras``."""
    folder_exprs = layout.parse_run_folder()
    columns = {
        **{name: folder_exprs[name] for name in [*CONDITION_KEYS, "target_iops"]},
        "started_at": parse_stamp(folder_exprs["stamp"]),
        **metric_exprs(),
        "extras": extra_columns_expr(),
    }
    keep_cols = [*FOLDER_KEYS, "size_bytes"]
    parsed_df = parse_first_data_line(
        repartition_evenly(validated_df.filter("status = 'loaded'")), keep_cols
    )
    return parsed_df.selectExpr(*keep_cols, *alias_columns(columns))


def parse_published_curve_lines(files_df: DataFrame) -> DataFrame:
    """Parse each curve file line in current scenario folders into raw cells and typed columns."""
    curve_files_df = files_df.filter(
        f"file_name = {literal(CURVE_FILE)} AND {full_match('folder', layout.SCENARIO_FOLDER)}"
    ).selectExpr("*", *alias_columns(layout.parse_condition_folder()))
    string_exprs = {
        "target_iops": f"nullif({get_cell_by_header(literal('target_iops'))}, '')",
        "stamp": f"nullif({get_cell_by_header(literal('timestamp'))}, '')",
    }
    lines_df = parse_data_lines(curve_files_df, [*CURVE_KEYS, "received_at"])
    return lines_df.selectExpr("*", *alias_columns(string_exprs | metric_exprs()))
