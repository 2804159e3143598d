"""Consolidate runs from every processing stage into a single ledger.

A run starts as raw output, becomes a result file, and may end up as a published curve line or a
ledger row. Each stage produces *candidates*; the one with the highest precedence is kept per run.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.functions import layout
from kneepoint.functions.figures import flatten_node_metrics
from kneepoint.functions.sql import alias_columns, array, let, literal, struct
from kneepoint.functions.text import (
    get_cell_by_header,
    has_data_line,
    full_match,
    zip_cells_with_header,
    number,
)
from kneepoint.functions.times import format_stamp, parse_stamp
from kneepoint.operators.points import newest
from kneepoint.schema import (
    CONDITION_KEYS,
    COUNTERS,
    CURVE_KEYS,
    CURVE_FILE,
    FOLDER_KEYS,
    LATENCIES,
    LATENCY_COMPONENTS,
    LEDGER_COUNTERS,
    METRICS,
    POINT_KEYS,
    RUN_FILE,
    STORAGE_SIDE_COLUMNS,
)
from kneepoint.sources.results import (
    validate_result_files,
    parse_published_curve_lines,
    parse_tree_runs,
)

# In order of precedence.
STAGES = ["ledger", "result_file", "raw", "published"]
RUN_KEYS = [*POINT_KEYS, "stamp"]
MEASUREMENT_COLUMNS = (*METRICS, *STORAGE_SIDE_COLUMNS, "node_figures")

_LEDGER_METADATA_COLUMNS = ["run_id", "sweep_id", "test_mode"]
_HAS_VALID_FOLDER_PARTS = f"({full_match('target_iops', layout.TARGET)} AND {full_match('stamp', layout.STAMP)}) IS TRUE"


def consolidate_runs(
    ledger_runs: DataFrame | None,
    files: DataFrame,
    raw_runs: DataFrame | None,
    campaigns: DataFrame,
    measurement_columns: Sequence[str] = MEASUREMENT_COLUMNS,
) -> DataFrame:
    """Merge ``ledger_runs``, ``files`` and the assembled ``raw_runs`` into one row per run.

    Each row has the ``run_results`` columns, its ``stamp``, its actual or expected ``folder``, the
    selected ``stage``, the number of ``candidates`` and all ``node_figures``. Ties within a stage
    go to the highest run ID or line number. Runs missing from the ledger get IDs hashed from their
    location in the tree, and each scenario folder counts as one sweep in its campaign's test mode.

    Args:
        measurement_columns: Columns to keep. A candidate's measurements are packed into one struct,
            so Spark parses and shuffles all of them even if a later step drops some.
    """
    csv_exprs = {
        "loaded_at": "received_at",
        "breakdown": _breakdown_expr(),
        "nodes": _nodes_expr(),
        "node_figures": _node_metrics_expr(),
    }
    has_latencies = f"coalesce({', '.join(LATENCIES)}) IS NOT NULL"
    ledger_node_struct = struct("n.node", *(f"n.{name}" for name in LEDGER_COUNTERS))
    raw_exprs = {
        "loaded_at": parse_stamp("stamp"),
        "breakdown": f"if({has_latencies}, {struct(*LATENCIES)}, NULL)",
        "nodes": f"transform(nodes, n -> {ledger_node_struct})",
        "node_figures": flatten_node_metrics(COUNTERS),
    }
    lowercase_header = {"names": expr("transform(header, name -> lower(name))")}
    published_lines = parse_published_curve_lines(files).filter(_HAS_VALID_FOLDER_PARTS)
    candidate_dfs = [
        _to_candidates(
            parse_tree_runs(files).withColumns(lowercase_header),
            "result_file",
            "0",
            csv_exprs,
        ),
        _to_candidates(
            published_lines.withColumns(lowercase_header),
            "published",
            "row_no",
            csv_exprs,
        ),
    ]
    if raw_runs is not None:
        candidate_dfs.append(_to_candidates(raw_runs, "raw", "0", raw_exprs))
    if ledger_runs is not None:
        ledger_exprs = {
            name: name
            for name in [*_LEDGER_METADATA_COLUMNS, "loaded_at", *STORAGE_SIDE_COLUMNS]
        }
        ledger_exprs["node_figures"] = flatten_node_metrics(LEDGER_COUNTERS)
        runs_with_stamp = ledger_runs.withColumn(
            "stamp", expr(format_stamp("started_at"))
        )
        candidate_dfs.append(
            _to_candidates(runs_with_stamp, "ledger", "run_id", ledger_exprs)
        )
    top_candidate_expr = newest(
        ["stage", *_LEDGER_METADATA_COLUMNS, "loaded_at", *measurement_columns],
        order=["rank"],
    )
    campaign_modes = campaigns.selectExpr("campaign_id", "test_mode AS campaign_mode")
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .groupBy(*RUN_KEYS)
        .agg(
            expr(f"{top_candidate_expr} AS winner"),
            expr("bigint(size(collect_set(rank))) AS candidates"),
        )
        .selectExpr(
            *RUN_KEYS, f"{layout.run_dir('stamp')} AS folder", "candidates", "winner.*"
        )
        .join(campaign_modes, "campaign_id", "left")
        .selectExpr(
            "coalesce(run_id, xxhash64(campaign_id, folder)) AS run_id",
            *CURVE_KEYS,
            f"coalesce(sweep_id, xxhash64({', '.join(CONDITION_KEYS)})) AS sweep_id",
            "coalesce(test_mode, campaign_mode, 'auto') AS test_mode",
            "target_iops",
            f"{parse_stamp('stamp')} AS started_at",
            "loaded_at",
            *measurement_columns,
            "stamp",
            "folder",
            "stage",
            "candidates",
        )
    )


def find_invalid_results(files: DataFrame) -> DataFrame:
    """Return the rejected result files and published lines, with their ``reason`` and ``text``."""
    is_empty = f"{has_data_line('file_text')} IS NOT TRUE"
    invalid_files = validate_result_files(files).filter(
        f"status = 'excluded' OR {is_empty}"
    )
    file_errors = invalid_files.selectExpr(
        *FOLDER_KEYS,
        f"{literal(RUN_FILE)} AS file_name",
        "int(NULL) AS row_no",
        "if(status = 'excluded', status, 'no_data') AS reason",
        "file_text AS text",
    )
    reason_expr = (
        f"if({full_match('target_iops', layout.TARGET)}, 'bad_stamp', 'bad_target')"
    )
    invalid_lines = parse_published_curve_lines(files).filter(
        f"NOT ({_HAS_VALID_FOLDER_PARTS})"
    )
    location_exprs = ["campaign_id", layout.SCENARIO_DIR, literal(CURVE_FILE), "row_no"]
    return file_errors.union(
        invalid_lines.selectExpr(*location_exprs, reason_expr, "line")
    )


def _to_candidates(
    df: DataFrame, stage: str, rank_expr: str, column_exprs: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *RUN_KEYS,
        f"{literal(stage)} AS stage",
        f"{struct(stage=str(-STAGES.index(stage)), within=f'bigint({rank_expr})')} AS rank",
        *METRICS,
        *alias_columns(dict.fromkeys(_LEDGER_METADATA_COLUMNS, "NULL") | column_exprs),
    )


def _numeric_cell_expr(name: str) -> str:
    return number(get_cell_by_header(name, header="names"))


def _breakdown_expr() -> str:
    latencies = struct(
        storage_latency=number(get_cell_by_header("'storage_latency'")),
        **{name: _numeric_cell_expr(literal(name)) for name in LATENCY_COMPONENTS},
    )
    return f"if(arrays_overlap(names, {array(map(literal, LATENCIES))}), {latencies}, NULL)"


def _nodes_expr() -> str:
    node_prefixes = (
        "regexp_extract_all(concat(',', array_join(names, ',')), ',([0-9]+)_')"
    )
    counters = {
        name: _numeric_cell_expr(f"concat(node, '_{name}')") for name in LEDGER_COUNTERS
    }
    nodes = f"transform(array_distinct({node_prefixes}), node -> {struct(node='node', **counters)})"
    return f"nullif({nodes}, array())"


def _node_metrics_expr() -> str:
    metric_struct = struct(
        node="parts[0]", counter="lower(parts[1])", value=number("pair.cell")
    )
    node_cells = f"filter({zip_cells_with_header()}, pair -> {full_match('pair.name', '[0-9]+_(?s:.+)')})"
    return f"transform({node_cells}, pair -> {let('parts', "split(pair.name, '_', 2)", metric_struct)})"
