"""A streaming view of the runs and curves in report trees, updated from the first log line."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from kneepoint.functions import layout
from kneepoint.functions.figures import storage_summary_columns
from kneepoint.functions.sql import alias_columns, literal
from kneepoint.functions.times import parse_stamp
from kneepoint.operators.assembly import assemble_runs_from_means
from kneepoint.operators.points import get_curve_points, get_latest_records
from kneepoint.operators.polyline import summarize_curves
from kneepoint.schema import (
    CONDITION_KEYS,
    COUNTERS,
    CURVE_KEYS,
    FILE_KEYS,
    FOLDER_KEYS,
    LATENCIES,
    METRICS,
    POINT_KEYS,
    RUN_FILE,
    TOTALS_FILE,
    TREE_ORDER,
)
from kneepoint.settings import THRESHOLDS
from kneepoint.sources import Source, logs, results
from kneepoint.sources.arrivals import FOLDER_MOVES
from kneepoint.sources.ledger import consolidate_runs
from kneepoint.sources.tree import ReportTree
from kneepoint.streaming.runner import StreamingJob, StreamOptions
from kneepoint.streaming.totals import IncrementalAggregator

_RUN_KEY = [*CONDITION_KEYS, "target_iops", "stamp"]
_MEASUREMENT_COLUMNS = [*METRICS, "breakdown", "node_figures"]
_SAMPLE_COUNT_COLUMNS = ["node_samples", "latency_samples"]
_IS_NAMED_NODE_SAMPLE = f"{logs.IS_NODE_SAMPLE} AND {logs.NODE_NUMBER_EXPR} <> ''"

# Run start time, parsed from the folder name. Used to look up partial log aggregates.
_RUN_START_EXPR = f"coalesce({parse_stamp(layout.parse_run_folder()['stamp'])}, TIMESTAMP_NTZ '1970-01-01')"


def stream_report_tree(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    options: StreamOptions = StreamOptions(),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Stream a lab's output files and incrementally update every run and curve.

    A run is ``running`` from its first log line, ``measured`` once it has totals, and ``reported``
    once it has a result file with data, which then supplies its metrics. The ``runs`` table holds
    each run's state, metrics, latencies and node statistics, ``points`` holds each curve's points,
    and ``summaries`` holds its cutoffs and peak. A batch upserts only the affected runs and curves
    and never rereads earlier log lines. Returns every run, with an ``is_point`` flag indicating
    whether it is a point on its curve.

    A run is deleted from the view when its folder or an ancestor is renamed or removed in a tree,
    for example when a bad run is excluded or a scenario is archived before a retest. The curve
    point then falls back to an older run at the same load. If the folder is restored, the run is
    rebuilt from its stored metrics.

    Args:
        source: A ``ReportTree`` of plain files, or tables of files and log lines.
    """
    stream = StreamingJob(spark, source, output_dir, options)
    tracks_moves = isinstance(source, ReportTree)
    files_table = stream.current_table("files", FILE_KEYS)
    moves_table = stream.current_table("moved_folders", FOLDER_KEYS)
    runs_table = stream.current_table("runs", FOLDER_KEYS)
    points_table = stream.current_table("points", POINT_KEYS)
    summaries_table = stream.current_table("summaries", CURVE_KEYS)
    node_aggregator = _build_log_aggregator(
        stream,
        "node_partials",
        {"node": logs.NODE_NUMBER_EXPR},
        "storage_iops",
        COUNTERS,
    )
    latency_aggregator = _build_log_aggregator(
        stream, "latency_partials", {}, "storage_latency", LATENCIES
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df = stream.held(batch_df)
        versions_df = batch_df.filter("feeds = 'report_files'")
        files_table.upsert(
            get_latest_records(
                versions_df, FILE_KEYS, ["file_text"], ["received_at", "size_bytes"]
            ),
            tag,
        )
        node_lines_df = _select_log_lines(
            batch_df, "node_log_lines", _IS_NAMED_NODE_SAMPLE
        )
        node_aggregator.add(logs.with_counters(node_lines_df, COUNTERS), tag)
        latency_lines_df = _select_log_lines(
            batch_df, "latency_log_lines", logs.IS_LATENCY_SAMPLE
        )
        latency_aggregator.add(logs.with_latencies(latency_lines_df), tag)

        folders_df = batch_df.select(FOLDER_KEYS).distinct()
        folder_exprs = alias_columns(
            {"began": _RUN_START_EXPR, **layout.parse_run_folder()}
        )
        affected_df = stream.held(folders_df.selectExpr("*", *folder_exprs))
        run_starts_df = affected_df.select(*FOLDER_KEYS, "began")
        log_means = [
            stream.held(aggregator.of(run_starts_df))
            for aggregator in (node_aggregator, latency_aggregator)
        ]
        files_df = stream.held(
            files_table.read_matching(affected_df.select(FOLDER_KEYS))
        )
        runs_df = _runs(files_df, *log_means, stream.lookup("campaigns"))
        moves_df = batch_df.filter(col("feeds") == FOLDER_MOVES)
        if tracks_moves and not moves_df.isEmpty():
            moves_table.upsert(
                get_latest_records(moves_df, FOLDER_KEYS, ["is_gone"], ["look_no"]), tag
            )
        if moves_table.exists():
            removed_df = moves_table.read_matching(
                affected_df.select(FOLDER_KEYS)
            ).filter("is_gone")
            runs_df = runs_df.join(removed_df, FOLDER_KEYS, "left_anti")
        runs_table.upsert(runs_df, tag, removed=affected_df)

        # Fall back to an older run when a run is removed or its result file retracts its load.
        candidates_df = runs_table.read_matching(affected_df.select(POINT_KEYS))
        points_table.upsert(
            get_curve_points(candidates_df, order=TREE_ORDER), tag, removed=affected_df
        )
        curves_df = points_table.read_matching(affected_df.select(CURVE_KEYS))
        summaries_table.upsert(
            summarize_curves(curves_df, thresholds, order=TREE_ORDER),
            tag,
            removed=affected_df,
        )

    def read_stream(table: str) -> DataFrame:
        return (
            stream.read(table)
            .filter(layout.IN_RUN_FOLDER)
            .withColumn("feeds", lit(table))
        )

    lines_df = (
        read_stream("node_log_lines")
        .unionByName(read_stream("latency_log_lines"))
        .drop("logged_at")
    )
    file_events_df = read_stream("report_files").filter(
        col("file_name").isin(TOTALS_FILE, RUN_FILE)
    )
    if tracks_moves:
        file_events_df = file_events_df.unionByName(
            read_stream(FOLDER_MOVES), allowMissingColumns=True
        )
    stream.run(
        lines_df.unionByName(file_events_df, allowMissingColumns=True),
        "append",
        process_batch,
        summaries_table,
    )
    output_cols = [
        "run_state",
        *_RUN_KEY,
        "iops",
        "resp_time",
        *alias_columns(storage_summary_columns()),
        *_SAMPLE_COUNT_COLUMNS,
    ]
    return (
        runs_table.read()
        .selectExpr(*FOLDER_KEYS, *output_cols)
        .join(
            points_table.read().selectExpr(*FOLDER_KEYS, "true AS is_point"),
            FOLDER_KEYS,
            "left",
        )
        .withColumn("is_point", expr("is_point IS NOT NULL"))
    )


def _build_log_aggregator(
    stream: StreamingJob,
    name: str,
    log_keys: Mapping[str, str],
    load_col: str,
    columns: Sequence[str],
) -> IncrementalAggregator:
    """Build an aggregator of sample counts and means per folder and ``log_keys``.

    The means exclude seconds in which ``load_col`` is zero.
    """
    means = {
        column: ("avg", f"if({load_col} = 0, NULL, {column})") for column in columns
    }
    aggregates = {"samples": ("count_if", "is_sample"), **means}
    derived = {"began": _RUN_START_EXPR, **log_keys}
    return IncrementalAggregator(
        stream, name, [*FOLDER_KEYS, *derived], "began", aggregates, derived=derived
    )


def _select_log_lines(
    batch_df: DataFrame, table: str, sample_predicate: str
) -> DataFrame:
    """Select the batch's log lines from ``table``, keeping non-sample lines with null text."""
    lines_df = batch_df.filter(f"feeds = {literal(table)}").selectExpr(
        "*", f"{sample_predicate} AS is_sample"
    )
    text_expr = "if(is_sample, line_text, NULL) AS line_text"
    return lines_df.selectExpr(*FILE_KEYS, "line_no", "is_sample", text_expr)


def _runs(
    files_df: DataFrame,
    node_means_df: DataFrame,
    latency_means_df: DataFrame,
    campaigns_df: DataFrame,
) -> DataFrame:
    """Compute each run's state and metrics from its report files and log means."""
    raw_runs_df = assemble_runs_from_means(
        results.totals(files_df), latency_means_df, node_means_df, campaigns_df
    )
    progress_df = (
        files_df.selectExpr(
            *FOLDER_KEYS, f"file_name = {literal(TOTALS_FILE)} AS has_totals"
        )
        .unionByName(
            node_means_df.selectExpr(*FOLDER_KEYS, "samples AS node_samples"), True
        )
        .unionByName(
            latency_means_df.selectExpr(*FOLDER_KEYS, "samples AS latency_samples"),
            True,
        )
        .groupBy(*FOLDER_KEYS)
        .agg(
            expr("any(has_totals) AS has_totals"),
            *[
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _SAMPLE_COUNT_COLUMNS
            ],
        )
    )
    state_expr = """CASE
        WHEN stage = 'result_file' THEN 'reported'
        WHEN has_totals THEN 'measured'
        ELSE 'running'
    END"""
    runs_df = consolidate_runs(
        None, files_df, raw_runs_df, campaigns_df, _MEASUREMENT_COLUMNS
    ).join(progress_df, FOLDER_KEYS)
    return runs_df.selectExpr(
        *FOLDER_KEYS,
        f"{state_expr} AS run_state",
        *_RUN_KEY,
        *_MEASUREMENT_COLUMNS,
        *_SAMPLE_COUNT_COLUMNS,
    )
