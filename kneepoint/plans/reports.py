"""Jobs that summarise curves into reports, from result files, the ledger or raw logs."""

import zlib
from collections.abc import Sequence
from datetime import date
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from kneepoint import schema
from kneepoint.execution import materialize, without_broadcast
from kneepoint.functions.layout import CAMPAIGN_DIR, RATIO_DIR, SCENARIO_DIR, join_path
from kneepoint.functions.numeric import parse_cutoff_thresholds
from kneepoint.functions.sql import array, literal
from kneepoint.functions.text import zip_cells_with_header
from kneepoint.operators import deliveries
from kneepoint.operators.charts import with_grid_places
from kneepoint.operators.fleet import with_scenario_parts
from kneepoint.operators.points import get_curve_points, get_latest_records
from kneepoint.operators.polyline import (
    cutoff_columns,
    unpivot_cutoffs,
    summarize_curves,
)
from kneepoint.plans.inputs import (
    load_raw_runs,
    load_report_points,
    load_report_runs,
    resolve_scope,
)
from kneepoint.rendering import pages
from kneepoint.rendering.csv_files import csv_files, names_and_cells
from kneepoint.rendering.tables import (
    CURVE_PATH,
    SUMMARY_PATHS,
    WHOLE_ROW,
    report_tables,
)
from kneepoint.schema import (
    CONDITION_KEYS,
    CURVE_KEYS,
    METRICS,
    POINT_KEYS,
    RATIO_KEYS,
    STORAGE_SIDE_COLUMNS,
    TREE_ORDER,
)
from kneepoint.settings import THRESHOLDS
from kneepoint.sinks import CAMPAIGN_RANGE, Output, Table
from kneepoint.sources import Source, read_table
from kneepoint.sources.results import excluded_runs, parse_tree_runs

_PEAK_RUN_COLUMNS = ["run_id", "target_iops", "started_at"]
_RUN_COLUMNS = [*POINT_KEYS, *TREE_ORDER, "iops", "resp_time", "header", "cells"]
_OTHER_METRICS = [name for name in METRICS if name not in ("iops", "resp_time")]


def create_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    scope: str = "",
    thresholds: Sequence[float] = THRESHOLDS,
    into: str | None = None,
) -> DataFrame:
    """Rebuild the report from the report trees' result files and return one summary per curve.

    Publishes the ``report`` tree: points and a summary per curve, a roll-up per ratio pair and a
    table per campaign. All are CSV files that include every column of the result files.

    Args:
        source: Tables, or a ``ReportTree`` for a report root, ratio folder or scenario folder.
        scope: Ratio or scenario folder to rewrite, along with its parent roll-ups. The rest of an
            existing report in ``output_dir`` is left unchanged.
        thresholds: Latency thresholds in ms, each producing a cutoff column. When ``scope`` is
            set, they must match the thresholds of the existing report.
        into: Directory to write the files to instead of publishing a new version.
    """
    output = Output(spark, output_dir)
    resolved_scope = resolve_scope(spark, source, scope)
    in_scope = resolved_scope.covers(SCENARIO_DIR)
    points_table, summaries_table = _get_report_tables(output)
    if not resolved_scope.is_everything and summaries_table.exists():
        stored_thresholds = _get_stored_thresholds(summaries_table)
        if stored_thresholds != parse_cutoff_thresholds(cutoff_columns(thresholds)):
            raise ValueError(
                f"the rest of the report has the thresholds {stored_thresholds}"
            )
    files = read_table(spark, source, "report_files").filter(
        resolved_scope.covers("folder")
    )
    points_table.replace(_build_report_points(parse_tree_runs(files)), within=in_scope)
    points = points_table.read().filter(in_scope)
    summaries_table.replace(
        _build_report_summaries(points, thresholds), within=in_scope
    )
    summaries = summaries_table.read()
    output.publish("report", report_tables(points, summaries), into, resolved_scope)
    return summaries.filter(in_scope).drop(*WHOLE_ROW)


def create_scenario_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Return the cutoffs, peak load, peak latency and peak run for each curve in the ledger.

    Overwrites the ``points`` table, partitioned by condition, and the ``summaries`` table, which
    also stores the latency breakdown and node metrics at the peak.
    """
    output = Output(spark, output_dir)
    points = materialize(load_report_points(spark, source))
    output.table("points", partition_by=CONDITION_KEYS).replace(points)
    metrics = summarize_curves(points, thresholds, _PEAK_RUN_COLUMNS)
    extra_columns = [*_OTHER_METRICS, *STORAGE_SIDE_COLUMNS]
    summaries = metrics.join(
        points.select(*POINT_KEYS, *extra_columns), POINT_KEYS
    ).select(*metrics.columns, *extra_columns)
    return output.store("summaries", with_scenario_parts(summaries)).drop(
        *STORAGE_SIDE_COLUMNS
    )


def create_dedupcomp_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    thresholds: Sequence[float] = THRESHOLDS,
    into: str | None = None,
) -> DataFrame:
    """Return each ratio pair's scenarios with their report order and index page grid positions.

    Publishes the ``report`` tree with a roll-up CSV and an index page per campaign and ratio pair.
    """
    output = Output(spark, output_dir)
    runs = load_report_runs(spark, source)
    titles = read_table(spark, source, "campaigns").select("campaign_id", "graph_title")
    summaries = summarize_curves(
        get_curve_points(runs, METRICS),
        thresholds,
        [*_PEAK_RUN_COLUMNS, *_OTHER_METRICS],
    )
    summaries = with_scenario_parts(summaries)
    page_entries = output.store(
        "pages",
        with_grid_places(summaries, ["campaign_id", *RATIO_KEYS])
        .join(titles, "campaign_id", "left")
        .selectExpr(
            "* EXCEPT (graph_title)", f"{pages.page_title('graph_title')} AS page_title"
        ),
    )
    path = join_path(CAMPAIGN_DIR, RATIO_DIR, literal(schema.RATIO_FILE))
    rollups = csv_files(
        page_entries, path, "row_no", *names_and_cells(summaries.columns[1:])
    )
    index_pages = pages.index_pages(
        page_entries, CAMPAIGN_DIR, "page_title", pages.ALL_LINKS
    )
    output.publish("report", rollups.unionByName(index_pages), into)
    links = {
        "chart_link": schema.CHART_PAGE,
        "sheet_link": schema.WORKBOOK,
        "csv_link": schema.CURVE_FILE,
    }
    return page_entries.selectExpr(
        *CURVE_KEYS,
        "row_no",
        "grid_row",
        "grid_col",
        "max_iops",
        "latency_at_max_iops",
        "page_title",
        *[
            f"{join_path('scenario', literal(name))} AS {link}"
            for link, name in links.items()
        ],
    )


def report_from_raw_logs(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Build summaries directly from totals and logs, including storage metrics at peak load.

    Persists each stage to the ``runs``, ``points`` and ``summaries`` tables. An interrupted job
    resumes after its last completed stage if given the same source. Any other call starts over.
    """
    output = Output(spark, output_dir)
    build_tag = (
        f"{output.table('summaries').version}-{zlib.crc32(str(source).encode()):x}"
    )

    def persist_stage(name: str, df: DataFrame) -> DataFrame:
        return output.table(name).replace(df, tag=build_tag).read()

    storage_columns = ["storage_latency", "mean_cpu", "total_storage_iops"]
    runs = persist_stage("runs", load_raw_runs(spark, source))
    points = persist_stage(
        "points", get_curve_points(runs, [*METRICS, *storage_columns], order=TREE_ORDER)
    )
    summaries = summarize_curves(points, thresholds, storage_columns, order=TREE_ORDER)
    run_counts = runs.groupBy(*CURVE_KEYS).agg(expr("count(*) AS runs"))
    metric_columns = [
        "points",
        *cutoff_columns(thresholds),
        "max_iops",
        "latency_at_max_iops",
    ]
    return persist_stage(
        "summaries",
        summaries.join(run_counts, CURVE_KEYS).select(
            *CURVE_KEYS, "runs", *metric_columns, *storage_columns
        ),
    )


def refresh_changed_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    deliveries_per_step: int = 12,
) -> DataFrame:
    """Incrementally refresh summaries and return each curve as of each delivery that affected it.

    A delivery is one calendar month of loaded runs. Only curves with new runs are upserted into the
    ``summaries`` table. The ``deliveries`` table checkpoints progress so that an interrupted job
    can resume. A month that has since received more rows is reprocessed.
    """
    output = Output(spark, output_dir)
    runs = deliveries.with_load_month(read_table(spark, source, "run_results"))
    checkpoints = output.table("deliveries", key=["load_month"])
    points = output.table("points", deliveries.DELIVERY_POINT_KEYS, [CAMPAIGN_RANGE])
    history = output.table("history", deliveries.DELIVERY_CURVE_KEYS, ["load_month"])
    summaries = output.table("summaries", CURVE_KEYS, [CAMPAIGN_RANGE])

    def process_batch(months: list[date]) -> None:
        batch_start = lit(min(months, default=date.max)).cast("timestamp_ntz")
        new_runs = runs.filter(
            (col("loaded_at") >= batch_start) & col("load_month").isin(months)
        )
        points.upsert(deliveries.get_points_per_delivery(new_runs))
        affected_points = points.read_matching(new_runs.select(CURVE_KEYS))
        updates = materialize(
            deliveries.summarize_as_of_delivery(new_runs, affected_points)
        )
        history.upsert(updates)
        summaries.upsert(
            get_latest_records(
                updates, CURVE_KEYS, updates.drop(*CURVE_KEYS).columns, ["load_month"]
            )
        )

    # Collects one row per month. Counts are cumulative, so late data invalidates later months too.
    monthly_counts = dict(sorted(runs.groupBy("load_month").count().collect()))
    cumulative_counts = dict(zip(monthly_counts, accumulate(monthly_counts.values())))
    processed_counts = (
        dict(checkpoints.read().collect()) if checkpoints.exists() else {}
    )
    pending_months = [
        month
        for month in cumulative_counts
        if cumulative_counts[month] != processed_counts.get(month)
    ]
    for months in batched(pending_months, deliveries_per_step):
        process_batch(list(months))
        progress = {
            "load_month": months,
            "rows_so_far": [cumulative_counts[month] for month in months],
        }
        checkpoints.upsert(spark.createDataFrame(pa.table(progress)))
    if not history.exists():
        process_batch([])
    return history.read().select(
        *deliveries.DELIVERY_CURVE_KEYS, "new_runs", "points", "max_iops", "cutoff_2ms"
    )


def retract_excluded_runs(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Remove runs excluded by a folder rename from a report, and return the impact.

    Pass the ``output_dir`` used by :func:`create_report`. Its ``points`` table lists the report's
    runs and is used to detect stale curves. Only their points, summaries, files and parent roll-ups
    are rewritten, so the job is idempotent and a rerun completes an interrupted call. If no report
    exists, the tables are first initialised with the excluded runs included. Returns one row per
    affected curve and threshold, with metrics before and after the exclusion.
    """
    output = Output(spark, output_dir)
    points, summaries = _get_report_tables(output)
    files = read_table(spark, source, "report_files")
    excluded = materialize(excluded_runs(files).select(_RUN_COLUMNS))
    if not summaries.exists():
        points.replace(
            _build_report_points(
                parse_tree_runs(files).select(_RUN_COLUMNS).union(excluded)
            )
        )
        summaries.replace(_build_report_summaries(points.read(), THRESHOLDS))

    affected = materialize(
        excluded.groupBy(*CURVE_KEYS).agg(expr("count(*) AS excluded_runs"))
    )
    folders = affected.selectExpr("campaign_id", f"{SCENARIO_DIR} AS parent")
    files = files.withColumn("parent", expr("substring_index(folder, '/', 2)"))
    remaining = materialize(
        parse_tree_runs(files.join(folders, folders.columns, "left_semi")).select(
            _RUN_COLUMNS
        )
    )
    _replace_changed_curves(
        output,
        affected.select(CURVE_KEYS),
        materialize(_build_report_points(remaining)),
    )
    return _compute_exclusion_impact(affected, remaining, excluded)


def _get_report_tables(output: Output) -> tuple[Table, Table]:
    """Return the points and summaries tables, keyed by curve so a curve's rows update together."""
    return tuple(
        output.table(name, CURVE_KEYS, [CAMPAIGN_RANGE])
        for name in ("points", "summaries")
    )


def _get_stored_thresholds(summaries: Table) -> list[float]:
    if "target_at_max_iops" not in summaries.schema.names:
        raise ValueError("the output folder holds the tables of another kind of report")
    return parse_cutoff_thresholds(summaries.schema.names)


def _build_report_points(runs: DataFrame) -> DataFrame:
    """Build curve points with all result file columns in the ``names`` and ``cells`` arrays.

    The target and timestamp come from the folder name rather than the file contents.
    """
    points = get_curve_points(runs, ["resp_time", "header", "cells"], order=TREE_ORDER)
    file_fields = f"filter({zip_cells_with_header()}, pair -> pair.name NOT IN ('target_iops', 'timestamp'))"
    return points.selectExpr(
        "* EXCEPT (header, cells)", f"{file_fields} AS own"
    ).selectExpr(
        "* EXCEPT (own)",
        "concat(array('target_iops', 'timestamp'), own.name) AS names",
        "concat(array(target_iops, stamp), own.cell) AS cells",
    )


def _build_report_summaries(
    points: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute each curve's metrics and prepend them to its peak point's ``names`` and ``cells``."""
    metrics = with_scenario_parts(
        summarize_curves(points, thresholds, ["target_iops"], order=TREE_ORDER)
    )
    peak_points = metrics.join(points.select(*POINT_KEYS, *WHOLE_ROW), POINT_KEYS)
    columns = [*metrics.drop("target_iops").columns, "target_at_max_iops"]
    prefixes = zip(WHOLE_ROW, names_and_cells(columns[1:]))
    return peak_points.withColumnRenamed("target_iops", columns[-1]).selectExpr(
        *columns, *[f"concat({prefix}, {name}) AS {name}" for name, prefix in prefixes]
    )


def _replace_changed_curves(
    output: Output, curves: DataFrame, new_points: DataFrame
) -> None:
    """Rewrite the ``curves`` that have stored points no longer present in ``new_points``."""
    points, summaries = _get_report_tables(output)
    thresholds = _get_stored_thresholds(summaries)
    stored_points = points.read_matching(curves).select(new_points.columns)
    stale_curves = materialize(
        stored_points.exceptAll(new_points).select(CURVE_KEYS).distinct()
    )
    if stale_curves.isEmpty():
        return
    new_points = new_points.join(stale_curves, CURVE_KEYS, "left_semi")
    summaries.upsert(
        _build_report_summaries(new_points, thresholds), removed=stale_curves
    )
    if root := output.root("report"):
        paths = stale_curves.selectExpr(
            f"explode({array([CURVE_PATH, *SUMMARY_PATHS])}) AS path"
        )
        paths = materialize(paths.distinct())
        chunks = report_tables(
            new_points, summaries.read_matching(stale_curves.select("campaign_id"))
        )
        stale_files = materialize(
            output.files("report").join(paths, "path", "left_semi")
        )
        output.amend(
            "report", [chunks.join(stale_files, "path", "left_semi")], root, stale_files
        )
    # Commit the points last: while they are stale, a rerun repeats all the steps above.
    points.upsert(new_points, removed=stale_curves)


def _compute_exclusion_impact(
    affected: DataFrame, remaining: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Compare the ``affected`` curves per threshold, with and without their ``excluded`` runs."""
    remaining_flagged, excluded_flagged = (
        runs.selectExpr("*", f"{is_excluded} AS is_excluded")
        for runs, is_excluded in ((remaining, "false"), (excluded, "true"))
    )
    points_before, points_after = (
        get_curve_points(runs, ["resp_time", "is_excluded"], order=TREE_ORDER)
        for runs in (remaining_flagged.union(excluded_flagged), remaining_flagged)
    )
    outcome_counts = (
        points_before.filter("is_excluded")
        .join(
            points_after.selectExpr(*POINT_KEYS, "true AS is_replaced"),
            POINT_KEYS,
            "left",
        )
        .groupBy(*CURVE_KEYS)
        .agg(
            expr("count(is_replaced) AS replaced_points"),
            expr("count_if(is_replaced IS NULL) AS lost_points"),
        )
    )
    threshold_expr = f"explode({array(map(literal, THRESHOLDS))}) AS cutoff_ms"
    changes = without_broadcast(
        affected.join(outcome_counts, CURVE_KEYS, "left").selectExpr(
            "*", threshold_expr
        )
    )
    metric_columns = ["points", "max_iops", "max_latency", "cutoff"]
    for suffix, points in {"before": points_before, "after": points_after}.items():
        metrics = unpivot_cutoffs(summarize_curves(points, order=TREE_ORDER))
        metrics = metrics.withColumnRenamed("cutoff_iops", "cutoff")
        metrics = metrics.selectExpr(
            *CURVE_KEYS,
            "cutoff_ms",
            *[f"{name} AS {name}_{suffix}" for name in metric_columns],
        )
        changes = changes.join(
            without_broadcast(metrics), [*CURVE_KEYS, "cutoff_ms"], "left"
        )
    count_columns = ["excluded_runs", "replaced_points", "lost_points"]
    comparison_columns = [
        f"{name}_{suffix}" for name in metric_columns for suffix in ("before", "after")
    ]
    return changes.fillna(0, [*count_columns, *comparison_columns[:2]]).select(
        *CURVE_KEYS, "cutoff_ms", *count_columns, *comparison_columns
    )
