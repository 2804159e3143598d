"""Jobs that compare campaigns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kneepoint.functions import layout
from kneepoint.functions.sql import literal, struct
from kneepoint.functions.text import quote_csv_cell
from kneepoint.operators import comparison
from kneepoint.operators.charts import with_grid_places
from kneepoint.operators.comparison import CHART, ENTRY
from kneepoint.operators.fleet import with_scenario_parts
from kneepoint.operators.points import get_curve_points, get_peak_loads
from kneepoint.operators.polyline import (
    build_polyline,
    build_segments,
    summarize_curves,
)
from kneepoint.operators.skew import fan_out_join
from kneepoint.plans.inputs import (
    load_chart_entries,
    build_comparison_request,
    load_labelled_entries,
    load_report_curves,
    load_report_runs,
)
from kneepoint.rendering import pages
from kneepoint.rendering.csv_files import csv_files, names_and_cells
from kneepoint.schema import CURVE_KEYS, RATIO_KEYS
from kneepoint.settings import THRESHOLDS
from kneepoint.sinks import Output
from kneepoint.sources import Source, read_table


def comparison_legend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each comparison entry with its acceptance status, label and colour."""
    return load_labelled_entries(spark, source).select(
        *ENTRY,
        "entry_no",
        "accepted",
        "campaign_id",
        "legend",
        "cutoff_legend",
        "color",
    )


def comparison_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report which conditions all compared campaigns measured and which campaigns lack the rest."""
    return comparison.coverage(
        load_labelled_entries(spark, source), load_report_curves(spark, source)
    )


def comparison_scoreboard(spark: SparkSession, source: Source) -> DataFrame:
    """Score each compared campaign by its peak loads relative to the baseline."""
    peaks = get_peak_loads(load_report_runs(spark, source))
    return comparison.scores(load_labelled_entries(spark, source), peaks)


def curve_crossovers(spark: SparkSession, source: Source) -> DataFrame:
    """Find the load at which a compared campaign's latency curve first crosses the baseline's."""
    points = get_curve_points(read_table(spark, source, "run_results"))
    return comparison.crossovers(load_labelled_entries(spark, source), points)


def create_comparison_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute the compared campaigns' load at each threshold for every condition they share.

    Overwrites the tables ``cutoffs`` and ``refused``, which holds the entries of requests with
    mismatched campaigns and legends. Publishes the ``compared`` tree with CSVs of the points and
    cutoffs per comparison and condition. Use :func:`compare_campaigns` to pass a request directly.
    """
    output = Output(spark, output_dir)
    entries = load_labelled_entries(spark, source)
    rejected = entries.filter("NOT accepted").select(*ENTRY, "campaign_id", "legend")
    output.table("refused").replace(rejected)
    points = output.store(
        "points", build_segments(get_curve_points(load_report_runs(spark, source)))
    )
    shared_curves = comparison.shared_curves(
        entries, summarize_curves(points, thresholds)
    )
    cutoffs = output.store(
        "cutoffs", comparison.compared_cutoffs(shared_curves, thresholds)
    )
    chart_entries = cutoffs.filter(f"cutoff_ms = {literal(thresholds[0])}")
    files = [
        _build_chart_files(
            _join_chart_series(chart_entries, points),
            "points.csv",
            ["seq_no", "iops", "resp_time"],
        ),
        _build_chart_files(
            cutoffs, "cutoffs.csv", ["cutoff_ms", "cutoff_iops", "ratio_to_baseline"]
        ),
    ]
    output.publish("compared", files)
    return cutoffs.drop("color")


def compare_campaigns(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    campaigns: Sequence[int],
    legends: Sequence[str],
    colors: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Run :func:`create_comparison_report` for one request. The first campaign is the baseline."""
    tables = {
        "comparison_entries": build_comparison_request(
            spark, campaigns, legends, colors
        ),
        "run_results": read_table(spark, source, "run_results").filter(
            f"campaign_id IN ({', '.join(str(int(campaign_id)) for campaign_id in campaigns)})"
        ),
    }
    return create_comparison_report(spark, tables, output_dir, thresholds=thresholds)


def comparison_chart_series(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    title: str = "",
    into: str | None = None,
) -> DataFrame:
    """Return each comparison chart's labelled series and its grid position on the index page.

    Publishes the ``comparisons`` tree with one index page per comparison and ratio pair, using
    ``title`` as the heading.
    """
    output = Output(spark, output_dir)
    charts = with_grid_places(
        with_scenario_parts(load_chart_entries(spark, source)),
        ["comparison_id", *RATIO_KEYS],
    )
    charts = output.store("charts", charts)
    output.publish("comparisons", pages.comparison_indexes(charts, title), into)
    return _join_chart_series(
        charts,
        get_curve_points(load_report_runs(spark, source)),
        "grid_row",
        "grid_col",
    )


def _join_chart_series(
    entries: DataFrame, points: DataFrame, *columns: str
) -> DataFrame:
    polylines = build_polyline(points).select(
        *CURVE_KEYS, "seq_no", "iops", "resp_time"
    )
    return fan_out_join(
        entries, polylines, CURVE_KEYS, spread_by="comparison_id"
    ).select(*CHART, "slot", "seq_no", "iops", "resp_time", "legend", "color", *columns)


def _build_chart_files(
    df: DataFrame, file_name: str, value_columns: Sequence[str]
) -> DataFrame:
    path = layout.join_path(
        layout.COMPARISON_DIR, layout.SCENARIO_DIR, literal(file_name)
    )
    entry_columns = {
        "slot": "slot",
        "legend": quote_csv_cell("legend"),
        "color": quote_csv_cell("color"),
    }
    columns = names_and_cells(entry_columns | {name: name for name in value_columns})
    return csv_files(df, path, struct("slot", value_columns[0]), *columns)
