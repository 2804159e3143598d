"""Input loaders shared by several jobs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kneepoint.functions.layout import SCENARIO_DIR, IS_VALID_SCENARIO
from kneepoint.operators import comparison
from kneepoint.operators.assembly import assemble_runs
from kneepoint.operators.points import IS_POINT, get_curve_points
from kneepoint.schema import CURVE_KEYS, METRICS, STORAGE_SIDE_COLUMNS, TABLE_SCHEMAS
from kneepoint.scope import Scope
from kneepoint.sources import Source, read_table, results
from kneepoint.sources.ledger import MEASUREMENT_COLUMNS, consolidate_runs
from kneepoint.sources.tree import ReportTree


def resolve_scope(spark: SparkSession, source: Source, folder: str = "") -> Scope:
    """Return the scope covered by ``source``, narrowed to a ratio or scenario ``folder``."""
    return Scope(
        folder, source.subtrees(spark) if isinstance(source, ReportTree) else {}
    )


def load_raw_runs(
    spark: SparkSession, source: Source, scope: Scope = Scope()
) -> DataFrame:
    """Assemble one row per run folder from its totals and logs."""
    files, latency_lines, node_lines = (
        read_table(spark, source, name).filter(scope.covers("folder"))
        for name in ("report_files", "latency_log_lines", "node_log_lines")
    )
    campaigns = read_table(spark, source, "campaigns")
    return assemble_runs(results.totals(files), latency_lines, node_lines, campaigns)


def load_all_runs(
    spark: SparkSession,
    source: Source,
    scope: Scope = Scope(),
    with_ledger: bool = True,
    figures: Sequence[str] = MEASUREMENT_COLUMNS,
) -> DataFrame:
    """Load deduplicated runs, taking the ``figures`` columns from the most processed stage."""
    # A report tree's default ledger is derived from its files, so reading it would be redundant.
    if with_ledger and (
        not isinstance(source, ReportTree) or source.was_given("run_results")
    ):
        ledger_runs = read_table(spark, source, "run_results").filter(
            scope.covers(SCENARIO_DIR)
        )
    else:
        ledger_runs = None
    files = read_table(spark, source, "report_files").filter(scope.covers("folder"))
    campaigns = read_table(spark, source, "campaigns")
    return consolidate_runs(
        ledger_runs, files, load_raw_runs(spark, source, scope), campaigns, figures
    )


def load_report_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Load the runs included in reports: those whose scenario is a valid folder name."""
    return read_table(spark, source, "run_results").filter(IS_VALID_SCENARIO)


def load_report_points(spark: SparkSession, source: Source) -> DataFrame:
    """Load the curve points of :func:`load_report_runs` with all their metrics."""
    return get_curve_points(
        load_report_runs(spark, source), [*METRICS, *STORAGE_SIDE_COLUMNS]
    )


def load_report_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Load the distinct keys of the curves that have points in :func:`load_report_points`."""
    return (
        load_report_runs(spark, source).filter(IS_POINT).select(CURVE_KEYS).distinct()
    )


def load_labelled_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Load and validate the comparison entries, assigning each a number and a colour."""
    return comparison.label_entries(read_table(spark, source, "comparison_entries"))


def load_chart_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Load one row per comparison chart and entry."""
    return comparison.shared_curves(
        load_labelled_entries(spark, source), load_report_curves(spark, source)
    )


def build_comparison_request(
    spark: SparkSession,
    campaigns: Sequence[int],
    legends: Sequence[str],
    colors: Sequence[str] = (),
) -> DataFrame:
    """Build ``comparison_entries`` rows for one request. Entries without a colour get a default."""
    num_entries = len(campaigns)
    if num_entries == 0 or num_entries != len(legends):
        raise ValueError(
            f"{num_entries} campaigns and {len(legends)} legends do not pair up"
        )
    columns = {
        "comparison_id": [1] * num_entries,
        "slot": list(range(num_entries)),
        "campaign_id": list(campaigns),
        "legend": list(legends),
        "color": [*colors, *[None] * num_entries][:num_entries],
    }
    return spark.createDataFrame(pa.table(columns), TABLE_SCHEMAS["comparison_entries"])
