"""Expose report trees on a file system as input tables that any job can read."""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, regexp_replace
from pyspark.sql.types import StructType

from kneepoint.execution import checkpoint_reliably
from kneepoint.folder import HadoopFolder
from kneepoint.functions import layout
from kneepoint.functions.sql import literal
from kneepoint.functions.text import extract_group
from kneepoint.functions.times import to_utc_timestamp_ntz, parse_stamp
from kneepoint.operators.assembly import assemble_runs
from kneepoint.schema import (
    FILE_KEYS,
    LATENCY_LOG,
    PATTERN_FILE,
    SETTINGS_FILE,
    TABLE_SCHEMAS,
)
from kneepoint.settings import CAMPAIGN_DEFAULTS
from kneepoint.sources import logs, results, walk
from kneepoint.sources.ledger import consolidate_runs
from kneepoint.sources.lines import read_lines
from kneepoint.sources.tables import as_input_table

_SUBTREE_PATTERN = re.compile(f"/({layout.RATIO_FOLDER}(?:/{layout.SCENARIO})?)$")
_CAMPAIGN_PREFIX_PATTERN = r"\Acampaign-(-?[0-9]{1,18})/"
_EXPORTED_CAMPAIGN_ID_EXPR = (
    f"bigint(nullif({extract_group('path', _CAMPAIGN_PREFIX_PATTERN)}, ''))"
)

# The file name glob and sample marker for each log table.
_LOG_TABLE_SPECS = {
    "node_log_lines": ("*sysstat*.log", logs.NODE_SAMPLE_MARKER),
    "latency_log_lines": (LATENCY_LOG, logs.LATENCY_SAMPLE_MARKER),
}
TABLE_NAME_EXPR = f"""CASE
    WHEN file_name LIKE '%sysstat%.log' THEN 'node_log_lines'
    WHEN file_name = {literal(LATENCY_LOG)} THEN 'latency_log_lines'
    ELSE 'report_files'
END"""


class ReportTree:
    """A source backed by one or more report trees.

    Campaign settings are read from ``settings.json`` in the campaign root, where lines starting
    with ``#`` are comments. Missing settings use their defaults. The ledger is built from the
    result files, raw output and published curves. Logs are read with Spark's text source. All other
    files are listed once, on first use.

    Args:
        roots: Campaign roots, numbered from 1 in the given order. A ratio or scenario folder
            selects only that subtree. A folder of ``campaign-N`` roots, as written by the jobs,
            selects those campaigns, but may contain only one if combined with other roots. A file
            is treated as a campaign consisting only of that retest list.
        pattern_file: File name of the retest list in a campaign root.
        retest_list: Path of a shared retest list that overrides every campaign's own.
        tables: DataFrames for tables that trees do not contain. Omitted tables are empty.
    """

    def __init__(
        self,
        *roots: str,
        pattern_file: str = PATTERN_FILE,
        retest_list: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        if not roots:
            raise ValueError("a report tree needs a root")
        self.roots = roots
        self._pattern_file = pattern_file
        self._retest_list = retest_list
        self._tables = dict(tables or {})
        self._ledger: DataFrame | None = None
        self._listing: DataFrame | None = None

    def __repr__(self) -> str:
        return f"ReportTree{tuple(map(str, self.roots))}"

    def was_given(self, name: str) -> bool:
        """Return whether a table was supplied as a DataFrame rather than read from files."""
        return name in self._tables

    def relisted(self) -> "ReportTree":
        """Return a copy without the cached listing and ledger, so that files are listed again."""
        retest_options = {
            "pattern_file": self._pattern_file,
            "retest_list": self._retest_list,
        }
        return ReportTree(*self.roots, **retest_options, tables=self._tables)

    def holds(self, spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` is under one of the roots."""
        root_prefixes = tuple(
            f"{HadoopFolder(spark, root).path}/" for root in self.roots
        )
        return HadoopFolder(spark, path).path.startswith(root_prefixes)

    def subtrees(self, spark: SparkSession) -> dict[int, str]:
        """Return each campaign's selected subpath, or an empty dict if all roots are full trees."""
        subpaths = {
            n: _split_root_path(HadoopFolder(spark, root))[1]
            for n, root in enumerate(self.roots, 1)
        }
        return subpaths if any(subpaths.values()) else {}

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the named input table."""
        match name:
            case _ if name in self._tables:
                return self._tables[name]
            case "report_files":
                return self._files(spark).filter(f"{TABLE_NAME_EXPR} = 'report_files'")
            case "node_log_lines" | "latency_log_lines":
                return as_input_table(self.lines(spark, name), name)
            case "pattern_files":
                retest_lists_df = self._retest_lists(spark)
                return retest_lists_df.selectExpr(
                    "campaign_id", "received_at AS saved_at", "file_text"
                )
            case "campaigns":
                return self._campaigns(spark)
            case "run_results":
                return self._runs(spark)
        return spark.createDataFrame([], TABLE_SCHEMAS[name])

    def listing(self, spark: SparkSession) -> DataFrame:
        """List all files with their key, ``root``, ``path``, ``size_bytes`` and ``modified_us``."""
        if self._listing is None:
            dfs = []
            for campaign_id, root, subpath in self._starts(spark):
                files_df = checkpoint_reliably(walk.list_files(spark, root, subpath))
                campaign_count_df = files_df.selectExpr(
                    f"count(DISTINCT {_EXPORTED_CAMPAIGN_ID_EXPR})"
                )
                if len(self.roots) > 1 and campaign_count_df.first()[0] > 1:
                    raise ValueError(
                        f"{root} holds several campaigns; name each one's own folder"
                    )
                dfs.append(
                    self._keyed(files_df, campaign_id).withColumn("root", lit(root))
                )
            self._listing = reduce(DataFrame.union, dfs)
        return self._listing

    def lines(
        self,
        spark: SparkSession,
        name: str,
        files: Sequence[tuple[str, str]] | None = None,
    ) -> DataFrame:
        """Read log lines with ``is_ended``, from all logs or only ``files`` (root, path pairs)."""
        dfs = []
        for campaign_id, root, subpath in self._starts(spark):
            subpaths = (
                [subpath]
                if files is None
                else {path for file_root, path in files if file_root == root}
            )
            dfs.append(
                self._keyed(
                    read_lines(spark, root, list(subpaths), *_LOG_TABLE_SPECS[name]),
                    campaign_id,
                )
            )
        # Log lines have no timestamp. Samples are logged once per second from the start of the run.
        started_at = (
            f"coalesce({parse_stamp(layout.parse_run_folder()['stamp'])}, received_at)"
        )
        logged_at = (
            f"{started_at} + make_dt_interval(0, 0, 0, marked_before) AS logged_at"
        )
        return reduce(DataFrame.union, dfs).selectExpr(
            *FILE_KEYS, "line_no", logged_at, "received_at", "line_text", "is_ended"
        )

    def _runs(self, spark: SparkSession) -> DataFrame:
        if self._ledger is None:
            names = ("report_files", "latency_log_lines", "node_log_lines", "campaigns")
            files_df, latency_df, node_df, campaigns_df = (
                self.table(spark, name) for name in names
            )
            raw_runs_df = assemble_runs(
                results.totals(files_df), latency_df, node_df, campaigns_df
            )
            runs_df = consolidate_runs(None, files_df, raw_runs_df, campaigns_df)
            self._ledger = checkpoint_reliably(as_input_table(runs_df, "run_results"))
        return self._ledger

    def _retest_lists(self, spark: SparkSession) -> DataFrame:
        if self._retest_list:
            [row] = (
                ReportTree(self._retest_list).table(spark, "pattern_files").collect()
            )
            saved_at = lit(row.saved_at.isoformat()).cast("timestamp_ntz")
            shared_cols = {"received_at": saved_at, "file_text": lit(row.file_text)}
            return self._campaigns(spark).withColumns(shared_cols)
        single_file_ids = [
            n
            for n, root in enumerate(self.roots, 1)
            if HadoopFolder(spark, root).is_file()
        ]
        is_retest_list = (col("file_name") == self._pattern_file) | col(
            "campaign_id"
        ).isin(single_file_ids)
        return self._files(spark).filter("folder = ''").filter(is_retest_list)

    def _starts(self, spark: SparkSession) -> Iterator[tuple[int, str, str]]:
        """Yield the default campaign ID, root and selected subpath of each tree."""
        for campaign_id, path in enumerate(self.roots, 1):
            folder = HadoopFolder(spark, path)
            if not folder.exists():
                raise FileNotFoundError(f"there is no report tree at {folder.path}")
            yield campaign_id, *_split_root_path(folder)

    def _keyed(self, df: DataFrame, default_campaign_id: int) -> DataFrame:
        """Add campaign, folder, file name and ``received_at`` to rows from one root's files."""
        campaign_id_expr = (
            _EXPORTED_CAMPAIGN_ID_EXPR if len(self.roots) == 1 else "bigint(NULL)"
        )
        relative_path_expr = (
            f"regexp_replace(path, {literal(_CAMPAIGN_PREFIX_PATTERN)}, '')"
        )
        return df.selectExpr(
            f"coalesce({campaign_id_expr}, {default_campaign_id}) AS campaign_id",
            f"{extract_group(relative_path_expr, '(?s)(.*)/')} AS folder",
            "substring_index(path, '/', -1) AS file_name",
            f"{to_utc_timestamp_ntz('timestamp_micros(modified_us)')} AS received_at",
            "*",
        )

    def _files(self, spark: SparkSession) -> DataFrame:
        return with_file_contents(self.listing(spark))

    def _campaigns(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromDDL(TABLE_SCHEMAS["campaigns"])
        json_text = regexp_replace("file_text", r"(?m)^\uFEFF?[ \t]*(#.*)?", "")
        files_df = self._files(spark).filter(
            f"folder = '' AND file_name = {literal(SETTINGS_FILE)}"
        )
        settings_df = files_df.select(
            "campaign_id",
            from_json(json_text, schema, {"mode": "FAILFAST"}).alias("given"),
        )
        campaigns_df = (
            self._files(spark)
            .groupBy("campaign_id")
            .agg(F.min("received_at").alias("since"))
        )
        defaults = {name: lit(value) for name, value in CAMPAIGN_DEFAULTS.items()}
        defaults["created_at"] = col("since")
        setting_cols = [
            coalesce(f"given.{field.name}", defaults.get(field.name, lit(None)))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema.fields[1:]
        ]
        return campaigns_df.join(settings_df, "campaign_id", "left").select(
            "campaign_id", *setting_cols
        )


def with_file_contents(listing_df: DataFrame) -> DataFrame:
    """Read the listed files into ``report_files`` rows with an extra ``file_bytes`` column."""
    text_expr = "try_validate_utf8(string(file_bytes)) AS file_text"
    return listing_df.withColumn("file_bytes", walk.file_bytes()).selectExpr(
        *FILE_KEYS, "received_at", "size_bytes", text_expr, "file_bytes"
    )


def _split_root_path(location: HadoopFolder) -> tuple[str, str]:
    """Split a path into its tree root and the subpath under that root."""
    if location.is_file():
        return location.path.rpartition("/")[::2]
    subtree = _SUBTREE_PATTERN.search(location.path)
    return (
        (location.path[: subtree.start()], subtree[1])
        if subtree
        else (location.path, "")
    )
