"""A Parquet table with atomic commits, so jobs can be safely interrupted and rerun.

Each write goes to a new ``commit=N`` directory and becomes visible only once its marker exists in
``_commits``, so a failed job leaves the table unchanged. Updates are merge-on-read: a commit stores
only its own rows and rewrites no others, and the rows from the latest commit for each key are
current. Reads are plain scans that support partition pruning. A table supports one writer at a
time.
"""

import json
import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from kneepoint.execution import write_parquet
from kneepoint.folder import HadoopFolder, as_pattern
from kneepoint.session import limit_listing_parallelism

# Derived partition column, added on write. Campaign IDs are sequential, so active campaigns fall
# into a few partitions, whereas one partition per campaign would produce only small files.
CAMPAIGN_RANGE = "campaign_range"
_CAMPAIGN_RANGE_EXPR = "campaign_id div 100"

_MARKER_PATTERN = re.compile(r"(\d+)-(.*)\.json")


class Table:
    """A Parquet table backed by a commit log.

    Every write takes an optional ``tag``, an idempotency key that identifies a unit of work such as
    a delivery or a micro-batch. A write whose tag is already committed is a no-op.

    Args:
        key: Upsert key columns. Rows sharing a key are replaced together. Must not be null.
        partition_by: Partition columns. Must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        markers = list(
            filter(
                None, map(_MARKER_PATTERN.fullmatch, self._folder.names_in("_commits"))
            )
        )
        self._tags = {int(marker[1]): unquote(marker[2]) for marker in markers}
        self._marker = {"key": list(key), "partition_by": list(partition_by)}
        if markers:
            latest_marker = max(marker[0] for marker in markers)
            self._marker = json.loads(
                self._folder.read_text(f"_commits/{latest_marker}")
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return len(self._tags)

    @property
    def schema(self) -> StructType:
        """The table schema."""
        if not self.exists():
            raise FileNotFoundError(
                f"nothing has been committed to {self._folder.path}"
            )
        return StructType.fromJson(self._marker["schema"])

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version > 0

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return bool(tag) and tag in self._tags.values()

    def next_number(self) -> int:
        """Return the next commit number, skipping directories left by incomplete writes."""
        number = max(self._tags, default=0) + 1
        while self._folder.has(f"commit={number}"):
            number += 1
        return number

    def paths(self) -> list[str]:
        """Return the active commit directories. All others are safe to delete."""
        active_commits = sorted(
            number for number in self._tags if number >= self._marker["since"]
        )
        return [f"{self._folder.path}/commit={number}" for number in active_commits]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._current(self._scan())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match the materialized ``keys_df`` on all of its columns.

        Partition pruning and Parquet predicate pushdown skip the data of other campaigns.
        """
        df = self._scan()
        if CAMPAIGN_RANGE in self._marker["partition_by"]:
            bounds_exprs = (
                f"collect_set({_CAMPAIGN_RANGE_EXPR})",
                "min(campaign_id)",
                "max(campaign_id)",
            )
            ranges, min_id, max_id = keys_df.selectExpr(*bounds_exprs).first()
            df = df.filter(col(CAMPAIGN_RANGE).isin(ranges))
            df = df.filter(col("campaign_id").between(min_id, max_id))
        matched_df = self._current(df).join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )
        return matched_df.select(self.schema.names)

    def replace(self, df: DataFrame, tag: str = "", within: str = "true") -> "Table":
        """Overwrite the whole table, or only keys matching the ``within`` predicate, with ``df``."""
        if within != "true" and self.exists():
            return self.upsert(df, tag, removed=self.read().filter(within))
        return self._commit(df, tag, True)

    def append(self, df: DataFrame, tag: str = "") -> "Table":
        """Append ``df`` to a table without a key."""
        return self._commit(df, tag, False)

    def append_missing(
        self, df: DataFrame, on: Sequence[str], tag: str = ""
    ) -> "Table":
        """Append the rows of ``df`` whose join keys ``on`` are not already in the table."""
        if self.exists() and not self.has(tag):
            existing_keys = self.read_matching(df.select(*on)).select(*on)
            df = df.join(existing_keys, list(on), "left_anti").select(df.columns)
        return self.append(df, tag)

    def upsert(
        self, df: DataFrame, tag: str = "", removed: DataFrame | None = None
    ) -> "Table":
        """Upsert ``df`` by key, and delete the keys in ``removed`` that are not in ``df``."""
        if removed is not None and self.exists():
            tombstone_columns = {
                *self._marker["key"],
                *self._marker["partition_by"],
            } - {CAMPAIGN_RANGE}
            tombstones = removed.selectExpr(
                *sorted(tombstone_columns), "true AS _removed"
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return self._commit(df, tag, False)

    def compact(self) -> "Table":
        """Rewrite the current snapshot as one commit of plain Parquet, which is faster to read."""
        return self.replace(self.read()) if len(self.paths()) > 1 else self

    def _scan(self) -> DataFrame:
        schema = self.schema.add("_removed", "boolean").add("commit", "long")
        reader = self._spark.read.schema(schema.add(CAMPAIGN_RANGE, "long"))
        commit_paths = map(as_pattern, self.paths())
        with limit_listing_parallelism(self._spark):
            return reader.option("basePath", self._folder.path).parquet(*commit_paths)

    def _current(self, df: DataFrame) -> DataFrame:
        key = self._marker["key"]
        partition_by = self._marker["partition_by"]
        # Spark reads empty strings in partition columns back as null.
        df = df.fillna("", partition_by) if partition_by else df
        if key and len(self.paths()) > 1:
            changes = df.filter(f"commit > {self._marker['since']}")
            latest_commits = changes.groupBy(*key).agg(expr("max(commit) AS _latest"))
            is_current = "commit = coalesce(_latest, commit) AND _removed IS NULL"
            df = df.join(latest_commits, key, "left").filter(is_current)
        return df.select(self.schema.names)

    def _commit(self, df: DataFrame, tag: str, overwrite: bool) -> "Table":
        if self.has(tag):
            return self
        number = self.next_number()
        schema = df.drop("_removed").schema
        marker = self._marker
        if overwrite or not self.exists():
            marker = marker | {"since": number, "schema": schema.jsonValue()}
        elif mismatched_columns := set(schema.names) ^ set(self.schema.names):
            raise ValueError(
                f"{self._folder.path} and the new rows differ in {sorted(mismatched_columns)}"
            )
        partition_by = marker["partition_by"]
        if CAMPAIGN_RANGE in partition_by:
            df = df.withColumn(CAMPAIGN_RANGE, expr(_CAMPAIGN_RANGE_EXPR))
        if partition_by:
            # Rebalance to write few files per partition while letting AQE split skewed partitions.
            df = df.hint("rebalance", *partition_by)
        if CAMPAIGN_RANGE in partition_by:
            df = df.sortWithinPartitions(*partition_by, "campaign_id")
        write_parquet(df, f"{self._folder.path}/commit={number}", partition_by)
        marker_path = f"_commits/{number:010d}-{quote(tag, safe='')}.json"
        self._folder.create_text(marker_path, json.dumps(marker))
        self._tags[number], self._marker = tag, marker
        return self
