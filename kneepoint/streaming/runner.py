"""Write streams to tables with exactly-once semantics across stops and restarts.

Spark tracks source offsets in its checkpoint and replays an unfinished batch with the same batch
ID. Table commits are tagged with that ID, which makes replays idempotent.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kneepoint.execution import Scratch
from kneepoint.folder import HadoopFolder
from kneepoint.functions.sql import literal
from kneepoint.session import SHUFFLE_PARTITIONS, default_settings, get_task_count
from kneepoint.sinks import CAMPAIGN_RANGE, Output, Table
from kneepoint.sources import Source, read_table, stream_table
from kneepoint.sources.arrivals import TreeArrivals
from kneepoint.sources.tree import ReportTree

# State is stored off-heap. No job sets a watermark, so stateful operators can be chained without
# dropping late rows, which is what Spark's correctness check guards against.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each stateful operator has a store per partition; each would preallocate megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_POLLS_PER_INTERVAL = 4


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming job. By default it processes all available input and then stops.

    Attributes:
        files_per_batch: Maximum input files per batch, to commit a backlog incrementally.
        interval: Trigger interval, such as ``"1 minute"``. If set, the stream keeps running.
        suspend_file: Stop as soon as a file exists at this path and no batch is in progress.
        settle_seconds: How long a report tree log must be idle before a partial last line is read.
        compact_after: Compact an upserted table into one commit after this many changes, which
            bounds the number of files a batch opens. None leaves compaction to the caller.
    """

    files_per_batch: int = 10_000
    interval: str | None = None
    suspend_file: str | None = None
    settle_seconds: int = 300
    compact_after: int | None = 100


class StreamingJob:
    """A streaming job with its source, options and output folder."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output_dir: str | None,
        options: StreamOptions,
    ) -> None:
        self.output = Output(spark, output_dir)
        self._spark = spark
        self._source = source
        self._options = options
        self._scratch = Scratch(spark)
        self._suspended = threading.Event()
        self._storing = threading.Lock()
        self._current_tables: list[Table] = []
        self._arrivals = None
        if isinstance(source, ReportTree):
            limits = options.files_per_batch, options.settle_seconds
            self._arrivals = TreeArrivals(
                spark, source, f"{self.output.path}/arrivals", *limits
            )

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        max_files = str(self._options.files_per_batch)
        if self._arrivals:
            return self._arrivals.stream(table_name, maxFilesPerTrigger=max_files)
        return stream_table(
            self._spark, self._source, table_name, maxFilesPerTrigger=max_files
        )

    def lookup(self, table_name: str) -> DataFrame:
        """Read the current snapshot of a non-streaming input table, such as the settings."""
        source = self._arrivals.tree if self._arrivals else self._source
        return read_table(self._spark, source, table_name)

    def current_table(self, name: str, key_cols: Sequence[str]) -> Table:
        """Register an output table that is upserted by key and compacted between batches."""
        table = self.output.table(name, key_cols, [CAMPAIGN_RANGE])
        self._current_tables.append(table)
        return table

    def held(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse until the end of the current batch."""
        return self._scratch.hold(df)

    def run(
        self,
        df: DataFrame,
        mode: str,
        write_batch: Callable[[DataFrame, str], object],
        result_table: Table,
    ) -> DataFrame:
        """Pass each batch and its tag to ``write_batch``; read ``result_table`` on termination.

        For stateful streams, ``write_batch`` must evaluate the whole batch exactly once, as
        :meth:`held` does, even on replay. Otherwise the state does not advance.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._storing, self._scratch:
                if self._is_suspended():
                    raise InterruptedError("suspended on request")
                write_batch(batch_df, f"batch-{batch_id}")
                self._compact()

        interval = self._options.interval
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.output.path}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        if self._arrivals:
            self._arrivals.catch_up()
        shuffle_conf = {SHUFFLE_PARTITIONS: str(get_task_count(self._spark))}
        # A query copies the session's settings when it starts.
        with default_settings(self._spark, _STATE_STORE_DEFAULTS | shuffle_conf):
            query = writer.start()
        try:
            self._watch(query)
        except StreamingQueryException as error:
            if "suspended on request" not in str(error):
                raise
        finally:
            query.stop()
        if not result_table.exists():
            with self._scratch:
                write_batch(self._spark.createDataFrame([], df.schema), "no-input")
        return result_table.read()

    def keep_current(self, changes_df: DataFrame, table: Table) -> DataFrame:
        """Upsert the changes of a streaming aggregate into ``table`` and return its contents."""

        def write_batch(batch_df: DataFrame, tag: str) -> None:
            # Batches run without adaptive query execution, which coalesces each folder's rows.
            # Writing directly would create one file per state partition in each folder.
            table.upsert(self.held(batch_df), tag)

        return self.run(changes_df, "update", write_batch, table)

    def _compact(self) -> None:
        """Compact tables as needed. Safe to interrupt: each is one commit that changes no rows."""
        threshold = self._options.compact_after
        for table in self._current_tables:
            if (
                threshold is not None
                and table.exists()
                and len(table.paths()) > threshold
            ):
                table.compact()

    def _watch(self, query: StreamingQuery) -> None:
        """Await termination, polling for suspend requests that an idle stream would miss."""
        interval = literal(self._options.interval or "1 second")
        interval_seconds = (
            self._spark.sql(f"VALUES INTERVAL {interval}").first()[0].total_seconds()
        )
        for poll in count(1):
            if query.awaitTermination(
                max(interval_seconds / _POLLS_PER_INTERVAL, 0.05)
            ):
                return
            if not self._storing.locked() and self._is_suspended():
                # Let a batch that started just before the request finish writing.
                with self._storing:
                    return
            if (
                self._arrivals
                and self._options.interval
                and poll % _POLLS_PER_INTERVAL == 0
            ):
                self._arrivals.catch_up()

    def _is_suspended(self) -> bool:
        suspend_file = self._options.suspend_file
        if suspend_file and HadoopFolder(self._spark, suspend_file).exists():
            self._suspended.set()
        return self._suspended.is_set()
