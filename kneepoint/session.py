"""SparkSession creation and helpers for inspecting the session a job runs in."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One campaign can skew a join; split its partition even if that costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams checkpoint every micro-batch; let Spark clean up files that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column slows plan building about tenfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("kneepoint").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism so Spark does not launch one task per path."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_count(spark)
        )
    }
    return default_settings(spark, listing_conf)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="kneepoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/kneepoint/{uuid.uuid4().hex}"


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive query execution cannot size by data volume."""
    if configured_partitions := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(configured_partitions)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
