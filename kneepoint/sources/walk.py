"""List a tree of many small files and read their full contents on the executors.

Spark's file sources skip empty files and those whose names start with a dot or an underscore. In a
report tree, an empty result file must be reported, and exports must list every file.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from kneepoint.session import get_task_count
from kneepoint.tasks import to_record_batches, open_root, rows_of

_BYTES_PER_BATCH = 1 << 24

# Repartition at the campaign, ratio and scenario levels; below that, each task lists recursively.
_DISTRIBUTED_LISTING_DEPTH = 3

_ENTRY_SCHEMA = "path string, is_file boolean, size_bytes bigint, modified_us bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": "string", "is_file": "bool", "size_bytes": "int64", "modified_us": "int64"}
)


def list_files(spark: SparkSession, root: str, subpath: str = "") -> DataFrame:
    """List files at ``subpath`` with root-relative ``path``, ``size_bytes`` and ``modified_us``."""
    # Spark has no size estimate for rows from Python, so it never treats a tree as a small table.
    entries_df = spark.createDataFrame([(subpath, False, 0, 0)], _ENTRY_SCHEMA)
    for level in range(_DISTRIBUTED_LISTING_DEPTH + 1):
        expand = partial(
            _expand_folders, root=root, recursive=level == _DISTRIBUTED_LISTING_DEPTH
        )
        entries_df = entries_df.mapInArrow(expand, _ENTRY_SCHEMA).repartition(
            get_task_count(spark), "path"
        )
    return entries_df.filter("is_file").drop("is_file")


def file_bytes() -> Column:
    """Return a column that reads the file at ``path`` under ``root`` only if a query needs it."""

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        open_root_cached = cache(open_root)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for location in batch.to_pylist():
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0
                fs, base_path = open_root_cached(location["root"])
                with fs.open_input_file(f"{base_path}/{location['path']}") as file:
                    buffer.append(file.read())
                buffered_bytes += len(buffer[-1])
            yield pa.array(buffer, pa.binary())

    return read_files(struct("root", "path"))


def _expand_folders(
    batches: Iterable[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    fs, base_path = open_root(root)

    def list_path(path: str) -> list[FileInfo]:
        try:
            return fs.get_file_info(FileSelector(path, recursive=recursive))
        except NotADirectoryError:
            return fs.get_file_info([path])

    def iter_entries() -> Iterator[tuple]:
        for entry in rows_of(batches):
            path, is_file, *_ = entry
            if is_file:
                yield entry
                continue
            for info in list_path(f"{base_path}/{path}"):
                if info.type in (FileType.File, FileType.Directory):
                    relative_path = info.path[len(base_path) :].lstrip("/")
                    yield relative_path, info.is_file, info.size, (
                        info.mtime_ns or 0
                    ) // 1000

    return to_record_batches(iter_entries(), _ENTRY_ARROW_SCHEMA)
