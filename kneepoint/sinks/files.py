"""Write named files, such as the pages and spreadsheets of a report tree, from the executors.

A file is represented as *chunks*: rows of ``path``, ``position`` and ``content``. Spark partitions
the chunks by file and sorts them, and a task streams them out, so no file is ever held in memory.
If the chunks also have a ``member``, ``path`` is written as a zip file of those members, compressed
by the same task. This suits workbooks; use :mod:`~kneepoint.sinks.archives` for large archives.

Chunks without a ``position`` are written by the task that produced them, with no shuffle. In that
case, each file's chunks must be contiguous and ordered within a single partition.
"""

import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from kneepoint.folder import HadoopFolder
from kneepoint.session import get_task_count
from kneepoint.tasks import to_record_batches, open_root, rows_of

_MANIFEST_SCHEMA = pa.schema(
    {"root": "string", "path": "string", "size_bytes": "int64"}
)

_Chunk = tuple[str, str | None, bytes]


def write_files(chunks: DataFrame, root: str) -> DataFrame:
    """Write files under ``root`` and return a manifest of ``root``, ``path`` and ``size_bytes``.

    Files are written lazily, when the returned DataFrame is evaluated. Each is renamed to its final
    path only once complete, so failed or duplicate task attempts are safe.
    """
    member_expr = "member" if "member" in chunks.columns else "string(NULL) AS member"
    write_partition = partial(
        _write_partition, root=HadoopFolder(chunks.sparkSession, root).path
    )
    columns = ["path", member_expr, "binary(content) AS content"]
    if "position" in chunks.columns:
        ordered_chunks = (
            chunks.selectExpr(*columns, "position")
            .repartition(get_task_count(chunks.sparkSession), "path")
            .sortWithinPartitions("path", "member", "position")
            .drop("position")
        )
    else:
        ordered_chunks = chunks.selectExpr(*columns)
    return ordered_chunks.mapInArrow(
        write_partition, "root string, path string, size_bytes bigint"
    )


def sanitize_path(path: str) -> str:
    """Sanitize a path taken from the data to prevent directory traversal."""
    segments = [segment for segment in path.split("/") if segment]
    return "/".join("%2E" * len(s) if s in (".", "..") else s for s in segments)


def _write_partition(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    system, base_path = open_root(root)
    manifest_rows = (
        (
            root,
            sanitize_path(path),
            _write_file(system, f"{base_path}/{sanitize_path(path)}", chunks),
        )
        for path, chunks in groupby(rows_of(batches), key=itemgetter(0))
    )
    return to_record_batches(manifest_rows, _MANIFEST_SCHEMA)


def _write_file(system: FileSystem, target: str, chunks: Iterator[_Chunk]) -> int:
    with drafted(system, target) as stream:
        for is_plain_file, group in groupby(chunks, key=lambda chunk: chunk[1] is None):
            if is_plain_file:
                stream.writelines(content for _, _, content in group)
            else:
                _write_archive(stream, group)
        return stream.tell()


@contextmanager
def drafted(system: FileSystem, target: str) -> Iterator[pa.NativeFile]:
    """Open a unique temporary file and rename it to ``target`` if the write succeeds."""
    parent = posixpath.dirname(target)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    system.create_dir(parent)
    stream = system.open_output_stream(temp_path, buffer_size=1 << 16)
    try:
        with stream:
            yield stream
    except BaseException:
        system.delete_file(temp_path)
        raise
    system.move(temp_path, target)


def _write_archive(stream: pa.NativeFile, chunks: Iterator[_Chunk]) -> None:
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, member_chunks in groupby(chunks, key=itemgetter(1)):
            contents = (content for _, _, content in member_chunks)
            head, is_complete = _read_first_megabyte(contents)
            # Force ZIP64 only for members of unknown length, since spreadsheet programs reject it.
            with archive.open(
                sanitize_path(member), "w", force_zip64=not is_complete
            ) as entry:
                entry.write(head)
                entry.writelines(contents)


def _read_first_megabyte(contents: Iterator[bytes]) -> tuple[bytes, bool]:
    buffer = bytearray()
    for content in contents:
        buffer += content
        if len(buffer) >= 1 << 20:
            return bytes(buffer), False
    return bytes(buffer), True
