"""Shared helpers for Python tasks: Arrow batch conversion and file system access."""

from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem


def open_root(root: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified folder URI to its file system and path."""
    return FileSystem.from_uri(quote(root.replace("s3a://", "s3://", 1), safe="/:@"))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a partition's rows in order, keeping only one batch in memory at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_size: int = 1000
) -> Iterator[pa.RecordBatch]:
    """Convert ``rows`` to Arrow record batches of at most ``batch_size`` rows."""
    while batch := list(islice(rows, batch_size)):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=schema)


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a writable NumPy matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1).copy()


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow array with one flat list per entry along the first axis."""
    offsets = np.arange(len(matrix) + 1) * np.prod(matrix.shape[1:])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
