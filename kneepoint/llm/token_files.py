"""Write a corpus as binary shards of token ids, and read the shards back."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from kneepoint.folder import HadoopFolder
from kneepoint.llm.arrays import find_run_starts, split_batches
from kneepoint.llm.frames import use_small_batches
from kneepoint.llm.shards import ShardReader, ShardWriter
from kneepoint.llm.tokenization import TextEncoder, WordEncoder
from kneepoint.session import get_task_count
from kneepoint.sinks.files import drafted
from kneepoint.tasks import open_root

_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long"
_ENCODE_BATCH_BYTES = 1 << 21
_DECODE_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | PathLike,
    end_id: int,
    by_word: bool = False,
    percentile: float = 90,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each range partition becomes a shard (see :mod:`~kneepoint.llm.shards`), which gets its final
    name only once it is complete. The ``manifest`` table lists the shards and is committed last;
    the write fails if the folder already has one. Empty input produces no shards. Texts are never
    truncated, so all token ids of a text must fit in the memory of one task.

    A null text is treated as empty. Every row is written, including duplicates. Null ids sort last,
    and a hash of the text breaks ties. Other columns are ignored.

    Args:
        tokenizer_file: Path to a tokenizer JSON file. Only the driver needs access to it.
        by_word: Whether to use :class:`~kneepoint.llm.tokenization.WordEncoder`.
        percentile: The percentage of a block's ids that must fit its bit width. The rest are
            stored as PFOR exceptions.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    # Broadcast so each worker loads the tokenizer once. Every loaded instance would leak its cache.
    tokenizer = spark.sparkContext.broadcast(Tokenizer.from_file(str(tokenizer_file)))
    encoder_cls = WordEncoder if by_word else TextEncoder
    write_partition = partial(
        _write_shard,
        root=HadoopFolder(spark, folder).path,
        new_encoder=lambda: encoder_cls(tokenizer.value),
        end_id=end_id,
        percentile=percentile,
    )
    rows = docs.selectExpr(
        "doc_id IS NULL AS is_last",
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS digest",
        # Salt the sort key so that duplicates of one row can be spread across shards.
        "spark_partition_id() AS origin",
        "text",
    )
    *sort_keys, _ = rows.columns
    sorted_rows = rows.repartitionByRange(
        get_task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest = sorted_rows.select("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary value of little-endian unsigned 32-bit integers. Only the manifest, which
    has one row per shard, is collected to the driver.
    """
    manifest = sorted(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest").collect()
    )
    starts = accumulate((shard.n_tokens for shard in manifest), initial=0)
    shards = [(shard.file, start) for shard, start in zip(manifest, starts)]
    read_partition = partial(
        _read_shards, root=HadoopFolder(spark, folder).path, shards=shards
    )
    shard_indices = spark.range(0, len(shards), numPartitions=max(len(shards), 1))
    return shard_indices.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    root: str,
    new_encoder: Callable[[], TextEncoder],
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    chunks = split_batches(batches, _ENCODE_BATCH_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    encode = new_encoder()
    filesystem, base_path = open_root(root)
    file_name = f"shard-{TaskContext.get().partitionId():08d}.pfor"
    with drafted(filesystem, f"{base_path}/{file_name}") as stream:
        writer = ShardWriter(stream, percentile)
        for batch in chain([first_chunk], chunks):
            writer.add(
                batch["doc_id"], _append_end_token(encode(batch["text"]), end_id)
            )
        n_documents, n_tokens = writer.finish()
    yield pa.record_batch(
        {"file": [file_name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
    )


def _append_end_token(tokens: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = tokens.offsets.to_numpy()
    ids = np.insert(tokens.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)


def _read_shards(
    batches: Iterable[pa.RecordBatch], root: str, shards: list[tuple[str, int]]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_root(root)
    for shard_index in chain.from_iterable(
        batch["id"].to_pylist() for batch in batches
    ):
        file_name, token_offset = shards[shard_index]
        with filesystem.open_input_file(f"{base_path}/{file_name}") as file:
            yield from _documents(ShardReader(file), token_offset)


def _documents(reader: ShardReader, token_offset: int) -> Iterator[pa.RecordBatch]:
    boundaries = [
        *find_run_starts(reader.starts[:-1] // _DECODE_BATCH_TOKENS),
        len(reader.doc_ids),
    ]
    for first, end in zip(boundaries, boundaries[1:]):
        starts = reader.starts[first : end + 1]
        ids = reader.tokens(starts[0], starts[-1])
        offsets = (ids.itemsize * (starts - starts[0])).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[first:end],
                "start": token_offset + starts[:-1],
                "n_tokens": np.diff(starts),
                "ids": pa.Array.from_buffers(pa.binary(), end - first, buffers),
            }
        )
