"""The token shard file format, with a streaming writer and a random-access reader.

All numbers are little-endian. A shard contains, in order:

* the concatenated token ids of its documents, as :mod:`~kneepoint.llm.pfor` blocks;
* the block index: 64-bit offsets, in 32-bit words, of each block's start and the last block's end;
* the document table: each document's id, null flag and token count;
* the footer: the block count, the document count and the magic bytes.
"""

import struct

import numpy as np
import pyarrow as pa

from kneepoint.llm import pfor
from kneepoint.llm.arrays import lengths_to_offsets

_MAGIC = b"KNEEPFOR"
_FOOTER_FORMAT = "<qq8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])


class ShardWriter:
    """Streaming shard writer. Only the block index and the document table stay in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, np.int32)
        self._block_sizes: list[np.ndarray] = []
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def add(self, doc_ids: pa.Array, tokens: pa.ListArray) -> None:
        """Append documents and their token ids."""
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0)
        documents["is_null"] = doc_ids.is_null()
        documents["n_tokens"] = tokens.value_lengths()
        self._documents.append(documents)
        ids = np.concatenate([self._waiting, tokens.flatten().to_numpy()])
        full_blocks, self._waiting = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> tuple[int, int]:
        """Finalize the file and return its document and token counts."""
        self._write_blocks(
            np.resize(self._waiting, pfor.BLOCK_SIZE if len(self._waiting) else 0)
        )
        sizes = np.concatenate(self._block_sizes)
        documents = np.concatenate(self._documents)
        self._stream.write(lengths_to_offsets(sizes).astype("<i8").tobytes())
        self._stream.write(documents.tobytes())
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, len(sizes), len(documents), _MAGIC)
        )
        return len(documents), int(documents["n_tokens"].sum())

    def _write_blocks(self, ids: np.ndarray) -> None:
        words, sizes = pfor.encode(ids, self._percentile)
        self._stream.write(words.tobytes())
        self._block_sizes.append(sizes)


class ShardReader:
    """Random-access shard reader. Document ``i`` spans tokens ``starts[i]:starts[i + 1]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        file.seek(footer_offset)
        n_blocks, n_documents, magic = struct.unpack(_FOOTER_FORMAT, file.read())
        if magic != _MAGIC:
            raise ValueError("the file is no complete token shard")
        table_offset = footer_offset - n_documents * _DOCUMENT_DTYPE.itemsize
        index_bytes = 8 * (n_blocks + 1)
        table = np.frombuffer(
            file.read_at(footer_offset - table_offset, table_offset), _DOCUMENT_DTYPE
        )
        self._file = file
        self._index = np.frombuffer(
            file.read_at(index_bytes, table_offset - index_bytes), "<i8"
        )
        self.doc_ids = pa.array(table["doc_id"].copy(), mask=table["is_null"].copy())
        self.starts = lengths_to_offsets(table["n_tokens"])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        first_block, block_offset = divmod(start, pfor.BLOCK_SIZE)
        index = self._index[first_block : -(-end // pfor.BLOCK_SIZE) + 1]
        words = np.frombuffer(
            self._file.read_at(4 * (index[-1] - index[0]), 4 * index[0]), "<u4"
        )
        return pfor.decode(words, index[:-1] - index[0])[
            block_offset : block_offset + end - start
        ]
