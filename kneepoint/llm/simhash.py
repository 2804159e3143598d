"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code keys."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, greatest, least, struct

from kneepoint.execution import materialize, without_broadcast
from kneepoint.llm import golay
from kneepoint.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from kneepoint.llm.components import UnionFind, with_component_ids
from kneepoint.llm.frames import (
    DOCUMENT_KEY,
    select_with_document_key,
    use_small_batches,
)
from kneepoint.operators.skew import break_partitioning
from kneepoint.session import get_task_count

_SEED = 42
_TILE_SIZE = 256


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word
    shingles, after ASCII lowercasing. Documents are linked if their Hamming distance is at most
    ``max_distance`` (up to four), and ``component_id`` is the smallest id in the connected
    component. There are no false negatives.

    A text shorter than a shingle counts as one shingle. Null and blank texts have fingerprint zero
    and are linked like any other. Every input row produces an output row, including duplicates and
    rows with a null id; a component with only null ids has a null ``component_id``. Other columns
    are ignored. Empty input gives empty output. Each text is fingerprinted in full by one task.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`simhash_groups` component.

    The row with the smallest ``doc_id`` is kept, with nulls last. A hash of the text breaks ties.
    """
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min(struct(*DOCUMENT_KEY)).alias("first"))
        .select("first.*")
    )
    rows = select_with_document_key(docs, "struct(*) AS _row").dropDuplicates(
        DOCUMENT_KEY
    )
    return rows.join(
        without_broadcast(representatives), DOCUMENT_KEY, "left_semi"
    ).select("_row.*")


def find_fingerprint_links(
    nodes: DataFrame, max_distance: int, tile_size: int = _TILE_SIZE
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all pairs within ``max_distance``.

    ``nodes`` holds distinct fingerprints in ``node``, which are bucketed by key. Large buckets are
    hash-partitioned into parts of about ``tile_size``, and each pair of parts forms a tile. Tasks
    verify the Hamming distances within their tiles and emit a spanning forest instead of all pairs.
    """
    if not 0 <= max_distance <= golay.MAX_ERRORS:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_ERRORS}")
    repartitioned = nodes.select("node").repartition(
        get_task_count(nodes.sparkSession), "node"
    )
    keys = repartitioned.mapInArrow(
        partial(_keys, decoder=golay.GolayDecoder()), "node long, key long"
    )
    shared_keys = keys.groupBy("key").count().filter("count > 1")
    n_parts = f"int(ceil(count / {tile_size}))"
    tiles = (
        without_broadcast(keys)
        .join(break_partitioning(shared_keys), "key")
        .selectExpr(
            "key",
            "node",
            f"pmod(hash(node), {n_parts}) AS part",
            f"explode(sequence(0, {n_parts} - 1)) AS other",
        )
        .groupBy("key", least("part", "other"), greatest("part", "other"))
        .agg(collect_list("node").alias("nodes"))
    )
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return tiles.select("nodes").mapInArrow(verify, "node long, root long")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(texts[rows], shingle_words)
            for rows in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(chunks))

    use_small_batches(docs.sparkSession)
    fingerprinted = select_with_document_key(docs, "doc_id", "text").withColumn(
        "node", fingerprint("text")
    )
    fingerprinted = materialize(fingerprinted.drop("text"))
    nodes = materialize(
        fingerprinted.groupBy("node").agg(F.min("doc_id").alias("smallest_id"))
    )
    components = with_component_ids(nodes, find_fingerprint_links(nodes, max_distance))
    return fingerprinted.join(components, "node").withColumnRenamed(
        "node", "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    shingle_counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    widths = np.repeat(np.minimum(lengths, shingle_words), shingle_counts)
    tokens = words.vocabulary.cast(pa.binary()).take(
        words.codes[concat_ranges(starts, widths)]
    )
    shingles = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(widths), tokens), b" "
    )
    hashes = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    return _majority_bits(np.fromiter(hashes, "<u8", len(starts)), shingle_counts)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, computed from per-byte histograms."""
    bit_table = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _keys(
    batches: Iterable[pa.RecordBatch], decoder: golay.GolayDecoder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(decoder.keys(batch["node"].to_numpy())), ["node", "key"]
        )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["nodes"].flatten().to_numpy()
        sizes = batch["nodes"].value_lengths().to_numpy()
        tile_end = np.repeat(np.cumsum(sizes), sizes)
        distinct, node_indices = np.unique(fingerprints, return_inverse=True)
        forest = UnionFind(len(distinct))
        # Vectorized across tiles: compare each fingerprint with the one `lag` later in its tile.
        positions = np.arange(len(fingerprints))
        for lag in range(1, sizes.max(initial=0)):
            positions = positions[positions + lag < tile_end[positions]]
            differing_bits = (
                fingerprints[positions] ^ fingerprints[positions + lag]
            ).view(np.uint64)
            matches = positions[np.bitwise_count(differing_bits) <= max_distance]
            forest.link(node_indices[matches], node_indices[matches + lag])
        roots = distinct[forest.roots]
        is_non_root = roots != distinct
        yield pa.record_batch(
            [distinct[is_non_root], roots[is_non_root]], ["node", "root"]
        )
