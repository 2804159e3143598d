"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006) of token ids.

Values are encoded in blocks of 128. Each block is a sequence of 32-bit words:

=========== =============================================================================
1           the block minimum, which is subtracted from every value in the block
1           the bit width in the low byte, and the exception count in the higher bits
4 x width   the low ``width`` bits of each value, least significant first
exceptions  per overflowing value: its position in the low 7 bits, its high bits above
=========== =============================================================================
"""

import numpy as np

from kneepoint.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
_POSITION_BITS = 7
MAX_VALUE = 2 ** (32 - _POSITION_BITS) - 1

_HEADER_WORDS = 2
_WORDS_PER_BIT = BLOCK_SIZE // 32


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode complete blocks of values, returning the encoded words and each block's word count.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values.
    """
    if values.min(initial=0) < 0 or values.max(initial=0) > MAX_VALUE:
        raise ValueError(f"values must lie between 0 and {MAX_VALUE}")
    blocks = values.astype(np.uint32).reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    blocks -= minimums[:, None]
    rank = max(int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1, 0)
    widths = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])[1].astype(np.int64)
    overflow = blocks >> widths.astype(np.uint32)[:, None]
    exception_indices = np.flatnonzero(overflow)
    exception_counts = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )

    sizes = _HEADER_WORDS + _WORDS_PER_BIT * widths + exception_counts
    offsets = lengths_to_offsets(sizes)[:-1]
    words = np.empty(sizes.sum(), "<u4")
    words[offsets], words[offsets + 1] = minimums, widths | exception_counts << 8
    for width in np.unique(widths).tolist():
        has_width = widths == width
        words[_packed_word_indices(offsets[has_width], width)] = _pack(
            blocks[has_width], width
        )
    patches = (
        overflow.ravel()[exception_indices] << _POSITION_BITS
        | exception_indices % BLOCK_SIZE
    )
    words[concat_ranges(offsets + sizes - exception_counts, exception_counts)] = patches
    return words, sizes


def decode(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given ``offsets`` in ``words``."""
    exception_counts, widths = np.divmod(words[offsets + 1].astype(np.int64), 256)
    blocks = np.empty((len(offsets), BLOCK_SIZE), "<u4")
    for width in np.unique(widths).tolist():
        has_width = widths == width
        blocks[has_width] = _unpack(
            words[_packed_word_indices(offsets[has_width], width)], width
        )
    patches = words[
        concat_ranges(
            offsets + _HEADER_WORDS + _WORDS_PER_BIT * widths, exception_counts
        )
    ]
    patch_block_indices = np.repeat(np.arange(len(offsets)), exception_counts)
    overflow = (
        patches >> _POSITION_BITS << widths[patch_block_indices].astype(np.uint32)
    )
    blocks[patch_block_indices, patches % BLOCK_SIZE] |= overflow
    blocks += words[offsets][:, None]
    return blocks.ravel()


def _packed_word_indices(offsets: np.ndarray, width: int) -> np.ndarray:
    return np.add.outer(offsets + _HEADER_WORDS, np.arange(_WORDS_PER_BIT * width))


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low ``width`` bits of each value.

    Every 32 values fill exactly ``width`` words, so each of the 32 lanes can be shifted in a single
    vectorized operation.
    """
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T) & np.uint32((1 << width) - 1)
    words = np.zeros((width + 1, lanes.shape[1]), np.uint32)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, 32)
        words[word_index] |= lane << shift
        if shift + width > 32:
            words[word_index + 1] |= lane >> (32 - shift)
    return words[:width].T.reshape(len(blocks), _WORDS_PER_BIT * width)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    n_groups = len(packed) * _WORDS_PER_BIT
    words = np.zeros((width + 1, n_groups), np.uint32)
    words[:width] = packed.reshape(n_groups, width).T
    lanes = np.empty((32, n_groups), np.uint32)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, 32)
        np.right_shift(words[word_index], shift, out=lane)
        if shift + width > 32:
            lane |= words[word_index + 1] << (32 - shift)
    lanes &= np.uint32((1 << width) - 1)
    return lanes.T.reshape(len(packed), BLOCK_SIZE)
