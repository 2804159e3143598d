"""Golay-code fuzzy hashing: fingerprints within Hamming distance 4 always share a bucket key.

The (23, 12) Golay code is perfect: every 23-bit word is within three bits of a codeword. Two words
that differ in at most two bits are both within one bit of some intermediate word, and therefore
within four bits of its codeword. Using the indices of all codewords within four bits (either one
or six) as keys thus guarantees that such words share a key.

A fingerprint is split into six blocks. Four bit errors leave at least two blocks error-free, and
there is one hash table for each possible error-free pair. Its keys combine the exact bits of those
two blocks with the codeword indices of a segment formed from two other blocks. If only two blocks
are error-free, the other four have one error each, so any segment has two. If more are error-free,
several tables apply, and their segments are chosen so that at least one has at most two errors.
This yields about 80 keys of 33 bits; codeword indices alone would give only 4,096 buckets.
"""

from itertools import combinations

import numpy as np

MAX_ERRORS = 4

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator polynomial of the code.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS = 23, 11
_NEARBY = 6
BLOCK_BITS = (11, 11, 11, 11, 10, 10)


def tables() -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Return each hash table's exact-match blocks and segment blocks (the next two unused ones)."""
    n_blocks = len(BLOCK_BITS)
    layouts = []
    for exact_blocks in combinations(range(n_blocks), 2):
        cyclic_order = [(exact_blocks[0] + step) % n_blocks for step in range(n_blocks)]
        layouts.append(
            (
                exact_blocks,
                tuple(block for block in cyclic_order if block not in exact_blocks)[:2],
            )
        )
    return layouts


class GolayDecoder:
    """List decoder backed by a lookup table from syndromes to error patterns of up to four bits."""

    def __init__(self) -> None:
        error_positions = (
            bits
            for weight in range(5)
            for bits in combinations(range(_WORD_BITS), weight)
        )
        errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
        self._corrections = np.full((1 << _CHECK_BITS, _NEARBY), -1)
        entry_counts = [0] * (1 << _CHECK_BITS)
        for error, syndrome in zip(
            errors.tolist(), _compute_syndromes(errors).tolist()
        ):
            self._corrections[syndrome, entry_counts[syndrome]] = error >> _CHECK_BITS
            entry_counts[syndrome] += 1

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find all codewords within four bits of each word, as (word positions, codeword indices)."""
        corrections = self._corrections[_compute_syndromes(words)]
        word_idx, correction_idx = np.nonzero(corrections >= 0)
        return (
            word_idx,
            (words[word_idx] >> _CHECK_BITS) ^ corrections[word_idx, correction_idx],
        )

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all bucket keys of the 64-bit fingerprints, as parallel (fingerprints, keys) arrays."""
        shifts = np.cumsum((0, *BLOCK_BITS))
        blocks = [
            (fingerprints >> shift) & ((1 << bits) - 1)
            for shift, bits in zip(shifts, BLOCK_BITS)
        ]

        def concat_blocks(pair: tuple[int, ...]) -> np.ndarray:
            return blocks[pair[0]] << max(BLOCK_BITS) | blocks[pair[1]]

        source_fingerprints, keys = [], []
        for table_id, (exact_blocks, segment) in enumerate(tables()):
            word_idx, codeword_idx = self.nearby(concat_blocks(segment))
            key_prefix = table_id << _WORD_BITS | concat_blocks(exact_blocks)[word_idx]
            source_fingerprints.append(fingerprints[word_idx])
            keys.append(key_prefix << (_WORD_BITS - _CHECK_BITS) | codeword_idx)
        return np.concatenate(source_fingerprints), np.concatenate(keys)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words
