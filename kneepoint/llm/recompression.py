"""Recompression (Jeż, 2015) of word sequences, used to anchor and fingerprint sliding windows.

Each level replaces maximal runs of one symbol, and then pairs of a left and a right symbol, with
new symbols. A symbol's name is a hash of its children, and one bit of that hash determines whether
it is a left or right symbol. All tasks therefore assign the same names without shuffling a
dictionary at each level.

Whether a symbol is created depends on only a few neighbours; the words that determine it are its
*context*. Identical windows therefore contain the same symbols, among those whose context lies
inside the window. Each window selects the one with the highest level, then the lowest name, as its
anchor. Identical windows thus have the same anchor, and about a dozen adjacent windows share one.

A window can also be *decomposed* into a few symbols: at each level, the boundary symbols that could
merge with symbols outside the window are trimmed, and the interior is compressed to the next level.
Two windows have the same decomposition if and only if they contain the same words, regardless of
position, so decompositions can be used to verify duplicates.
"""

from collections.abc import Iterator
from itertools import cycle
from typing import NamedTuple

import numpy as np

from kneepoint.llm.arrays import SpanHasher, find_run_starts, mix64

# Sentinel offset: the context of a symbol at either end of the sequence never fits in a window.
_UNBOUNDED_OFFSET = 2**30
_POSITION_MASK = np.uint64(2**32 - 1)
_DIGEST_BASES = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03], np.uint64)


class Symbols(NamedTuple):
    """The symbols of one level. Their context bounds ``[low, high)`` are non-decreasing."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Anchors(NamedTuple):
    """Anchor ``i`` has key ``keys[i]`` and covers the windows from ``first[i]`` to ``last[i]``."""

    keys: np.ndarray
    first: np.ndarray
    last: np.ndarray


def recompress(word_hashes: np.ndarray, depth: int) -> list[Symbols]:
    """Return ``word_hashes`` as the base level, followed by ``depth`` compressed levels."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    levels = [Symbols(word_hashes, positions, positions + 1)]
    for _ in range(depth):
        levels.append(_compress_pairs(_compress_runs(levels[-1])))
    return levels


def find_anchors(word_hashes: np.ndarray, starts: np.ndarray, window: int) -> Anchors:
    """Find the anchors of the windows beginning at ``starts``, which must be in ascending order.

    Each key hashes the symbol together with its context, which makes false positives rare.
    """
    names = np.zeros(len(starts), np.uint64)
    low, high = np.zeros((2, len(starts)), np.int32)
    pending = np.arange(len(starts))
    for level in reversed(recompress(word_hashes, _depth_for_window(window))):
        # The symbols whose context lies inside a window form a contiguous range.
        first = np.searchsorted(level.low, starts[pending])
        end = np.searchsorted(level.high, starts[pending] + window, "right")
        has_candidate = first < end
        anchor_indices = _range_argmin(
            level.names, first[has_candidate], end[has_candidate]
        )
        assigned = pending[has_candidate]
        pending = pending[~has_candidate]
        names[assigned], low[assigned], high[assigned] = (
            column[anchor_indices] for column in level
        )
    is_new_anchor = np.ones(len(starts), bool)
    is_new_anchor[1:] = (
        (np.diff(starts) > 1)
        | (np.diff(names) != 0)
        | (np.diff(low) | np.diff(high) != 0)
    )
    keys = names[is_new_anchor] ^ SpanHasher(word_hashes)(
        low[is_new_anchor], high[is_new_anchor]
    )
    return Anchors(keys, starts[is_new_anchor], starts[np.roll(is_new_anchor, -1)])


def decompose_windows(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Decompose windows into symbols from the outside in, over about ``log(window)`` levels.

    Each step yields the indices into ``starts`` of the windows that are still non-empty, and the
    symbols trimmed from their left and right ends. A value of 0 means nothing was trimmed.
    """
    names = word_hashes
    active = np.arange(len(starts))
    first = starts
    last = starts + window - 1
    for merge, trim in cycle(
        [(_runs, _trim_boundary_runs), (_merge_pairs, _trim_unpaired_ends)]
    ):
        if not len(active):
            return
        merged_names, symbol_starts = merge(names)
        bounds = np.append(symbol_starts, len(names))
        parents = np.repeat(np.arange(len(symbol_starts)), np.diff(bounds))
        left, right, first, last = trim(names, first, last, bounds, parents)
        yield active, left, right
        non_empty = first <= last
        active = active[non_empty]
        first = parents[first[non_empty]]
        last = parents[last[non_empty]]
        names = merged_names


def compute_window_digests(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Hash the output of :func:`decompose_windows` into two rows of 64-bit digests.

    ``starts`` must not contain duplicates.
    """
    coverage_deltas = np.zeros(len(word_hashes) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    # A decomposition is independent of the surrounding words, so skip words outside all windows.
    covered = np.flatnonzero(np.cumsum(coverage_deltas))
    digests = np.zeros((2, len(starts)), np.uint64)
    for active, left, right in decompose_windows(
        word_hashes[covered], covered.searchsorted(starts), window
    ):
        for digest, base in zip(digests, _DIGEST_BASES):
            digest[active] = (digest[active] * base + left) * base + right
    return digests


def _trim_boundary_runs(
    names: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    bounds: np.ndarray,
    parents: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Trim the first and last run of each range, since they may extend beyond it."""
    inner_first = np.minimum(bounds[parents[first] + 1], last + 1)
    inner_last = np.maximum(bounds[parents[last]], inner_first) - 1
    left = _hash_runs(names[first], inner_first - first)
    right = _hash_runs(names[last], last - inner_last) * (last > inner_last)
    return left, right, inner_first, inner_last


def _trim_unpaired_ends(
    names: np.ndarray, first: np.ndarray, last: np.ndarray, *_: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Trim a leading right symbol and a trailing left one, which may pair outside the range."""
    trim_first = ~_is_left(names[first])
    trim_last = _is_left(names[last])
    return (
        names[first] * trim_first,
        names[last] * trim_last,
        first + trim_first,
        last - trim_last,
    )


def _depth_for_window(window: int) -> int:
    """Return the highest level whose contexts span at most half a window on average.

    Each level adds three symbols to a context and makes symbols a third longer.
    """
    return max(0, int(np.log((window / 2 + 8) / 9) / np.log(4 / 3)))


def _runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``names``, returning a symbol and a start index for each maximal run."""
    run_starts = find_run_starts(names)
    return (
        _hash_runs(names[run_starts], np.diff(run_starts, append=len(names))),
        run_starts,
    )


def _hash_runs(names: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return mix64(names + lengths.astype(np.uint64))


def _merge_pairs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent left-right pairs, returning the resulting symbols and their start indices."""
    is_left = _is_left(names)
    is_pair_end = np.zeros(len(names), bool)
    is_pair_end[1:] = is_left[:-1] & ~is_left[1:]
    pair_ends = np.flatnonzero(is_pair_end)
    merged_names = names.copy()
    merged_names[pair_ends - 1] = mix64(names[pair_ends - 1]) + names[pair_ends]
    symbol_starts = np.flatnonzero(~is_pair_end)
    return merged_names[symbol_starts], symbol_starts


def _is_left(names: np.ndarray) -> np.ndarray:
    return (names & 1).astype(bool)


def _compress_runs(symbols: Symbols) -> Symbols:
    names, run_starts = _runs(symbols.names)
    return _derive_symbols(
        symbols, names, run_starts - 1, np.append(run_starts, len(symbols.names))[1:]
    )


def _compress_pairs(symbols: Symbols) -> Symbols:
    names, symbol_starts = _merge_pairs(symbols.names)
    # Pairing depends on the next symbol for a left symbol, and on the previous one for a right one.
    context_last = symbol_starts + _is_left(symbols.names[symbol_starts])
    return _derive_symbols(symbols, names, context_last - 1, context_last)


def _derive_symbols(
    prev_level: Symbols, names: np.ndarray, first: np.ndarray, last: np.ndarray
) -> Symbols:
    """Build symbols whose contexts span those of symbols ``first`` to ``last`` in ``prev_level``."""
    low = np.append(prev_level.low, np.int32(-_UNBOUNDED_OFFSET))
    high = np.append(prev_level.high, np.int32(_UNBOUNDED_OFFSET))
    return Symbols(names, low[first], high[last])


def _range_argmin(names: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the index of the minimum name in each range ``[first, end)``, leftmost on ties."""
    packed_keys = np.append(names, np.uint64(0)) & ~_POSITION_MASK
    packed_keys |= np.arange(len(packed_keys), dtype=np.uint64)
    min_keys = np.minimum.reduceat(packed_keys, np.column_stack([first, end]).ravel())[
        ::2
    ]
    return (min_keys & _POSITION_MASK).astype(np.int64)
