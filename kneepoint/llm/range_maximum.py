"""Exact top-k search within one index shard, using range maximum queries on its posting lists.

Documents are identified by their shard-local index (``places``). For any interval of indices, the
sum of each query term's maximum impact in that interval is an upper bound on the document scores.
The branch-and-bound search takes the intervals with the highest bounds, scores each one's pivot
(the document with the highest weighted impact), and computes bounds for the subintervals to its
left and right. It stops when every remaining bound is below the k-th best score.
"""

from typing import NamedTuple

import numpy as np

# A posting is packed into 32 bits: the impact in the high bits, the document index in the low bits.
_DOC_INDEX_BITS = 12
SHARD_DOCS = 1 << _DOC_INDEX_BITS
MAX_IMPACT = (1 << (32 - _DOC_INDEX_BITS)) - 1

# The top intervals are split in batches, sized to need about this many posting list lookups.
_LOOKUP_BATCH_SIZE = 8192
_LEVEL_BY_LENGTH = np.log2(np.arange(SHARD_DOCS + 1).clip(1)).astype(np.int64)


class Hits(NamedTuple):
    """Top document indices (``places``), their ``scores``, and the count of documents ``scored``."""

    places: np.ndarray
    scores: np.ndarray
    scored: int


class PostingLists:
    """Posting lists, each with a sparse table for range maximum queries over its impacts.

    List ``i`` contains the sorted document indices ``places[offsets[i]:offsets[i + 1]]``. Row ``j``
    of a table holds the maximum of the ``2**j`` postings starting at each position. The tables are
    concatenated column-wise into a single matrix.
    """

    def __init__(
        self, offsets: np.ndarray, places: np.ndarray, impacts: np.ndarray
    ) -> None:
        lengths = np.diff(offsets)
        keys = np.repeat(np.arange(len(lengths)) << _DOC_INDEX_BITS, lengths) + places
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._offsets = offsets
        self._table = np.zeros(
            (_LEVEL_BY_LENGTH[lengths.max()] + 1, len(self._keys)), np.uint32
        )
        self._table[0, :-1] = (impacts << _DOC_INDEX_BITS) + places
        for level, (prev_row, row) in enumerate(zip(self._table, self._table[1:])):
            half = 1 << level
            np.maximum(prev_row[:-half], prev_row[half:], out=row[:-half])

    def best_postings(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the impact and document index of the highest-impact posting in each range.

        Each range must lie within a single list. Both values are 0 for an empty range.
        """
        levels = _LEVEL_BY_LENGTH[ends - starts]
        max_postings = np.maximum(
            self._table[levels, starts], self._table[levels, ends - (1 << levels)]
        )
        max_postings *= ends > starts
        return max_postings >> _DOC_INDEX_BITS, max_postings & (SHARD_DOCS - 1)

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> Hits:
        """Return the top ``k`` documents that score at least ``min_score``.

        A score is the sum of weight times impact over the posting lists in ``list_ids``. Ties are
        broken by the lower document index. ``min_score`` must be positive.
        """
        base_keys = list_ids[:, None].astype(np.int64) << _DOC_INDEX_BITS
        full_ranges = self._offsets[list_ids, None], self._offsets[list_ids + 1, None]
        intervals = self._bounded(
            np.array([0]), np.array([SHARD_DOCS]), *full_ranges, weights
        )
        batch_size = max(_LOOKUP_BATCH_SIZE // len(list_ids), 1)
        places = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        n_scored = 0
        while len(intervals := intervals[intervals[:, 0] >= min_score]):
            intervals = intervals[np.argsort(-intervals[:, 0])]
            batch = intervals[:batch_size]
            intervals = intervals[batch_size:]
            # Run the lookups in ascending order for cache locality.
            _, starts, pivots, ends = batch[np.argsort(batch[:, 1])].T
            low, mid, high = (
                self._keys.searchsorted(base_keys + idx)
                for idx in (starts, pivots, ends)
            )
            has_posting = self._keys[mid] == base_keys + pivots

            n_scored += len(pivots)
            places = np.append(places, pivots)
            scores = np.append(
                scores,
                weights @ ((self._table[0, mid] >> _DOC_INDEX_BITS) * has_posting),
            )
            top_k = np.lexsort((places, -scores))[
                : min(k, np.count_nonzero(scores >= min_score))
            ]
            places, scores = places[top_k], scores[top_k]
            min_score = scores[-1] if len(scores) == k else min_score

            left = self._bounded(starts, pivots, low, mid, weights)
            right = self._bounded(pivots + 1, ends, mid + has_posting, high, weights)
            intervals = np.concatenate([intervals, left, right])
        return Hits(places, scores, n_scored)

    def _bounded(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return one row of (score upper bound, start, pivot, end) per interval.

        ``low`` and ``high`` are posting offsets, with one row per posting list.
        """
        impacts, places = self.best_postings(low, high)
        weighted_impacts = weights[:, None] * impacts
        pivots = places[weighted_impacts.argmax(axis=0), np.arange(len(starts))]
        return np.column_stack([weighted_impacts.sum(axis=0), starts, pivots, ends])
