"""Removing long passages that occur more than once, found through recompression.

High-level symbols first reveal where repeats may be: each window gets an anchor that equal windows
share, and those whose anchor stands nowhere else are unique. That clears most of the corpus at one
shuffled row per dozen words. The remaining windows are verified by the symbols that spell them.
Copies of a text are verified and cut only once.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr

from kneepoint.execution import materialize, without_broadcast
from kneepoint.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    split_words,
)
from kneepoint.llm.frames import drop_repeated_keys, use_small_batches
from kneepoint.llm.recompression import find_anchors, compute_window_digests

# Texts and windows are told apart by 96 bits each, enough for 10^13 of them.
_TEXT_KEY = ["digest", "checksum"]
_TEXT_KEY_SCHEMA = "digest long, checksum int"
_MAX_POSITION = 2**31 - 2
_FULL_RANGE = f"array(struct(0 AS first, {_MAX_POSITION} AS last))"
_RESULT_SCHEMA = (
    f"{_TEXT_KEY_SCHEMA}, doc_id long, text string, n_words long, n_removed long,"
    " spans array<struct<start int, length int>>"
)


def dedup_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word inside ``window`` consecutive words that also occur anywhere else.

    All occurrences go, those within one document too, and all are judged on the input. Words are
    what ASCII white space separates, compared exactly.

    Returns per row ``doc_id``, the kept words joined by a space as ``text``, ``n_words``,
    ``n_removed`` and the removed ``spans`` (``start`` from 0 and ``length``, in words). A null text
    counts as empty, and one shorter than a window loses nothing. Repeated rows are occurrences like
    any others. Ids may be null or repeat, and other columns are ignored. An empty table gives
    nothing. A text of any length counts whole, with all its words in the memory of one task.
    """
    use_small_batches(docs.sparkSession)
    rows = docs.selectExpr(
        "xxhash64(text) AS digest",
        "hash(text) AS checksum",
        "bigint(doc_id) AS doc_id",
        "text",
    )
    # The steps below all take every column, so that they share one shuffle of the texts.
    texts = rows.groupBy(*_TEXT_KEY).agg(
        F.min("doc_id").alias("doc_id"),
        F.first("text").alias("text"),
        count("*").alias("copies"),
    )
    suspects = without_broadcast(materialize(_find_candidate_ranges(rows, window)))
    suspected = texts.join(suspects, _TEXT_KEY, "left").withColumn(
        "suspects", expr(f"coalesce(suspects, {_FULL_RANGE})")
    )
    verified = suspected.join(
        _find_unique_windows(suspected, window), _TEXT_KEY, "left"
    )
    copied = texts.filter("copies > 1").selectExpr(
        "*", f"{_FULL_RANGE} AS suspects", "cast(NULL AS array<int>) AS cleared"
    )
    cut = partial(_remove_repeated_spans, window=window)
    single = verified.filter("copies = 1").mapInArrow(cut, _RESULT_SCHEMA)
    shared = without_broadcast(copied.mapInArrow(cut, _RESULT_SCHEMA).drop("doc_id"))
    return single.unionByName(rows.drop("text").join(shared, _TEXT_KEY)).drop(
        *_TEXT_KEY
    )


def _find_candidate_ranges(rows: DataFrame, window: int) -> DataFrame:
    """Per text its ``suspects``, the ranges of window starts whose anchor also stands elsewhere.

    A text without an anchor of its own has no row. Copies of a text count as one place, so their
    anchors shrink to one row before the shuffle, and no text has to be moved.
    """
    anchors = rows.drop("doc_id").mapInArrow(
        partial(_emit_anchors, window=window),
        f"{_TEXT_KEY_SCHEMA}, symbol long, first int, last int",
    )
    places = anchors.groupBy("symbol").agg(
        *[F.min(name).alias(name) for name in (*_TEXT_KEY, "first", "last")],
        expr("min(digest) = max(digest) AND min(first) = max(first) AS is_alone"),
    )
    alone = places.filter("is_alone").groupBy(*_TEXT_KEY)
    between = f"""zip_with(
        array_prepend(sort_array(collect_list(last)), -1),
        array_append(sort_array(collect_list(first)), {_MAX_POSITION + 1}),
        (after, until) -> struct(after + 1 AS first, until - 1 AS last))"""
    return alone.agg(
        expr(f"filter({between}, gap -> gap.first <= gap.last) AS suspects")
    )


def _find_unique_windows(suspected: DataFrame, window: int) -> DataFrame:
    """Per text the starts of the suspect windows that are ``cleared``, as they occur only once."""
    windows = suspected.filter("size(suspects) > 0").mapInArrow(
        partial(_emit_window_digests, window=window),
        f"{_TEXT_KEY_SCHEMA}, high long, low int, start int",
    )
    unique = drop_repeated_keys(windows, ["high", "low"]).groupBy(*_TEXT_KEY)
    return without_broadcast(unique.agg(collect_list("start").alias("cleared")))


def _emit_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
        found = find_anchors(
            words.hashes(), concat_ranges(words.offsets[:-1], counts), window
        )
        owners, first = _locate_positions(words, found.first)
        last = found.last - words.offsets[owners]
        last[last == counts[owners] - 1] = _MAX_POSITION
        yield _build_keyed_batch(
            batch,
            owners,
            symbol=found.keys.view("i8"),
            first=first,
            last=np.int32(last),
        )


def _emit_window_digests(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        starts = _get_candidate_starts(batch, words, window)
        high, low = compute_window_digests(words.hashes(), starts, window)
        owners, start = _locate_positions(words, starts)
        yield _build_keyed_batch(
            batch,
            owners,
            high=high.view("i8"),
            low=(low >> 32).astype("i4"),
            start=start,
        )


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        repeats = np.zeros(len(words.codes), bool)
        repeats[_get_candidate_starts(batch, words, window)] = True
        owners, cleared = _flatten_lists(batch["cleared"])
        repeats[words.offsets[owners] + cleared.to_numpy()] = False
        begun = np.cumsum(np.pad(repeats, (window, 0)))
        removed = begun[window:] > begun[:-window]
        kept_offsets = lengths_to_offsets(~removed)[words.offsets]
        kept = pa.ListArray.from_arrays(
            kept_offsets, words.vocabulary.take(words.codes[~removed])
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*_TEXT_KEY, "doc_id")},
                "text": pc.binary_join(kept, pa.scalar(" ", words.vocabulary.type)),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets - kept_offsets),
                "spans": _positions_to_spans(words, np.flatnonzero(removed)),
            }
        )


def _positions_to_spans(words: TokenizedTexts, positions: np.ndarray) -> pa.ListArray:
    """The ascending word ``positions`` as one list of maximal spans for each text."""
    owners, at = _locate_positions(words, positions)
    first = np.flatnonzero((np.diff(positions, prepend=-2) > 1) | (at == 0))
    lengths = np.diff(first, append=len(positions)).astype(np.int32)
    spans = pa.StructArray.from_arrays([at[first], lengths], ["start", "length"])
    offsets = np.searchsorted(owners[first], np.arange(len(words.offsets)))
    return pa.ListArray.from_arrays(offsets, spans)


def _get_candidate_starts(
    batch: pa.RecordBatch, words: TokenizedTexts, window: int
) -> np.ndarray:
    owners, suspects = _flatten_lists(batch["suspects"])
    first = suspects.field("first").to_numpy()
    last = np.minimum(
        suspects.field("last").to_numpy(), np.diff(words.offsets)[owners] - window
    )
    return concat_ranges(words.offsets[owners] + first, np.maximum(last - first + 1, 0))


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The row of every element, and the elements."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def _locate_positions(
    words: TokenizedTexts, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For positions among all words: the text, and the position in it."""
    owners = np.searchsorted(words.offsets, positions, "right") - 1
    return owners, (positions - words.offsets[owners]).astype(np.int32)


def _build_keyed_batch(
    batch: pa.RecordBatch, owners: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(owners) for name in _TEXT_KEY} | columns
    )
