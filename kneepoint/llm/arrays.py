"""Encode texts as NumPy arrays of words or letters for vectorized processing within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are delimited by ASCII whitespace. split_words() splits on the same characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A term is a run of ASCII letters, digits and non-ASCII characters. as_terms() replaces all other
# characters with spaces.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_MIN_ROW_BYTES = 1024


def iter_text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield row slices with about ``max_bytes`` of text each, to bound the size of derived arrays.

    A text is never split. Short texts count as one kilobyte, which also bounds the row count.
    """
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), _MIN_ROW_BYTES)
    starts = find_run_starts(np.cumsum(sizes) // max_bytes).tolist()
    yield from starmap(slice, pairwise([*starts, len(texts)]))
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_text_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word, deterministic across tasks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, words))
        return np.fromiter(word_hashes, np.uint64, len(words))[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` into words without normalization. Null texts are treated as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate string or binary values into a buffer with offsets, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    single_list = pa.LargeListArray.from_arrays([0, len(filled)], filled)
    content = pc.binary_join(single_list, pa.scalar(b"", pa.large_binary()))[0].as_py()
    return content, lengths_to_offsets(pc.binary_length(filled).to_numpy())


def as_terms(content: bytes) -> bytes:
    """Lowercase A-Z in UTF-8 text and replace bytes outside :data:`TERM_PATTERN` with spaces."""
    return content.translate(_TERM_TRANSLATION_TABLE)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` into terms, lowercasing A-Z. Null texts are treated as empty."""
    content, offsets = to_utf8_buffer(texts)
    buffers = map(pa.py_buffer, (offsets, as_terms(content)))
    return split_words(pa.LargeStringArray.from_buffers(len(texts), *buffers))


class EncodedLetters(NamedTuple):
    """Concatenated texts with a separator around each. Text ``i`` starts at ``offsets[i]``.

    ``codes`` index the lowercase code points in ``alphabet``; 0 represents any non-letter.
    """

    alphabet: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def split_letters(texts: pa.Array) -> EncodedLetters:
    """Dictionary-encode the letters of ``texts``. Null texts are treated as empty."""
    filled = texts.fill_null("")
    joined = " ".join(["", *filled.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points)
    observed = np.flatnonzero(lookup)
    lowercased = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, observed)
    ]
    alphabet, lookup[observed] = np.unique(lowercased, return_inverse=True)
    return EncodedLetters(
        alphabet,
        lookup[code_points],
        1 + lengths_to_offsets(pc.utf8_length(filled).to_numpy() + 1),
    )


class SpanHasher:
    """Compute the polynomial hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> None:
        def powers(factor: int) -> np.ndarray:
            return np.cumprod(np.full(len(values), factor, np.uint64))

        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base), out=self._sums[1:])
        self._inverse_powers = powers(pow(base, -1, 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
