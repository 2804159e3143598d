"""Turning batches of texts into token ids with the ``tokenizers`` library, inside a task."""

import os
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from kneepoint.llm.arrays import split_words

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# A plain word is Latin-1 letters, which normalisation leaves whole, and then any of these marks.
_LETTERS = "".join(c for c in map(chr, [*range(128), *range(192, 256)]) if c.isalpha())
_PUNCTUATION = '.,:;!?)"#$%&*@'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_PROBE_STEM = "größeñé"
_MAX_CACHED_STEMS = 300_000
_STEMS_PER_CALL = 200


class TextEncoder:
    """Encodes whole texts with any tokenizer, whose truncation and padding it turns off."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # A task has one core. A thread pool would only keep a word cache per thread, for ever.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, without special tokens added. A null text has none."""
        return pa.array(self._encode(texts.fill_null("").to_pylist()), _TOKEN_IDS_TYPE)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class WordEncoder(TextEncoder):
    """Gives the same ids several times faster, by encoding each distinct word once.

    This is for BPE tokenizers that fold case, drop white space, set punctuation apart and mark the
    ends of words; with those, the ids of a word do not depend on its neighbours.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        whole, *parts = self._encode(["A  test,\nok.", "a", "test", ",", "ok", "."])
        if not suffix or whole != list(chain(*parts)):
            raise ValueError("this tokenizer cannot be applied word by word")
        self._word_ends = [
            n for t, n in self._tokenizer.get_vocab().items() if t.endswith(suffix)
        ]
        # A stem is one word in lower case already, so it needs only the model and its alphabet.
        self._model_only = Tokenizer(self._tokenizer.model)
        if self._encode_stems([[_PROBE_STEM]]) != self._encode([_PROBE_STEM]):
            self._model_only.pre_tokenizer = pre_tokenizers.ByteLevel(
                False, use_regex=False
            )
        if self._encode_stems([[_PROBE_STEM]]) != self._encode([_PROBE_STEM]):
            raise ValueError("this tokenizer cannot be applied word by word")
        self._forget_stems()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts.cast(pa.string()))
        return _concat_lists(
            self._of_words(words.vocabulary).take(words.codes), words.offsets
        )

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        """Plain words are a stem and an ending of marks; the others are encoded as they are."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain = words.filter(is_plain)
        marks = pc.utf8_ltrim(plain, _LETTERS).dictionary_encode()
        endings = super().__call__(pa.concat_arrays([pa.array([""]), marks.dictionary]))
        stems = self._of_stems(pc.utf8_lower(pc.ascii_rtrim(plain, _PUNCTUATION)))
        pieces = pa.concat_arrays(
            [endings, stems, super().__call__(words.filter(~is_plain))]
        )
        parts = np.zeros((len(words), 2), np.int64)
        parts[np.argsort(~is_plain, kind="stable"), 0] = np.arange(
            len(endings), len(pieces)
        )
        parts[is_plain, 1] = 1 + marks.indices.to_numpy()
        return _concat_lists(
            pieces.take(parts.ravel()), np.arange(0, parts.size + 1, 2)
        )

    def _of_stems(self, stems: pa.Array) -> pa.ListArray:
        if len(self._stems) > _MAX_CACHED_STEMS:
            self._forget_stems()
        known = len(self._stems)
        numbered = pa.concat_arrays([self._stems, stems]).dictionary_encode()
        new = numbered.dictionary[known:].to_numpy(zero_copy_only=False)
        # One call for many stems is cheaper, and each stem ends with its only word-end token.
        encoded = self._encode_stems(list(map(list, batched(new, _STEMS_PER_CALL))))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        offsets = np.append(0, 1 + np.flatnonzero(np.isin(ids, self._word_ends)))
        self._stems = numbered.dictionary
        self._stem_ids = pa.concat_arrays(
            [self._stem_ids, pa.ListArray.from_arrays(offsets, ids)]
        )
        return self._stem_ids.take(numbered.indices[known:])

    def _encode_stems(self, groups: list[list[str]]) -> list[list[int]]:
        encodings = self._model_only.encode_batch_fast(groups, is_pretokenized=True)
        return [encoding.ids for encoding in encodings]

    def _forget_stems(self) -> None:
        self._stems, self._stem_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """The lists between each two ``offsets`` made into one."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
