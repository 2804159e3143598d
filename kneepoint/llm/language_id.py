"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram is encoded by binding its letter
vectors: each is rotated by its distance from the end, and they are multiplied element-wise. A text
or language is the bundle (weighted sum) of its trigram vectors. Weights are the square roots of the
counts, so that a few frequent trigrams or one heavily repeated word cannot dominate the profile.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, sqrt

from kneepoint.execution import materialize
from kneepoint.llm.arrays import split_batches, split_letters, iter_text_slices
from kneepoint.llm.frames import use_small_batches

UNDETERMINED = "und"

_LETTER_BITS = 21
_TRIGRAM_BATCH_SIZE = 512
# Small batches keep the text-by-trigram weight matrix dense.
_PREDICTION_BATCH_BYTES = 1 << 19
# Distinct trigram count at which a text's squared cosine to its language reaches half its maximum.
_HALF_SATURATION_TRIGRAMS = 100


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, in alphabetical order.

    ``letters`` holds the code points of all lowercased letters seen in the training examples.
    """

    languages: list[str]
    prototypes: np.ndarray
    letters: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the nearest language ``lang`` and its cosine similarity ``score``.

        The struct also holds the number of distinct ``trigrams`` and ``known_share``, the fraction
        of letters seen in training. Negative scores are clipped to 0, and ties go to the first
        language. Null texts and texts without letters return ``und`` with score 0, as do all texts
        if no language was fitted. Each text is encoded in one piece regardless of length, which
        takes about fifty bytes of memory per character.
        """

        @arrow_udf("lang string, score double, trigrams long, known_share double")
        def predict_language(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices(texts, _PREDICTION_BATCH_BYTES)
            return pa.concat_arrays([self._nearest(texts[rows]) for rows in slices])

        return predict_language(text)

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        text_indices, trigrams, counts = _count_trigrams(texts)
        letter_counts = np.bincount(text_indices, counts, len(texts)).astype(np.int64)
        profiles = _bundle_trigrams(
            text_indices, trigrams, counts, len(texts), self.prototypes.shape[1]
        )
        undetermined_scores = np.where(letter_counts > 0, -np.inf, np.inf)
        similarities = np.column_stack(
            [_normalize_rows(profiles) @ self.prototypes.T, undetermined_scores]
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            similarities.argmax(axis=1)
        )
        scores = np.where(
            letter_counts > 0, similarities.max(axis=1).clip(0, 1).round(12), 0
        )
        is_known = np.isin(
            trigrams >> _LETTER_BITS & (1 << _LETTER_BITS) - 1, self.letters
        )
        fields = {
            "lang": labels,
            "score": scores,
            "trigrams": np.bincount(text_indices, minlength=len(texts)),
            "known_share": np.bincount(text_indices, counts * is_known, len(texts))
            / letter_counts.clip(1),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def fit_language_profiles(
    examples: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguageProfiles:
    """Fit one prototype per language by bundling the trigrams of ``examples`` (``text``, ``lang``).

    A trigram is counted once per row that contains it. Rows with a null ``lang`` or no letters are
    skipped, and other columns are ignored. Only the prototypes and the alphabet are collected to
    the driver. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    use_small_batches(examples.sparkSession)
    counts_df = materialize(
        examples.filter("lang IS NOT NULL")
        .select("text", "lang")
        .mapInArrow(_count_language_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
    )
    bundle_partition = partial(_bundle_by_language, dimensions=dimensions)
    rows = (
        counts_df.mapInArrow(bundle_partition, "lang string, bundle array<double>")
        .selectExpr("lang", "posexplode(bundle) AS (dimension, value)")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(dimension, value))).value AS bundle"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"the examples name more than {max_languages} languages")
    bundles = np.array([row.bundle for row in rows], float).reshape(
        len(rows), dimensions
    )
    middle_letter_expr = f"shiftright(trigram, {_LETTER_BITS}) % {1 << _LETTER_BITS}"
    letters = np.array(
        [
            letter
            for (letter,) in counts_df.selectExpr(middle_letter_expr)
            .distinct()
            .collect()
        ]
    )
    return LanguageProfiles(
        [row.lang for row in rows], _normalize_rows(bundles), letters
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Return the rows of ``docs`` written in one of ``languages``, with all columns.

    ``languages`` defaults to all fitted languages. The same two checks apply to texts of any length.
    More than half of the letters must have been seen in training. The cosine similarity, which grows
    with the number of distinct trigrams, must also reach a length-adjusted threshold that approaches
    ``min_score``, with a tolerance of three standard deviations of random noise.
    """
    prediction = profiles.predict("text")
    threshold = min_score * sqrt(
        prediction.trigrams / (prediction.trigrams + _HALF_SATURATION_TRIGRAMS)
    )
    noise_std = profiles.prototypes.shape[1] ** -0.5
    is_target_language = prediction.lang.isin(
        *(profiles.languages if languages is None else languages)
    )
    return docs.filter(
        is_target_language
        & (prediction.known_share > 0.5)
        & (prediction.score >= threshold - 3 * noise_std)
    )


def encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram, given as three code points packed into one integer, as a hypervector."""
    code_points = (trigrams >> (_LETTER_BITS * np.arange(3)[:, None])) & (
        (1 << _LETTER_BITS) - 1
    )
    alphabet, letter_indices = np.unique(code_points, return_inverse=True)
    digests = (
        hashlib.shake_128(b"%d" % code_point).digest(dimensions // 8 + 1)
        for code_point in alphabet
    )
    packed_bits = np.frombuffer(b"".join(digests), np.uint8).reshape(len(alphabet), -1)
    vectors = np.unpackbits(packed_bits, axis=1, count=dimensions).view(np.int8) * 2 - 1
    last, middle, first = (
        np.roll(vectors, shift, axis=1)[letter_indices[shift]] for shift in range(3)
    )
    return first * middle * last


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the trigrams centred on each letter, returning text indices, trigrams and counts."""
    alphabet, codes, offsets = split_letters(texts)
    shape = (len(texts), *[len(alphabet)] * 3)
    flat_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[:-1]
    for shifted_codes in (codes[:-2], codes[1:-1], codes[2:]):
        flat_indices *= len(alphabet)
        flat_indices += shifted_codes
    flat_indices, counts = np.unique(flat_indices[codes[1:-1] > 0], return_counts=True)
    text_indices, *letter_indices = np.unravel_index(flat_indices, shape)
    first, middle, last = (alphabet[indices] for indices in letter_indices)
    return text_indices, (first << _LETTER_BITS | middle) << _LETTER_BITS | last, counts


def _bundle_trigrams(
    row_indices: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    n_rows: int,
    dimensions: int,
) -> np.ndarray:
    """Sum the weighted trigram vectors into ``n_rows`` bundles. Integer weights keep the sums exact."""
    unique_trigrams, col_indices = np.unique(trigrams, return_inverse=True)
    batch_ids, col_indices = np.divmod(col_indices, _TRIGRAM_BATCH_SIZE)
    bundles = np.zeros((n_rows, dimensions))
    for batch_id, start in enumerate(
        range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE)
    ):
        vectors = encode_trigrams(
            unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE], dimensions
        )
        weights = np.zeros((n_rows, len(vectors)), np.float32)
        in_batch = np.flatnonzero(batch_ids == batch_id)
        weights[row_indices[in_batch], col_indices[in_batch]] = np.sqrt(
            counts[in_batch]
        ).round()
        bundles += weights @ vectors.astype(np.float32)
    return bundles


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _count_language_trigrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        text_indices, trigrams, _ = _count_trigrams(batch["text"])
        languages = batch["lang"].dictionary_encode()
        lang_indices = languages.indices.to_numpy()[text_indices]
        for lang_index, lang in enumerate(languages.dictionary):
            unique_trigrams, counts = np.unique(
                trigrams[lang_indices == lang_index], return_counts=True
            )
            columns = {
                "lang": pa.repeat(lang, len(unique_trigrams)),
                "trigram": unique_trigrams,
                "count": counts,
            }
            yield pa.record_batch(columns)


def _bundle_by_language(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        columns = (languages.indices, batch["trigram"], batch["count"])
        arrays = [column.to_numpy() for column in columns]
        bundles = _bundle_trigrams(*arrays, len(languages.dictionary), dimensions)
        yield pa.record_batch({"lang": languages.dictionary, "bundle": list(bundles)})
