"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed term features.

Each term has a linear weight and a latent factor vector, and the dot product of two terms' vectors
models their interaction. The model can therefore learn that an insult and a group mention are
toxic in combination even if neither is alone. Terms are lowercase words and their prefixes, which
generalize to other inflections. Feature hashing maps every term into a fixed number of buckets, so
there is no size-limited vocabulary from which one term could evict another.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr

from kneepoint.execution import materialize
from kneepoint.llm.arrays import (
    SpanHasher,
    mix64,
    split_batches,
    split_letters,
    iter_text_slices,
)
from kneepoint.llm.frames import bounded_sample, broadcast_if_few, use_small_batches

_STEM_LENGTHS = range(3, 9)
# The bits above the term hash are reserved for the text's row index within a batch.
_TERM_HASH_BITS = 50
_NUM_BUCKETS = 1 << 20
# Text length is encoded as an extra term, with a dedicated column after the hash buckets.
_LENGTH_TERM_HASH = (1 << _TERM_HASH_BITS) - 1
_NUM_FEATURES = _NUM_BUCKETS + 1
_BATCH_SIZE = 128
_SPARSE_ENTRY_DTYPE = np.dtype([("column", np.int32), ("value", np.float32)])


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled texts in the random training sample.
        max_megabytes: Maximum total size of the sample. Texts are never truncated.
        min_significance: G statistic at which a term gets the full learning rate. Terms below it
            get a reduced rate and need a larger gradient to overcome the L1 penalties.
        common_share: Document frequency, as a fraction, at which a term also gets the full
            learning rate, since common terms may matter only through interactions.
        factors: Number of latent factors per term; 0 gives a linear model.
        steps: Number of AdaGrad mini-batch steps, rounded up to whole epochs.
        learning_rate: Initial AdaGrad learning rate.
        sparsity: L1 penalty, which keeps spurious terms from accumulating in long texts.
        caution: Additional L1 penalty on each weight, in standard errors of its gradient. It keeps
            common terms from overfitting small training sets.
        dropout: Fraction of terms dropped at each step, so that the model learns to flag a text
            from a single insult.
    """

    max_examples: int = 20_000
    max_megabytes: int = 32
    min_significance: float = 8.0
    common_share: float = 0.1
    factors: int = 8
    steps: int = 1000
    learning_rate: float = 0.5
    sparsity: float = 2e-4
    caution: float = 0.1
    dropout: float = 0.3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> "SparseMatrix":
        """Return the transposed matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def select(self, columns: np.ndarray) -> "SparseMatrix":
        """Return the submatrix of the given columns, which must be distinct."""
        lookup = np.zeros(self.shape[1], np.min_scalar_type(len(columns)))
        lookup[columns] = np.arange(1, len(columns) + 1)
        positions = lookup.take(self.columns)
        idx = np.flatnonzero(positions > 0)
        shape = self.shape[0], len(columns)
        return SparseMatrix(
            self.rows[idx], positions[idx].astype(int) - 1, self.values[idx], shape
        )

    def sum(self, axis: int) -> np.ndarray:
        """Return the column sums (axis 0) or row sums (axis 1)."""
        return np.bincount(
            self.rows if axis else self.columns, self.values, self.shape[1 - axis]
        )

    def __pow__(self, power: int) -> "SparseMatrix":
        return replace(self, values=self.values**power)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 1:
            return np.bincount(
                self.rows, self.values * dense.take(self.columns), self.shape[0]
            )
        return np.reshape(
            [self @ column for column in dense.T], (len(dense.T), self.shape[0])
        ).T


Matrix = SparseMatrix | np.ndarray


class Machine(NamedTuple):
    """The parameters of a second-order factorization machine."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, features: Matrix, scale: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``.

        If ``features`` omits columns whose parameters are zero, pass the interaction scale of the
        full rows as ``scale``.
        """
        scale = _interaction_scale(features) if scale is None else scale
        self_interactions = features**2 @ (self.factors**2).sum(axis=1)
        pairwise = scale * (
            ((features @ self.factors) ** 2).sum(axis=1) - self_interactions
        )
        return (
            1 + np.tanh((self.bias + features @ self.weights + pairwise / 2) / 2)
        ) / 2

    def gradient(
        self, features: Matrix, labels: np.ndarray, scale: np.ndarray | None = None
    ) -> "Machine":
        """Return the gradient of the mean logistic loss with respect to every parameter."""
        scale = _interaction_scale(features) if scale is None else scale
        errors = (self.probabilities(features, scale) - labels) / len(labels)
        features_t = features.transpose()
        all_pairs_grad = features_t @ (
            (scale * errors)[:, None] * (features @ self.factors)
        )
        self_grad = (features_t**2 @ (scale * errors))[:, None] * self.factors
        return Machine(
            errors.sum(keepdims=True), features_t @ errors, all_pairs_grad - self_grad
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the sorted hashes of its terms with non-zero parameters.

    Terms unseen in training are ignored; otherwise, in a long text, some would collide with an
    insult's hash bucket.
    """

    terms: np.ndarray
    machine: Machine

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null is scored as an empty string.

        Texts are never truncated; scoring uses about 50 bytes of memory per character.
        """

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                self._probabilities(texts[rows]) for rows in iter_text_slices(texts)
            ]
            return pa.array(np.concatenate(scores).round(12))

        return toxicity(text)

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        features, terms = _extract_features(texts)
        columns = np.searchsorted(self.terms, terms)
        idx = np.flatnonzero(np.append(self.terms, -1)[columns] == terms)
        shape = len(texts), len(self.terms)
        known_features = SparseMatrix(
            features.rows[idx], columns[idx], features.values[idx], shape
        )
        return self.machine.probabilities(known_features, _interaction_scale(features))


def build_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``text`` and ``toxic`` for the documents labelled 0 or 1.

    Labels with a null id or value are ignored. A document with conflicting labels counts as toxic.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return materialize(
        docs.select("doc_id", "text").join(
            broadcast_if_few(materialize(doc_labels)), "doc_id"
        )
    )


def train_toxicity(
    examples: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a sample of :func:`build_labelled_texts` output, bounded by ``training``.

    Texts are deduplicated and count as toxic if any duplicate is. Training is deterministic and
    runs in a single task, so only the model, whose terms are a subset of the sample's, is collected
    to the driver. With no examples, every text scores near 0. Extra columns are ignored.
    """
    use_small_batches(examples.sparkSession)
    texts = examples.selectExpr("xxhash64(text) AS digest", "text", "toxic")
    digests = texts.groupBy("digest").agg(
        F.max("toxic").alias("toxic"),
        expr("coalesce(max(octet_length(text)), 0) AS bytes"),
    )
    candidates = bounded_sample(materialize(digests), ["digest"], training.max_examples)
    max_bytes = training.max_megabytes << 20
    cumulative_bytes = expr("sum(bytes) OVER (ORDER BY digest)")
    candidates = candidates.filter(f"bytes <= {max_bytes}").withColumn(
        "so_far", cumulative_bytes
    )
    sampled_digests = broadcast(
        materialize(candidates.filter(f"so_far <= {max_bytes}"))
    )
    sample = (
        texts.drop("toxic")
        .join(sampled_digests, "digest")
        .select(texts.columns)
        .distinct()
    )
    fit = partial(_fit_sample, training=training)
    schema = "terms binary, bias binary, weights binary, factors binary"
    model_row = sample.repartition(1).mapInArrow(fit, schema).first()
    terms, *parameters = model_row or next(fit([])).to_pylist()[0].values()
    bias, weights, factors = (
        np.frombuffer(values, np.float32) for values in parameters
    )
    machine = Machine(bias, weights, factors.reshape(len(weights), training.factors))
    return ToxicityModel(np.frombuffer(terms, np.int64), machine)


def _fit_sample(
    batches: Iterable[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    chunks = list(split_batches(batches))
    feature_stats, examples = np.zeros((3, _NUM_FEATURES)), []
    for chunk in chunks:
        features, _ = _extract_features(chunk["text"])
        _accumulate_feature_stats(feature_stats, features, chunk["toxic"].to_numpy())
        examples += zip(
            chunk["digest"].to_pylist(),
            chunk["toxic"].to_pylist(),
            _split_sparse_rows(features),
        )
    examples.sort(key=itemgetter(0))
    labels = np.array([label for _, label, _ in examples])
    trainer = _AdaGradTrainer(feature_stats, int(labels.sum()), len(labels), training)
    trainer.learn([entries for *_, entries in examples], labels)

    terms = np.zeros(0, np.int64)
    for chunk in chunks:
        features, chunk_terms = _extract_features(chunk["text"])
        terms = np.union1d(
            terms, chunk_terms[np.isin(features.columns, trainer.columns, kind="table")]
        )
    model_arrays = {
        "terms": terms,
        **trainer.machine_of(_terms_to_columns(terms))._asdict(),
    }
    yield pa.record_batch(
        {name: [values.tobytes()] for name, values in model_arrays.items()}
    )


class _AdaGradTrainer:
    """AdaGrad optimizer with L1 regularization over all feature columns.

    ``columns`` is the active set: the columns that currently have a non-zero parameter.
    """

    def __init__(
        self,
        feature_stats: np.ndarray,
        toxic: int,
        total: int,
        training: TrainingConfig,
    ) -> None:
        self._training = training
        self._random = np.random.default_rng(0)
        self._machine = Machine(
            np.float32([np.log((toxic + 0.01) / (total - toxic + 1))]),
            np.zeros(_NUM_FEATURES, np.float32),
            self._random.standard_normal((_NUM_FEATURES, training.factors), np.float32)
            / 10,
        )
        self._energies = [np.full_like(values, 1e-3) for values in self._machine]
        doc_freq, toxic_doc_freq, sum_squares = feature_stats
        std_error = np.sqrt(sum_squares, dtype=np.float32) / max(total, 1)
        self._penalty = training.sparsity + training.caution * std_error
        significance = _g_statistic(toxic_doc_freq, doc_freq, toxic / max(total, 1))
        significance /= max(training.min_significance, 1e-9)
        frequency = doc_freq / max(total * training.common_share, 1)
        self._pace = (
            np.maximum(significance, frequency).clip(max=1).astype(np.float32) ** 4
        )
        self._cell_of = np.zeros(_NUM_FEATURES, np.int32)
        self.columns = np.zeros(0, int)

    def learn(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        """Train on shuffled mini-batches, rounding the configured steps up to whole epochs."""
        num_batches = ceil(len(rows) / _BATCH_SIZE)
        for _ in range(num_batches and ceil(self._training.steps / num_batches)):
            for batch_idx in np.array_split(
                self._random.permutation(len(rows)), num_batches
            ):
                features = _stack_sparse_rows([rows[i] for i in batch_idx])
                self._step(self._with_dropout(features), labels[batch_idx])

    def _with_dropout(self, features: SparseMatrix) -> SparseMatrix:
        # A salted hash drops a term from the whole batch without a random draw for every column.
        hashes = mix64(
            features.columns.view(np.uint64) + int(self._random.integers(1 << 62))
        )
        keep_mask = (hashes >= self._training.dropout * 2.0**64) | (
            features.columns == _NUM_BUCKETS
        )
        idx = np.flatnonzero(keep_mask)
        rows = features.rows[idx]
        columns = features.columns[idx]
        values = features.values[idx]
        return SparseMatrix(rows, columns, values, features.shape)

    def _step(self, features: SparseMatrix, labels: np.ndarray) -> None:
        training = self._training
        scale = _interaction_scale(features)
        columns = np.union1d(self.columns, self._steep_columns(features, labels, scale))
        gradients = self.machine_of(columns).gradient(
            features.select(columns), labels, scale
        )
        indices = ([0], columns, columns)
        lr_multipliers = (1, self._pace[columns], self._pace[columns, None])
        penalties = (0, self._penalty[columns], training.sparsity)
        for values, grad_sq_sum, grad, idx, lr_multiplier, penalty in zip(
            self._machine, self._energies, gradients, indices, lr_multipliers, penalties
        ):
            grad_sq_sum[idx] += grad**2
            step_size = training.learning_rate / np.sqrt(grad_sq_sum[idx])
            updated = values[idx] - step_size * lr_multiplier * grad
            values[idx] = updated - updated.clip(
                -step_size * penalty, step_size * penalty
            )
        _, weights, factors = self.machine_of(columns)
        self.columns = columns[(weights != 0) | factors.any(axis=1)]

    def _steep_columns(
        self, features: SparseMatrix, labels: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """Return the columns whose gradient may exceed an L1 penalty.

        No other column can become non-zero in this step.
        """
        machine = self.machine_of(self.columns)
        active_features = features.select(self.columns)
        errors = (machine.probabilities(active_features, scale) - labels) / len(labels)
        pairwise_bound = np.abs(errors * scale) * np.abs(
            active_features @ machine.factors
        ).max(axis=1, initial=0)
        # Aggregate into one representative entry per column to avoid a pass over all buckets.
        self._cell_of[features.columns] = np.arange(len(features.columns))
        entry_idx = self._cell_of.take(features.columns).astype(int)
        features_t = SparseMatrix(
            entry_idx, features.rows, features.values, (len(entry_idx), len(labels))
        )
        lr_multiplier = self._pace.take(features.columns)
        penalty = self._penalty.take(features.columns)
        exceeds_penalty = lr_multiplier * np.abs(features_t @ errors) > penalty
        return features.columns[
            exceeds_penalty
            | (lr_multiplier * (features_t @ pairwise_bound) > self._training.sparsity)
        ]

    def machine_of(self, columns: np.ndarray) -> Machine:
        """Return a copy of the current parameters for the given columns."""
        bias, weights, factors = self._machine
        return Machine(
            bias.copy(), weights.take(columns), factors.take(columns, axis=0)
        )


def _g_statistic(
    toxic: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each term's G statistic, testing its ``toxic`` count against ``base_rate``."""

    def weighted_log_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return observed * np.log(
            np.divide(
                observed, expected, out=np.ones_like(observed), where=observed > 0
            )
        )

    return 2 * (
        weighted_log_ratio(toxic, doc_freq * base_rate)
        + weighted_log_ratio(doc_freq - toxic, doc_freq * (1 - base_rate))
    )


def _accumulate_feature_stats(
    feature_stats: np.ndarray, features: SparseMatrix, labels: np.ndarray
) -> None:
    """Add each column's document count, toxic document count and sum of squares, in place."""
    # Round to multiples of 1/256 so that the floating-point sum is independent of row order.
    squares = np.round(features.values.astype(float) ** 2 * 256) / 256
    for stat, increment in zip(
        feature_stats, (1.0, labels.astype(float)[features.rows], squares)
    ):
        np.add.at(stat, features.columns, increment)


def _interaction_scale(features: Matrix) -> np.ndarray:
    """Return the per-row scale that makes the pairwise term grow linearly, not quadratically."""
    return 1 / (1 + features.sum(axis=1))


def _extract_features(texts: pa.Array) -> tuple[SparseMatrix, np.ndarray]:
    """Return the feature matrix of ``texts`` and the term hash of each of its entries.

    Features are log-scaled term frequencies plus the text length on a similar scale. Terms that
    collide in a hash bucket keep separate entries.
    """
    alphabet, codes, offsets = split_letters(texts)
    starts, ends = (np.flatnonzero(np.diff(codes > 0)) + 1).reshape(-1, 2).T
    row_bits = (np.searchsorted(offsets, starts, "right") - 1) << _TERM_HASH_BITS
    hasher = SpanHasher(mix64(alphabet.astype(np.uint64) + 1)[codes])

    def hash_terms(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (mix64(hasher(starts, ends)) >> (65 - _TERM_HASH_BITS)).view(np.int64)

    # Whole words include the trailing separator, so they hash differently from identical stems.
    keys = [
        np.arange(len(texts)) << _TERM_HASH_BITS | _LENGTH_TERM_HASH,
        row_bits | hash_terms(starts, ends + 1),
    ]
    for stem_length in _STEM_LENGTHS:
        is_long_enough = ends - starts >= stem_length
        starts, ends, row_bits = (
            starts[is_long_enough],
            ends[is_long_enough],
            row_bits[is_long_enough],
        )
        keys.append(row_bits | hash_terms(starts, starts + stem_length))
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = unique_keys >> _TERM_HASH_BITS
    terms = unique_keys & _LENGTH_TERM_HASH
    values = (1 + np.log(counts)).astype(np.float32)
    values[terms == _LENGTH_TERM_HASH] = np.log10(
        1 + (np.bincount(rows, counts) - 1) / 100
    )
    return (
        SparseMatrix(
            rows, _terms_to_columns(terms), values, (len(texts), _NUM_FEATURES)
        ),
        terms,
    )


def _terms_to_columns(terms: np.ndarray) -> np.ndarray:
    return np.where(
        terms == _LENGTH_TERM_HASH, _NUM_BUCKETS, terms & (_NUM_BUCKETS - 1)
    )


def _split_sparse_rows(features: SparseMatrix) -> list[np.ndarray]:
    entries = np.empty(len(features.rows), _SPARSE_ENTRY_DTYPE)
    entries["column"], entries["value"] = features.columns, features.values
    return np.split(
        entries, np.searchsorted(features.rows, np.arange(1, features.shape[0]))
    )


def _stack_sparse_rows(examples: list[np.ndarray]) -> SparseMatrix:
    columns, values = (
        np.concatenate([entries[name] for entries in examples])
        for name in _SPARSE_ENTRY_DTYPE.names
    )
    rows = np.repeat(np.arange(len(examples)), list(map(len, examples)))
    return SparseMatrix(
        rows, columns.astype(np.int64), values, (len(examples), _NUM_FEATURES)
    )
