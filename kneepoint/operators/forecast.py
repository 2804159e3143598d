"""Predict the peak load of a planned scenario from hardware, settings and workload.

Peak load is roughly multiplicative in its inputs, so the model is a ridge regression in log space.
Campaigns are split into ten cross-validation folds, and one pass over the data yields the normal
equations of every fold. Each campaign is scored by the model trained on the other nine folds, so
its own results never leak into its prediction and the reported errors are out-of-sample.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    try_divide,
    zeroifnull,
)

from kneepoint.functions import layout
from kneepoint.functions.sql import array
from kneepoint.operators.planning import campaign_matrix
from kneepoint.operators.points import get_latest_records
from kneepoint.schema import CURVE_KEYS
from kneepoint.tasks import to_matrix

NUM_FOLDS = 10

# Sentinel ``held_out`` value for the model trained on all folds, which scores new campaigns.
NO_FOLD = -1

_L2_PENALTY = 0.003
_NUMERIC_INPUTS = [
    "dedup_ratio",
    "compression_ratio",
    "block_size_kb",
    "double(server_count) * server_threads",
    "node_count",
    "cores_per_node",
    "drive_count",
]
_LOG_BLOCK_SIZE = "ln(greatest(block_size_kb, 1))"
_READ_FRACTION = "(least(read_ratio, 100) / 100)"
_NUMERIC_FEATURES = [
    "1",
    "int(random_sequential = 'rand')",
    _READ_FRACTION,
    f"{_READ_FRACTION} * {_READ_FRACTION}",
    f"{_READ_FRACTION} * {_LOG_BLOCK_SIZE}",
    f"{_LOG_BLOCK_SIZE} * {_LOG_BLOCK_SIZE} / 4",
    *[f"coalesce(ln({expr}), 0)" for expr in _NUMERIC_INPUTS],
    # Missing-value indicators, scaled up so the L2 penalty does not block imputing a typical value.
    *[f"if(ln({expr}) IS NULL, 4, 0)" for expr in _NUMERIC_INPUTS],
]
# Categorical features use feature hashing, so unseen categories need no vocabulary.
_CATEGORICAL_FEATURES = ["media", "protocol", "model_id"]
_BUCKETS_PER_FEATURE = 64
_NUM_FEATURES = (
    len(_NUMERIC_FEATURES) + len(_CATEGORICAL_FEATURES) * _BUCKETS_PER_FEATURE
)


def build_item_features(campaigns: DataFrame, models: DataFrame) -> DataFrame:
    """Build ``fold``, ``features`` and hashed category ``slots`` per distinct valid matrix item."""
    bucket_offsets = range(len(_NUMERIC_FEATURES), _NUM_FEATURES, _BUCKETS_PER_FEATURE)
    hashed_indices = array(
        f"{offset} + int(pmod(xxhash64({name}), {_BUCKETS_PER_FEATURE}))"
        for name, offset in zip(_CATEGORICAL_FEATURES, bucket_offsets)
    )
    hardware_columns = [
        "server_count",
        "server_threads",
        *models.drop("model_name").columns,
    ]
    return (
        campaign_matrix(
            campaigns.join(models, "model_id", "left"), keep=hardware_columns
        )
        .filter(layout.IS_VALID_SCENARIO)
        .select(*CURVE_KEYS, *layout.SCENARIO_COLUMNS, *hardware_columns)
        .distinct()
        .selectExpr(
            *CURVE_KEYS,
            f"int(pmod(xxhash64(campaign_id), {NUM_FOLDS})) AS fold",
            f"{array(map(_quantize_expr, _NUMERIC_FEATURES))} AS features",
            f"{hashed_indices} AS slots",
        )
    )


def with_actual_peaks(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``actual_iops``, the load of each curve's latest successful unthrottled run."""
    peaks = get_latest_records(
        runs.filter("target_iops = 'max' AND iops > 0"), CURVE_KEYS, ["iops"]
    )
    return items.join(
        peaks.selectExpr(*CURVE_KEYS, "iops AS actual_iops"), CURVE_KEYS, "left"
    )


def train(items: DataFrame) -> DataFrame:
    """Fit one set of ``weights`` per ``held_out`` fold, plus one on all folds.

    Executors accumulate the normal equations; the driver only collects and solves these
    fixed-size sums.
    """
    gram_entries = (
        items.filter("actual_iops IS NOT NULL")
        .selectExpr(
            "fold",
            "features",
            "slots",
            f"{_quantize_expr('ln(actual_iops)')} AS log_peak",
        )
        .mapInArrow(_accumulate_normal_equations, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.expr("sum(value) AS value"))
        .toArrow()
    )
    gram_matrices = np.zeros((NUM_FOLDS, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    gram_matrices.flat[gram_entries["cell"].to_numpy()] = gram_entries[
        "value"
    ].to_numpy()
    held_out_folds = [NO_FOLD, *range(NUM_FOLDS)]
    weights = [
        _solve_ridge(gram_matrices[np.arange(NUM_FOLDS) != fold].sum(axis=0))
        for fold in held_out_folds
    ]
    columns = {
        "held_out": pa.array(held_out_folds, pa.int32()),
        "weights": pa.array(weights, pa.list_(pa.float64())),
    }
    return items.sparkSession.createDataFrame(pa.table(columns))


def score_new(items: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_iops`` to items from campaigns that the model was not trained on."""
    return _score(items.withColumn("held_out", lit(NO_FOLD)), model)


def score_held_out(items: DataFrame, model: DataFrame) -> DataFrame:
    """Add out-of-fold ``predicted_iops`` to training items, using only other campaigns' results."""
    scored = _score(items.withColumn("held_out", col("fold")), model)
    if model.filter("weights IS NULL").isEmpty():
        return scored
    # All labels are in one fold, so its campaigns fall back to the other campaigns' geometric mean.
    log_aggs = [
        F.expr("sum(ln(actual_iops)) AS own_sum"),
        F.expr("count(actual_iops) AS own_count"),
    ]
    log_sum, count = items.agg(*log_aggs).first()
    fallback_log_mean = try_divide(
        lit(log_sum or 0.0) - zeroifnull("own_sum"), count - col("own_count")
    )
    return (
        scored.join(items.groupBy("campaign_id").agg(*log_aggs), "campaign_id")
        .withColumn(
            "predicted_iops", coalesce("predicted_iops", exp(fallback_log_mean))
        )
        .select(scored.columns)
    )


def compute_held_out_errors(scored: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of :func:`score_held_out` per fold and overall (null fold)."""
    return (
        scored.filter("actual_iops IS NOT NULL")
        .rollup("fold")
        .agg(
            F.expr("count(*) AS curves"),
            F.expr("avg(abs(ln(predicted_iops / actual_iops))) AS mean_log_error"),
        )
    )


def _quantize_expr(value: str) -> str:
    # Products of multiples of 1/1024 sum exactly, so results do not depend on summation order.
    return f"rint(({value}) * 1024) / 1024"


def _score(items: DataFrame, model: DataFrame) -> DataFrame:
    terms = [f"features[{i}] * weights[{i}]" for i in range(len(_NUMERIC_FEATURES))]
    log_peak = " + ".join(
        [*terms, *[f"weights[slots[{i}]]" for i in range(len(_CATEGORICAL_FEATURES))]]
    )
    # The model has only NUM_FOLDS + 1 rows, so it is safe to broadcast.
    return items.join(broadcast(model), "held_out").selectExpr(
        "* EXCEPT (held_out, features, slots, weights)",
        f"exp({log_peak}) AS predicted_iops",
    )


def _accumulate_normal_equations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gram_matrices = np.zeros((NUM_FOLDS, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        folds = batch["fold"].to_numpy()
        features = to_matrix(batch["features"])
        hashed_indices = to_matrix(batch["slots"])
        samples = np.zeros((len(batch), _NUM_FEATURES + 1))
        samples[:, : features.shape[1]], samples[:, -1] = (
            features,
            batch["log_peak"].to_numpy(),
        )
        np.put_along_axis(samples, hashed_indices, 1, axis=1)
        for fold in np.unique(folds):
            gram_matrices[fold] += samples[folds == fold].T @ samples[folds == fold]
    nonzero_indices = np.flatnonzero(gram_matrices)
    yield pa.record_batch(
        {"cell": nonzero_indices, "value": gram_matrices.flat[nonzero_indices]}
    )


def _solve_ridge(gram_matrix: np.ndarray) -> np.ndarray | None:
    num_samples = gram_matrix[0, 0]
    if num_samples == 0:
        return None
    penalty = np.diag([0] + [_L2_PENALTY * num_samples] * (_NUM_FEATURES - 1))
    return np.linalg.solve(gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1])
