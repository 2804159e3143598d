"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr

from kneepoint.execution import materialize
from kneepoint.functions.sql import array, literal
from kneepoint.llm.arrays import WORD_PATTERN
from kneepoint.llm.frames import broadcast_if_few, with_row_index

# Decimals keep the prefix sums exact regardless of the number of documents in a source.
_COPIES_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how many words to sample from each source.

    Attributes:
        weights: Either a mapping from source name to weight, where unlisted sources get zero, or a
            sequence that is cycled over the sources in code point order, with the null source last.
        budget: Total word count of the mix, as a multiple of the corpus word count.
        max_repeats: Cap on a source's contribution, as a multiple of its size. Any shortfall is
            redistributed among the other sources by weight.
        seed: Seed for the random offsets and for ordering documents of equal size.
    """

    weights: Mapping[str, float] | Sequence[float] = (1.0,)
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each
    row. Sizes are word counts. A document's expected copy count is ``target / source_size``. Within
    each source, documents are sorted by size and a single random offset is added to the cumulative
    sum of their expected counts. A document is sampled once for every integer its interval crosses.
    Its copy count is therefore the expected count rounded up or down, and a source deviates from
    its target by less than its longest document. The result depends only on the rows and the seed.

    Null text has size 0, and a source with no words contributes nothing. Null is treated as a
    source of its own. Duplicate rows are sampled as separate documents. Other columns are ignored.
    Empty input returns an empty result, and long texts are never split or truncated.
    """
    sampled = _assign_copy_counts(docs, config, payload="doc_id")
    return sampled.selectExpr(
        "payload AS doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs``, with all columns, by its :func:`plan_mix` copy count."""
    sampled = _assign_copy_counts(docs, config, payload="struct(*)")
    return sampled.selectExpr("payload", "explode(array_repeat(0, copies))").select(
        "payload.*"
    )


def _assign_copy_counts(docs: DataFrame, config: MixConfig, payload: str) -> DataFrame:
    sized_docs = docs.selectExpr(
        f"{payload} AS payload",
        "source",
        f"bigint(coalesce(regexp_count(text, {literal(WORD_PATTERN)}), 0)) AS size",
        f"xxhash64({config.seed}, doc_id, text) AS draw",
        # Salt the sort key so that duplicate rows can spread across range partitions.
        "spark_partition_id() AS origin",
    )
    indexed_docs = with_row_index(
        sized_docs, ["source", "size", "draw", "origin"], "place"
    )
    # Hashing the source gives a null-safe join key and keeps the broadcast rows fixed-width.
    indexed_docs = indexed_docs.withColumn(
        "source_key", expr("coalesce(md5(source), '')")
    )
    source_stats = indexed_docs.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first_place")
    )
    sampling_rates = _with_targets(source_stats, config).selectExpr(
        "source_key",
        "source_size",
        "target",
        "first_place",
        f"cast(coalesce(try_divide(target, source_size), 0) AS {_COPIES_TYPE}) AS expected",
        f"cast(pmod(xxhash64({config.seed}, source), {2**32}) / {2**32} AS {_COPIES_TYPE}) AS offset",
    )
    # The expected count is constant within a source, so the prefix sum reduces to a product.
    prefix_sum = "cast(place - first_place AS decimal(15)) * expected + offset"
    copies_expr = f"int(floor({prefix_sum} + expected) - floor({prefix_sum}))"
    return indexed_docs.join(
        broadcast_if_few(materialize(sampling_rates)), "source_key"
    ).withColumn("copies", expr(copies_expr))


def _with_targets(source_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The number of words per unit of weight is increased until no additional source reaches its cap.
    """
    weighted_sources = with_row_index(
        source_stats, [asc_nulls_last("source")], "rank"
    ).selectExpr(
        "*",
        f"{_source_weight_expr(config.weights)} AS weight",
        f"source_size * {config.max_repeats} AS cap",
    )
    words_per_weight = 0.0
    while True:
        is_capped = f"cap <= weight * {literal(words_per_weight)}"
        remaining_budget = f"sum(source_size) * {literal(float(config.budget))} - sum(if({is_capped}, cap, 0))"
        uncapped_weight = f"sum(if({is_capped}, 0, weight))"
        (next_words_per_weight,) = weighted_sources.selectExpr(
            f"try_divide({remaining_budget}, {uncapped_weight})"
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return weighted_sources.withColumn(
        "target", expr(f"least(cap, weight * {literal(words_per_weight)})")
    )


def _source_weight_expr(weights: Mapping[str, float] | Sequence[float]) -> str:
    if isinstance(weights, Mapping):
        cases = (
            f"WHEN {literal(name)} THEN {literal(float(w))}"
            for name, w in weights.items()
        )
        return f"CASE source {' '.join(cases)} ELSE 0D END"
    return (
        f"{array(literal(float(weight)) for weight in weights)}[rank % {len(weights)}]"
    )
