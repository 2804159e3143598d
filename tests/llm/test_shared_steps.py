import random

from pyspark.sql.functions import desc

from kneepoint.llm.components import find_component_roots
from kneepoint.llm.frames import (
    bounded_sample,
    broadcast_if_few,
    with_row_index,
    drop_repeated_keys,
)
from tests.llm.corpus import to_multiset, connected_component_ids


def test_connected_components_of_shuffled_chain_star_and_isolated_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, n) for n in range(100, 199)],
        (70, 70),
        (71, 72),
    ] * 2
    actual = find_component_roots(spark.createDataFrame(edges, "node long, root long"))
    roots = connected_component_ids(list(range(200)), edges)
    assert to_multiset(actual) == to_multiset(
        (node, root) for node, root in enumerate(roots) if node != root
    )


def test_row_index_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual = with_row_index(session.range(500), [desc("id")], "place")
    assert to_multiset(actual) == to_multiset((n, 499 - n) for n in range(500))


def test_drop_repeated_keys_keeps_only_keys_that_occur_once(spark):
    df = spark.range(100).selectExpr("least(id, 2) AS key", "id")
    assert to_multiset(drop_repeated_keys(df, ["key"])) == to_multiset([(0,), (1,)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        to_multiset(bounded_sample(spark.range(0, 999, 1, n), ["id"], 50))
        for n in (1, 7)
    )
    assert first == second
    assert 35 <= len(first) <= 50


def test_broadcasts_only_within_row_limit(spark):
    def get_join_plan(max_rows: int) -> str:
        joined_df = spark.range(9).join(
            broadcast_if_few(spark.range(5), max_rows), "id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "Broadcast" in get_join_plan(5)
    assert "Broadcast" not in get_join_plan(4)
