import numpy as np
import pytest

from kneepoint.llm import cover_tree, queries
from kneepoint.llm.embedding_dedup import embedding_groups
from tests.llm.corpus import to_multiset, connected_component_ids


def clustered(size: int, seed: int = 0) -> np.ndarray:
    """Generate clustered unit vectors.

    About a third form one tight cluster. The rest are outliers or form looser clusters near the
    similarity threshold.
    """
    rng = np.random.default_rng(seed)
    cluster_ids = np.maximum(rng.integers(-3, 8, size), 0)
    noise = np.array([0.01, 0.05, 0.1, 0.15, 0.2, 0.3, 3, 3])[cluster_ids, None]
    points = rng.normal(size=(8, 8))[cluster_ids] + noise * rng.normal(size=(size, 8))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_cover_tree_satisfies_nesting_covering_and_separation():
    _, tree = cover_tree.build_cover_tree(clustered(400))
    for level in range(1, cover_tree.LEAF_LEVEL):
        nodes = tree.level(level)
        parents = tree.level(level - 1)
        assert set(parents.centres) <= set(nodes.centres)
        assert tree.radii(nodes).max() <= cover_tree.level_radius(level) + 1e-9
        siblings = tree.points[tree.children(parents.pick([0]), level)[0].centres]
        distances = cover_tree.cosine_to_distance(siblings @ siblings.T)[
            np.triu_indices(len(siblings), 1)
        ]
        assert (distances > cover_tree.level_radius(level)).all()


@pytest.mark.parametrize("min_cosine", [-0.5, 0.8, 0.98, 0.9999])
def test_traversal_yields_each_close_pair_once(min_cosine):
    left, right = (
        cover_tree.build_cover_tree(half)[1] for half in np.split(clustered(400), 2)
    )
    pair_counts = np.zeros((200, 200), int)
    num_node_pairs = 0
    for left_nodes, right_nodes, pair_mask in cover_tree.find_close_node_pairs(
        left, right, min_cosine
    ):
        expanded = pair_mask.repeat(left_nodes.sizes, axis=0).repeat(
            right_nodes.sizes, axis=1
        )
        pair_counts[np.ix_(left_nodes.members(), right_nodes.members())] += expanded
        num_node_pairs += pair_mask.sum()
    assert (pair_counts == (left.points @ right.points.T >= min_cosine)).all()
    assert num_node_pairs < pair_counts.sum() or min_cosine > 0.999


@pytest.mark.parametrize(("block_size", "grove_mb"), [(40, 0), (40, 0.02), (1024, 8)])
def test_groups_match_brute_force(spark, corpus, block_size, grove_mb):
    points = clustered(900).astype(np.float32)
    points[::9] = points[0]
    labels = np.arange(900) % 5 // 4
    ids = np.random.default_rng(1).permutation(900).tolist()
    folder = corpus(embeddings=list(zip(ids, points.tolist(), labels.tolist())))
    vectors_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    result_df = embedding_groups(vectors_df, 0.98, block_size, grove_mb)

    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    components = connected_component_ids(ids, np.argwhere(adjacency).tolist())
    expected = zip(ids, (adjacency.sum(axis=1) - 1).tolist(), components)
    assert to_multiset(result_df) == to_multiset(
        (*row, row[0] == row[2]) for row in expected
    )


def test_preserves_range_and_precision_of_double_vectors(spark):
    near, far = (
        [cosine, (1 - cosine**2) ** 0.5] for cosine in (0.98 + 1e-12, 0.98 - 1e-12)
    )
    rows = [(0, [1e300, 0.0], 1), (1, near, 1), (2, [1e-300, 0.0], 2), (3, far, 2)]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True), (3, 0, 3, True)]
    assert to_multiset(embedding_groups(vectors_df)) == to_multiset(expected)


def test_handles_invalid_vectors_and_edge_cases(spark, corpus):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1], 2),
        (23, [1, 1, 0], 1),
    ]
    rows += [
        (31, [1, 1], 1),
        (31, [1, 1], 1),
        (30, [3e38, 3e38], 1),
        (None, [1e-44, 1e-44], 1),
    ]
    rows += [(40, [0.0, -1], 1), (41, [-0.0, -2], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), *range(20, 24))]
    duplicates = [(31, 3, 30, False)] * 2 + [(30, 3, 30, True), (None, 3, 30, False)]
    expected = [*singletons, *duplicates, (40, 1, 40, True), (41, 1, 40, False)]
    assert to_multiset(
        queries.embedding_dedup(spark, corpus(embeddings=rows))
    ) == to_multiset(expected)
