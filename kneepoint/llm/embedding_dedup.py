"""Find near-duplicate embeddings with an exact cosine similarity join over cover trees.

Identical vectors are deduplicated into one point. The points of each label are partitioned into
*cells*: the dense nodes of a cover tree, plus its root for the remaining points. Cells are
hash-partitioned into blocks of bounded size, each with its own cover tree. Spark prunes cell pairs
by their radii. Trees are shuffled in *forests* (the ``grove`` column), so a task that receives two
forests amortizes the transfer over many tree pairs. Each task returns neighbour counts and a
spanning forest. Vectors are stored and shuffled in their input precision, and are converted to
double-precision unit vectors only for comparison.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    expr,
    first,
    monotonically_increasing_id,
)

from kneepoint.execution import materialize, without_broadcast
from kneepoint.functions.sql import let, literal
from kneepoint.llm import cover_tree
from kneepoint.llm.arrays import lengths_to_offsets
from kneepoint.llm.components import UnionFind, with_component_ids
from kneepoint.operators.skew import break_partitioning

# Points sampled per label to choose the cells. This affects performance only, not the result.
_SAMPLE_SIZE = 1024
_SAMPLES_PER_CELL = 16
_BALL_TYPE = pa.struct({"centre": pa.list_(pa.float64()), "radius": pa.float64()})
_TREE_SCHEMA = (
    "struct<nodes array<long>, copies array<long>, components {}, entries array<byte>>"
)

# Rows join to their point on a 96-bit hash of label and vector, so the join shuffles no vectors.
_POINT_KEY = ["digest", "checksum"]


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    block_size: int = 1024,
    grove_mb: float = 8,
) -> DataFrame:
    """Link same-label rows (``vec_id``, ``embedding``, ``label``) with cosine >= ``min_cosine``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is
    its own). The result is exact and does not depend on ``block_size`` (points per tree) or
    ``grove_mb`` (forest size). When nothing can be pruned, doubling the forest size halves the
    shuffle volume.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different lengths are never linked. Duplicate rows are linked
    to each other, and a row with a null id is linked like any other but is never kept. Other
    columns are ignored, and empty input returns no rows.
    """
    rows = _prepare_vectors(embeddings)
    points = rows.groupBy(*_POINT_KEY).agg(
        first("space").alias("space"),
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("smallest_id"),
    )
    points = points.filter("vector IS NOT NULL")
    points = materialize(points.withColumn("node", monotonically_increasing_id()))
    traverse = partial(_traverse_tree_pairs, min_cosine=min_cosine)
    forest_pairs = _build_forest_pairs(points, min_cosine, block_size, grove_mb)
    links = materialize(
        forest_pairs.mapInArrow(traverse, "node long, root long, close long")
    )
    link_counts = links.groupBy("node").agg(expr("sum(close) - 1 AS n_links"))
    components = with_component_ids(
        points.select("node", "smallest_id").join(link_counts, "node"), links
    )
    point_components = points.select(*_POINT_KEY, "node").join(components, "node")
    return (
        rows.join(point_components, _POINT_KEY, "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "if(node IS NULL, vec_id, component_id) AS component_id",
        )
        .withColumn("kept", expr("(vec_id = component_id) IS TRUE"))
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each row's point key, ``space`` (label and dimension) and ``vector`` (null if invalid)."""
    is_float32 = ("embedding", "array<float>") in embeddings.dtypes
    vector = "embedding" if is_float32 else "cast(embedding AS array<double>)"
    # Spark orders NaN above all numbers; array_contains returns null if it finds a null but no match.
    max_abs = "greatest(abs(array_max(vector)), abs(array_min(vector)))"
    has_no_missing = "array_contains(vector, float('nan')) IS FALSE"
    is_valid = f"label IS NOT NULL AND {has_no_missing} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    return (
        embeddings.selectExpr("vec_id", "label", f"{vector} AS vector")
        .selectExpr(
            "vec_id",
            "struct(label, array_size(vector) AS length) AS space",
            f"if({is_valid}, vector, NULL) AS vector",
        )
        .selectExpr(
            "*", "xxhash64(space, vector) AS digest", "hash(space, vector) AS checksum"
        )
    )


def _normalize_vector(vector: str) -> str:
    """Build SQL to L2-normalize a vector. Max-abs scaling first avoids overflow and underflow."""
    scale = f"double(greatest(abs(array_max({vector})), abs(array_min({vector}))))"
    normalized = f"""aggregate({vector}, 0D, (total, x) -> total + pow(x / scale, 2),
        total -> transform({vector}, x -> x / scale / sqrt(total)))"""
    return let("scale", scale, normalized)


def _normalize_flat_vectors(flat_values: pa.Array, n_vectors: int) -> np.ndarray:
    """L2-normalize ``n_vectors`` vectors stored in a flat array, like :func:`_normalize_vector`."""
    vectors = flat_values.to_numpy().astype(np.float64).reshape(n_vectors, -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_forest_pairs(
    points: DataFrame, min_cosine: float, block_size: int, grove_mb: float
) -> DataFrame:
    """Pair forests whose cells may contain similar points. Self-pairs have null ``other_trees``."""
    assigned_points = _assign_cells(points, block_size)
    tree_schema = _TREE_SCHEMA.format(points.schema["vector"].dataType.simpleString())
    blocks_per_forest = (
        f"greatest({int(grove_mb * 2**20)} div (8 * space.length * {block_size}L), 1)"
    )
    cells = materialize(
        assigned_points.groupBy("space", "ball")
        .agg(expr(f"int(ceil(count(*) / {block_size})) AS blocks"))
        .withColumn("groves", expr(f"int(ceil(blocks / {blocks_per_forest}))"))
        .withColumn("cell", monotonically_increasing_id())
    )
    forests = materialize(
        assigned_points.join(cells, ["space", "ball"])
        .withColumn("block", expr("pmod(hash(node), blocks)"))
        .selectExpr(
            "cell", "block % groves AS grove", "block", "node", "copies", "vector"
        )
        .groupBy("cell", "grove")
        .applyInArrow(
            _build_forest, f"cell long, grove int, trees array<{tree_schema}>"
        )
    )
    max_distance = literal(
        float(cover_tree.cosine_to_distance(min_cosine)) + cover_tree.MARGIN
    )
    lower_bound = f"{_euclidean_distance('a.ball.centre', 'b.ball.centre')} - a.ball.radius - b.ball.radius"
    cell_pairs = cells.alias("a").join(cells.alias("b"), "space")
    cell_pairs = cell_pairs.filter(
        f"a.cell <= b.cell AND coalesce({lower_bound}, 0) <= {max_distance}"
    )
    forest_cell_pairs = cell_pairs.selectExpr(
        "a.cell",
        "explode(sequence(0, a.groves - 1)) AS grove",
        "b.cell AS other_cell",
        "b.groves",
    )
    forest_pairs = break_partitioning(forest_cell_pairs).selectExpr(
        "*",
        "explode(sequence(if(cell = other_cell, grove, 0), groves - 1)) AS other_grove",
    )
    other_forests = forests.toDF("other_cell", "other_grove", "other_trees")
    return (
        forest_pairs.filter("cell <> other_cell OR grove <> other_grove")
        .join(without_broadcast(forests), ["cell", "grove"])
        .join(without_broadcast(other_forests), ["other_cell", "other_grove"])
        .select("trees", "other_trees")
        .unionByName(forests.select("trees"), allowMissingColumns=True)
    )


def _assign_cells(points: DataFrame, block_size: int) -> DataFrame:
    """Assign each point to the smallest dense ``ball`` containing it, or the root (empty centre)."""

    @arrow_udf("array<struct<centre array<double>, radius double>>")
    def dense_balls_udf(samples: pa.Array) -> pa.Array:
        return pa.array(
            [_find_dense_balls(row.values, block_size) for row in samples],
            pa.list_(_BALL_TYPE),
        )

    samples = (
        points.groupBy("space", expr(f"pmod(hash(node), {_SAMPLE_SIZE})"))
        .agg(expr("min_by(node, xxhash64(node)) AS node"), expr("count(*) AS points"))
        .join(points.select("node", "vector"), "node")
        .selectExpr("space", "struct(vector, points) AS scout")
    )
    balls_by_space = (
        samples.groupBy("space")
        .agg(
            collect_list("scout").alias("scouts"), F.sum("scout.points").alias("points")
        )
        .filter(f"points > {block_size}")
        .select("space", dense_balls_udf("scouts").alias("balls"))
    )
    enclosing_balls = f"filter(balls, ball -> {_euclidean_distance('unit', 'ball.centre')} <= ball.radius)"
    smallest_ball = f"if(size(balls) > 0, get({let('unit', _normalize_vector('vector'), enclosing_balls)}, 0), NULL)"
    root_ball = "struct(cast(array() AS array<double>) AS centre, 2D AS radius)"
    return points.join(materialize(balls_by_space), "space", "left").selectExpr(
        "space",
        "node",
        "copies",
        "vector",
        f"coalesce({smallest_ball}, {root_ball}) AS ball",
    )


def _euclidean_distance(left: str, right: str) -> str:
    squared_diffs = f"zip_with({left}, {right}, (x, y) -> (x - y) * (x - y))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"


def _find_dense_balls(samples: pa.StructArray, block_size: int) -> list[dict]:
    """Return nodes with at least half a block of points outside dense descendants, smallest first."""
    order, tree = cover_tree.build_cover_tree(
        _normalize_flat_vectors(samples.field("vector").flatten(), len(samples))
    )
    weights = samples.field("points").to_numpy()[order]
    balls = []
    for level in reversed(range(1, cover_tree.LEAF_LEVEL)):
        nodes = tree.level(level)
        has_enough_samples = nodes.fold(np.add, np.sign(weights)) >= _SAMPLES_PER_CELL
        dense_nodes = nodes.pick(
            has_enough_samples & (2 * nodes.fold(np.add, weights) >= block_size)
        )
        weights[dense_nodes.members()] = 0
        radius = cover_tree.level_radius(level)
        balls += [
            {"centre": centre, "radius": radius}
            for centre in tree.points[dense_nodes.centres]
        ]
    return balls


def _build_forest(grove: pa.Table) -> pa.Table:
    block_ids = grove["block"].to_numpy()
    trees = [
        _build_tree_struct(grove.filter(block_ids == block_id))
        for block_id in np.unique(block_ids)
    ]
    trees_column = pa.ListArray.from_arrays([0, len(trees)], pa.concat_arrays(trees))
    return grove.select(["cell", "grove"])[:1].append_column("trees", trees_column)


def _build_tree_struct(block: pa.Table) -> pa.StructArray:
    """Build a block's cover tree as a :data:`_TREE_SCHEMA` struct, with points in depth-first order."""
    vectors = block["vector"].combine_chunks()
    order, tree = cover_tree.build_cover_tree(
        _normalize_flat_vectors(vectors.flatten(), len(block))
    )
    node_ids, row_counts = (
        block[name].to_numpy()[order] for name in ("node", "copies")
    )
    columns = [node_ids, row_counts, vectors.take(order).flatten(), tree.entry_levels]
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays([0, len(column)], column) for column in columns],
        ["nodes", "copies", "components", "entries"],
    )


def _traverse_tree_pairs(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["trees"], batch["other_trees"]):
            blocks = [
                tree for forest in (left, right) if forest.is_valid for tree in forest
            ]
            left_ids = range(len(left))
            right_ids = range(len(left), len(blocks))
            tree_pairs = (
                product(left_ids, right_ids)
                if right_ids
                else combinations_with_replacement(left_ids, 2)
            )
            yield _find_links(blocks, tree_pairs, min_cosine)


def _find_links(
    blocks: list[pa.StructScalar],
    tree_pairs: Iterable[tuple[int, int]],
    min_cosine: float,
) -> pa.RecordBatch:
    """Return each matched point's count of ``close`` rows in the paired trees, and its union-find root."""
    entry_levels = [block["entries"].values.to_numpy() for block in blocks]
    trees = [
        cover_tree.CoverTree(
            _normalize_flat_vectors(block["components"].values, len(levels)), levels
        )
        for block, levels in zip(blocks, entry_levels)
    ]
    node_ids, row_counts = (
        np.concatenate([block[name].values.to_numpy() for block in blocks])
        for name in ("nodes", "copies")
    )
    offsets = lengths_to_offsets(list(map(len, entry_levels)))
    neighbour_counts = np.zeros(len(node_ids), np.int64)
    union_find = UnionFind(len(node_ids))

    def record_matches(
        source: cover_tree.Nodes, target: cover_tree.Nodes, adjacency: np.ndarray
    ) -> None:
        match_counts = adjacency @ target.fold(np.add, row_counts[target.members()])
        linked = source.pick(match_counts > 0)
        neighbour_counts[linked.members()] += np.repeat(
            match_counts[match_counts > 0], linked.sizes
        )
        union_find.link(linked.members(), np.repeat(linked.centres, linked.sizes))

    for a, b in tree_pairs:
        for left, right, adjacency in cover_tree.find_close_node_pairs(
            trees[a], trees[b], min_cosine
        ):
            left = left._replace(centres=left.centres + offsets[a])
            right = right._replace(centres=right.centres + offsets[b])
            left_idx, right_idx = np.nonzero(adjacency)
            union_find.link(left.centres[left_idx], right.centres[right_idx])
            record_matches(left, right, adjacency)
            if a != b:
                record_matches(right, left, adjacency.T)
    links = pa.record_batch(
        {
            "node": node_ids,
            "root": node_ids[union_find.roots],
            "close": neighbour_counts,
        }
    )
    return links.filter(neighbour_counts > 0)
