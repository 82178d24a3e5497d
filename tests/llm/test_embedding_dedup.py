import numpy as np
import pytest

from tests.llm.corpus import brute_force_components, last_if_null
from tests.support import make_df
from zonelevy.llm import embedding_dedup
from zonelevy.llm.cover_tree import build_cover_tree, find_linked_node_pairs
from zonelevy.llm.embedding_dedup import find_similar_vectors


def make_clustered_vectors(seed: int, n_vectors: int, dimension: int) -> np.ndarray:
    """Generate unit vectors around a few cluster centres, ranging from exact duplicates to outliers."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, dimension))[rng.integers(0, 12, n_vectors)]
    vectors += rng.normal(size=vectors.shape) * rng.choice(
        [0, 1e-9, 0.01, 0.25, 0.25, 2], (n_vectors, 1)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def get_node_members(tree, node: int) -> np.ndarray:
    return tree.order[tree.start[node] : tree.start[node] + tree.count[node]]


@pytest.mark.parametrize("dimension", [2, 5, 64])
def test_cover_tree_levels_are_nested_with_halving_radii(dimension):
    vectors = make_clustered_vectors(1, 1500, dimension)
    tree = build_cover_tree(vectors)
    for node in np.flatnonzero(tree.count > 1):
        members, children = get_node_members(tree, node), tree.child[node] + np.arange(
            tree.n_children[node]
        )
        assert (
            np.linalg.norm(vectors[members] - vectors[members[0]], axis=1).max()
            <= tree.radius[node]
        )
        assert (
            np.concatenate(
                [get_node_members(tree, child) for child in children]
            ).tolist()
            == members.tolist()
        )
        assert (
            tree.radius[children].max()
            <= 2 ** np.floor(np.log2(tree.radius[node])) + 1e-5
        )


@pytest.mark.parametrize("dimension", [2, 5, 64])
def test_traversal_yields_each_similar_pair_once(dimension):
    left_vectors, right_vectors = np.split(
        make_clustered_vectors(2, 1400, dimension), 2
    )
    left_tree = build_cover_tree(left_vectors)
    right_tree = build_cover_tree(right_vectors)
    pair_counts = np.zeros((700, 700), int)
    for batch in find_linked_node_pairs(
        left_tree, left_vectors, right_tree, right_vectors, 0.95
    ):
        for a, b in zip(*batch):
            pair_counts[
                np.ix_(get_node_members(left_tree, a), get_node_members(right_tree, b))
            ] += 1
    assert (pair_counts == (left_vectors @ right_vectors.T >= 0.95)).all()


def test_links_and_components_match_brute_force(spark, monkeypatch):
    dense_cluster = (
        np.ones((250, 4)) + np.random.default_rng(0).normal(size=(250, 4)) * 1e-4
    )
    vectors = [
        *make_clustered_vectors(3, 450, 4).tolist(),
        *dense_cluster.tolist(),
        [1e300] * 4,
        [1e-300] * 4,
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [1.0, np.nan, 1.0, 1.0],
        [-np.inf] * 4,
        [1.0] * 3,
    ]
    rows = [
        (5000 - i, vector)
        for i, vector in enumerate(vectors + invalid_vectors + invalid_vectors[:-1])
    ]
    rows += [rows[0], (None, vectors[1]), (None, None)]
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<double>", rows
    ).selectExpr("*", "1 AS point", "2 AS group_key")

    descend_results = []
    descend = embedding_dedup._descend
    monkeypatch.setattr(
        embedding_dedup,
        "_descend",
        lambda *args: descend_results.append(descend(*args)) or descend_results[0],
    )
    actual = find_similar_vectors(embeddings_df, cell_values=4 * 60).collect()
    assert len(actual) == len(rows) and {
        (row.point, row.group_key) for row in actual
    } == {(1, 2)}

    unit_vectors = np.zeros((len(actual), 4))
    for unit_vector, row in zip(unit_vectors, actual):
        vector = np.array(row.embedding or [], float)
        if len(vector) == 4 and np.isfinite(vector).all() and vector.any():
            unit_vector[:] = vector / np.abs(vector).max()
            unit_vector /= np.linalg.norm(unit_vector)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    labels = brute_force_components(len(actual), lambda a, b: adjacency[a, b])
    for row, row_links, label in zip(actual, adjacency, labels):
        min_id = min(
            (
                other.vec_id
                for other, other_label in zip(actual, labels)
                if other_label == label
            ),
            key=last_if_null,
        )
        assert row.group == (row_links.sum(), min_id, row.vec_id == min_id)

    points_df, pairs_df = descend_results[0]
    n_cells = points_df.select("node").distinct().count()
    assert pairs_df.count() < n_cells * (n_cells + 1) / 2


def spy_on_function(monkeypatch, name: str) -> list:
    """Patch an ``embedding_dedup`` function and return a list that records its return values."""
    results = []
    original = getattr(embedding_dedup, name)
    monkeypatch.setattr(
        embedding_dedup,
        name,
        lambda *args: results.append(original(*args)) or results[-1],
    )
    return results


def link_counts(
    spark, vectors: np.ndarray, threshold: float, vectors_per_cell: int
) -> list[int]:
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<double>", list(enumerate(vectors.tolist()))
    )
    result_df = find_similar_vectors(
        embeddings_df, threshold, cell_values=vectors_per_cell * vectors.shape[1]
    )
    return [
        n_links
        for _, n_links in sorted(result_df.select("vec_id", "group.n_links").collect())
    ]


def test_distributed_levels_are_nested_with_halving_radii(spark, monkeypatch):
    # Skew the points towards one end of the arc to produce oversized balls at many tree levels.
    angles = 3 * np.random.default_rng(5).uniform(size=900) ** 2
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    threshold = 0.9999
    ball_dfs = spy_on_function(monkeypatch, "_balls")
    block_pair_dfs = spy_on_function(monkeypatch, "_block_pairs")
    assert (
        link_counts(spark, vectors, threshold, 40)
        == ((vectors @ vectors.T >= threshold).sum(axis=1) - 1).tolist()
    )

    nodes = {
        ball.node: (parent, ball) for df in ball_dfs for parent, ball in df.collect()
    }
    balls = {name: ball for name, (_, ball) in nodes.items() if "~" not in name}
    parents, depths = {}, {"2:": 0}
    for name in list(balls)[1:]:
        parent = nodes[name][0]
        while parent not in balls:
            parent = nodes[parent][0]
        parents[name], depths[name] = parent, depths[parent] + 1
        assert (
            balls[name].radius
            <= 2 ** np.ceil(np.log2(balls[parent].radius)) / 2
            <= 2 / 2 ** depths[name]
        )
    assert max(depths.values()) >= 4
    for parent in set(parents.values()) - {"2:"}:
        assert balls[parent].centre in {
            balls[name].centre for name in parents if parents[name] == parent
        }

    pairs = block_pair_dfs[0].collect()
    assert len(
        {(tuple(blocks), cell) for blocks, *cells in pairs for cell in cells}
    ) < len(pairs)


def test_collinear_vectors_are_partitioned_into_cells(spark):
    collinear = np.outer(np.arange(1, 201), [1.0, 0.0])
    angles = np.linspace(0.2, 0.45, 12)
    vectors = np.vstack([collinear, np.column_stack([np.cos(angles), np.sin(angles)])])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        link_counts(spark, vectors, 0.95, 40)
        == ((unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1).tolist()
    )
