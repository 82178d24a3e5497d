"""Tests for graph algorithms against reference breadth-first search and edge relaxation."""

import random
from collections import defaultdict

import pytest

from tests.support import to_multiset, make_df
from zonelevy.operators import graph


def make_edge_case_graph():
    """Return edges for a long chain, a layered DAG, a hub, cycles with and without exits, self-loops and duplicates."""
    chain = [(n + 1, n) for n in range(300)]
    layered_dag = [
        (400 + 2 * level + i, 398 + 2 * level + j)
        for level in range(1, 7)
        for i in (0, 1)
        for j in (0, 1)
    ]
    hub = [(n, 412) for n in range(500, 700)] + [(500, 150), (500, 150), (501, 501)]
    cycles = [
        (800, 801),
        (801, 802),
        (802, 800),
        (803, 800),
        (810, 811),
        (811, 812),
        (812, 810),
        (812, 3),
    ]
    rng = random.Random(3)
    random_edges = [
        (rng.randrange(900, 980), rng.randrange(900, 980)) for _ in range(90)
    ]
    return chain + layered_dag + hub + cycles + random_edges


def reference_hop_counts(source, edges, terminal_nodes=()):
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in () if node in terminal_nodes else adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


@pytest.mark.parametrize("nearest_only", [False, True])
def test_reachable_goals_returns_minimum_hop_counts(spark, nearest_only):
    edges = make_edge_case_graph()
    goals = {0, 200, 400, 401, 905, 910, 915}
    expected = []
    for node in {a for a, _ in edges} - goals:
        reached = sorted(
            (hops, goal)
            for goal, hops in reference_hop_counts(node, edges, goals).items()
            if goal in goals
        )
        expected += [
            (node, goal, hops) for hops, goal in reached[: 1 if nearest_only else None]
        ]
    input_dfs = make_df(spark, "a bigint, b bigint", edges), make_df(
        spark, "goal bigint", [(goal,) for goal in goals]
    )
    assert to_multiset(
        graph.reachable_goals(*input_dfs, nearest_only)
    ) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize("links_at_once", [0, graph.LINKS_AT_ONCE])
def test_connected_components_across_many_small_partitions(
    spark, monkeypatch, links_at_once
):
    monkeypatch.setattr(graph, "LINKS_AT_ONCE", links_at_once)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges = [(str(a), str(b)) for a, b in make_edge_case_graph() if a != b]
    undirected = edges + [(b, a) for a, b in edges]
    components = defaultdict(set)
    for node, component in graph.connected_components(
        make_df(session, "a string, b string", edges)
    ).collect():
        components[component].add(node)
    assert set(map(frozenset, components.values())) == {
        frozenset(reference_hop_counts(a, undirected)) for a, _ in edges
    }


def test_shortest_distances_match_reference_up_to_limit(spark, monkeypatch):
    monkeypatch.setattr(graph, "PASSES_PER_MERGE", 3)
    rng = random.Random(4)
    edges = [(a, b, rng.choice([0, 1, 3, 9])) for a, b in make_edge_case_graph()]
    sources = [(300, 2), (300, 1), (500, 0), (810, 5), (905, 0), (803, 99)]
    expected = {node: distance for node, distance in sources if distance <= 40}
    for a, b, length in edges * 60:
        if a in expected and expected[a] + length <= min(40, expected.get(b, 40)):
            expected[b] = expected[a] + length
    edges_df = make_df(spark, "a bigint, b bigint, length double", edges)
    result_df = graph.shortest_distances(
        edges_df, make_df(spark, "node bigint, distance double", sources), 40
    )
    assert dict(result_df.collect()) == expected


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames that the graph algorithms materialize during a test."""
    captured_dfs, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[-1],
    )
    return captured_dfs


def test_reachable_goals_does_not_rematerialize_resolved_paths(spark, written):
    edges = [(n + 1, n) for n in range(8)] + [(n, 0) for n in range(100, 1100)]
    result_df = graph.reachable_goals(
        make_df(spark, "a bigint, b bigint", edges),
        make_df(spark, "goal bigint", [(0,)]),
    )
    assert result_df.count() == len(edges)
    assert len(written) > 3 and sum(df.count() for df in written) < 1.1 * len(edges)


def test_shortest_distances_does_not_rematerialize_settled_nodes(spark, written):
    edges_df = make_df(
        spark, "a bigint, b bigint, length double", [(n, n + 1, 1) for n in range(9)]
    )
    sources_df = make_df(
        spark, "node bigint, distance double", [(n, 0) for n in (0, *range(100, 1100))]
    )
    assert graph.shortest_distances(edges_df, sources_df, 50).count() == 1010
    assert len(written) > 4 and sum(df.count() for df in written) < 1100
