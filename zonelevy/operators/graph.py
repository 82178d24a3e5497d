"""Graph algorithms over tables of edges from ``a`` to ``b``. Each iterates joins until convergence."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from zonelevy.functions.components import LINKS_AT_ONCE, make_link_contractor
from zonelevy.operators.relational import aggregate, skew_join, union_all
from zonelevy.session import materialize

HOPS_PER_PASS = 4
# Merge intermediate results after this many passes to keep the query plan of a long search small.
PASSES_PER_MERGE = 16
# Longer than any shortest path. Only step counts that keep doubling around a cycle reach it.
UNBOUNDED = 2**40


def connected_components(links: DataFrame, n_links: float = math.inf) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by one of its nodes. Edges are undirected.

    Each task contracts its edges locally, and the leaders of a node seen by several tasks are linked in the next pass.
    Leaders are chosen at random, so each pass removes a constant fraction of the nodes, even in long chains. Once the
    remaining edges fit in one chunk, a single pass finishes. Pass ``n_links`` to detect this from the first pass.
    """
    node_type = links.schema["a"].dataType.simpleString()
    passes = []
    while not passes or (
        n_links := passes[-1].selectExpr("sum(size(leaders) - 1)").first()[0]
    ):
        undirected = links.where("a <> b").selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        partitioned = (
            undirected.repartition(1)
            if 2 * n_links < LINKS_AT_ONCE
            else undirected.hint("rebalance", "a")
        )
        # Sort so that a retried task sees the same chunks, and picks the same leaders, as the original attempt.
        sorted_links = partitioned.sortWithinPartitions("a", "b")
        contracted = sorted_links.mapInArrow(
            make_link_contractor(len(passes)), f"node {node_type}, leader {node_type}"
        )
        passes.append(
            materialize(
                aggregate(
                    contracted, ["node"], "sort_array(collect_set(leader)) AS leaders"
                )
            )
        )
        links = (
            passes[-1]
            .selectExpr("leaders[0] AS a", "explode(leaders) AS b")
            .where("a <> b")
            .distinct()
        )

    components = passes.pop().selectExpr("node", "leaders[0] AS component")
    for previous_pass in reversed(passes):
        components = (
            previous_pass.selectExpr("node", "leaders[0] AS leader")
            .transform(
                skew_join,
                components.withColumnRenamed("node", "leader"),
                "leader",
                "left",
            )
            .selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components


def reachable_goals(
    links: DataFrame, goals: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Return each ``node``, every ``goal`` it can reach without passing another goal, and the minimum ``steps``.

    With ``nearest_only``, keep only the closest goal per node, breaking ties by the lowest goal. Pointer jumping skips
    nodes with one outgoing edge, halving every chain in each pass. Forks only propagate the goals they have found, so
    the edge count never grows. A node with no pending paths that lies on no other pending path leaves the working
    set, so one deep lineage does not cause all the shallow ones to be rewritten.
    """
    links = skew_join(
        links.where("a <> b").distinct(), goals.selectExpr("goal AS a"), "a", "anti"
    )
    forks = (
        aggregate(links, ["a AS b"], "count(*) AS ways")
        .where("ways > 1")
        .selectExpr("b", "'fork' AS kind")
    )
    node_kinds = forks.union(goals.selectExpr("goal AS b", "'goal' AS kind").distinct())
    initial_paths = skew_join(links, node_kinds, "b", "left").fillna("chain", ["kind"])
    paths = materialize(
        initial_paths.selectExpr("a", "b", "1L AS steps", "kind", "true AS new")
    )
    finalized = []
    while not paths.where("new AND kind = 'goal'").isEmpty():
        pending = paths.where("kind <> 'goal'").selectExpr(
            "a AS start", "b AS a", "steps AS so_far", "kind AS via"
        )
        extended = (
            skew_join(pending, paths, "a")
            .where(
                f"(via = 'chain' OR kind = 'goal') AND start <> b AND so_far + steps < {UNBOUNDED}"
            )
            .selectExpr(
                "start AS a", "b", "so_far + steps AS steps", "kind", "true AS new"
            )
        )
        goal_paths = paths.where("kind = 'goal'")
        active_nodes = pending.selectExpr("explode(array(start, a)) AS a").distinct()
        finalized.append(skew_join(goal_paths, active_nodes, "a", "anti"))
        # Drop paths to forks that have finished their search, as all their goals have just been propagated.
        pending_sources = pending.selectExpr("start AS b").distinct()
        fork_paths = skew_join(
            paths.where("kind = 'fork'"), pending_sources, "b", "semi"
        )
        retained = (
            skew_join(goal_paths, active_nodes, "a", "semi")
            .unionByName(fork_paths)
            .withColumn("new", lit(False))
        )
        group_keys = [
            "a",
            "kind",
            "if(kind = 'goal', NULL, b)" if nearest_only else "b",
        ]
        shortest = aggregate(
            retained.unionByName(extended),
            group_keys,
            "min(struct(steps, b, new)) AS best",
        )
        paths = materialize(
            shortest.selectExpr("a", "best.b", "best.steps", "kind", "best.new")
        )
    goal_paths = union_all([*finalized, paths.where("kind = 'goal'")])
    return goal_paths.selectExpr("a AS node", "b AS goal", "int(steps) AS steps")


def shortest_distances(
    links: DataFrame, sources: DataFrame, max_distance: float
) -> DataFrame:
    """Return the shortest ``distance`` to each ``node`` within ``max_distance``, with edges weighted by ``length``.

    ``sources`` holds the start nodes and their initial distances. Only nodes whose distance improved are materialized
    and expanded further.
    """
    # Zero-length self-loops keep a node in the frontier across consecutive hops.
    self_loops = links.selectExpr("b AS a", "b", "0D AS length")
    links = materialize(
        aggregate(
            links.unionByName(self_loops), ["a AS node", "b"], "min(length) AS length"
        )
    )
    sources_in_range = sources.where(f"distance <= {max_distance}D")

    def merge_distances(*dfs: DataFrame) -> DataFrame:
        return aggregate(union_all(dfs), ["node"], "min(distance) AS distance")

    passes = [frontier := materialize(merge_distances(sources_in_range))]
    while not frontier.isEmpty():
        for _ in range(HOPS_PER_PASS):
            hops = skew_join(frontier, links, "node").where(
                f"distance + length <= {max_distance}D"
            )
            frontier = aggregate(
                hops, ["b AS node"], "min(distance + length) AS distance"
            )
        if len(passes) >= PASSES_PER_MERGE:
            passes = [materialize(merge_distances(*passes))]
        visited = union_all(passes).selectExpr("node AS reached", "distance AS before")
        frontier = materialize(
            frontier.join(
                visited, expr("node = reached AND before <= distance"), "anti"
            )
        )
        passes.append(frontier)
    return merge_distances(*passes)
