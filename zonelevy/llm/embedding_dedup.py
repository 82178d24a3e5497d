"""Exact near-duplicate detection for embeddings, using dual-tree traversal of a cover tree.

The upper levels of the tree are built in Spark, with one DataFrame per pass. Each oversized ball is split into child
balls of half its level's radius, one of which reuses the parent's centre, until every node is a *cell* that fits in one
task. Node *pairs* are traversed with joins and pruned when their covering radii rule out a link. The radii keep halving
within each cell, and tasks finish the traversal locally for the remaining cell pairs.

In high dimensions, a ball has more children than one pass can sample. Uncovered vectors go to an *overflow* node
(marked ``_OUTSKIRTS``) of the nearest new centre, and the next pass covers them with balls of the same level. The
nesting and covering invariants therefore hold, but a centre is only guaranteed to be separated from centres sampled
with it or along its path from the root.

In both the distributed and local phases, a node pair entirely within the threshold is counted from its weights without
enumerating point pairs, so duplicates and tight clusters of any size take linear time. Pruning depends on the intrinsic
dimension of the data: for vectors spread uniformly over many dimensions, no bound applies and the matrix products
remain quadratic.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    struct,
    xxhash64,
)

from zonelevy.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    LinkCounter,
    build_cover_tree,
    cosine_to_distance,
    find_linked_node_pairs,
)
from zonelevy.llm.frames import (
    arrow_schema,
    join_results,
    with_row_number,
    record_batch,
)
from zonelevy.llm.ragged import Ragged
from zonelevy.operators.graph import connected_components
from zonelevy.operators.relational import aggregate, skew_join, union_all
from zonelevy.session import materialize

# Maximum number of vector elements per cell (4 MB), regardless of dimension.
CELL_VALUES = 2**19
# Maximum cells per block. A task handles all pairs between two blocks, so a cell is shuffled once for several pairs.
CELLS_PER_BLOCK = 8
_SAMPLES_PER_PASS = 16
# Vectors within this distance differ only by rounding error, so a smaller radius cannot separate them.
_ROUNDING = 1e-12
# A node ID consists of the pass number, one of these type markers, and the centre's point ID.
_BALL, _OUTSKIRTS = ":", "~"
_POINT_DIGITS = 32
# A point is a distinct vector with its row count, its path from the root, and its distance to the last node's centre.
# Its level is that ball's maximum radius or, in an overflow node, the radius of the ball that will cover it.
_POINTS_SCHEMA = "point string, weight long, vector binary, path array<string>, distance double, level double"
_MATCHES_SCHEMA = "point string, weight long, leader string"
_TREE_SCHEMA = ", ".join(
    f"`{name}` array<{'double' if name == 'radius' else 'long'}>"
    for name in CoverTree._fields
)
_CELL_SCHEMA = f"node string, points array<string>, weights array<long>, vectors binary, {_TREE_SCHEMA}"


def _unpack_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary vectors of equal dimension into a matrix with one row per vector."""
    column = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return Ragged.of_bytes(column, np.float64).values.reshape(len(vectors), -1)


def _normalize_vectors(embeddings: pa.Array) -> pa.Array:
    """L2-normalize finite, nonzero vectors without overflow and encode them as binary."""
    offsets = embeddings.offsets.to_numpy().astype(np.int64)
    rows = Ragged(
        embeddings.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
    )
    scaled = (
        rows.values
        / np.maximum.reduceat(np.abs(rows.values), rows.bounds[:-1])[rows.owners]
    )
    return rows.holding(
        scaled / np.sqrt(rows.holding(scaled**2).sums())[rows.owners]
    ).to_binary()


def _euclidean_distances(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    ours = Ragged.of_bytes(ours, np.float64)
    theirs = Ragged.of_bytes(theirs, np.float64)
    return pa.array(np.sqrt(ours.holding((ours.values - theirs.values) ** 2).sums()))


def _select_centres(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Greedily select centres that are more than ``radius`` apart and return their indices."""
    selected = [0]
    for index in range(1, len(vectors)):
        if np.linalg.norm(vectors[selected] - vectors[index], axis=1).min() > radius:
            selected.append(index)
    return np.array(selected)


def _split_oversized_nodes(
    points: DataFrame, oversized_nodes: DataFrame, depth: int
) -> DataFrame:
    """Assign each point in an oversized node to the nearest child ball, or to its overflow node if uncovered."""
    schema = arrow_schema(_POINTS_SCHEMA)
    members = skew_join(points, oversized_nodes, "node").withColumn(
        "lot", xxhash64("point", lit(depth))
    )
    # Reserve the first sampling bucket for the parent's centre to preserve the nesting invariant.
    bucket = f"if(endswith(node, point), -1, pmod(lot, least(2 * n_tasks, {_SAMPLES_PER_PASS}))) AS urn"
    sampled = aggregate(
        members,
        ["node", "n_tasks", "next_level", bucket],
        "min_by((point, vector), lot) AS centre",
    )
    task_expr = "explode(sequence(0, n_tasks - 1)) AS task"
    centres = sampled.selectExpr(
        "node AS parent", task_expr, "urn", "next_level", "centre.*"
    )

    def assign_to_children(group, candidates):
        if not len(group):
            return schema.empty_table()
        candidates = candidates.sort_by("urn")
        level = candidates["next_level"][0].as_py()
        ids = candidates["point"].to_pylist()
        # Use one of the node's vectors as the origin so that small differences are not lost to rounding.
        origin = _unpack_matrix(candidates["vector"])[0]
        vectors = _unpack_matrix(group["vector"]) - origin
        centre_vecs = _unpack_matrix(candidates["vector"]) - origin
        if level > _ROUNDING:
            selected = _select_centres(centre_vecs, level)
            distances = np.array(
                [
                    np.linalg.norm(vectors - centre, axis=1)
                    for centre in centre_vecs[selected]
                ]
            )
            nearest, covered = (
                selected[distances.argmin(axis=0)],
                distances.min(axis=0) <= level,
            )
        else:
            hash_buckets = pa.array(
                group["lot"].to_numpy() % len(candidates), pa.int32()
            )
            nearest = pc.coalesce(
                pc.index_in(group["point"], candidates["point"]), hash_buckets
            ).to_numpy()
            covered = np.ones(len(group), bool)
        nodes = (
            f"{depth}{_BALL if inside else _OUTSKIRTS}{ids[child]}"
            for child, inside in zip(nearest, covered)
        )
        columns = {
            name: group[name].combine_chunks() for name in ("point", "weight", "vector")
        }
        columns["path"] = [
            [*path, node] for path, node in zip(group["path"].to_pylist(), nodes)
        ]
        columns |= {
            "distance": np.linalg.norm(vectors - centre_vecs[nearest], axis=1),
            "level": np.full(len(group), level),
        }
        return pa.Table.from_batches([record_batch(columns, schema)])

    salted = members.selectExpr(
        "node",
        "pmod(hash(point), n_tasks) AS task",
        "point",
        "weight",
        "vector",
        "path",
        "lot",
    )
    return (
        salted.groupBy("node", "task")
        .cogroup(centres.groupBy("parent", "task"))
        .applyInArrow(assign_to_children, _POINTS_SCHEMA)
    )


def _balls(points: DataFrame, cell_values: int) -> DataFrame:
    """Summarize each current node as ``parent`` and ``ball``, setting ``crowded`` if it needs more than one task."""
    capacity = f"greatest({8 * cell_values} DIV max(length(vector)), 1)"
    agg_exprs = (
        f"int(ceil(count(*) / {capacity})) AS n_tasks",
        "sum(weight) AS weight",
        "max(distance) AS radius",
    )
    group_keys = [
        "node",
        "try_element_at(path, -2) AS parent",
        f"right(node, {_POINT_DIGITS}) AS centre",
        "level",
    ]
    nodes = aggregate(points, group_keys, *agg_exprs)
    centres = points.where("endswith(node, point)").selectExpr(
        "point AS centre", "vector"
    )
    # Skip levels that would not split the ball.
    child_level = f"least(level / 2, pow(2, floor(log2(greatest(radius * {1 - DISTANCE_TOLERANCE}D, {_ROUNDING}D)))))"
    next_level = (
        f"if(contains(node, '{_OUTSKIRTS}'), level, {child_level}) AS next_level"
    )
    ball_expr = f"struct(node, n_tasks, n_tasks > 1 AS crowded, weight, radius, {next_level}, centre, vector) AS ball"
    return materialize(
        nodes.join(centres, "centre", "left").selectExpr("parent", ball_expr)
    )


def _child_pairs(pairs: DataFrame, children: DataFrame, reach: float) -> DataFrame:
    """Expand node pairs into candidate child pairs, setting ``linked`` if a pair is entirely within ``reach``."""
    # A cell paired with an oversized node is treated as its own child.
    cells = (
        pairs.selectExpr("explode(array(a, b)) AS ball")
        .where("NOT ball.crowded")
        .select("ball.node", "ball")
    )
    children = children.union(cells.dropDuplicates(["node"]))
    expanded = (
        pairs.selectExpr("a.node AS parent", "b.node AS other")
        .transform(skew_join, children.toDF("parent", "a"), "parent")
        .transform(skew_join, children.toDF("other", "b"), "other")
        .where("parent <> other OR a.node <= b.node")
        .withColumn(
            "apart", arrow_udf(_euclidean_distances, "double")("a.vector", "b.vector")
        )
    )
    candidates = expanded.where(
        f"apart - a.radius - b.radius <= {reach + DISTANCE_TOLERANCE}D"
    )
    return materialize(
        candidates.selectExpr(
            "a",
            "b",
            f"apart + a.radius + b.radius < {reach - DISTANCE_TOLERANCE}D AS linked",
        )
    )


def _descend(
    points: DataFrame, reach: float, cell_values: int
) -> tuple[DataFrame, DataFrame]:
    """Build the upper tree levels. Return the points with their final ``node``, and the terminal node pairs."""
    leaf_points, terminal_pairs, pairs = [], [], None
    while True:
        points = points.withColumn("node", element_at("path", -1))
        balls = _balls(points, cell_values)
        root_pairs = balls.selectExpr("ball AS a", "ball AS b", "false AS linked")
        pairs = root_pairs if pairs is None else _child_pairs(pairs, balls, reach)
        needs_split = expr("NOT linked AND (a.crowded OR b.crowded)")
        terminal_pairs.append(pairs.where(~needs_split))
        pairs = pairs.where(needs_split)
        if pairs.isEmpty():
            return union_all([*leaf_points, points]), union_all(terminal_pairs)
        oversized_nodes = pairs.selectExpr("inline(array(a, b))").where("crowded")
        oversized_nodes = oversized_nodes.select(
            "node", "n_tasks", "next_level"
        ).distinct()
        leaf_points.append(
            skew_join(points, oversized_nodes.select("node"), "node", "anti")
        )
        points = materialize(
            _split_oversized_nodes(points, oversized_nodes, depth=len(terminal_pairs))
        )


def _cells(points: DataFrame) -> DataFrame:
    """Return one row per cell, containing its points and their cover tree."""
    schema = arrow_schema(_CELL_SCHEMA)

    def build_cell(key, members):
        members = members.sort_by("point")
        vectors = _unpack_matrix(members["vector"])
        cell = {
            "node": key[0].as_py(),
            "points": members["point"].to_pylist(),
            "vectors": vectors.tobytes(),
        }
        cell |= {
            "weights": members["weight"].to_numpy(),
            **build_cover_tree(vectors)._asdict(),
        }
        return pa.Table.from_pylist([cell], schema)

    cells = (
        points.select("node", "point", "weight", "vector")
        .groupBy("node")
        .applyInArrow(build_cell, _CELL_SCHEMA)
    )
    return cells.select("node", struct("*").alias("cell"))


def _traverse(ours: pa.StructScalar, theirs: pa.StructScalar, threshold: float) -> dict:
    """Return each point linked across two cells, with its neighbours' total ``weight`` and a component ``leader``."""
    cells = [ours] if ours["node"] == theirs["node"] else [ours, theirs]
    trees = [
        CoverTree(*(cell[name].values.to_numpy() for name in CoverTree._fields))
        for cell in cells
    ]
    vectors = [
        np.frombuffer(cell["vectors"].as_buffer()).reshape(len(cell["points"]), -1)
        for cell in cells
    ]
    points, weights = (
        pa.concat_arrays(
            [cell[name].values.take(tree.order) for cell, tree in zip(cells, trees)]
        )
        for name in ("points", "weights")
    )
    counter = LinkCounter(weights.to_numpy())
    left = trees[0]
    right = trees[-1]
    offset = len(points) - len(theirs["points"])
    for a, b in find_linked_node_pairs(left, vectors[0], right, vectors[-1], threshold):
        left_ranges = (left.start[a], left.count[a])
        right_ranges = (right.start[b] + offset, right.count[b])
        counter.add(*left_ranges, *right_ranges)
        if offset:
            counter.add(*right_ranges, *left_ranges)
    neighbour_weights, leaders = counter.result()
    linked = np.flatnonzero(neighbour_weights)
    return {
        "point": points.take(linked),
        "weight": neighbour_weights[linked],
        "leader": points.take(leaders[linked]),
    }


def _block_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the two block IDs to each cell pair ``a, b`` as ``blocks``. Cells are assigned to blocks in tree order."""
    ranked = materialize(
        with_row_number(
            members.select("node", "path").distinct(), [], ["path"], "place"
        ).drop("path")
    )
    # Use smaller blocks when there are few cells, so that every core still gets some block pairs.
    min_blocks = math.isqrt(8 * pairs.sparkSession.sparkContext.defaultParallelism)
    block_size = min(max(ranked.count() // min_blocks, 1), CELLS_PER_BLOCK)
    for side in "ab":
        pairs = skew_join(
            pairs,
            ranked.selectExpr(
                f"node AS {side}", f"place DIV {block_size} AS block_{side}"
            ),
            side,
        )
    return materialize(
        pairs.selectExpr("sort_array(array(block_a, block_b)) AS blocks", "a", "b")
    )


def _traverse_cells(points: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Run ``_traverse`` on each cell pair ``a, b`` and return the matches."""
    schema = arrow_schema(_MATCHES_SCHEMA)

    def traverse(pair_rows, cell_rows):
        cells = {cell["node"].as_py(): cell for cell in cell_rows["cell"]}
        matches = (
            _traverse(cells[pair["a"]], cells[pair["b"]], threshold)
            for pair in pair_rows.to_pylist()
        )
        return pa.Table.from_batches(
            [record_batch(links, schema) for links in matches], schema
        )

    members = skew_join(
        points,
        pairs.selectExpr("explode(array(a, b)) AS node").distinct(),
        "node",
        "semi",
    )
    pairs = _block_pairs(pairs, members)
    required_nodes = pairs.selectExpr(
        "blocks AS receiver", "explode(array(a, b)) AS node"
    ).distinct()
    block_cells = skew_join(required_nodes, _cells(members), "node").drop("node")
    return (
        pairs.groupBy("blocks")
        .cogroup(block_cells.groupBy("receiver"))
        .applyInArrow(traverse, _MATCHES_SCHEMA)
    )


def _find_neighbours(
    points: DataFrame, threshold: float, cell_values: int
) -> DataFrame:
    """Return neighbour matches as rows of ``point``, ``weight`` and ``leader``.

    A point's weights sum to the number of vectors within the threshold, including itself. The edges from points to
    their leaders span the connected components.
    """
    points, terminal = _descend(
        points, float(cosine_to_distance(threshold)), cell_values
    )
    pairs = terminal.where("NOT linked").selectExpr("a.node AS a", "b.node AS b")
    linked = terminal.where("linked")
    cell_matches = _traverse_cells(points, pairs, threshold)

    reversed_pairs = linked.where("a.node <> b.node").selectExpr("b AS a", "a AS b")
    symmetric_pairs = linked.select("a", "b").union(reversed_pairs)
    node_weights = aggregate(
        symmetric_pairs,
        ["a.node AS node", "a.centre AS leader"],
        "sum(b.weight) AS weight",
    )
    bulk_matches = skew_join(
        points.selectExpr("point", "explode(path) AS node"), node_weights, "node"
    ).drop("node")
    centre_links = linked.selectExpr(
        "a.centre AS point", "0L AS weight", "b.centre AS leader"
    )
    return materialize(union_all([cell_matches, bulk_matches, centre_links]))


def find_similar_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    output: str = "group",
    cell_values: int = CELL_VALUES,
) -> DataFrame:
    """Add ``output.n_links``, ``output.component_id`` and ``output.kept`` to rows of ``vec_id`` and ``embedding``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``; identical vectors are
    always linked. Each component is identified by its smallest ``vec_id``, and rows with that ID are marked ``kept``.

    Null, empty and zero vectors have no links, nor do vectors with null or non-finite elements. Vectors of different
    dimensions are never linked. Duplicate rows are linked to each other. A component ID is null only if all IDs in the
    component are null. Empty input produces empty output.
    """
    if not -1 < threshold < 1 - DISTANCE_TOLERANCE:
        raise ValueError(
            "The threshold must lie between -1 and 1, where rounding cannot part a vector from itself."
        )
    vector = "CAST(embedding AS array<double>)"
    is_valid = f"forall({vector}, x -> abs(x) < double('inf')) AND exists({vector}, x -> x <> 0)"
    point_id = expr(
        f"if({is_valid}, format_string('%016x%016x', xxhash64({vector}), xxhash64(1, {vector})), '')"
    )
    valid_df = df.select(
        "vec_id", point_id.alias("point"), expr(vector).alias("vector")
    ).where("point <> ''")
    distinct = aggregate(
        valid_df, ["point", "vector"], "count(*) AS weight", "min(vec_id) AS first"
    )
    # Vectors of the same dimension share a root: the unit sphere, which radius 2 covers from any point on it.
    roots = {
        "path": expr(f"array(string(size(vector)) || '{_BALL}')"),
        "distance": lit(2.0),
        "level": lit(2.0),
    }
    points = materialize(
        distinct.withColumns(
            roots | {"vector": arrow_udf(_normalize_vectors, "binary")("vector")}
        )
    )

    neighbours = _find_neighbours(points.drop("first"), threshold, cell_values)
    links = neighbours.selectExpr("point AS a", "leader AS b")
    components = connected_components(links, links.count()).toDF("point", "component")
    assignments = points.select("point", "first").join(components, "point", "left")
    assignments = materialize(
        assignments.withColumn("component", coalesce("component", "point"))
    )
    component_ids = aggregate(assignments, ["component"], "min(first) AS component_id")
    link_counts = aggregate(neighbours, ["point"], "sum(weight) - 1 AS n_links")
    results = skew_join(assignments, component_ids, "component").join(
        link_counts, "point"
    )
    joined = join_results(
        df,
        point_id,
        materialize(results.selectExpr("point AS key", "n_links", "component_id")),
        output,
    )
    component_id = coalesce(col(output)["component_id"], col("vec_id")).alias(
        "component_id"
    )
    n_links = coalesce(col(output)["n_links"], lit(0)).alias("n_links")
    is_kept = component_id.eqNullSafe(col("vec_id")).alias("kept")
    return joined.withColumn(output, struct(n_links, component_id, is_kept))
