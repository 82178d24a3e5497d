"""Repair invalid shapes while preserving the region they cover.

A ring's interior follows the even-odd rule, a polygon is its first ring minus all its other rings, and a shape is the
union of its polygons. Edges are split at every intersection, those with the interior on exactly one side are kept, and
the rings are rebuilt from them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from zonelevy.functions.depth import SPANS_PER_CHUNK, stack_spans
from zonelevy.functions.outline import SNAP_GRID_SIZE, polygonize_spans, split_edges
from zonelevy.functions.segments import (
    find_candidate_pairs,
    expand_counts,
    list_sizes,
    previous_in_run,
    run_starts,
)
from zonelevy.functions.shapes import SHAPE_DDL
from zonelevy.functions.validity import ShapeBatch, inspect_shapes, chunk_by_point_count

# Points within this distance of an edge or another point snap to it, which absorbs rounding error in intersections.
_TOLERANCE = 4 * SNAP_GRID_SIZE
# Snapping an edge to a point can create new intersections, so splitting is repeated. It converges in a few passes.
_MAX_PASSES = 16


def _closed_rings(batch: ShapeBatch):
    """The ring and the ends of every edge, after skipping unusable points and closing each ring."""
    x, y = (
        axis.to_numpy(zero_copy_only=False) for axis in batch.rings.flatten().flatten()
    )
    is_finite = np.isfinite(x) & np.isfinite(y)
    ring = expand_counts(list_sizes(batch.rings))[0][is_finite]
    end = x[is_finite] + 1j * y[is_finite]
    return ring, end[previous_in_run(ring)], end


def _snap_vertices(shape, start, end):
    """Return the edges with each cluster of nearly coincident vertices snapped to its first vertex."""
    points = np.concatenate([start, end])
    parent = np.arange(len(points))
    for a, b in find_candidate_pairs(
        np.tile(shape, 2), np.array([points.real, points.imag] * 2), 2 * _TOLERANCE
    ):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    start, end = points[parent].reshape(2, -1)
    return np.array([start.real, start.imag, end.real, end.imag])


def _node_rings(batch: ShapeBatch):
    """Split rings into edges that intersect only at their endpoints, unless they coincide entirely."""
    ring, start, end = _closed_rings(batch)
    for _ in range(_MAX_PASSES):
        edges = _snap_vertices(batch.shape_of_ring[ring], start, end)
        has_length = (edges[:2] != edges[2:]).any(axis=0)
        ring = ring[has_length]
        edges = edges[:, has_length]
        source_edge, start, end = split_edges(
            batch.shape_of_ring[ring], edges, _TOLERANCE, at_crossings=True
        )
        ring = ring[source_edge]
        if len(source_edge) == edges.shape[1]:
            break
    return ring, np.array([start.real, start.imag, end.real, end.imag])


def _boundary_spans(batch: ShapeBatch):
    """Return each boundary span's shape index and endpoints, found by scanning each vertical slab top to bottom."""
    ring, edges = _node_rings(batch)
    edges = np.where(edges[0] > edges[2], edges[[2, 3, 0, 1]], edges)
    order = np.lexsort((*edges, batch.shape_of_ring[ring]))
    ring, edges = ring[order], edges[:, order]
    shape = batch.shape_of_ring[ring]
    edge, slab, parts, _ = stack_spans(shape, edges)

    def find_transitions(deltas, group, is_inside):
        """Return 1 where the scan enters a group's interior and -1 where it exits, given each edge's depth delta."""
        scan_order = np.lexsort((group, slab))
        depth = np.empty_like(deltas)
        depth[scan_order] = np.cumsum(deltas[scan_order])
        return is_inside(depth).astype(np.int64) - is_inside(depth - deltas)

    ring_delta = find_transitions(
        np.ones(len(edge), np.int64), ring[edge], lambda depth: depth % 2 == 1
    )
    signed_delta = np.where(batch.is_shell[ring[edge]], ring_delta, -ring_delta)
    polygon_delta = find_transitions(
        signed_delta, batch.polygon_of_ring[ring[edge]], lambda depth: depth > 0
    )
    shape_delta = find_transitions(polygon_delta, shape[edge], lambda depth: depth > 0)

    # Aggregate coincident edges, weighted by width, so that a slab too thin to sort reliably cannot affect the result.
    is_first = run_starts(shape, *edges)
    weight = (parts[2] - parts[0]) / (edges[2] - edges[0])[edge]
    net_delta = np.rint(
        np.bincount(
            (np.cumsum(is_first) - 1)[edge], shape_delta * weight, is_first.sum()
        )
    )
    spans = np.where(
        net_delta > 0, edges[:, is_first], edges[[2, 3, 0, 1]][:, is_first]
    )
    return shape[is_first][net_delta != 0], spans[:, net_delta != 0]


def rebuild_shapes(shapes: pa.Array) -> pa.Array:
    """Rebuild each shape from the region it covers. A shape that encloses no area becomes empty."""
    with np.errstate(all="ignore"):
        row, spans = _boundary_spans(ShapeBatch(shapes))
        return polygonize_spans(row, spans, np.zeros(len(row)), len(shapes))


def _repair_chunk(shapes: pa.Array) -> pa.Array:
    problem = inspect_shapes(shapes).problem
    invalid = shapes.filter(problem.is_valid())
    repaired = pa.concat_arrays(
        [
            rebuild_shapes(invalid.take(rows))
            for rows in chunk_by_point_count(invalid, SPANS_PER_CHUNK)
        ]
    )
    indices = pc.if_else(
        problem.is_valid(),
        np.cumsum(problem.is_valid().to_numpy(zero_copy_only=False)) - 1,
        None,
    )
    fields = (
        problem,
        repaired.take(indices),
        inspect_shapes(repaired).area.take(indices),
    )
    return pa.StructArray.from_arrays(fields, ["problem", "repaired", "area"])


def shape_repair(shape: Column | str) -> Column:
    """Return a struct of ``problem`` and, for invalid shapes, ``repaired`` and its ``area`` (null if still invalid)."""

    def repair_invalid(shapes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_repair_chunk(shapes.take(rows)) for rows in chunk_by_point_count(shapes)]
        )

    return arrow_udf(
        repair_invalid, f"problem string, repaired {SHAPE_DDL}, area double"
    )(shape)
