"""Validate shapes against the OGC multipolygon rules and measure them, vectorized over Arrow batches."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from zonelevy.functions.orientation import compute_orientations
from zonelevy.functions.segments import (
    SEGMENTS_AT_ONCE,
    chunks,
    find_candidate_pairs,
    expand_counts,
    interpolate_y,
    list_sizes,
    run_starts,
    chunk_slices,
)

# Validation error codes in priority order. Only the first that applies is reported.
PROBLEMS = (
    "NULL_SHAPE",
    "EMPTY_PART",
    "BAD_COORDINATE",
    "OPEN_RING",
    "SHORT_RING",
    "SELF_INTERSECTION",
    "RINGS_CROSS",
    "BAD_NESTING",
    "SPLIT_INTERIOR",
)
# Relative error of a y coordinate interpolated along an edge.
_ROUNDING = 2.0**-49
# Each chunk of scanlines scans all crossed edges, so chunks are sized to stay within this many scans per crossing.
_SCANS_PER_CROSSING = 16


class ValidationResult(NamedTuple):
    """Each shape's problem, area and perimeter, plus the edges of valid shapes with the interior on the right."""

    problem: pa.Array
    area: pa.Array
    perimeter: pa.Array
    shape_of_edge: np.ndarray
    edges: np.ndarray


def _endpoint_orientations(edges, other_edges):
    """Return the orientation (-1, 0 or 1) of both endpoints of ``other_edges`` relative to ``edges``."""
    return np.array(
        [
            compute_orientations(edges, *other_edges[:2]),
            compute_orientations(edges, *other_edges[2:]),
        ]
    )


def _apply_mask(kept, *arrays):
    """Filter each array's last axis by the boolean mask ``kept``, avoiding a copy if it is all true."""
    return arrays if kept.all() else [array[..., kept] for array in arrays]


def _candidate_edge_pairs(shape, edges):
    """Run ``find_candidate_pairs`` per horizontal band, with a bounded number of edges starting in each band."""
    if len(shape) <= 2 * SEGMENTS_AT_ONCE:
        yield from find_candidate_pairs(shape, edges)
        return
    ymin = np.minimum(edges[1], edges[3])
    band_starts = np.unique(np.sort(ymin)[::SEGMENTS_AT_ONCE])
    for band_start, band_end in pairwise([*band_starts, np.inf]):
        edge_ids = np.flatnonzero(
            (ymin < band_end) & ((edges[1] >= band_start) | (edges[3] >= band_start))
        )
        for a, b in find_candidate_pairs(shape[edge_ids], edges[:, edge_ids]):
            # To avoid duplicates, emit a pair only in the lowest band that contains both edges.
            is_new = np.maximum(ymin[edge_ids[a]], ymin[edge_ids[b]]) >= band_start
            yield edge_ids[a[is_new]], edge_ids[b[is_new]]


def _find_intersections(shape, edges, successor):
    """Yield pairs of non-consecutive edges that intersect, along with their touch point.

    The point is ``x + 1j * y``, or NaN if the edges cross or overlap collinearly.
    """
    for a, b in _candidate_edge_pairs(shape, edges):
        non_adjacent = (successor[a] != b) & (successor[b] != a)
        a, b = a[non_adjacent], b[non_adjacent]
        sides = np.concatenate(
            [
                _endpoint_orientations(edges[:, b], edges[:, a]),
                _endpoint_orientations(edges[:, a], edges[:, b]),
            ]
        )
        intersects = (sides[0] * sides[1] <= 0) & (sides[2] * sides[3] <= 0)
        a, b, on_line = a[intersects], b[intersects], sides[:, intersects] == 0
        endpoints = np.concatenate(
            [edges[::2, e] + 1j * edges[1::2, e] for e in (a, b)]
        )
        point = np.where(
            on_line.any(axis=0),
            endpoints[on_line.argmax(axis=0), np.arange(len(a))],
            np.nan,
        )
        _, second, third, _ = np.sort(endpoints, axis=0)
        yield a, b, np.where(
            on_line.all(axis=0), np.where(second == third, second, np.nan), point
        )


def _find_disconnected_polygons(touches):
    """Use union-find on distinct (polygon, ring, point) touches to find polygons whose touching rings form a cycle."""
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    disconnected = []
    for polygon, ring, point in touches:
        ring_root = find(ring)
        point_root = find((polygon, point))
        if ring_root == point_root:
            disconnected.append(polygon)
        parent[ring_root] = point_root
    return disconnected


class ShapeBatch:
    """A batch of shapes flattened to arrays, tracking the highest-priority problem found so far for each shape."""

    def __init__(self, shapes: pa.Array):
        self.shapes = shapes
        self.polygons = shapes.flatten()
        self.rings = self.polygons.flatten()
        self.shape_of_polygon, _ = expand_counts(list_sizes(shapes))
        self.polygon_of_ring, ring_number = expand_counts(list_sizes(self.polygons))
        self.shape_of_ring = self.shape_of_polygon[self.polygon_of_ring]
        self.is_shell = ring_number == 0
        self.verdict = np.full(len(shapes), len(PROBLEMS))

    @property
    def sound(self):
        return self.verdict == len(PROBLEMS)

    def reject(self, shapes, problem: str) -> None:
        self.verdict[shapes] = np.minimum(self.verdict[shapes], PROBLEMS.index(problem))


def chunk_by_point_count(
    shapes: pa.Array, limit: int = SEGMENTS_AT_ONCE
) -> list[np.ndarray]:
    """Split shape indices into consecutive chunks of at most ``limit`` points, excluding each chunk's first shape."""
    batch = ShapeBatch(shapes)
    return chunks(
        np.bincount(batch.shape_of_ring, list_sizes(batch.rings), len(shapes)), limit
    )


def _check_structure(batch: ShapeBatch):
    """Reject shapes with missing parts or malformed rings. Returns the ring and ends of the others' edges."""
    x, y = (
        axis.to_numpy(zero_copy_only=False) for axis in batch.rings.flatten().flatten()
    )
    ring = np.repeat(np.arange(len(batch.rings)), list_sizes(batch.rings))
    first = run_starts(ring)
    last = np.roll(first, -1)
    has_length = ~last & ((x != np.roll(x, -1)) | (y != np.roll(y, -1)))

    batch.reject(batch.shapes.is_null().to_numpy(zero_copy_only=False), "NULL_SHAPE")
    batch.reject(list_sizes(batch.shapes) == 0, "EMPTY_PART")
    batch.reject(batch.shape_of_polygon[list_sizes(batch.polygons) == 0], "EMPTY_PART")
    batch.reject(batch.shape_of_ring[list_sizes(batch.rings) == 0], "EMPTY_PART")
    batch.reject(
        batch.shape_of_ring[ring[~(np.isfinite(x) & np.isfinite(y))]], "BAD_COORDINATE"
    )
    batch.reject(
        batch.shape_of_ring[ring[first]][(x[first] != x[last]) | (y[first] != y[last])],
        "OPEN_RING",
    )
    batch.reject(
        batch.shape_of_ring[
            np.bincount(ring[has_length], minlength=len(batch.rings)) < 3
        ],
        "SHORT_RING",
    )

    is_start = has_length & batch.sound[batch.shape_of_ring][ring]
    ring = ring[is_start]
    is_end = np.roll(is_start, 1)
    edges = np.empty((4, len(ring)))
    for field, axis, mask in zip(
        edges, (x, y, x, y), (is_start, is_start, is_end, is_end)
    ):
        field[:] = axis[mask]
    return ring, edges


def _ring_starts(ring):
    """For each edge, return the index of the first edge in its ring."""
    is_first = run_starts(ring)
    return np.flatnonzero(is_first)[np.cumsum(is_first) - 1]


def _check_intersections(batch: ShapeBatch, ring, edges) -> np.ndarray:
    """Reject shapes whose rings self-intersect, cross each other, or touch in a way that disconnects the interior.

    Returns the points where rings touch, encoded as ``edge + 1j * x``.
    """
    successor = np.where(
        np.roll(run_starts(ring), -1), _ring_starts(ring), np.arange(len(ring)) + 1
    )
    polygon = batch.polygon_of_ring[ring]
    shape = batch.shape_of_ring[ring]
    for chunk in chunk_slices(len(ring)):
        (dx, dy), (next_dx, next_dy) = (
            part[2:] - part[:2]
            for part in (edges[:, chunk], edges[:, successor[chunk]])
        )
        is_spike = (dx * next_dy == dy * next_dx) & (dx * next_dx + dy * next_dy < 0)
        batch.reject(shape[chunk][is_spike], "SELF_INTERSECTION")

    touches = set()
    touch_points = [np.empty(0, complex)]
    for a, b, point in _find_intersections(shape, edges, successor):
        batch.reject(shape[a[ring[a] == ring[b]]], "SELF_INTERSECTION")
        batch.reject(shape[a[np.isnan(point)]], "RINGS_CROSS")
        is_valid = batch.sound[shape[a]]
        touch_points += [edge[is_valid] + 1j * point[is_valid].real for edge in (a, b)]
        same_polygon = (polygon[a] == polygon[b]) & is_valid
        for edge in (a[same_polygon], b[same_polygon]):
            touches.update(
                zip(
                    polygon[edge].tolist(),
                    ring[edge].tolist(),
                    point[same_polygon].tolist(),
                )
            )
    batch.reject(
        batch.shape_of_polygon[_find_disconnected_polygons(touches)], "SPLIT_INTERIOR"
    )
    return np.concatenate(touch_points)


def _scanline_crossings(group, edges, lines):
    """Yield bounded chunks of the edges crossed by vertical scanlines, top to bottom, and the depth below each edge.

    ``lines`` is encoded as ``group + 1j * x``. A third array flags whether there is a gap between an edge and the next.
    """
    lines = np.sort(lines)
    lines = lines[run_starts(lines)]

    def find_line_ranges(edge_slice):
        x_bounds = (
            op(edges[0, edge_slice], edges[2, edge_slice])
            for op in (np.minimum, np.maximum)
        )
        first, last = (
            np.searchsorted(lines, group[edge_slice] + 1j * x) for x in x_bounds
        )
        crossed = np.flatnonzero(first < last)
        return edge_slice.start + crossed, first[crossed], last[crossed]

    crossed, first, last = np.hstack(
        [find_line_ranges(edge_slice) for edge_slice in chunk_slices(len(group))]
    )
    n_crossed = np.cumsum(
        np.bincount(first, minlength=len(lines) + 1)
        - np.bincount(last, minlength=len(lines) + 1)
    )
    for chunk in chunks(
        n_crossed, max(SEGMENTS_AT_ONCE, len(crossed) // _SCANS_PER_CROSSING)
    ):
        active = np.flatnonzero((first <= chunk[-1]) & (last > chunk[0]))
        start, end = np.clip([first[active], last[active]], chunk[0], chunk[-1] + 1)
        item, offset = expand_counts(end - start)
        edge = crossed[active[item]]
        line = start[item] + offset
        y = interpolate_y(edges[:, edge], lines.imag[line])
        order = np.lexsort((-y, line))
        edge, line, y = edge[order], line[order], y[order]
        # Near a vertex, its two edges can be too close to sort reliably. Treat them as having no gap.
        error = _ROUNDING / 2 * np.abs(edges[1::2, edge]).sum(axis=0)
        has_gap = y - np.roll(y, -1) > np.maximum(error, np.roll(error, -1))
        # Rings are closed, so the depth returns to zero at the bottom of every scanline.
        depth = np.cumsum(np.where(edges[2, edge] > edges[0, edge], 1, -1))
        yield edge, depth, has_gap | np.roll(run_starts(line), -1)


def _check_nesting(batch: ShapeBatch, ring, edges, touch_points) -> None:
    """A misplaced hole gives its polygon a depth below zero, and overlapping polygons a depth above one.

    No edges cross, so the depth beside a ring changes only at the ``stops`` where another touches it. One upright line
    through each stretch between them thus finds every depth that occurs.
    """
    is_eligible = batch.verdict >= PROBLEMS.index("BAD_NESTING")
    has_multiple_rings = (
        np.bincount(batch.shape_of_ring, minlength=len(batch.shapes)) > 1
    )
    needs_check = (is_eligible & has_multiple_rings)[batch.shape_of_ring[ring]]
    touch_points = touch_points[needs_check[touch_points.real.astype(np.int64)]]
    touched = (np.cumsum(needs_check) - 1)[touch_points.real.astype(np.int64)]
    ring, edges = _apply_mask(needs_check, ring, edges)

    touch_points = np.sort(
        (touched + 1j * np.array([touch_points.imag, *edges[::2, touched]])).ravel()
    )
    i = np.flatnonzero(
        (np.diff(touch_points.real) == 0) & (np.diff(touch_points.imag) > 0)
    )
    is_touched = np.bincount(touched, minlength=len(ring)) > 0
    mid_x = edges[0] / 2 + edges[2] / 2
    is_chain_start = run_starts(ring, is_touched) | is_touched
    chain = np.cumsum(is_chain_start) - 1
    widest = np.lexsort((-np.abs(edges[2] - edges[0]), chain))[is_chain_start]
    sample_edges = np.append(widest, touch_points.real[i].astype(np.int64))
    x = np.append(
        mid_x[widest], touch_points.imag[i] / 2 + touch_points.imag[i + 1] / 2
    )

    def check_scanlines(group, lines):
        """Reject shapes with an invalid depth on these scanlines, and return the edges of unresolved chains."""
        is_resolved = np.zeros(len(ring), bool)
        for edge, depth, has_gap in _scanline_crossings(group, edges, lines):
            batch.reject(
                batch.shape_of_ring[ring[edge[has_gap & ((depth < 0) | (depth > 1))]]],
                "BAD_NESTING",
            )
            is_resolved[chain[edge[has_gap & np.roll(has_gap, 1)]]] = True
        return np.flatnonzero(~is_resolved[chain] & (edges[0] != edges[2]))

    for group_of_ring in (batch.polygon_of_ring, batch.shape_of_ring):
        group = group_of_ring[ring]
        if len(unresolved := check_scanlines(group, group[sample_edges] + 1j * x)):
            check_scanlines(group, group[unresolved] + 1j * mid_x[unresolved])


def _orient(batch: ShapeBatch, ring, edges) -> list[np.ndarray]:
    """Orient edges in place so that the interior is on their right. Return each shape's area and perimeter."""
    areas = edges[1] - edges[1, _ring_starts(ring)]
    lengths = np.empty(len(ring))
    for chunk in chunk_slices(len(ring)):
        dx, dy = edges[2:, chunk] - edges[:2, chunk]
        areas[chunk], lengths[chunk] = dx * (areas[chunk] + dy / 2), np.hypot(dx, dy)
    is_ring_reversed = (
        np.bincount(ring, areas, len(batch.rings)) > 0
    ) != batch.is_shell
    for chunk in chunk_slices(len(ring)):
        needs_flip = is_ring_reversed[ring[chunk]]
        edges[:, chunk] = np.where(
            needs_flip, edges[[2, 3, 0, 1], chunk], edges[:, chunk]
        )
        areas[chunk] = np.where(needs_flip, -areas[chunk], areas[chunk])
    return [
        np.bincount(batch.shape_of_ring[ring], per_edge, len(batch.shapes))
        for per_edge in (areas, lengths)
    ]


def inspect_shapes(shapes: pa.Array, all_valid: bool = False) -> ValidationResult:
    """Validate and measure every shape in a batch. ``all_valid`` skips the intersection and nesting checks."""
    batch = ShapeBatch(shapes)
    ring, edges = _check_structure(batch)
    if not all_valid:
        touch_points = _check_intersections(batch, ring, edges)
    measures = _orient(batch, ring, edges)
    if not all_valid:
        _check_nesting(batch, ring, edges, touch_points)

    shape = batch.shape_of_ring[ring]
    is_valid = batch.sound
    area, perimeter = (
        pa.array(measure, pa.float64(), mask=~is_valid) for measure in measures
    )
    problem = pa.array([*PROBLEMS, None]).take(batch.verdict)
    return ValidationResult(
        problem, area, perimeter, *_apply_mask(is_valid[shape], shape, edges)
    )


def shape_measures(shape: Column | str) -> Column:
    """Return a struct of ``problem`` (null for valid shapes), and ``area`` and ``perimeter`` (null otherwise)."""

    def measure_shapes(shapes: pa.Array) -> pa.Array:
        measures = (
            inspect_shapes(shapes.take(rows))[:3]
            for rows in chunk_by_point_count(shapes)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(chunk, ValidationResult._fields[:3])
                for chunk in measures
            ]
        )

    return arrow_udf(measure_shapes, "problem string, area double, perimeter double")(
        shape
    )
