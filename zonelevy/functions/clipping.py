"""Clip batches of shape boundaries to tiles. The cost scales with boundary length rather than area."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from zonelevy.functions.axis import Axis
from zonelevy.functions.segments import (
    PIECE_FIELDS,
    SEGMENTS_AT_ONCE,
    chunks,
    expand_counts,
    interpolate_y,
    compute_area_and_bounds,
    net_intervals,
    run_starts,
    chunk_slices,
    to_arrow,
)
from zonelevy.functions.validity import inspect_shapes, chunk_by_point_count

STACKED_PIECE_FIELDS = {
    "tile_x": "bigint",
    "tile_y": "bigint",
    "last_tile_y": "bigint",
    **PIECE_FIELDS,
}


class ClippedTiles(NamedTuple):
    """Tiles intersected by shape boundaries, sorted by shape, column and row, with their spans."""

    shape: np.ndarray
    col: np.ndarray
    row: np.ndarray
    solid_above: np.ndarray
    tile_of_span: np.ndarray
    spans: np.ndarray


def _clamped_tile_index(coord, axis, min_tile, max_tile):
    return np.clip(axis.tile(coord), min_tile, max_tile).astype(np.int64)


def _edge_y_at_column_bounds(edges, x):
    """Return the y coordinates where each edge enters and leaves a column. Handles vertical edges."""
    return np.where(x == edges[::2], edges[1::2], interpolate_y(edges, x))


def _find_intersected_tiles(edges, columns, rows, extent):
    """Return each edge-tile intersection: edge index, column, row and whether it is the edge's lowest in the column."""
    first_col, first_row, last_col, last_row = extent
    min_col = _clamped_tile_index(
        np.minimum(edges[0], edges[2]), columns, first_col, last_col + 1
    )
    edge, offset = expand_counts(
        _clamped_tile_index(
            np.maximum(edges[0], edges[2]), columns, first_col - 1, last_col
        )
        - min_col
        + 1
    )
    col = min_col[edge] + offset
    edges = edges[:, edge]
    x = np.clip(edges[::2], columns.border(col), columns.border(col + 1))
    y = _edge_y_at_column_bounds(edges, x)
    tol = np.where(x == edges[::2], 0, 1e-12 * np.abs(edges[1::2]).sum(axis=0))
    min_row = _clamped_tile_index(
        (y - tol).min(axis=0), rows, first_row - 1, last_row + 1
    )
    part, offset = expand_counts(
        _clamped_tile_index((y + tol).max(axis=0), rows, first_row - 1, last_row + 1)
        - min_row
        + 1
    )
    return edge[part], col[part], min_row[part] + offset, offset == 0


def _build_cap_intervals(tile, edges, left, right, top, corner_depth):
    """Build horizontal ``(tile, start, end)`` intervals that add the same depth as the edges entirely above each tile.

    Those edges form chains, and only a chain's endpoints matter. A chain ends either on a side of the column,
    which ``corner_depth`` accounts for, or at an endpoint of one of the tile's own edges.
    """
    i = np.repeat(np.flatnonzero(run_starts(tile)), np.abs(corner_depth))
    full_width = np.where(
        corner_depth[tile[i]] > 0, [left[i], right[i]], [right[i], left[i]]
    )
    starts_above, ends_above = (
        (edges[::2] > left) & (edges[::2] < right) & (edges[1::2] >= top)
    )
    return [
        (tile[i], *full_width),
        (tile[starts_above], right[starts_above], edges[0, starts_above]),
        (tile[ends_above], edges[2, ends_above], right[ends_above]),
    ]


def _clip_edges_to_tile(tile, edges, width, height):
    """Clip edges in tile-local coordinates. Return tile indices, spans and caps for the parts above the tile."""
    x = np.clip(edges[::2], 0, width)
    y = _edge_y_at_column_bounds(edges, x)
    clipped_y = np.clip(y, 0, height)
    fraction = np.clip(
        (clipped_y - y[0]) / np.where(y[0] == y[1], 1.0, y[1] - y[0]), 0, 1
    )
    clipped_x = np.where(clipped_y == y, x, x[0] + fraction * (x[1] - x[0]))
    starts_above, ends_above = y > height
    caps = [
        (tile[starts_above], x[0, starts_above], clipped_x[0, starts_above]),
        (tile[ends_above], clipped_x[1, ends_above], x[1, ends_above]),
    ]
    has_area = (clipped_x[0] != clipped_x[1]) & (clipped_y.max(axis=0) > 0)
    return (
        tile[has_area],
        np.array([clipped_x[0], clipped_y[0], clipped_x[1], clipped_y[1]])[:, has_area],
        caps,
    )


def clip_to_tiles(
    shape, edges, columns: Axis, rows: Axis, extent, whole_edges=False
) -> ClippedTiles:
    """Compute the spans that represent each shape within every tile its boundary intersects.

    Geometry above a tile is replaced by horizontal *caps* along the tile's top edge. Spans are clipped to the tile
    and are relative to its lower-left corner. With ``whole_edges`` they keep their original coordinates instead,
    which allows exact touch tests. ``solid_above`` counts the fully covered tiles directly above a tile.
    ``extent`` is (first column, first row, last column, last row); one sentinel row on each side represents
    everything above or below it.
    """
    edge, col, row, lowest = _find_intersected_tiles(edges, columns, rows, extent)
    order = np.lexsort((row, col, shape[edge]))
    shape = shape[edge[order]]
    col = col[order]
    row = row[order]
    lowest = lowest[order]
    edges = edges[:, edge[order]]
    is_start = run_starts(shape, col, row)
    tile = np.cumsum(is_start) - 1
    left = columns.border(col)
    bottom = rows.border(row)
    right = columns.border(col + 1)
    top = rows.border(row + 1)
    if not whole_edges:
        edges, left, right, top = (
            edges - [left, bottom, left, bottom],
            np.zeros(len(tile)),
            right - left,
            top - bottom,
        )

    # Rings are closed, so the signed crossings of a column's left side above a tile cancel out the remaining ones.
    left_crossings = (edges[0] <= left).astype(np.int64) - (edges[2] <= left)
    corner_depth = -np.cumsum(left_crossings * lowest)[np.roll(is_start, -1)]
    solid_above = np.where(
        corner_depth > 0, np.roll(row[is_start], -1) - row[is_start] - 1, 0
    )

    caps = _build_cap_intervals(tile, edges, left, right, top, corner_depth)
    if not whole_edges:
        tile, edges, edge_caps = _clip_edges_to_tile(tile, edges, right, top)
        caps += edge_caps
    cap_tile, cap_start, cap_end = net_intervals(*map(np.concatenate, zip(*caps)))
    cap_y = top[is_start][cap_tile]
    spans = np.concatenate([edges, [cap_start, cap_y, cap_end, cap_y]], axis=1)
    return ClippedTiles(
        shape[is_start],
        col[is_start],
        row[is_start],
        solid_above,
        np.concatenate([tile, cap_tile]),
        spans,
    )


def _estimate_tile_counts(edges, columns, rows, extent):
    """Estimate the number of tiles each edge intersects."""
    n_tiles = np.ones(edges.shape[1], np.int64)
    for chunk in chunk_slices(len(n_tiles)):
        endpoints = _clamped_tile_index(
            edges[::2, chunk], columns, *extent[::2]
        ), _clamped_tile_index(edges[1::2, chunk], rows, *extent[1::2])
        n_tiles[chunk] += sum(np.abs(end - start) for start, end in endpoints)
    return n_tiles


def _chunk_shapes(shape, edges, columns, rows, extent):
    """Yield shape indices and edges in chunks of whole shapes, each intersecting a bounded number of tiles."""
    for chunk in chunks(
        np.bincount(shape, _estimate_tile_counts(edges, columns, rows, extent), 1),
        SEGMENTS_AT_ONCE,
    ):
        edge_slice = slice(*np.searchsorted(shape, [chunk[0], chunk[-1] + 1]))
        yield shape[edge_slice], edges[:, edge_slice]


def _bisect_columns(edges, edge_idx, columns, extent):
    """Bisect the selected edges' column range and yield each non-empty half's edge indices and extent, east first."""
    west, east = col_bounds = np.empty((2, len(edge_idx)), np.int64)
    for chunk in chunk_slices(len(edge_idx)):
        col_bounds[:, chunk] = np.sort(
            _clamped_tile_index(edges[::2, edge_idx[chunk]], columns, *extent[::2]),
            axis=0,
        )
    middle = (west.min() + east.max()) // 2
    for first, last in ((middle + 1, east.max()), (west.min(), middle)):
        if (intersects := (west <= last) & (east >= first)).any():
            yield edge_idx[intersects], (first, extent[1], last, extent[3])


def _split_into_strips(shape, edges, columns, rows, extent):
    """Yield a chunk's shape indices, edges and extent, in vertical strips if a long boundary exceeds the size limit.

    The pieces in a column depend only on the edges that intersect it, so splitting does not change the result.
    """
    pending = [(np.arange(len(shape)), extent)]
    while pending:
        edge_idx, extent = pending.pop()
        n_tiles = sum(
            _estimate_tile_counts(
                edges[:, edge_idx[chunk]], columns, rows, extent
            ).sum()
            for chunk in chunk_slices(len(edge_idx))
        )
        if extent[0] == extent[2] or n_tiles <= 2 * SEGMENTS_AT_ONCE:
            yield shape[edge_idx], edges[:, edge_idx], extent
        else:
            pending += _bisect_columns(edges, edge_idx, columns, extent)


def _clip_batch(
    batch: pa.RecordBatch, shape, edges, extent, columns, rows, shape_metrics
) -> pa.RecordBatch:
    """Return the pieces within ``extent``. With ``shape_metrics``, they keep the unclipped area, bounds and edges."""
    whole_edges = shape_metrics is not None
    clipped = clip_to_tiles(shape, edges, columns, rows, extent, whole_edges)
    if whole_edges:
        metrics = shape_metrics[:, clipped.shape]
    else:
        metrics = compute_area_and_bounds(
            clipped.tile_of_span, clipped.spans, len(clipped.shape)
        )

    # Each boundary tile emits one row for its own area and another for any fully covered tiles directly above it.
    boundary = np.flatnonzero((metrics[0] > 0) | whole_edges)
    stack_bases = np.flatnonzero(clipped.solid_above)
    tile, solid = np.concatenate([boundary, stack_bases]), np.repeat(
        [False, True], [len(boundary), len(stack_bases)]
    )
    first = np.maximum(clipped.row[tile] + solid, extent[1])
    last = np.minimum(clipped.row[tile] + solid * clipped.solid_above[tile], extent[3])
    tile, solid, first, last = (
        values[first <= last] for values in (tile, solid, first, last)
    )
    run_idx, first, last = rows.uniform_runs(first, last)
    tile, solid, col = tile[run_idx], solid[run_idx], clipped.col[tile[run_idx]]

    width = columns.border(col + 1) - columns.border(col)
    height = rows.border(first + 1) - rows.border(first)
    full_tile_metrics = np.array([width * height, 0 * width, 0 * height, width, height])
    metrics = np.where(solid & (not whole_edges), full_tile_metrics, metrics[:, tile])
    spans = to_arrow(clipped.tile_of_span, clipped.spans, len(clipped.shape)).take(
        pa.array(tile, mask=solid)
    )
    attributes = batch.drop_columns("geom").take(clipped.shape[tile])
    arrays = [*attributes.columns, col, first, last, *metrics, spans]
    return pa.RecordBatch.from_arrays(
        arrays, [*attributes.schema.names, *STACKED_PIECE_FIELDS]
    )


def make_tile_clipper(
    columns: Axis,
    rows: Axis,
    extent: tuple[int, ...],
    whole_edges: bool,
    all_valid: bool,
):
    """Return a ``mapInArrow`` function that clips each ``geom`` into pieces with the ``STACKED_PIECE_FIELDS`` columns.

    A vertical run of fully covered tiles is emitted as one row, ``tile_y`` to ``last_tile_y``, for Spark to explode.
    """

    def clip_batches(batches):
        for chunk in (
            batch.take(indices)
            for batch in batches
            for indices in chunk_by_point_count(batch["geom"])
        ):
            inspection = inspect_shapes(chunk["geom"], all_valid)
            for shape, edges in _chunk_shapes(
                inspection.shape_of_edge, inspection.edges, columns, rows, extent
            ):
                shape_metrics = (
                    compute_area_and_bounds(shape, edges, len(chunk))
                    if whole_edges
                    else None
                )
                for strip in _split_into_strips(shape, edges, columns, rows, extent):
                    yield _clip_batch(chunk, *strip, columns, rows, shape_metrics)

    return clip_batches
