"""Union, intersection and difference of pieces within a tile, computed by thresholding their total coverage depth."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from zonelevy.functions.segments import (
    PIECE_FIELDS,
    chunks,
    to_ddl,
    expand_counts,
    from_arrow,
    interpolate_y,
    list_sizes,
    compute_area_and_bounds,
    run_starts,
    to_arrow,
)

# Lines closer than this are treated as coincident. The tolerance only absorbs floating-point error.
COLLINEAR_TOLERANCE = 1e-9
SPANS_PER_CHUNK = 10_000


def _sorted_unique(*arrays):
    sorted_values = np.sort(np.concatenate(arrays), kind="stable")
    return sorted_values[run_starts(sorted_values)]


def _split_into_slabs(row, spans, splits):
    """Split spans at their row's split points and sort the parts in each vertical slab from top to bottom.

    ``splits`` is encoded as ``row + 1j * x``, because NumPy sorts and searches complex numbers lexicographically.
    """
    first_slab = np.searchsorted(splits, row + 1j * np.minimum(spans[0], spans[2]))
    span, offset = expand_counts(
        np.searchsorted(splits, row + 1j * np.maximum(spans[0], spans[2])) - first_slab
    )
    slab = first_slab[span] + offset
    left = splits.imag[slab]
    right = splits.imag[slab + 1]
    source_spans = spans[:, span]
    parts = np.array(
        [
            left,
            interpolate_y(source_spans, left),
            right,
            interpolate_y(source_spans, right),
        ]
    )
    order = np.argsort(slab - 1j * (parts[1] + parts[3]), kind="stable")
    return span[order], slab[order], parts[:, order]


def _find_crossings(row, slab, parts):
    """Return the split points where adjacent parts in a slab cross, and a mask of the parts in those slabs."""
    left_gap = -np.diff(parts[1])
    right_gap = -np.diff(parts[3])
    i = np.flatnonzero(
        (np.diff(slab) == 0) & (np.minimum(left_gap, right_gap) < -COLLINEAR_TOLERANCE)
    )
    x = parts[0, i] + (parts[2, i] - parts[0, i]) * left_gap[i] / (
        left_gap[i] - right_gap[i]
    )
    is_interior = (x > parts[0, i]) & (x < parts[2, i])
    return row[i[is_interior]] + 1j * x[is_interior], np.isin(
        slab, slab[i[is_interior]]
    )


def stack_spans(row, spans):
    """Decompose spans into non-crossing, left-to-right parts, sorted top to bottom within vertical slabs.

    Return each part's span index, its slab index, the parts themselves and the depth immediately below each part.
    """
    splits = _sorted_unique(row + 1j * spans[0], row + 1j * spans[2])
    span, slab, parts = _split_into_slabs(row, spans, splits)
    pending_row = row[span]
    n_initial_splits = len(splits)
    while len((result := _find_crossings(pending_row, slab, parts))[0]):
        crossings, needs_split = result
        splits = _sorted_unique(splits, crossings)
        pending_row = pending_row[needs_split]
        span, slab, parts = _split_into_slabs(
            pending_row, parts[:, needs_split], splits
        )
        pending_row = pending_row[span]
    if len(splits) > n_initial_splits:
        span, slab, parts = _split_into_slabs(row, spans, splits)
    delta = np.where(spans[2] > spans[0], 1, -1)[span]
    running_depth = np.cumsum(delta)
    is_slab_start = run_starts(slab)
    return (
        span,
        slab,
        parts,
        running_depth
        - (running_depth - delta)[is_slab_start][np.cumsum(is_slab_start) - 1],
    )


def _boundary_spans_at_depth(row, spans, min_depth):
    """Return, for each row, the spans bounding the region whose depth is at least ``min_depth``."""
    span, slab, parts, depth = stack_spans(row, spans)

    # Among coincident parts, only the last has any area directly below it.
    is_last = np.ones(len(span), bool)
    is_last[:-1] = (np.diff(slab) != 0) | (
        np.abs(np.diff(parts[1::2])).max(axis=0, initial=0) > COLLINEAR_TOLERANCE
    )
    span = span[is_last]
    slab = slab[is_last]
    parts = parts[:, is_last]
    inside_below = depth[is_last] >= min_depth
    boundary = np.flatnonzero(
        inside_below != (np.roll(inside_below, 1) & ~run_starts(slab))
    )

    # Rejoin adjacent parts of the same span so that repeated merges do not accumulate vertices.
    boundary = boundary[np.lexsort((slab[boundary], span[boundary]))]
    is_start = run_starts(
        span[boundary],
        inside_below[boundary],
        slab[boundary] - np.arange(len(boundary)),
    )
    first = boundary[is_start]
    last = boundary[np.roll(is_start, -1)]
    merged = np.concatenate([parts[:2, first], parts[2:, last]])
    return row[span[first]], np.where(inside_below[first], merged, merged[[2, 3, 0, 1]])


def pieces_at_min_depth(
    span_lists: pa.Array, min_depth: int, tile_areas: np.ndarray
) -> pa.Array:
    """Return, for each list of spans, the piece whose depth is at least ``min_depth``."""
    row, boundary = _boundary_spans_at_depth(*from_arrow(span_lists), min_depth)
    metrics = compute_area_and_bounds(row, boundary, len(span_lists))
    partial_idx = pa.array(
        np.arange(len(span_lists)), mask=metrics[0] > tile_areas * (1 - 1e-14)
    )
    return pa.StructArray.from_arrays(
        [*metrics, to_arrow(row, boundary, len(span_lists)).take(partial_idx)],
        list(PIECE_FIELDS),
    )


def region_at_min_depth(spans: Column, min_depth: int, tile_area: Column) -> Column:
    """Return the region where the depth of a span array is at least ``min_depth``, as a ``PIECE_FIELDS`` struct."""

    def threshold_depth(span_lists: pa.Array, tile_areas: pa.Array) -> pa.Array:
        batches = chunks(list_sizes(span_lists), SPANS_PER_CHUNK)
        areas = tile_areas.to_numpy()
        return pa.concat_arrays(
            [
                pieces_at_min_depth(span_lists.take(idx), min_depth, areas[idx])
                for idx in batches
            ]
        )

    return arrow_udf(threshold_depth, to_ddl(PIECE_FIELDS))(spans, tile_area)
