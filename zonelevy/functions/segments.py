"""Utilities for the batches of directed line segments exchanged by this package's Arrow UDFs.

A region is represented by *spans*: directed segments that each cover the vertical strip below them. A
left-to-right span adds one to the depth (winding number) of its strip, and a right-to-left span subtracts one.
Covered regions have depth one. Spans are unordered, so pieces can be combined by array concatenation.

In NumPy, a batch is a ``(4, n)`` array of ``x1, y1, x2, y2`` plus an array holding each segment's row index.
"""

import numpy as np
import pyarrow as pa

SEGMENT_FIELDS = ("x1", "y1", "x2", "y2")
SEGMENTS_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"
PIECE_FIELDS = {
    **dict.fromkeys(("area", "xmin", "ymin", "xmax", "ymax"), "double"),
    "spans": SEGMENTS_TYPE,
}
PAIRS_PER_CHUNK = 500_000
# Approximate segments per chunk in Python, regardless of Spark's batch size. A single shape is always loaded in full.
SEGMENTS_AT_ONCE = 50_000
# Rows with more segments than this are swept in horizontal bands, each several times the mean segment height.
_MOST_IN_ONE_SWEEP, _SEGMENTS_PER_BAND = 1_000, 8


def to_ddl(columns):
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def expand_counts(counts):
    """Repeat each index ``i`` ``counts[i]`` times; return the repeated indices and their offsets within each run."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - (np.cumsum(counts) - counts)[item]


def run_starts(*keys):
    """Return a mask of the first element in each run of equal keys."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def previous_in_run(*keys):
    """Return the index of each element's predecessor, wrapping around within each run of equal keys."""
    is_first = run_starts(*keys)
    previous = np.arange(len(is_first)) - 1
    previous[is_first] = np.flatnonzero(np.roll(is_first, -1))
    return previous


def chunks(weights, limit):
    """Split indices into consecutive chunks of about ``limit`` total weight to bound memory usage."""
    return np.split(
        np.arange(len(weights)),
        np.flatnonzero(run_starts(np.cumsum(weights) // limit))[1:],
    )


def chunk_slices(n_segments):
    """Return one or more slices of bounded length, for steps that process each segment independently."""
    return [
        slice(start, start + SEGMENTS_AT_ONCE)
        for start in range(0, n_segments or 1, SEGMENTS_AT_ONCE)
    ]


def interpolate_y(segments, x):
    """Interpolate the y coordinate of each non-vertical segment at ``x``. The result is exact at both endpoints."""
    x1, y1, x2, y2 = segments
    return np.where(
        x == x2, y2, y1 + (x - x1) * (y2 - y1) / np.where(x1 == x2, 1.0, x2 - x1)
    )


def net_intervals(line, start, end):
    """Sum directed intervals per line id, cancelling overlaps with opposite directions."""
    delta = np.repeat([1, -1], len(line))
    line = np.concatenate([line, line])
    coord = np.concatenate([start, end])
    order = np.lexsort((coord, line))
    first = np.flatnonzero(run_starts(line[order], coord[order]))
    delta = np.add.reduceat(delta[order], first)
    breakpoints = order[first[delta != 0]]
    line = line[breakpoints]
    coord = coord[breakpoints]
    depth = np.cumsum(delta[delta != 0])
    i = np.repeat(np.arange(len(depth)), np.abs(depth))
    return line[i], coord[i + (depth[i] < 0)], coord[i + (depth[i] > 0)]


def compute_area_and_bounds(row, spans, n_rows):
    """Return the area, xmin, ymin, xmax and ymax of each row's region. Uncancelled strips extend to ``y = 0``."""
    x1, y1, x2, y2 = spans
    measures = np.array(
        [
            np.zeros(n_rows),
            *np.full((2, n_rows), np.inf),
            *np.full((2, n_rows), -np.inf),
        ]
    )
    np.add.at(measures[0], row, (x2 - x1) * (y1 + y2) / 2)
    for axis, endpoints in enumerate([(x1, x2), (y1, y2)]):
        np.minimum.at(measures[1 + axis], row, np.minimum(*endpoints))
        np.maximum.at(measures[3 + axis], row, np.maximum(*endpoints))
    reaches_baseline = np.bincount(row, x2 - x1, n_rows) > 1e-10
    measures[2, reaches_baseline] = np.minimum(measures[2, reaches_baseline], 0)
    return measures


def _assign_bands(row, south, north):
    """Explode segments by the bands they overlap; return the segment, the band id and a flag for its lowest band."""
    counts = np.bincount(row)
    max_abs_y = np.zeros(row.max(initial=-1) + 1)
    banded = np.flatnonzero(counts[row] > _MOST_IN_ONE_SWEEP)
    y_bounds = np.array([south[banded], north[banded]])
    bands = np.zeros((2, len(row)), np.int64)
    np.maximum.at(max_abs_y, row[banded], np.abs(y_bounds).max(axis=0, initial=1))
    mean_height = np.bincount(
        row[banded], y_bounds[1] - y_bounds[0], len(counts)
    ) / counts.clip(1)
    # The minimum band height prevents one row's band ids from colliding with the next row's.
    bands[:, banded] = np.floor(
        y_bounds
        / np.maximum(_SEGMENTS_PER_BAND * mean_height, max_abs_y / 2**24)[row[banded]]
    )
    segment, offset = expand_counts(bands[1] - bands[0] + 1)
    return segment, 2.0**26 * row[segment] + bands[0, segment] + offset, offset == 0


def find_candidate_pairs(row, segments, margin=0.0):
    """Yield bounded chunks of same-row segment pairs whose bounding boxes intersect within ``margin``.

    The sweep uses an oblique axis because boundaries often have long axis-aligned runs. Large shapes are swept
    one band at a time to avoid comparing each segment with distant ones across the whole map.
    """
    proj = segments[::2] + 0.618 * segments[1::2]
    tolerance = 2 * margin + 1e-12 * np.abs(segments).max(axis=0, initial=0)
    bbox_min = np.minimum(segments[:2], segments[2:])
    bbox_max = np.maximum(segments[:2], segments[2:]) + margin
    segment, band, is_lowest = _assign_bands(row, bbox_min[1], bbox_max[1])
    start_key = band + 1j * proj.min(axis=0)[segment]
    end_key = band + 1j * (proj.max(axis=0) + tolerance)[segment]
    order = np.argsort(start_key, kind="stable")
    n_candidates = (
        np.searchsorted(start_key[order], end_key[order], "right")
        - np.arange(len(order))
        - 1
    )
    segment = segment[order]
    is_lowest = is_lowest[order]
    for chunk in chunks(n_candidates, PAIRS_PER_CHUNK):
        item, offset = expand_counts(n_candidates[chunk])
        first = chunk[item]
        second = chunk[item] + offset + 1
        a, b = segment[first], segment[second]
        # To avoid duplicates, emit a pair only in the lowest band that contains both segments.
        overlaps = (
            (bbox_min[:, a] <= bbox_max[:, b]) & (bbox_min[:, b] <= bbox_max[:, a])
        ).all(axis=0)
        overlaps &= is_lowest[first] | is_lowest[second]
        yield a[overlaps], b[overlaps]


def list_sizes(lists):
    """Return the length of each Arrow list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy()


def to_list_array(sizes, values):
    """Group consecutive Arrow values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def from_arrow(lists):
    """Unpack a column of segment lists into row indices and a segment array."""
    row = np.repeat(np.arange(len(lists)), list_sizes(lists))
    return row, np.array(
        [field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()]
    )


def to_arrow(row, segments, n_rows):
    """Pack segments into one list per row."""
    ordered = segments[:, np.argsort(row, kind="stable")]
    return to_list_array(
        np.bincount(row, minlength=n_rows),
        pa.StructArray.from_arrays(list(ordered), SEGMENT_FIELDS),
    )


def shapes_to_arrow(shapes):
    """Convert shapes to Arrow. A shape is ``None`` or a list of polygons, each a list of ``(n, 2)`` point arrays."""
    polygons = [polygon for shape in shapes for polygon in shape or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    points = pa.StructArray.from_arrays(
        list(np.concatenate([np.empty((0, 2)), *rings]).T), ("x", "y")
    )
    nested = to_list_array(
        [len(polygon) for polygon in polygons],
        to_list_array([len(ring) for ring in rings], points),
    )
    indices = pa.array(
        [None if shape is None else i for i, shape in enumerate(shapes)], pa.int64()
    )
    return to_list_array([len(shape or ()) for shape in shapes], nested).take(indices)
