"""Reconstruct a shape from its clipped pieces (the inverse of clipping)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from zonelevy.functions import segments as seg
from zonelevy.functions.depth import SPANS_PER_CHUNK
from zonelevy.functions.shapes import SHAPE_DDL

# Vertices are snapped to a grid of about 1e-6 units so that nearly coincident ones match exactly.
SNAP_GRID_SIZE = 2.0**-20


def _cancel_shared_sides(row, line_coord, start, end):
    """Cancel the sides that adjacent strips share along the same horizontal or vertical line."""
    lines, line = np.unique(row + 1j * line_coord, return_inverse=True)
    line, start, end = seg.net_intervals(line, start, end)
    return lines.real[line].astype(np.int64), lines.imag[line], start, end


def _boundary_edges(row, spans, tile_ymin):
    """Return the boundary edges of the region between spans and their tile bottoms, with the interior on the right."""
    x1, y1, x2, y2 = spans
    bottoms = [tile_ymin, x2, x1]
    horizontal_tops = [y1, x1, np.where(y1 == y2, x2, x1)]
    horizontal_row, y, x_start, x_end = _cancel_shared_sides(
        np.tile(row, 2), *np.hstack([bottoms, horizontal_tops])
    )
    upward = [x1, tile_ymin, y1]
    downward = [x2, y2, tile_ymin]
    vertical_row, x, y_start, y_end = _cancel_shared_sides(
        np.tile(row, 2), *np.hstack([upward, downward])
    )
    edges = np.hstack(
        [spans[:, y1 != y2], [x_start, y, x_end, y], [x, y_start, x, y_end]]
    )
    return np.concatenate([row[y1 != y2], horizontal_row, vertical_row]), edges


def split_edges(row, edges, tolerance, at_crossings=False):
    """Split edges at every vertex of the same row that lies on them, and optionally where they cross.

    Returns each part's source edge index, and its start and end points as ``x + 1j * y``.
    """
    start, end = edges[::2] + 1j * edges[1::2]
    length = np.abs(end - start)
    edge_ids = np.arange(len(row))
    bbox_min = np.minimum(edges[:2], edges[2:])
    bbox_max = np.maximum(edges[:2], edges[2:])

    def project(edge, point):
        """Return a point's distance along an edge (real part) and signed offset to its left (imaginary part)."""
        return (point - start[edge]) / (end[edge] - start[edge]) * length[edge]

    def find_crossings(a, b):
        dist = np.array(
            [
                project(edge, pts[other]).imag
                for edge, other in ((a, b), (b, a))
                for pts in (start, end)
            ]
        )
        crosses = (abs(dist).min(axis=0) >= tolerance) & (
            dist[::2] * dist[1::2] < 0
        ).all(axis=0)
        a, b, fraction = (
            a[crosses],
            b[crosses],
            dist[0, crosses] / (dist[0, crosses] - dist[1, crosses]),
        )
        # Clamp the point to both bounding boxes so that horizontal and vertical edges stay exactly axis-aligned.
        bounds = np.maximum(bbox_min[:, a], bbox_min[:, b]), np.minimum(
            bbox_max[:, a], bbox_max[:, b]
        )
        x, y = np.clip(edges[:2, b] + fraction * (edges[2:, b] - edges[:2, b]), *bounds)
        return [(edge, project(edge, x + 1j * y).real, x + 1j * y) for edge in (a, b)]

    split_points = [(edge_ids, np.zeros(len(row)), start), (edge_ids, length, end)]
    for pair in seg.find_candidate_pairs(row, edges, tolerance):
        for edge, vertex in (pair, pair[::-1]):
            proj = project(edge, start[vertex])
            on_edge = (
                (abs(proj.imag) < tolerance)
                & (proj.real > tolerance)
                & (proj.real < length[edge] - tolerance)
            )
            split_points.append(
                (edge[on_edge], proj.real[on_edge], start[vertex[on_edge]])
            )
        if at_crossings:
            split_points += find_crossings(*pair)
    edge, distance_along, point = map(np.concatenate, zip(*split_points))
    order = np.lexsort((distance_along, edge))
    edge, point = edge[order], point[order]
    i = np.flatnonzero((np.diff(edge) == 0) & (np.diff(point) != 0))
    return edge[i], point[i], point[i + 1]


def _find_successors(row, start, end):
    """Return each edge's successor (the sharpest right turn at a junction) and whether the edge ends at a corner."""
    outgoing = np.lexsort((np.angle(end - start), start.imag, start.real, row))
    incoming = np.lexsort((np.angle(start - end), end.imag, end.real, row))
    is_first = seg.run_starts(row[outgoing], start[outgoing])
    vertex = np.cumsum(is_first) - 1
    first = np.flatnonzero(is_first)[vertex]
    degree = np.bincount(vertex)[vertex]
    shift = (
        np.angle(end - start)[outgoing[first]] < np.angle(start - end)[incoming[first]]
    )
    successor = np.empty(len(row), np.int64)
    is_junction = np.empty(len(row), bool)
    successor[incoming] = outgoing[
        first + (np.arange(len(row)) - first + shift) % degree
    ]
    is_junction[incoming] = degree > 1
    vec = end - start
    next_vec = (end - start)[successor]
    angle = abs(np.angle(next_vec / vec))
    return successor, is_junction | (angle > 1e-3) | (
        angle * np.minimum(abs(vec), abs(next_vec)) > 2 * SNAP_GRID_SIZE
    )


def rank_cycles(successor, key):
    """For each element of a permutation, return the minimum key in its cycle and the number of steps to reach it.

    Keys must be distinct. Uses pointer jumping, so the number of passes is logarithmic in the longest cycle's length.
    """
    min_key = key
    steps = np.zeros(len(key), np.int64)
    jump = successor
    stride = 1
    while (improves := min_key[jump] < min_key).any():
        min_key = np.where(improves, min_key[jump], min_key)
        steps = np.where(improves, steps[jump] + stride, steps)
        jump, stride = jump[jump], 2 * stride
    return min_key, steps


def _assemble_rings(row, start, end):
    """Return the edges that end at corners and their ring ids, in ring order with the westernmost corner last."""
    successor, is_corner = _find_successors(row, start, end)
    cycle, steps = rank_cycles(successor, np.arange(len(row)))
    # When a cycle revisits a vertex, close a ring there by linking to the outgoing edge of the previous visit.
    visits = np.lexsort((-steps, end.imag, end.real, cycle))
    successor[visits] = successor[
        visits[seg.previous_in_run(cycle[visits], end[visits])]
    ]

    ring, steps = rank_cycles(
        successor, np.argsort(np.lexsort((end.imag, end.real, row, ~is_corner)))
    )
    corners = np.flatnonzero(is_corner)
    corners = corners[np.lexsort((-steps[corners], ring[corners]))]
    return corners, np.cumsum(seg.run_starts(ring[corners])) - 1


def _assign_shells(row, area, ring, edges):
    """Map each shell to itself and each hole to its smallest enclosing shell. Rings without a shell map to -1."""
    n_edges = np.bincount(ring)
    first_edge = np.cumsum(n_edges) - n_edges
    shells = np.flatnonzero(area > 0)
    shells = shells[np.lexsort((area[shells], row[shells]))]
    holes = np.flatnonzero((area < 0) & np.isin(row, row[shells]))
    smallest = np.searchsorted(row[shells], row[holes])
    parent = np.searchsorted(row[shells], row[holes], "right") - 1

    # The largest shell needs no containment test because it is the fallback for unmatched holes.
    midpoints = (edges[:2] + edges[2:])[:, first_edge[holes]] / 2
    bbox_min, bbox_max = (
        op.reduceat(edges[:2], first_edge, axis=1)[:, shells]
        for op in (np.minimum, np.maximum)
    )
    for chunk in seg.chunks(parent - smallest, seg.PAIRS_PER_CHUNK):
        item, offset = seg.expand_counts((parent - smallest)[chunk])
        hole = chunk[item]
        shell = smallest[chunk[item]] + offset
        in_bbox = (
            (bbox_min[:, shell] < midpoints[:, hole])
            & (midpoints[:, hole] < bbox_max[:, shell])
        ).all(axis=0)
        hole, shell = hole[in_bbox], shell[in_bbox]
        for pairs in seg.chunks(n_edges[shells[shell]], seg.PAIRS_PER_CHUNK):
            pair, offset = seg.expand_counts(n_edges[shells[shell[pairs]]])
            sides, (x, y) = (
                edges[:, first_edge[shells[shell[pairs]]][pair] + offset],
                midpoints[:, hole[pairs][pair]],
            )
            crosses_ray = ((sides[0] <= x) != (sides[2] <= x)) & (
                seg.interpolate_y(sides, x) > y
            )
            inside = pairs[
                np.bincount(pair[crosses_ray], minlength=len(pairs)) % 2 == 1
            ]
            np.minimum.at(parent, hole[inside], shell[inside])

    shell_of_ring = np.full(len(row), -1)
    shell_of_ring[shells], shell_of_ring[holes] = shells, shells[parent]
    return shell_of_ring


def polygonize_spans(row, spans, tile_ymin, n_rows: int) -> pa.Array:
    """Build one shape per row from the region between its spans and their tile bottoms.

    Polygons and their holes are ordered west to east, and every ring starts at its westernmost vertex.
    """
    row, edges = _boundary_edges(row, spans, tile_ymin)
    edge, start, end = split_edges(row, edges, 2 * SNAP_GRID_SIZE)
    corners, ring = _assemble_rings(row[edge], start, end)
    end = end[corners]
    first = np.flatnonzero(seg.run_starts(ring))
    start = end[seg.previous_in_run(ring)]
    row = row[edge[corners[first]]]
    origin = start[first][ring]
    area = np.bincount(ring, ((end - origin).conj() * (start - origin)).imag)
    shell = _assign_shells(
        row, area, ring, np.array([start.real, start.imag, end.real, end.imag])
    )

    rank = np.argsort(
        np.lexsort(
            (
                end[first].imag,
                end[first].real,
                start[first].imag,
                start[first].real,
                row,
            )
        )
    )
    valid_rings = np.flatnonzero(shell >= 0)
    valid_rings = valid_rings[
        np.lexsort((rank[valid_rings], area[valid_rings] < 0, rank[shell[valid_rings]]))
    ]
    sizes = np.bincount(ring)[valid_rings]
    is_shell = area[valid_rings] > 0
    item, offset = seg.expand_counts(sizes + 1)
    points = start[first[valid_rings][item] + offset % sizes[item]]
    rings = seg.to_list_array(
        sizes + 1, pa.StructArray.from_arrays([points.real, points.imag], ("x", "y"))
    )
    polygons = seg.to_list_array(np.bincount(np.cumsum(is_shell) - 1), rings)
    return seg.to_list_array(
        np.bincount(row[valid_rings[is_shell]], minlength=n_rows), polygons
    )


def _polygonize_pieces(pieces: pa.Array) -> pa.Array:
    tile_xmin, tile_ymin, span_lists = pieces.flatten().flatten()
    piece, spans = seg.from_arrow(span_lists)
    tile_xmin = tile_xmin.to_numpy()[piece]
    tile_ymin = tile_ymin.to_numpy()[piece]
    spans = np.rint(spans / SNAP_GRID_SIZE) * SNAP_GRID_SIZE + [
        tile_xmin,
        tile_ymin,
        tile_xmin,
        tile_ymin,
    ]
    has_width = spans[0] != spans[2]
    row = seg.expand_counts(seg.list_sizes(pieces))[0][piece]
    return polygonize_spans(
        row[has_width], spans[:, has_width], tile_ymin[has_width], len(pieces)
    )


def outline_batch(pieces: pa.Array) -> pa.Array:
    """Build one shape per list of ``(left, floor, spans)`` pieces, processing a bounded number of spans at a time."""
    row, _ = seg.expand_counts(seg.list_sizes(pieces))
    n_spans = np.bincount(
        row, seg.list_sizes(pieces.flatten().flatten()[2]), len(pieces)
    )
    return pa.concat_arrays(
        [
            _polygonize_pieces(pieces.take(rows))
            for rows in seg.chunks(n_spans, SPANS_PER_CHUNK)
        ]
    )


def shape_from_pieces(pieces: Column) -> Column:
    """Merge an array of non-overlapping pieces into a shape. Each piece is a struct of its tile origin and spans."""

    def outline_pieces(piece_lists: pa.Array) -> pa.Array:
        return outline_batch(piece_lists)

    return arrow_udf(outline_pieces, SHAPE_DDL)(pieces)
