"""Tests for rebuilding deliberately invalid shapes, against hand-computed areas and an exact-arithmetic sweep."""

import random
from fractions import Fraction
from itertools import combinations, pairwise
from math import inf, nan

import pyarrow as pa
import pytest

from tests.support import (
    SHAPE_TYPE,
    box,
    box_ring,
    measure_peak_memory_mb,
    polygon,
    ring,
)
from zonelevy.functions.repair import rebuild_shapes, shape_repair
from zonelevy.functions.validity import inspect_shapes

SQUARE = box_ring(0, 0, 10, 10)
# Each case is (input shape, expected area, expected ring count of each rebuilt polygon).
CASES = {
    "bow tie": (polygon((0, 0), (10, 10), (10, 0), (0, 10)), 50, [1, 1]),
    "open ring": ([[SQUARE[:-1]]], 100, [1]),
    "unusable points": (
        [[[(0, 0), None, (10, 0), (nan, 3), (10, 10), (5, None), (0, 10), (inf, 0)]]],
        100,
        [1],
    ),
    "spike": (
        polygon((0, 0), (10, 0), (10, 5), (20, 5), (10, 5), (10, 10), (0, 10)),
        100,
        [1],
    ),
    "stray hole": ([[SQUARE, box_ring(20, 0, 25, 5)]], 100, [1]),
    "hole across the shell": ([[SQUARE, box_ring(5, 5, 15, 15)]], 75, [1]),
    "overlapping holes": (
        [[SQUARE, box_ring(1, 1, 5, 5), box_ring(3, 3, 7, 7)]],
        72,
        [2],
    ),
    "hole in a hole": ([[SQUARE, box_ring(1, 1, 9, 9), box_ring(3, 3, 7, 7)]], 36, [2]),
    "hole that cuts the interior": (
        [[SQUARE, ring((0, 5), (5, 3), (10, 5), (5, 7))]],
        80,
        [1, 1],
    ),
    "overlapping polygons": (box(0, 0, 10, 10) + box(5, 5, 15, 15), 175, [1]),
    "polygon twice": (box(0, 0, 10, 10) * 2, 100, [1]),
    "polygon that fills a hole": (
        [[SQUARE, box_ring(2, 2, 8, 8)], [box_ring(2, 2, 8, 8)]],
        100,
        [1],
    ),
    "missing parts": ([None, [], [SQUARE, None, []]], 100, [1]),
    "ring walked twice": ([[SQUARE + SQUARE]], 0, []),
    "hole equal to its shell": ([[SQUARE, SQUARE[::-1]]], 0, []),
    "missing shell": ([[None, SQUARE]], 0, []),
    "flat": (polygon((0, 0), (3, 3), (9, 9)), 0, []),
    "one point": ([[[(1, 1)]]], 0, []),
    "empty": ([], 0, []),
    "null": (None, 0, []),
}


@pytest.mark.parametrize("case", CASES)
def test_rebuilds_known_cases_individually_and_in_batch(case):
    shape, area, n_rings = CASES[case]
    rebuilt = rebuild_shapes(pa.array([shape], SHAPE_TYPE))
    assert [len(rings) for rings in rebuilt[0]] == n_rings
    assert inspect_shapes(rebuilt).area.to_pylist() == [area or None]
    assert (
        rebuild_shapes(pa.array([shape for shape, _, _ in CASES.values()], SHAPE_TYPE))[
            list(CASES).index(case)
        ]
        == rebuilt[0]
    )


def exact_area(shape) -> Fraction:
    """Compute the exact area by trapezoidal decomposition at all vertices and crossings, testing each midpoint."""
    edges = [
        (p, q)
        for rings in shape
        for points in rings
        for p, q in pairwise(points + points[:1])
        if p[0] != q[0]
    ]
    slopes = [Fraction(q[1] - p[1], q[0] - p[0]) for p, q in edges]
    lines = {
        edge: (slope, edge[0][1] - slope * edge[0][0])
        for edge, slope in zip(edges, slopes)
    }
    vertex_xs = {Fraction(point[0]) for edge in edges for point in edge}
    crossing_xs = {
        (d - b) / (a - c)
        for (a, b), (c, d) in combinations(lines.values(), 2)
        if a != c
    }
    area = Fraction(0)
    for xmin, xmax in pairwise(
        sorted(
            vertex_xs | {x for x in crossing_xs if min(vertex_xs) < x < max(vertex_xs)}
        )
    ):
        x = (xmin + xmax) / 2
        heights = {
            (p, q): a * x + b
            for (p, q), (a, b) in lines.items()
            if (p[0] < x) != (q[0] < x)
        }
        for low, high in pairwise(sorted(set(heights.values()))):
            inside = [
                [
                    sum(
                        heights.get(edge, low) > low
                        for edge in pairwise(points + points[:1])
                    )
                    % 2
                    for points in rings
                ]
                for rings in shape
            ]
            area += (
                (xmax - xmin)
                * (high - low)
                * any(shell and not any(holes) for shell, *holes in inside)
            )
    return area


@pytest.fixture(scope="module")
def scribbles():
    """Return random shapes and their exact areas.

    The coordinate grid is small so that many edges coincide, touch or cross three at a time.
    """
    rng = random.Random(4)

    def make_random_ring():
        return [
            (rng.randint(0, 6), rng.randint(0, 6)) for _ in range(rng.randint(3, 7))
        ]

    shapes = [
        [
            [make_random_ring() for _ in range(rng.randint(1, 2))]
            for _ in range(rng.randint(1, 2))
        ]
        for _ in range(150)
    ]
    return shapes, [float(exact_area(shape)) for shape in shapes]


@pytest.mark.parametrize(
    "scale, dx, dy, step",
    [(1, 0, 0, 1), (1, -3, -3, -1), (17.3, 445_000.3, 4_950_000.7, 1)],
)
def test_rebuilt_random_shapes_are_valid_and_cover_same_region(
    scribbles, scale, dx, dy, step
):
    shapes, areas = scribbles
    transformed = [
        [
            [
                [(scale * x + dx, scale * y + dy) for x, y in points[::step]]
                for points in rings
            ]
            for rings in shape
        ]
        for shape in shapes
    ]
    repaired = rebuild_shapes(pa.array(transformed, SHAPE_TYPE))
    expected = pytest.approx([scale**2 * area for area in areas], abs=1e-6)
    assert inspect_shapes(repaired).area.fill_null(0).to_pylist() == expected

    # The union with the original has the same area, so both must cover the same region.
    combined = [
        old + new
        for old, new in zip(
            pa.array(transformed, SHAPE_TYPE).to_pylist(), repaired.to_pylist()
        )
    ]
    assert (
        inspect_shapes(rebuild_shapes(pa.array(combined, SHAPE_TYPE)))
        .area.fill_null(0)
        .to_pylist()
        == expected
    )


def test_large_batch_is_fully_repaired_in_bounded_memory(monkeypatch):
    monkeypatch.setattr("pyspark.sql.functions.arrow_udf", lambda func, _: func)
    sawtooth = polygon(*((x, x % 2) for x in range(501)), (500, 5), (0, 5))
    shapes = pa.array([sawtooth, CASES["bow tie"][0], None], SHAPE_TYPE)
    result, peak_mb = measure_peak_memory_mb(
        shape_repair, shapes.take([0, 1, 2] * 1000)
    )
    assert (
        result.field("problem").to_pylist()
        == [None, "SELF_INTERSECTION", "NULL_SHAPE"] * 1000
    )
    assert result.field("area").to_pylist() == [None, 50, None] * 1000
    assert peak_mb < 50
