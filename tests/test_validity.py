"""Tests for the validity, area and perimeter of individual shapes."""

from itertools import combinations
from math import inf, nan

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import SHAPE_TYPE, box, box_ring, polygon, ring
from zonelevy.functions.validity import inspect_shapes

SHELL = box_ring(0, 0, 10, 10)
LEFT_HOLE = ring((0, 5), (2, 4), (5, 5), (2, 6))
RIGHT_HOLE = ring((5, 5), (7, 4), (10, 5), (7, 6))

VALID_CASES = {
    "square": (box(0, 0, 10, 10), 100),
    "repeated points": (
        polygon((0, 0), (0, 0), (10, 0), (10, 10), (10, 10), (0, 0)),
        50,
    ),
    "point on a straight side": (polygon((0, 0), (5, 0), (10, 0), (10, 10)), 50),
    "hole": ([[SHELL, box_ring(2, 2, 8, 8)]], 64),
    "hole touching the shell once": ([[SHELL, LEFT_HOLE]], 95),
    "two holes and the shell meeting in one point": (
        [[SHELL, LEFT_HOLE, ring((0, 5), (1, 8), (1, 9))]],
        94.5,
    ),
    "polygons touching at a corner": (box(0, 0, 10, 10) + box(10, 10, 11, 11), 101),
    "polygons touching twice": (
        box(0, 0, 10, 10) + polygon((10, 0), (14, 5), (10, 10), (12, 5)),
        110,
    ),
    "polygons touching a rounding error beside another corner": (
        polygon((0, 4), (3, 5), (5, 5), (3 + 2**-51, 4))
        + polygon((0, 6), (5, 6), (3, 5)),
        pytest.approx(5),
    ),
    "island in a hole": ([[SHELL, box_ring(2, 2, 8, 8)], [box_ring(4, 4, 5, 5)]], 65),
}
INVALID_CASES = {
    "null": (None, "NULL_SHAPE"),
    "no polygon": ([], "EMPTY_PART"),
    "null polygon": ([[SHELL], None], "EMPTY_PART"),
    "empty ring": ([[SHELL, []]], "EMPTY_PART"),
    "null point": (polygon((0, 0), None, (1, 1)), "BAD_COORDINATE"),
    "not a number": (polygon((0, 0), (nan, 0), (1, 1)), "BAD_COORDINATE"),
    "infinite": (polygon((0, 0), (1, -inf), (1, 1)), "BAD_COORDINATE"),
    "unclosed": ([[SHELL[:-1]]], "OPEN_RING"),
    "two corners": (polygon((0, 0), (1, 1), (1, 1)), "SHORT_RING"),
    "flat": (polygon((0, 0), (1, 1), (2, 2)), "SELF_INTERSECTION"),
    "bow tie": (polygon((0, 0), (10, 10), (10, 0), (0, 10)), "SELF_INTERSECTION"),
    "spike": (
        polygon((0, 0), (10, 0), (15, 0), (10, 0), (10, 10)),
        "SELF_INTERSECTION",
    ),
    "ring touching itself": (
        polygon((0, 0), (10, 0), (10, 10), (5, 0), (0, 10)),
        "SELF_INTERSECTION",
    ),
    "hole through the shell": ([[SHELL, box_ring(8, 2, 12, 4)]], "RINGS_CROSS"),
    "polygons sharing a side": (box(0, 0, 10, 10) + box(10, 2, 12, 4), "RINGS_CROSS"),
    "hole outside": ([[SHELL, box_ring(20, 2, 22, 4)]], "BAD_NESTING"),
    "hole crossing at corners": (
        [[SHELL, ring((10, 2), (12, 3), (10, 4), (8, 3))]],
        "BAD_NESTING",
    ),
    "hole in a hole": (
        [[SHELL, box_ring(2, 2, 8, 8), box_ring(4, 4, 5, 5)]],
        "BAD_NESTING",
    ),
    "hole in another polygon": (
        [[SHELL, box_ring(22, 2, 24, 4)], [box_ring(20, 0, 30, 10)]],
        "BAD_NESTING",
    ),
    "polygon in a polygon": (box(0, 0, 10, 10) + box(4, 4, 5, 5), "BAD_NESTING"),
    "hole touching the shell twice": (
        [[SHELL, ring((0, 5), (5, 4), (10, 5), (5, 6))]],
        "SPLIT_INTERIOR",
    ),
    "chain of holes": ([[SHELL, LEFT_HOLE, RIGHT_HOLE]], "SPLIT_INTERIOR"),
}


def inspect(*shapes):
    result = inspect_shapes(pa.array(shapes, SHAPE_TYPE))
    return list(zip(*(column.to_pylist() for column in result[:3])))


@pytest.mark.parametrize("case", VALID_CASES)
def test_valid_shapes_have_expected_area(case):
    shape, area = VALID_CASES[case]
    assert inspect(shape)[0][:2] == (None, area)


@pytest.mark.parametrize("case", INVALID_CASES)
def test_invalid_shapes_have_error_code_and_null_measurements(case):
    shape, error_code = INVALID_CASES[case]
    assert inspect(shape) == [(error_code, None, None)]


def test_perimeter_includes_holes():
    assert inspect(VALID_CASES["hole"][0]) == [(None, 64, 64)]


def test_shapes_in_one_batch_do_not_affect_each_other():
    shapes = [
        shape
        for shape, _ in [
            *INVALID_CASES.values(),
            *VALID_CASES.values(),
            *INVALID_CASES.values(),
        ]
    ]
    assert inspect(*shapes) == [inspect(shape)[0] for shape in shapes]
    assert inspect() == []


def is_simple(vertices):
    """Return whether a ring with integer vertices is simple, using a brute-force check of all edge pairs."""

    def orientation(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    vertices = [
        vertex
        for vertex, next_vertex in zip(vertices, vertices[1:] + vertices[:1])
        if vertex != next_vertex
    ]
    edges = list(zip(vertices, vertices[1:] + vertices[:1]))
    touches = any(
        orientation(a, b, c) == 0 and min(a, b) < c < max(a, b)
        for a, b in edges
        for c in vertices
    )
    crosses = any(
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
        for (a, b), (c, d) in combinations(edges, 2)
    )
    return 3 <= len(set(vertices)) == len(vertices) and not touches and not crosses


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=3, max_size=7)
)
def test_validity_matches_brute_force_for_any_winding_order_or_start_vertex(vertices):
    translated = [(x + 5_000_000, y - 300_000) for x, y in vertices]
    results = inspect(
        *(
            polygon(*points)
            for points in (
                vertices,
                vertices[::-1],
                vertices[2:] + vertices[:2],
                translated,
            )
        )
    )
    assert len({result[:2] for result in results}) == 1
    assert (results[0][0] is None) == is_simple(vertices)
