"""Tests for orientation predicates against exact rational arithmetic.

The test points lie within rounding error of sloped edges with decimal coordinates.
"""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.support import to_multiset, make_df, polygon, make_zone
from zonelevy.functions.orientation import orientation_sql, compute_orientations
from zonelevy.operators.predicates import find_intersections


def side(numeric_type: type, *coordinates: float) -> int:
    x1, y1, x2, y2, x, y = map(numeric_type, coordinates)
    cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return (cross_product > 0) - (cross_product < 0)


def points_near_edge(
    x1: float, y1: float, x2: float, y2: float
) -> list[tuple[float, float]]:
    """Return points interpolated along an edge in floating point, plus the points one ULP above and below each."""
    points = [(x1 + (x2 - x1) * n / 40, y1 + (y2 - y1) * n / 40) for n in range(1, 40)]
    return [
        (x, math.nextafter(y, towards))
        for x, y in points
        for towards in (-math.inf, y, math.inf)
    ]


@pytest.fixture(scope="module")
def cases():
    rng, edges = random.Random(3), [
        (0.1, 0.1, 0.7, 0.7),
        (0.0, 0.0, 40.0, 120.0),
        (1e-100, 3e-100, 7e100, 9e100),
    ]
    for origin in (0, -50, 445_000.3):
        edges += [
            tuple(origin + rng.randrange(1000) / 10 for _ in range(4))
            for _ in range(10)
        ]
    return [
        (*edge, *point)
        for edge in edges
        for point in (*points_near_edge(*edge), edge[:2], edge[2:])
    ]


def test_sql_and_numpy_orientations_are_exact_where_naive_floats_fail(spark, cases):
    expected = [side(Fraction, *case) for case in cases]
    assert (
        set(expected) == {-1, 0, 1}
        and sum(side(float, *case) != sign for case, sign in zip(cases, expected)) > 100
    )
    df = make_df(
        spark, "x1 double, y1 double, x2 double, y2 double, x double, y double", cases
    )
    result_df = df.selectExpr("struct(x1, y1, x2, y2) AS edge", "x", "y").selectExpr(
        orientation_sql("edge", "x", "y") + " AS s"
    )
    assert [row.s for row in result_df.collect()] == expected
    columns = np.array(cases).T
    assert compute_orientations(columns[:4], *columns[4:]).tolist() == expected


EDGE = (0.1, 0.3, 91.7, 53.9)
# The zone lies to the right of the edge.
ZONE = make_zone(1, "bid", "B000", polygon(EDGE[:2], EDGE[2:], (95.3, -7.1)))


def test_parcel_intersects_zone_iff_vertex_is_on_or_inside_edge(spark):
    vertices = list(enumerate(points_near_edge(*EDGE)))
    lots = [
        (n, "p", polygon((x, y), (x, y + 2), (x - 2, y + 1))) for n, (x, y) in vertices
    ]
    result_df = find_intersections(
        make_df(spark, "parcels", lots), make_df(spark, "zones", [ZONE])
    )
    assert to_multiset(result_df, "object_id") == {
        (n,): 1 for n, vertex in vertices if side(Fraction, *EDGE, *vertex) <= 0
    }
