"""Tests that shapes with many rings are validated exactly, using memory proportional to their vertex count."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    SHAPE_TYPE,
    box_ring,
    make_square_with_holes,
    measure_peak_memory_mb,
    ring,
)
from zonelevy.functions import segments, validity
from zonelevy.functions.validity import inspect_shapes


def make_polygon_with_holes(n: int) -> list:
    """Build a polygon with an ``n`` by ``n`` grid of holes, no two of which share a vertex x coordinate."""
    corners = [(10 * i + 1 + j / 128, 10 * j + 1) for i in range(n) for j in range(n)]
    return [
        box_ring(0, 0, 10 * n, 10 * n),
        *(box_ring(x, y, x + 6, y + 6) for x, y in corners),
    ]


def test_validating_many_holes_uses_bounded_memory():
    result, peak_mb = measure_peak_memory_mb(
        inspect_shapes, pa.array([[make_polygon_with_holes(100)]], SHAPE_TYPE)
    )
    assert (result.problem[0].as_py(), result.area[0].as_py()) == (None, 640_000)
    assert peak_mb < 40


def test_validating_very_large_shape_uses_memory_proportional_to_edges():
    shapes, area = make_square_with_holes(n_across=30, n_corners=700)
    result, peak_mb = measure_peak_memory_mb(inspect_shapes, shapes)
    assert (result.problem[0].as_py(), result.area[0].as_py()) == (
        None,
        pytest.approx(area),
    )
    assert peak_mb < 4 * result.edges.nbytes / 2**20


def test_chunked_validation_matches_unchunked(monkeypatch):
    rng = np.random.default_rng(0)

    def make_random_ring(n_vertices: int) -> list:
        return ring(
            *map(
                tuple,
                (rng.integers(0, 7, 2) + rng.integers(0, 5, (n_vertices, 2))).tolist(),
            )
        )

    with_holes = [
        [[box_ring(0, 0, 8, 8), make_random_ring(3), make_random_ring(3)]]
        for _ in range(600)
    ]
    shapes = pa.array(
        [
            *with_holes,
            *([[make_random_ring(4)], [make_random_ring(3)]] for _ in range(300)),
        ],
        SHAPE_TYPE,
    )
    unchunked = inspect_shapes(shapes)
    assert {None, *validity.PROBLEMS[-5:]} == set(unchunked.problem.to_pylist())
    for module in (segments, validity):
        monkeypatch.setattr(module, "SEGMENTS_AT_ONCE", 7)
    assert [field.tolist() for field in inspect_shapes(shapes)] == [
        field.tolist() for field in unchunked
    ]


MISPLACED_HOLES = {
    "in another hole": box_ring(204, 203, 205, 204),
    "outside": box_ring(-5, 3, -4, 4),
    "leaving through two corners": ring((8, 0), (8.5, -1), (9, 0), (8.5, 0.5)),
    "leaving through an upright side": ring((0, 8), (-0.25, 8.5), (0, 9), (50, 8.5)),
    "outside, with a hairline spike": ring(
        (-9, 100), (-1, 100), (-9, 100 + 2.0**-45), (-9, 101), (-10, 100)
    ),
}


@pytest.mark.parametrize("case", MISPLACED_HOLES)
def test_detects_one_misplaced_hole_among_many(case):
    shapes = pa.array(
        [[[*make_polygon_with_holes(30), MISPLACED_HOLES[case]]]], SHAPE_TYPE
    )
    assert inspect_shapes(shapes).problem.to_pylist() == ["BAD_NESTING"]
