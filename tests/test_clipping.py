"""Tests that memory usage when clipping geometries to tiles is independent of Spark's batch size."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    SHAPE_TYPE,
    box_ring,
    make_square_with_holes,
    measure_peak_memory_mb,
    polygon,
    ring,
)
from zonelevy.functions import clipping
from zonelevy.functions.axis import Axis
from zonelevy.functions.clipping import make_tile_clipper


def test_clipping_batch_of_long_boundaries_preserves_area_in_bounded_memory():
    shapes = pa.array([polygon((0, 0), (90, 0), (0, 70))] * 2000, SHAPE_TYPE)
    batch = pa.record_batch({"id": range(len(shapes)), "geom": shapes})
    clip = make_tile_clipper(
        Axis([1.0]), Axis([1.0]), (0, 0, 100, 100), whole_edges=False, all_valid=False
    )

    def sum_area_by_id(pieces: pa.RecordBatch) -> np.ndarray:
        n_tiles = pieces["last_tile_y"].to_numpy() - pieces["tile_y"].to_numpy() + 1
        return np.bincount(
            pieces["id"].to_numpy(), n_tiles * pieces["area"].to_numpy(), len(batch)
        )

    total_areas, peak_mb = measure_peak_memory_mb(
        sum, map(sum_area_by_id, clip([batch]))
    )
    assert total_areas == pytest.approx(np.full(len(batch), 3150))
    assert peak_mb < 50


def test_clipping_large_multipolygon_preserves_area_in_bounded_memory():
    corners = [(100 * i, 100 * j) for i in range(50) for j in range(40)]
    triangles = [[ring((x, y), (x + 90, y), (x, y + 70))] for x, y in corners]
    batch = pa.record_batch({"id": [1], "geom": pa.array([triangles], SHAPE_TYPE)})
    clip = make_tile_clipper(
        Axis([1.0]), Axis([1.0]), (0, 0, 5000, 4000), whole_edges=False, all_valid=False
    )

    def sum_area(pieces: pa.RecordBatch) -> float:
        return (
            pieces["last_tile_y"].to_numpy() - pieces["tile_y"].to_numpy() + 1
        ) @ pieces["area"].to_numpy()

    total_area, peak_mb = measure_peak_memory_mb(sum, map(sum_area, clip([batch])))
    assert total_area == pytest.approx(2000 * 3150)
    assert peak_mb < 50


def test_clipping_large_polygon_uses_memory_proportional_to_input():
    shapes, expected_area = make_square_with_holes(n_across=40, n_corners=700)
    clip = make_tile_clipper(
        Axis([32.0]), Axis([32.0]), (0, 0, 125, 125), whole_edges=False, all_valid=True
    )

    def sum_area(pieces: pa.RecordBatch) -> float:
        return (
            pieces["last_tile_y"].to_numpy() - pieces["tile_y"].to_numpy() + 1
        ) @ pieces["area"].to_numpy()

    total_area, peak_mb = measure_peak_memory_mb(
        sum, map(sum_area, clip([pa.record_batch({"id": [1], "geom": shapes})]))
    )
    assert total_area == pytest.approx(expected_area)
    assert peak_mb < 6 * shapes.nbytes / 2**20


def test_clipping_with_whole_edges_uses_memory_proportional_to_input():
    shapes, _ = make_square_with_holes(n_across=40, n_corners=700)
    clip = make_tile_clipper(
        Axis([32.0]), Axis([32.0]), (0, 0, 125, 125), whole_edges=True, all_valid=False
    )
    span_counts = (
        len(pieces["spans"].flatten())
        for pieces in clip([pa.record_batch({"id": [1], "geom": shapes})])
    )
    total_spans, peak_mb = measure_peak_memory_mb(sum, span_counts)
    assert total_spans > 40 * 40 * 700
    assert peak_mb < 6 * shapes.nbytes / 2**20


@pytest.mark.parametrize("whole_edges", [False, True])
@pytest.mark.parametrize(
    "frame", [(-99, -99, 99, 99), (-3, 1, 6, 7), (13, 0, 16, 9)], ids=str
)
def test_clipping_in_strips_matches_single_pass(monkeypatch, whole_edges, frame):
    holes = [
        ring((x, y), (x + 6, y + 1), (x + 2, y + 7))
        for x in range(-28, 40, 8)
        for y in (2, 12, 27)
    ]
    multipolygon = [
        [box_ring(-32, 0, 48, 60), *holes],
        [ring((70, 0), (99, 5), (80, 33))],
    ]
    shapes = [multipolygon, polygon((0, 0), (50, 9), (3, 40))]
    batch = pa.record_batch({"id": [1, 2], "geom": pa.array(shapes, SHAPE_TYPE)})
    clip = make_tile_clipper(
        Axis([4.0]), Axis([4.0]), frame, whole_edges, all_valid=False
    )

    def collect_pieces() -> list[str]:
        return sorted(
            str(row) for pieces in clip([batch]) for row in pieces.to_pylist()
        )

    single_pass_result = collect_pieces()
    monkeypatch.setattr(clipping, "SEGMENTS_AT_ONCE", 5)
    assert collect_pieces() == single_pass_result
