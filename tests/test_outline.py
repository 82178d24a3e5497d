"""Tests for vectorized assembly of rings from edges."""

import sys

import numpy as np
import pyarrow as pa
import pytest

from tests.support import measure_peak_memory_mb, ring
from zonelevy.functions.outline import rank_cycles, outline_batch, polygonize_spans
from zonelevy.functions.validity import inspect_shapes


def shapes_from_masks(*masks: np.ndarray):
    """Polygonize each boolean mask, treating its true cells as unit squares."""
    row, y, x = np.concatenate(
        [np.insert(np.argwhere(mask), 0, n, axis=1) for n, mask in enumerate(masks)]
    ).T
    return polygonize_spans(
        row, np.array([x, y + 1, x + 1, y + 1], float), y.astype(float), len(masks)
    )


def parse_ascii_mask(*lines: str) -> np.ndarray:
    return np.array([[char == "#" for char in line] for line in reversed(lines)])


def to_coordinates(shape) -> list:
    return [
        [[(point["x"], point["y"]) for point in points] for points in polygon]
        for polygon in shape.as_py()
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 64, 1000])
def test_pointer_jumping_matches_sequential_cycle_traversal(size):
    rng = np.random.default_rng(size)
    successor = rng.permutation(size)
    key = rng.permutation(size)
    min_key, steps = rank_cycles(successor, key)
    for start in range(0, size, 1 + size // 50):
        cycle = [start]
        while successor[cycle[-1]] != start:
            cycle.append(successor[cycle[-1]])
        assert (min_key[start], steps[start]) == (key[cycle].min(), key[cycle].argmin())


def test_self_touching_boundary_splits_into_shell_and_hole():
    self_touching, diagonal, empty = shapes_from_masks(
        parse_ascii_mask("##.", "#.#", "###"),
        parse_ascii_mask(".#", "#."),
        parse_ascii_mask("."),
    )
    shell = ring((0, 0), (0, 3), (2, 3), (2, 2), (3, 2), (3, 0))
    assert to_coordinates(self_touching) == [
        [shell, ring((1, 1), (2, 1), (2, 2), (1, 2))]
    ]
    assert to_coordinates(diagonal) == [
        [ring((0, 0), (0, 1), (1, 1), (1, 0))],
        [ring((1, 1), (1, 2), (2, 2), (2, 1))],
    ]
    assert to_coordinates(empty) == []


def test_holes_are_assigned_to_smallest_enclosing_shell():
    distance = np.abs(np.indices((13, 13)) - 6).max(axis=0)
    (concentric,) = shapes_from_masks(distance % 2 == 0)
    assert [
        [points[0][0] for points in polygon] for polygon in to_coordinates(concentric)
    ] == [[0, 1], [2, 3], [4, 5], [6]]


def test_random_masks_produce_valid_shapes_with_matching_area():
    rng = np.random.default_rng(1)
    masks = [rng.random((14, 14)) < density for density in np.linspace(0.1, 0.95, 300)]
    result = inspect_shapes(shapes_from_masks(*masks))
    assert result.problem.null_count == len(masks)
    assert result.area.to_pylist() == [mask.sum() for mask in masks]


def test_python_overhead_does_not_scale_with_edge_count():
    def count_trace_events(size: int) -> int:
        mask = np.random.default_rng(2).random((size, size)) < 0.7
        events = []

        def record_event(frame, event, arg):
            events.append(event)
            return record_event

        previous_tracer = sys.gettrace()
        sys.settrace(record_event)
        try:
            shapes_from_masks(mask)
        finally:
            sys.settrace(previous_tracer)
        return len(events)

    shapes_from_masks(parse_ascii_mask("#"))
    assert count_trace_events(100) < 1.5 * count_trace_events(10)


def test_outlining_large_batch_uses_bounded_memory():
    top_edge = [{"x1": 0.0, "y1": 1.0, "x2": 1.0, "y2": 1.0}]
    squares = pa.record_batch(
        {"west": np.arange(400) % 20 * 2.0, "south": np.arange(400) // 20 * 2.0}
    )
    tile_group = pa.ListArray.from_arrays(
        [0, 400],
        squares.append_column("spans", pa.array([top_edge] * 400)).to_struct_array(),
    )
    shapes, peak_mb = measure_peak_memory_mb(
        outline_batch, pa.concat_arrays([tile_group] * 250)
    )
    assert (
        shapes == pa.concat_arrays([outline_batch(tile_group)] * 250)
        and len(shapes[0]) == 400
    )
    assert peak_mb < 50
