"""Conversion between coordinates and tile indices along one axis (columns or rows) of a tile grid."""

import math
from collections.abc import Sequence

import numpy as np

from zonelevy.functions.segments import expand_counts


def nearest_power_of_two(length: float) -> float:
    """Round to the nearest power of two, so that tile boundaries at its multiples are exact in floating point."""
    return 2.0 ** round(math.log2(length))


class Axis:
    """A grid axis of consecutively indexed tiles, divided into intervals that each have their own tile width.

    ``breakpoints`` separate the intervals, so ``steps`` has one more width than there are breakpoints. Usually
    there are none, and tile ``i`` starts at ``i * steps[0]``. The NumPy and SQL methods give identical boundaries.
    """

    def __init__(self, steps: Sequence[float], breakpoints: Sequence[float] = ()):
        shifts = [0]
        for point, prev_step, next_step in zip(breakpoints, steps, steps[1:]):
            shifts.append(
                shifts[-1]
                + math.ceil(point / prev_step)
                - math.floor(point / next_step)
            )
        self._steps = np.array(steps)
        self._shifts = np.array(shifts)
        self._starts = np.array([-math.inf, *breakpoints])
        self._first_tiles = self.tile(np.array(breakpoints)).astype(np.int64)

    def tile(self, x: np.ndarray) -> np.ndarray:
        """Return the tile index of each coordinate, as a float because it may overflow an integer type."""
        interval = (
            np.searchsorted(self._starts[1:], x, "right") if len(self._steps) > 1 else 0
        )
        return np.floor(x / self._steps[interval]) + self._shifts[interval]

    def border(self, tile: np.ndarray) -> np.ndarray:
        """Return the start coordinate of each tile."""
        interval = (
            np.searchsorted(self._first_tiles, tile, "right")
            if len(self._steps) > 1
            else 0
        )
        return np.maximum(
            (tile - self._shifts[interval]) * self._steps[interval],
            self._starts[interval],
        )

    def uniform_runs(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split runs of tiles wherever the width may change. Return each part's run index, first tile and last tile."""
        splits = np.unique(
            [-(2**62), *(self._first_tiles[:, None] + [-1, 0, 1]).ravel(), 2**62]
        )
        first_part = np.searchsorted(splits, first, "right") - 1
        run_idx, offset = expand_counts(
            np.searchsorted(splits, last, "right") - first_part
        )
        part = first_part[run_idx] + offset
        return (
            run_idx,
            np.maximum(first[run_idx], splits[part]),
            np.minimum(last[run_idx], splits[part + 1] - 1),
        )

    def tile_sql(self, x: str) -> str:
        """Return the SQL equivalent of ``tile``. It is null or out of range for coordinates far outside the grid."""
        tiles = [
            f"try_add(floor(({x}) / {step}D), {shift}L)"
            for step, shift in zip(self._steps, self._shifts)
        ]
        cases = " ".join(
            f"WHEN ({x}) >= {start}D THEN {tile}"
            for start, tile in zip(self._starts[:0:-1], tiles[::-1])
        )
        return (
            f"CASE {cases} ELSE {tiles[0]} END"
            if cases
            else f"floor(({x}) / {self._steps[0]}D)"
        )

    def border_sql(self, tile: str) -> str:
        """Return the SQL equivalent of ``border``."""
        intervals = zip(
            self._first_tiles[::-1],
            self._steps[::-1],
            self._shifts[::-1],
            self._starts[::-1],
        )
        cases = " ".join(
            f"WHEN ({tile}) >= {first}L THEN greatest((({tile}) - ({shift}L)) * {step}D, {start}D)"
            for first, step, shift, start in intervals
        )
        default_expr = f"(({tile}) * {self._steps[0]}D)"
        return f"CASE {cases} ELSE {default_expr} END" if cases else default_expr

    def width_sql(self, tile: str) -> str:
        """Return a SQL expression for the width of a tile."""
        if len(self._steps) == 1:
            return f"{self._steps[0]}D"
        return f"({self.border_sql(f'{tile} + 1')} - {self.border_sql(tile)})"
