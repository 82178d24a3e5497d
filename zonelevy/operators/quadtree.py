"""Subdivide skewed tiles, where a spatial join would produce far more candidate pairs than input rows.

A uniform grid is sized for the typical density, so a dense town in a rural area can fall into a single tile. Such a
tile is split into quadrants at the mean lower-left corner of its bounding boxes, which puts the first split in the
dense area. Splitting repeats while the product of both sides' row counts stays large. Rows are replicated to every
cell that their bounding box intersects, and the cell is added to the join key.

A pair is emitted only in the cell containing the lower-left corner of the boxes' intersection. That is the only cell
where the boxes neither both start west of it nor both start south of it (Tsitsigkos et al., 2021), so the join
produces no duplicate pairs.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonelevy.functions.shapes import BBOX_COLUMNS
from zonelevy.operators.grid import TILE
from zonelevy.operators.relational import aggregate, skew_join
from zonelevy.session import materialize

# Thresholds in pairs per row: above CROWDED, splitting a tile is worth the extra passes; it then continues down to ROOMY.
CROWDED, ROOMY = 100, 8
# Splitting mutually overlapping boxes only replicates them. A split may grow the pair count by at most this fraction.
_MAX_GROWTH = 0.1
_MAX_DEPTH = 30

CELL_KEY = (*TILE, "cell")


def _box_columns(df: DataFrame) -> tuple[str, ...]:
    return BBOX_COLUMNS if "xmin" in df.columns else ("x", "y", "x", "y")


def _with_root_cell(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "0L AS cell", "0 AS spilt")


def _root_boxes(df: DataFrame, is_left: bool) -> DataFrame:
    bbox_exprs = (
        f"{column} AS {alias}" for column, alias in zip(_box_columns(df), BBOX_COLUMNS)
    )
    return _with_root_cell(df.selectExpr(*TILE, *bbox_exprs, f"{is_left} AS in_left"))


def _split_into_quadrants(df: DataFrame) -> DataFrame:
    """Replicate each row to every quadrant around ``cut_x, cut_y`` that its bounding box intersects."""
    xmin, ymin, xmax, ymax = _box_columns(df)
    crossing_mask = f"spilt | (to_east * int({xmin} < cut_x)) | (2 * to_north * int({ymin} < cut_y)) AS spilt"
    return (
        df.selectExpr(
            "*",
            f"explode(sequence(int({xmin} >= cut_x), int({xmax} >= cut_x))) AS to_east",
        )
        .selectExpr(
            "*",
            f"explode(sequence(int({ymin} >= cut_y), int({ymax} >= cut_y))) AS to_north",
        )
        .selectExpr(
            "* EXCEPT (cell, spilt, to_east, to_north)",
            "4 * cell + 2 * to_north + to_east AS cell",
            crossing_mask,
        )
    )


def _compute_cell_stats(boxes: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute each cell's ``n_rows``, ``n_pairs`` and split point (infinity if no split would separate any boxes)."""
    split_exprs = []
    for axis, bit in (("x", 1), ("y", 2)):
        start = f"if(spilt & {bit} = 0, {axis}min, NULL)"
        split_exprs.append(
            f"if(min({start}) < max({start}), avg({start}), double('inf')) AS cut_{axis}"
        )
    count_exprs = (
        "count(*) AS n_rows",
        "double(count_if(in_left)) * count_if(NOT in_left) AS n_pairs",
    )
    return aggregate(boxes, CELL_KEY, *count_exprs, *split_exprs, *extra_aggs)


def _select_cells_to_split(cell_stats: DataFrame, max_pairs_per_row: int) -> DataFrame:
    should_split = f"n_pairs > {max_pairs_per_row} * n_rows AND least(cut_x, cut_y) < double('inf')"
    return cell_stats.where(should_split).select(*CELL_KEY, "cut_x", "cut_y", "n_pairs")


@dataclass(frozen=True)
class Quadtree:
    """Cell split points for each level. Any tree gives the same join result; a fitted one compares fewer pairs."""

    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, left: DataFrame, right: DataFrame) -> "Quadtree":
        """Build a quadtree for a tile join of two DataFrames of boxes or points in the same coordinate system.

        The right side is scanned first. The left side is scanned only if some tile could exceed ``CROWDED``.
        """
        # In a self-join, the n rows count on both sides, which halves the number of pairs per row.
        dense_tiles = aggregate(right, TILE, "count(*) AS n").where(
            f"n > {2 * CROWDED if left is right else CROWDED}"
        )
        if dense_tiles.isEmpty():
            return cls()
        boxes = materialize(
            skew_join(
                _root_boxes(left, True).union(_root_boxes(right, False)),
                dense_tiles,
                TILE,
                "semi",
            )
        )
        cells = _select_cells_to_split(materialize(_compute_cell_stats(boxes)), CROWDED)
        levels = []

        sibling_window = "PARTITION BY tile_x, tile_y, cell DIV 4"
        within_growth_limit = f"sum(n_pairs) OVER ({sibling_window}) <= {1 + _MAX_GROWTH} * parent.n_pairs AS pays"
        is_first = f"cell = min(cell) OVER ({sibling_window}) AS is_first"
        parent_expr = "struct(max(cut_x) AS cut_x, max(cut_y) AS cut_y, max(n_pairs) AS n_pairs) AS parent"
        while len(levels) < _MAX_DEPTH and not cells.isEmpty():
            boxes = materialize(
                _split_into_quadrants(
                    skew_join(boxes.drop("cut_x", "cut_y", "n_pairs"), cells, CELL_KEY)
                )
            )
            quadrants = materialize(
                _compute_cell_stats(boxes, parent_expr)
                .selectExpr("*", within_growth_limit, is_first)
                .where("pays")
            )
            splits = quadrants.where("is_first").selectExpr(
                *TILE, "cell DIV 4 AS cell", "parent.cut_x", "parent.cut_y"
            )
            cells = _select_cells_to_split(quadrants, ROOMY)
            levels = [*levels, splits]
        return cls(tuple(levels))

    def place(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``cell`` it intersects; ``spilt`` flags whether it starts west or south of it."""
        df = _with_root_cell(df)
        for splits in self.levels:
            df = _split_into_quadrants(
                skew_join(df, splits, CELL_KEY, "left").fillna(
                    math.inf, ["cut_x", "cut_y"]
                )
            )
            df = df.drop("cut_x", "cut_y")
        return df


EMPTY_QUADTREE = Quadtree()
