"""Set operations on regions that have been clipped into per-tile pieces.

In operations on two DataFrames, SQL arguments refer to the left piece as ``a`` and the right piece as ``b``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from zonelevy.functions.depth import region_at_min_depth
from zonelevy.functions.outline import shape_from_pieces
from zonelevy.functions.shapes import explode_edges, expand_struct
from zonelevy.operators.grid import TILE, Grid
from zonelevy.operators.quadtree import EMPTY_QUADTREE, Quadtree
from zonelevy.operators.relational import aggregate, skew_join, union_all

BOXES_OVERLAP = (
    "a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax"
)
PIECES_PER_MERGE = 32


def join_on_tile(
    left: DataFrame,
    right: DataFrame,
    condition: str = "true",
    how: str = "inner",
    cells: Quadtree = EMPTY_QUADTREE,
    right_is_stored: bool = False,
    keep_cells: bool = False,
) -> DataFrame:
    """Join rows by tile. In tiles split into ``cells``, only rows with intersecting boxes are guaranteed to match.

    Forces a sort-merge join unless the right side is stored: Spark estimates the size of pieces from the unclipped
    shapes, which is too unreliable for a broadcast. The hash lets Spark split hot keys, as in ``skew_join``.
    """
    key_condition = "a.tile_x = b.tile_x AND a.tile_y = b.tile_y AND hash(a.tile_y) = hash(b.tile_y)"
    if cells.levels:
        left = cells.place(left)
        right = cells.place(right)
        key_condition += " AND a.cell = b.cell AND a.spilt & b.spilt = 0"
    right = right if right_is_stored and not cells.levels else right.hint("merge")
    pairs = left.alias("a").join(
        right.alias("b"), expr(f"{key_condition} AND ({condition})"), how
    )
    return pairs.drop("cell", "spilt") if cells.levels and not keep_cells else pairs


def area_terms(
    left: DataFrame,
    right: DataFrame,
    keep: Sequence[str],
    condition: str = "true",
    cells: Quadtree = EMPTY_QUADTREE,
) -> DataFrame:
    """Return signed ``area`` terms that sum to the intersection area of each pair of left and right pieces.

    A piece is a signed sum of the strips under its spans, so the intersection area is the signed sum, over pairs
    of spans ``p`` and ``q``, of the strip under the lower of the two. This is plain arithmetic, so it runs in
    generated code and feeds directly into a partial aggregate without constructing any polygons.
    """
    near_left_piece = "greatest(q.y1, q.y2) > a.ymin AND greatest(q.x1, q.x2) > a.xmin AND least(q.x1, q.x2) < a.xmax"
    strips = (
        join_on_tile(
            left,
            right,
            f"{BOXES_OVERLAP} AND ({condition})",
            cells=cells,
            keep_cells=True,
        )
        .selectExpr("*", "explode_outer(b.spans) AS q")
        .where(f"q IS NULL OR {near_left_piece}")
        .selectExpr(
            *keep,
            "a.area AS left_area",
            "q",
            "explode_outer(if(q IS NULL, NULL, a.spans)) AS p",
        )
        .selectExpr(
            "*",
            "greatest(least(p.x1, p.x2), least(q.x1, q.x2)) AS west",
            "least(greatest(p.x1, p.x2), greatest(q.x1, q.x2)) AS east",
            "(p.y2 - p.y1) / (p.x2 - p.x1) AS p_slope",
            "(q.y2 - q.y1) / (q.x2 - q.x1) AS q_slope",
        )
        .where("p IS NULL OR west < east")
        .selectExpr(
            "*",
            "q.y1 + q_slope * (west - q.x1) AS q_west",
            "q.y1 + q_slope * (east - q.x1) AS q_east",
        )
        .selectExpr(
            "*",
            "q_west - p.y1 - p_slope * (west - p.x1) AS gap_west",
            "q_east - p.y1 - p_slope * (east - p.x1) AS gap_east",
        )
    )
    q_above_p = """CASE WHEN p IS NULL OR greatest(gap_west, gap_east) <= 0 THEN 0
                        WHEN least(gap_west, gap_east) >= 0 THEN gap_west + gap_east
                        ELSE pow(greatest(gap_west, gap_east), 2) / abs(gap_west - gap_east) END"""
    sign = "if(p.x2 < p.x1, -1, 1) * if(q.x2 < q.x1, -1, 1)"
    term = f"if(q IS NULL, left_area, {sign} * (east - west) * (q_west + q_east - {q_above_p}) / 2)"
    return strips.selectExpr(*strips.columns[: len(keep)], f"{term} AS area")


def shared_area(
    left: DataFrame,
    right: DataFrame,
    keep: Sequence[str],
    condition: str = "true",
    cells: Quadtree = EMPTY_QUADTREE,
) -> DataFrame:
    """Sum the intersection ``area`` of left and right pieces, grouped by the ``keep`` expressions."""
    terms = area_terms(left, right, keep, condition, cells)
    return aggregate(terms, terms.columns[:-1], "sum(area) AS area")


def shared_area_by_tile(
    left: DataFrame, right: DataFrame, keep: Sequence[str], cells: Quadtree
) -> DataFrame:
    """Compute ``shared_area`` per tile or cell. Avoids a post-join shuffle, but the join cannot split skewed tiles."""
    partition_keys = [
        "a.tile_x",
        "a.tile_y",
        "hash(a.tile_y) AS tile_hash",
        *(["a.cell"] if cells.levels else []),
    ]
    terms = area_terms(left, right, [*keep, *partition_keys], cells=cells)
    return aggregate(terms, terms.columns[:-1], "sum(area) AS area").select(
        *terms.columns[: len(keep)], "area"
    )


def shared_area_within(
    pieces: DataFrame, keep: Sequence[str], condition: str
) -> DataFrame:
    """Compute ``shared_area`` as a self-join. Scans ``pieces`` multiple times."""
    return shared_area(pieces, pieces, keep, condition, Quadtree.fit(pieces, pieces))


def _build_pieces(
    df: DataFrame,
    keep: Sequence[str],
    spans: str,
    depth: int,
    grid: Grid,
    table: str = "",
) -> DataFrame:
    piece = expand_struct(
        region_at_min_depth(expr(spans), depth, expr(" * ".join(grid.sides(table))))
    )
    return df.select(*map(expr, keep), piece).where("area > 0")


def intersect(
    left: DataFrame, right: DataFrame, keep: Sequence[str], condition: str, grid: Grid
) -> DataFrame:
    """Return the intersection of each left piece with each matching right piece."""
    pairs = join_on_tile(left, right, f"{BOXES_OVERLAP} AND ({condition})")
    spans = f"{grid.spans('a.')} || {grid.spans('b.')}"
    return _build_pieces(pairs, [*keep, "a.tile_x", "a.tile_y"], spans, 2, grid, "a.")


def subtract(
    left: DataFrame, right: DataFrame, keep: Sequence[str], condition: str, grid: Grid
) -> DataFrame:
    """Subtract the matching right piece from each left piece. The right side must already be dissolved."""
    pairs = join_on_tile(left, right, condition, "left")
    reversed_spans = f"transform({grid.spans('b.')}, s -> struct(s.x2 AS x1, s.y2 AS y1, s.x1 AS x2, s.y1 AS y2))"
    spans = f"{grid.spans('a.')} || if(b.area IS NULL, array(), {reversed_spans})"
    return _build_pieces(pairs, [*keep, "a.tile_x", "a.tile_y"], spans, 1, grid, "a.")


def dissolve(
    pieces: DataFrame, keys: Sequence[str], grid: Grid, only_several: bool = False
) -> DataFrame:
    """Merge pieces into one per key and tile, counting overlapping area once. Scans ``pieces`` multiple times.

    Skewed tiles are first reduced by tree aggregation over salted groups, which limits each group to a few dozen
    pieces. Exact duplicates share a salt and are deduplicated before the shuffle. With ``only_several``, groups that
    have only one piece for their key and tile are dropped.
    """
    group_keys = [*keys, *TILE]

    def merge_pieces(
        df: DataFrame, keep: Sequence[str], *salt: str, having: str = "true"
    ) -> DataFrame:
        spans = "if(bool_or(spans IS NULL), NULL, flatten(collect_set(spans))) AS spans"
        groups = aggregate(df, [*keep, *salt], spans, f"{having} AS wanted").where(
            "wanted"
        )
        return _build_pieces(groups, keep, grid.spans(), 1, grid)

    group_filter = "count(*) > 1" if only_several else "true"
    hot_keys = aggregate(pieces, group_keys, "count(*) AS crowd").where(
        f"crowd > {PIECES_PER_MERGE}"
    )
    max_group_size = hot_keys.selectExpr("max(crowd)").first()[0]
    if max_group_size is None:
        return merge_pieces(pieces, group_keys, having=group_filter)

    hot_pieces = skew_join(pieces, hot_keys, group_keys)
    while max_group_size > PIECES_PER_MERGE:
        max_group_size = math.ceil(max_group_size / PIECES_PER_MERGE)
        with_bucket_count = hot_pieces.withColumn(
            "crowd", expr(f"ceil(crowd / {PIECES_PER_MERGE})")
        )
        hot_pieces = merge_pieces(
            with_bucket_count, [*group_keys, "crowd"], "pmod(xxhash64(spans), crowd)"
        )
    partially_merged = union_all(
        [skew_join(pieces, hot_keys, group_keys, "anti"), hot_pieces]
    )
    return merge_pieces(
        partially_merged, group_keys, having=f"{group_filter} OR count(crowd) > 0"
    )


def outline(pieces: DataFrame, keys: Sequence[str], grid: Grid) -> DataFrame:
    """Assemble one ``geom`` per key from its pieces, which must not overlap. Intended for feature-sized regions."""
    west, south = grid.corner()
    piece_struct = f"struct({west} AS west, {south} AS south, {grid.spans()} AS spans)"
    grouped = aggregate(
        pieces, keys, f"sort_array(collect_list({piece_struct})) AS geom"
    )
    return grouped.withColumn("geom", shape_from_pieces(col("geom")))


def as_polygons(
    pieces: DataFrame, keys: Sequence[str], grid: Grid, sheet: float
) -> DataFrame:
    """Convert regions of any extent to one ``geom`` per polygon, split by map sheet to keep each polygon small.

    ``sheet`` must be a power of two and no smaller than a tile. A polygon is identified by ``sheet_x``, ``sheet_y``
    and its west-to-east ``number`` within the sheet, all of which are independent of the grid.
    """
    sheet_exprs = (
        f"floor({coord} / {sheet}D) AS sheet_{axis}"
        for axis, coord in zip("xy", grid.corner())
    )
    sheets = outline(
        pieces.selectExpr("*", *sheet_exprs), [*keys, "sheet_x", "sheet_y"], grid
    )
    polygons = sheets.selectExpr(
        "* EXCEPT (geom)", "posexplode_outer(geom) AS (number, polygon)"
    )
    return polygons.where("polygon IS NOT NULL").selectExpr(
        "* EXCEPT (polygon)", "array(polygon) AS geom"
    )


def seam_lengths(zones: DataFrame, sheet: float) -> DataFrame:
    """Sum the length of ``seams`` (edges shared with polygons on adjacent sheets) for each ``zone_id`` that has any."""
    borders = []
    for across, along in ("xy", "yx"):
        on_border = explode_edges(zones, "zone_id").where(
            f"{across}1 = {across}2 AND {across}1 % {sheet}D = 0"
        )
        endpoint_exprs = (
            f"least({along}1, {along}2) AS low",
            f"greatest({along}1, {along}2) AS high",
        )
        border_key = f"struct('{across}' AS axis, {across}1 AS line, floor(low / {sheet}D) AS sheet) AS side"
        borders.append(on_border.selectExpr("zone_id", *endpoint_exprs, border_key))
    edges = union_all(borders)
    edge_pairs = edges.join(
        edges.toDF("other", "other_low", "other_high", "side"), "side"
    ).where("zone_id <> other")
    overlap_length = "greatest(least(high, other_high) - greatest(low, other_low), 0)"
    return aggregate(edge_pairs, ["zone_id"], f"sum({overlap_length}) AS seams")
