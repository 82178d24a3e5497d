"""Boundary-inclusive spatial joins: point-in-polygon lookups and parcel-zone intersections.

The predicates compare original coordinates, never clipped ones, without rounding. A point therefore matches a ring
only if it lies exactly on it, and is otherwise assigned to the correct side.
"""

from pyspark.sql import DataFrame

from zonelevy.functions.orientation import orientation_sql
from zonelevy.functions.shapes import BBOX_COLUMNS
from zonelevy.operators.grid import Grid
from zonelevy.operators.overlay import AREA_EPSILON
from zonelevy.operators.proximity import (
    distance_to_segment,
    tiles_within,
    with_buffered_box,
)
from zonelevy.operators.quadtree import Quadtree
from zonelevy.operators.regions import area_terms, join_on_tile
from zonelevy.operators.relational import aggregate, union_all
from zonelevy.session import materialize, materialize_all


def _contains_point(rings_count: bool) -> str:
    """Return SQL for whether piece ``b`` contains point ``a``, using the winding number of the spans above the point."""
    collinear_case = (
        "if(a.y >= least(e.y1, e.y2) AND a.y <= greatest(e.y1, e.y2), NULL, 0)"
        if rings_count
        else "0"
    )
    winding_delta = f"array(int(a.x < e.x2), {collinear_case}, -int(a.x < e.x1))[1 + {orientation_sql('e', 'a.x', 'a.y')}]"
    in_x_range = "a.x >= least(e.x1, e.x2) AND a.x <= greatest(e.x1, e.x2)"
    winding_number = f"aggregate(b.spans, 0, (depth, e) -> if({in_x_range}, depth + {winding_delta}, depth))"
    # The winding number is null on a ring and in a fully covered tile.
    return f"a.x >= b.xmin AND a.x <= b.xmax AND a.y >= b.ymin AND a.y <= b.ymax AND coalesce({winding_number}, 1) > 0"


_BOXES_INTERSECT = (
    "a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax"
)
# Edges ``p`` and ``q`` intersect if both of these predicates are true.
_EDGE_BOXES_INTERSECT = """
    least(p.x1, p.x2) <= greatest(q.x1, q.x2) AND least(q.x1, q.x2) <= greatest(p.x1, p.x2)
    AND least(p.y1, p.y2) <= greatest(q.y1, q.y2) AND least(q.y1, q.y2) <= greatest(p.y1, p.y2)"""
_EDGES_STRADDLE = f"""
    {orientation_sql("p", "q.x1", "q.y1")} * {orientation_sql("p", "q.x2", "q.y2")} <= 0
    AND {orientation_sql("q", "p.x1", "p.y1")} * {orientation_sql("q", "p.x2", "p.y2")} <= 0"""


def _is_below_tile_top(span: str, grid: Grid) -> str:
    return f"least({span}.y1, {span}.y2) < {grid.rows.border_sql('a.tile_y + 1')}"


def grid_for_points(features: DataFrame, zones: DataFrame) -> Grid:
    """Fit a finer grid than an overlay's: a point is always in one tile, so smaller tiles mean fewer edge tests."""
    return Grid.fit(features, zones, edges_across=6)


def _join_to_shapes(
    tiled: DataFrame, shapes: DataFrame, grid: Grid, condition: str, how: str = "inner"
) -> DataFrame:
    """Pair rows ``a`` that have their tiles with the pieces ``b`` of valid shapes, dividing crowded tiles."""
    pieces = materialize(grid.cut(shapes, whole_edges=True))
    return join_on_tile(tiled, pieces, condition, how, Quadtree.fit(tiled, pieces))


def locate(
    points: DataFrame, shapes: DataFrame, grid: Grid, condition: str = "true"
) -> DataFrame:
    """Left join each finite point ``a`` to every valid shape ``b`` that contains it, boundary included.

    An unmatched point is kept once, with nulls for the shape's columns. If column names collide, the point's is kept.
    """
    join_condition = f"({condition}) AND {_contains_point(rings_count=True)}"
    joined = _join_to_shapes(grid.locate(points), shapes, grid, join_condition, "left")
    shape_columns = (
        f"b.{name}" for name in shapes.columns if name not in ("geom", *points.columns)
    )
    return joined.selectExpr(*(f"a.{name}" for name in points.columns), *shape_columns)


def locate_in_layer(points: DataFrame, zones: DataFrame, grid: Grid) -> DataFrame:
    """Run ``locate`` against the zones of each point's own ``layer``, adding ``zone_id`` and ``code``."""
    return locate(
        points,
        zones.selectExpr("layer", "zone_id", "code", "geom"),
        grid,
        "a.layer = b.layer",
    )


def records_near(parcels: DataFrame, segments: DataFrame, radius: float) -> DataFrame:
    """Return the ``object_id`` of each valid record within ``radius`` of an ``x1, y1, x2, y2`` segment.

    A record matches if one of its edges is within the radius, or if it contains the whole segment.
    """
    buffered = with_buffered_box(segments, radius).selectExpr(
        "*", "x1 AS x", "y1 AS y", "struct(x1, y1, x2, y2) AS q"
    )
    grid = Grid.fit(
        parcels,
        buffered.select(*BBOX_COLUMNS).toDF("x1", "y1", "x2", "y2"),
        edges_across=1,
        min_size=radius,
    )
    records = grid.near(parcels.select("object_id", "geom"))

    distance_args = (
        (f"{edge}.x{end}", f"{edge}.y{end}", f"{other}.")
        for edge, other in ("pq", "qp")
        for end in "12"
    )
    min_distance = (
        f"least({', '.join(distance_to_segment(*args) for args in distance_args)})"
    )
    within_radius = (
        f"{min_distance} <= {radius}D OR {_EDGE_BOXES_INTERSECT} AND {_EDGES_STRADDLE}"
    )
    starts_in_tile = f"a.tile_x = {grid.columns.tile_sql('a.x')} AND a.tile_y = {grid.rows.tile_sql('a.y')}"
    is_near = f"exists(b.spans, p -> {_is_below_tile_top('p', grid)} AND ({within_radius})) OR {starts_in_tile} AND {_contains_point(True)}"
    pairs = _join_to_shapes(
        tiles_within(buffered, radius, grid),
        records,
        grid,
        f"{_BOXES_INTERSECT} AND ({is_near})",
    )
    return pairs.select("object_id").distinct()


def containing_zones(points: DataFrame, zones: DataFrame, grid: Grid) -> DataFrame:
    """Join each finite point to the ``zone_id`` of every zone containing it. A boundary belongs to one side only."""
    joined = _join_to_shapes(
        grid.locate(points),
        zones.select("zone_id", "geom"),
        grid,
        _contains_point(rings_count=False),
    )
    return joined.selectExpr(*(f"a.{name}" for name in points.columns), "b.zone_id")


def find_intersections(parcels: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``object_id``, ``zone_id``, ``code`` and shared ``area`` for each record and zone that touch or overlap."""
    parcels = parcels.select("object_id", "geom")
    zones = zones.select("zone_id", "code", "geom")
    grid = Grid.fit(parcels, zones)
    pair_key = ("object_id", "zone_id", "code")
    parcel_rings = grid.cut(parcels, whole_edges=True)
    parcel_pieces = grid.cut(parcels)
    zone_rings, zone_pieces = materialize_all(
        grid.cut(zones, whole_edges=True), grid.cut(zones)
    )
    # The exact test does not support codegen, so it runs after the filter rather than as part of it.
    edge_pairs = (
        join_on_tile(
            parcel_rings,
            zone_rings,
            _BOXES_INTERSECT,
            cells=Quadtree.fit(parcel_rings, zone_rings),
        )
        .selectExpr("*", "explode(b.spans) AS q")
        .where(_is_below_tile_top("q", grid))
        .selectExpr("*", "explode(a.spans) AS p")
        .where(f"{_EDGE_BOXES_INTERSECT} AND {_is_below_tile_top('p', grid)}")
        .selectExpr(*pair_key, "0D AS area", f"{_EDGES_STRADDLE} AS rings_meet")
    )
    candidates = union_all(
        [
            area_terms(
                parcel_pieces,
                zone_pieces,
                pair_key,
                cells=Quadtree.fit(parcel_pieces, zone_pieces),
            ),
            edge_pairs,
        ]
    )
    totals = aggregate(
        candidates, pair_key, "sum(area) AS area", "bool_or(rings_meet) AS rings_meet"
    )
    return totals.where(f"rings_meet OR area > {AREA_EPSILON}").drop("rings_meet")
