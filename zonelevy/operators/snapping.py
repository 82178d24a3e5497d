"""Snap zone boundaries onto the lot lines that they were meant to follow."""

from pyspark.sql import DataFrame

from zonelevy.functions.shapes import explode_edges, filter_valid_shapes
from zonelevy.operators.grid import Grid
from zonelevy.operators.proximity import join_nearby_segments
from zonelevy.operators.relational import aggregate
from zonelevy.session import materialize

_EDGE_KEY = ("zone_id", "polygon_no", "ring_no", "edge_no")


def _assemble_shapes(points: DataFrame) -> DataFrame:
    """Reassemble each zone's ``geom`` from its points, ordered by edge and by the distance ``along`` it."""
    points_expr = "sort_array(collect_list(struct(edge_no, along, struct(x, y) AS point))).point AS points"
    rings = aggregate(points.repartition("zone_id"), _EDGE_KEY[:3], points_expr)
    polygon_expr = "sort_array(collect_list(struct(ring_no, array_append(points, points[0]) AS ring))).ring AS polygon"
    polygons = aggregate(rings, _EDGE_KEY[:2], polygon_expr)
    return aggregate(
        polygons,
        ["zone_id"],
        "sort_array(collect_list(struct(polygon_no, polygon))).polygon AS geom",
    )


def _snap_vertices(
    vertices: DataFrame, lot_lines: DataFrame, tolerance: float, grid: Grid
) -> DataFrame:
    """Snap each zone vertex to the nearest lot vertex in range, else the nearest lot line, else leave it unchanged."""
    projected_point = "x1 + (x2 - x1) * try_divide(along, length) AS x, y1 + (y2 - y1) * try_divide(along, length) AS y"
    target_expr = f"""CASE WHEN hypot(x - x1, y - y1) <= {tolerance}D
                          THEN struct(0 AS choice, hypot(x - x1, y - y1) AS distance, x1 AS x, y1 AS y)
                      WHEN distance = 0 THEN struct(1 AS choice, distance, x, y)
                      ELSE struct(1 AS choice, distance, {projected_point}) END AS target"""
    candidates = join_nearby_segments(vertices, lot_lines, tolerance, grid).selectExpr(
        *_EDGE_KEY, target_expr
    )
    fallbacks = vertices.selectExpr(
        *_EDGE_KEY, "struct(2 AS choice, 0D AS distance, x, y) AS target"
    )
    best_targets = aggregate(
        candidates.union(fallbacks), _EDGE_KEY, "min(target) AS target"
    )
    return best_targets.selectExpr(*_EDGE_KEY, "0D AS along", "target.x", "target.y")


def snap_to_fabric(zones: DataFrame, parcels: DataFrame, tolerance: float) -> DataFrame:
    """Return the valid zones with their boundaries snapped to lot lines within ``tolerance``.

    Zone vertices are snapped, and nearby lot vertices are inserted into zone edges. Parcels are never modified. If
    snapping would make a zone invalid, it keeps its original geometry and ``is_snapped`` is false.
    """
    grid = Grid.fit(zones, parcels, min_size=tolerance)
    zones = materialize(filter_valid_shapes(zones))
    lot_lines = materialize(
        explode_edges(filter_valid_shapes(parcels.select("geom"))).selectExpr(
            "x1", "y1", "x2", "y2"
        )
    )
    edges = explode_edges(zones, "zone_id")

    snapped_vertices = _snap_vertices(
        edges.selectExpr(*_EDGE_KEY, "x1 AS x", "y1 AS y"), lot_lines, tolerance, grid
    )
    inserted_vertices = (
        join_nearby_segments(
            lot_lines.selectExpr("x1 AS x", "y1 AS y").distinct(),
            edges,
            tolerance,
            grid,
        )
        .where(f"least(hypot(x - x1, y - y1), hypot(x - x2, y - y2)) > {tolerance}D")
        .selectExpr(*snapped_vertices.columns)
    )
    snapped_zones = filter_valid_shapes(
        _assemble_shapes(snapped_vertices.union(inserted_vertices))
    ).withColumnRenamed("geom", "snapped")
    joined = zones.join(snapped_zones, "zone_id", "left")
    output_exprs = (
        "coalesce(snapped, geom) AS geom",
        "snapped IS NOT NULL AS is_snapped",
    )
    return joined.selectExpr("* EXCEPT (geom, snapped)", *output_exprs)
