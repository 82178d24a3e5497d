"""Compute hydrant service coverage along the street network."""

from datetime import date

from pyspark.sql import DataFrame

from zonelevy.functions.shapes import all_finite_sql
from zonelevy.operators.graph import shortest_distances
from zonelevy.operators.proximity import join_nearby_segments
from zonelevy.operators.relational import aggregate, skew_join, union_all

# Distances within this tolerance of each other are tied, and a distance below it is reported as 0.
DISTANCE_TOLERANCE = 0.001

_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")


def _snap_to_zero(distance: str) -> str:
    return f"if({distance} < {DISTANCE_TOLERANCE}, 0D, {distance})"


def in_service(as_of_date: date) -> str:
    """Return a SQL predicate for whether a hydrant is installed and not yet retired on ``as_of_date``. Never null."""
    return f"((installed_on > DATE '{as_of_date}' OR retired_on <= DATE '{as_of_date}') IS NOT TRUE)"


def active_fire_hydrants(hydrants: DataFrame, as_of_date: date) -> DataFrame:
    """Return the fire protection hydrants that have finite coordinates and are in service on ``as_of_date``."""
    return hydrants.where(
        f"fire_flag = 'Y' AND {all_finite_sql('x', 'y')} AND {in_service(as_of_date)}"
    )


def valid_streets(streets: DataFrame) -> DataFrame:
    """Keep streets whose four coordinates are finite and add their ``length``."""
    return streets.where(all_finite_sql(*_ENDPOINT_COLUMNS)).selectExpr(
        "*", "hypot(x2 - x1, y2 - y1) AS length"
    )


def junctions(streets: DataFrame) -> DataFrame:
    """Return each ``node_id`` with its ``x`` and ``y``, taking the minimum position if its streets disagree."""
    endpoints = "struct(from_node AS node_id, x1 AS x, y1 AS y), struct(to_node AS node_id, x2 AS x, y2 AS y)"
    nodes = aggregate(
        valid_streets(streets).selectExpr(f"inline(array({endpoints}))"),
        ["node_id"],
        "min(struct(x, y)) AS spot",
    )
    return nodes.selectExpr("node_id", "spot.x", "spot.y")


def snap_to_streets(
    hydrants: DataFrame, streets: DataFrame, radius: float
) -> DataFrame:
    """Find each hydrant's nearest ``street_id`` within ``radius``, the ``distance`` to it and the offset ``along`` it.

    Hydrants are deduplicated by location, and streets by endpoints, before the search.
    """
    segments = aggregate(
        valid_streets(streets), _ENDPOINT_COLUMNS, "min(street_id) AS street_id"
    )
    pairs = join_nearby_segments(hydrants.select("x", "y").distinct(), segments, radius)
    min_distances = aggregate(pairs, ["x", "y"], "min(distance) AS shortest")
    tied = skew_join(pairs, min_distances, ["x", "y"]).where(
        f"distance <= shortest + {DISTANCE_TOLERANCE}"
    )
    best_matches = aggregate(
        tied, ["x", "y"], "min(struct(street_id, distance, along)) AS best"
    )
    return skew_join(hydrants, best_matches, ["x", "y"], "left").selectExpr(
        "hydrant_id",
        "best.street_id",
        f"{_snap_to_zero('best.distance')} AS distance",
        f"{_snap_to_zero('best.along')} AS along",
    )


def reachable_nodes(
    snapped: DataFrame, streets: DataFrame, service_distance: float
) -> DataFrame:
    """Return each ``node_id`` within the service distance of a snapped hydrant, with the shortest ``distance``."""
    streets = valid_streets(streets)
    directed_edges = "struct(from_node AS a, to_node AS b, length), struct(to_node AS a, from_node AS b, length)"
    source_nodes = "struct(from_node AS node, along AS distance), struct(to_node AS node, abs(length - along) AS distance)"
    reachable = shortest_distances(
        streets.selectExpr(f"inline(array({directed_edges}))"),
        skew_join(snapped, streets, "street_id").selectExpr(
            f"inline(array({source_nodes}))"
        ),
        service_distance + DISTANCE_TOLERANCE,
    )
    return reachable.selectExpr(
        "node AS node_id", f"{_snap_to_zero('distance')} AS distance"
    )


def served_segments(
    snapped: DataFrame, streets: DataFrame, service_distance: float
) -> DataFrame:
    """Return the street sections within the service distance, as ``x1, y1, x2, y2`` segments."""
    reachable = reachable_nodes(snapped, streets, service_distance)
    remaining_distances = reachable.selectExpr(
        "node_id", f"greatest({service_distance}D - distance, 0) AS spare"
    )
    streets = valid_streets(streets)
    endpoints = "struct(from_node AS node_id, 0D AS along), struct(to_node AS node_id, length AS along)"
    from_junctions = skew_join(
        streets.selectExpr("*", f"inline(array({endpoints}))"),
        remaining_distances,
        "node_id",
    )
    from_hydrants = skew_join(streets, snapped, "street_id").selectExpr(
        "*", f"{service_distance}D AS spare"
    )
    fractions = (
        "greatest(try_divide(along - spare, length), 0)",
        "least(try_divide(along + spare, length), 1)",
    )
    endpoints = (
        f"{axis}1 + ({axis}2 - {axis}1) * {fraction}"
        for fraction in fractions
        for axis in "xy"
    )
    return (
        union_all([from_junctions, from_hydrants])
        .selectExpr(*endpoints)
        .toDF(*_ENDPOINT_COLUMNS)
        .distinct()
    )
