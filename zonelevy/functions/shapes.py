"""Helpers for the ``geom`` column, a nested array of polygons, rings (shell first) and points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from zonelevy.functions.validity import shape_measures

SHAPE_DDL = "array<array<array<struct<x:double,y:double>>>>"
BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")

# Counts all stored points, including closing points. Null polygons and rings count as zero.
N_POINTS = "bigint(coalesce(array_size(flatten(array_compact(flatten(array_compact(geom))))), 0))"
# Ring sizes are included in the hash to distinguish a hole from a second polygon with the same points.
SHAPE_HASH = "xxhash64(transform(geom, polygon -> transform(polygon, ring -> size(ring)) || array(-2)), geom)"


def all_finite_sql(*columns: str) -> str:
    """Return a SQL predicate that checks whether all columns are finite. It never evaluates to null."""
    return (
        "("
        + " AND ".join(f"(abs({name}) < double('inf')) IS TRUE" for name in columns)
        + ")"
    )


def shape_to_wkt(shape: str) -> Column:
    """Format a shape as well-known text (WKT)."""

    def list_sql(array: str, var: str, expr: str) -> str:
        return f"if(size({array}) = 0, 'EMPTY', '(' || array_join(transform({array}, {var} -> {expr}), ', ') || ')')"

    ring_sql = list_sql("ring", "point", "point.x || ' ' || point.y")
    return F.expr(
        "'MULTIPOLYGON ' || "
        + list_sql(shape, "polygon", list_sql("polygon", "ring", ring_sql))
    )


def expand_struct(struct: Column) -> Column:
    """Select a struct's fields as columns.

    Using a generator blocks predicate pushdown on those fields, which would otherwise evaluate the Python
    UDF that produces the struct twice.
    """
    return inline(F.array(struct))


def explode_edges(shapes_df: DataFrame, *keys: str) -> DataFrame:
    """Return one ``x1, y1, x2, y2`` row per edge, with its polygon, ring and edge indices."""
    return (
        shapes_df.selectExpr(*keys, "posexplode(geom) AS (polygon_no, polygon)")
        .selectExpr("* EXCEPT (polygon)", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr("*", "explode(sequence(0, size(ring) - 2)) AS edge_no")
        .selectExpr(
            "* EXCEPT (ring)",
            "ring[edge_no].x AS x1",
            "ring[edge_no].y AS y1",
            "ring[edge_no + 1].x AS x2",
            "ring[edge_no + 1].y AS y2",
        )
    )


def with_bounding_box(shapes_df: DataFrame) -> DataFrame:
    """Add ``xmin``, ``ymin``, ``xmax`` and ``ymax``, which are null for a shape without points."""
    bbox_sql = "array_min(xy.x) AS xmin, array_min(xy.y) AS ymin, array_max(xy.x) AS xmax, array_max(xy.y) AS ymax"
    points_df = shapes_df.selectExpr("*", "flatten(flatten(geom)) AS xy")
    return points_df.selectExpr("* EXCEPT (xy)", f"inline(array(struct({bbox_sql})))")


def with_measures(shapes_df: DataFrame) -> DataFrame:
    """Add ``problem`` (null for valid shapes), and ``area`` and ``perimeter`` (null for invalid shapes)."""
    return shapes_df.select("*", expand_struct(shape_measures("geom")))


def filter_valid_shapes(shapes_df: DataFrame) -> DataFrame:
    """Return the rows whose shape is valid."""
    return with_measures(shapes_df).where("problem IS NULL").select(shapes_df.columns)


def with_profile(shapes_df: DataFrame) -> DataFrame:
    """Add the measures, bounding box and ``n_points`` so that downstream steps can work without the geometry."""
    return with_bounding_box(with_measures(shapes_df)).selectExpr(
        "*", "array_size(flatten(flatten(geom))) AS n_points"
    )
