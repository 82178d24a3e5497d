"""Join points to the line segments near them."""

from pyspark.sql import DataFrame

from zonelevy.functions.axis import Axis
from zonelevy.functions.shapes import BBOX_COLUMNS
from zonelevy.operators.grid import TILE, Grid
from zonelevy.operators.quadtree import Quadtree
from zonelevy.operators.regions import join_on_tile

# Pad the search radius so that floating-point rounding does not drop any candidates.
_RADIUS_PADDING_FACTOR = 1 + 1e-6


def with_buffered_box(segments: DataFrame, radius: float) -> DataFrame:
    """Add the bounding box of each ``x1, y1, x2, y2`` segment, buffered by ``radius``."""
    min_exprs = (
        f"least({axis}1, {axis}2) - {radius * _RADIUS_PADDING_FACTOR}D AS {axis}min"
        for axis in "xy"
    )
    max_exprs = (
        f"greatest({axis}1, {axis}2) + {radius * _RADIUS_PADDING_FACTOR}D AS {axis}max"
        for axis in "xy"
    )
    return segments.selectExpr("*", *min_exprs, *max_exprs)


def tiles_within(segments: DataFrame, radius: float, grid: Grid) -> DataFrame:
    """Explode each segment, by grid column, into one row per tile that may contain a point within ``radius``."""
    west, south, east, north = (f"{bound}D" for bound in grid.extent)
    radius *= _RADIUS_PADDING_FACTOR

    def explode_tiles_sql(
        axis: Axis, low: str, high: str, extent_min: str, extent_max: str
    ) -> str:
        first_tile = axis.tile_sql(
            f"least(greatest({low}, {extent_min}), {extent_max}) - {radius}D"
        )
        last_tile = axis.tile_sql(
            f"greatest(least({high}, {extent_max}), {extent_min}) + {radius}D"
        )
        return f"explode(sequence({first_tile}, {last_tile}))"

    def interpolate_y_sql(x: str, y_if_vertical: str) -> str:
        return f"if(x1 = x2, {y_if_vertical}, y1 + (y2 - y1) * least(greatest(({x} - x1) / (x2 - x1), 0), 1))"

    tile_x_expr = explode_tiles_sql(
        grid.columns, "least(x1, x2)", "greatest(x1, x2)", west, east
    )
    tile_y_expr = explode_tiles_sql(
        grid.rows, "least(y_west, y_east)", "greatest(y_west, y_east)", south, north
    )
    y_west = interpolate_y_sql(f"{grid.columns.border_sql('tile_x')} - {radius}D", "y1")
    y_east = interpolate_y_sql(
        f"{grid.columns.border_sql('tile_x + 1')} + {radius}D", "y2"
    )
    return (
        segments.selectExpr("*", f"{tile_x_expr} AS tile_x")
        .selectExpr("*", f"{y_west} AS y_west", f"{y_east} AS y_east")
        .selectExpr("*", f"{tile_y_expr} AS tile_y")
        .drop("y_west", "y_east")
    )


def distance_to_segment(x: str, y: str, prefix: str = "") -> str:
    """Return SQL for the distance from a point to the ``x1, y1, x2, y2`` segment whose columns have ``prefix``."""
    dx = f"({x} - {prefix}x1)"
    dy = f"({y} - {prefix}y1)"
    segment_dx = f"({prefix}x2 - {prefix}x1)"
    segment_dy = f"({prefix}y2 - {prefix}y1)"
    projection = f"try_divide({dx} * {segment_dx} + {dy} * {segment_dy}, {segment_dx} * {segment_dx} + {segment_dy} * {segment_dy})"
    fraction = f"least(greatest({projection}, 0), 1)"
    return f"hypot({dx} - {fraction} * {segment_dx}, {dy} - {fraction} * {segment_dy})"


def join_nearby_segments(
    points: DataFrame, segments: DataFrame, radius: float, grid: Grid | None = None
) -> DataFrame:
    """Join each ``x, y`` point to every ``x1, y1, x2, y2`` segment at most ``radius`` away.

    Adds the segment's ``length``, the ``distance`` to its closest point and that point's offset ``along`` the
    segment. Coordinates must be finite, and the two DataFrames must not share any column names.
    """
    grid = grid or Grid.fit(points, segments, min_size=radius)
    join_inputs = grid.locate(points), tiles_within(
        with_buffered_box(segments, radius), radius, grid
    )
    pairs = join_on_tile(*join_inputs, cells=Quadtree.fit(*join_inputs)).drop(
        *TILE, *BBOX_COLUMNS
    )
    squared_length = "(x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)"
    fraction = f"least(greatest(try_divide((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1), {squared_length}), 0), 1)"
    distance = """CASE share WHEN 0 THEN hypot(x - x1, y - y1) WHEN 1 THEN hypot(x - x2, y - y2)
                  ELSE abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) / length END"""
    return (
        pairs.selectExpr(
            "*", f"sqrt({squared_length}) AS length", f"{fraction} AS share"
        )
        .selectExpr(
            "* EXCEPT (share)", f"{distance} AS distance", "share * length AS along"
        )
        .where(f"distance <= {radius}D")
    )
