"""A tile grid that turns every spatial join into an equi-join on the tile key.

Shapes are clipped into one *piece* per tile, so a county-sized zone is never replicated per parcel. Each parcel is
compared only with the few edges in its own tiles, and with none in a tile that the zone fully covers.

The core extent, where most features lie, uses square tiles sized for its parcels. Outliers far beyond it get their
own column and row sizes, so they are as precise as their coordinates allow and do not affect the core tile size.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from zonelevy.functions.axis import Axis, nearest_power_of_two
from zonelevy.functions.clipping import STACKED_PIECE_FIELDS, make_tile_clipper
from zonelevy.functions.segments import to_ddl
from zonelevy.functions.shapes import (
    BBOX_COLUMNS,
    all_finite_sql,
    filter_valid_shapes,
    with_bounding_box,
)
from zonelevy.operators.relational import aggregate, union_all
from zonelevy.session import materialize

TILE = ("tile_x", "tile_y")

MAX_TILES_PER_POINT = 8
MAX_POINTS_PER_TILE = 1_000
MIN_TILES_ACROSS = 16
MAX_TILES_PER_TASK = 100_000
# Real-world projected coordinates, in metres or feet, never reach 2 ** 28.
_PLAUSIBLE_COORD_BITS = 28
# Fraction of features trimmed from each side to estimate the core extent when there are outliers.
_OUTLIER_FRACTION = 0.005

Extent = tuple[float, float, float, float]


def _bounding_boxes(features: DataFrame) -> DataFrame:
    """Return the finite bounding boxes of measured records, shapes, ``x1, y1, x2, y2`` segments or points."""
    if {"n_points", *BBOX_COLUMNS} <= set(features.columns):
        boxes = (
            features.where("problem IS NULL")
            if "problem" in features.columns
            else features
        )
    elif "geom" in features.columns:
        boxes = with_bounding_box(
            features.selectExpr(
                "geom", "array_size(flatten(flatten(geom))) AS n_points"
            )
        )
    elif "x1" in features.columns:
        bbox_exprs = [f"least({axis}1, {axis}2) AS {axis}min" for axis in "xy"]
        bbox_exprs += [f"greatest({axis}1, {axis}2) AS {axis}max" for axis in "xy"]
        boxes = features.selectExpr(*bbox_exprs, "4 AS n_points")
    else:
        boxes = features.selectExpr(
            "x AS xmin", "y AS ymin", "x AS xmax", "y AS ymax", "1 AS n_points"
        )
    return boxes.selectExpr(*BBOX_COLUMNS, "n_points").where(
        all_finite_sql("(xmax - xmin) * (ymax - ymin)")
    )


def _union_bounding_boxes(tables: list[DataFrame]) -> DataFrame:
    return union_all(
        _bounding_boxes(table).selectExpr("*", f"{index} AS source")
        for index, table in enumerate(tables)
    )


def _profile_boxes(
    boxes: DataFrame, extent: Extent = (-math.inf, -math.inf, math.inf, math.inf)
) -> list[Row]:
    """Collect one row of size statistics per non-empty table, with widths and heights clipped to ``extent``."""
    west, south, east, north = (f"double('{bound}')" for bound in extent)
    box_sizes = boxes.selectExpr(
        "*",
        "2 * (xmax - xmin + ymax - ymin) AS girth",
        f"greatest(least(xmax, {east}) - greatest(xmin, {west}), 0) AS width",
        f"greatest(least(ymax, {north}) - greatest(ymin, {south}), 0) AS height",
    )
    statistics = (
        "array(min(xmin), min(ymin), max(xmax), max(ymax)) AS extent",
        "sum(n_points) AS n_points",
        "sum(width + height) AS length",
        "sum(width * height) AS area",
        "max(width * height) AS largest",
        "least(approx_percentile(girth / n_points, 0.25, 100), sum(girth) / sum(n_points)) AS short_edge",
    )
    return sorted(aggregate(box_sizes, ["source"], *statistics).collect())


def _common_extent(profiles: list[Row]) -> Extent:
    wests, souths, easts, norths = zip(*(profile.extent for profile in profiles))
    west, south = max(wests), max(souths)
    return west, south, max(min(easts), west), max(min(norths), south)


def _area_of(profiles: list[Row], source: int) -> float:
    return sum(profile.area for profile in profiles if profile.source == source)


def _max_tile_size(profiles: list[Row], extent: Extent) -> float:
    """Return the largest tile size that still gives enough join keys to distribute the data across a cluster."""
    tiles_across = max(
        MIN_TILES_ACROSS,
        math.sqrt(sum(p.n_points for p in profiles) / MAX_POINTS_PER_TILE),
    )
    return max(extent[2] - extent[0], extent[3] - extent[1]) / tiles_across


def _min_tile_size(profiles: list[Row]) -> float:
    """Return the smallest tile size that keeps the piece count proportional to the point count."""
    max_pieces = (
        MAX_TILES_PER_POINT * sum(p.n_points for p in profiles) + MIN_TILES_ACROSS**2
    )
    return max(
        math.sqrt(sum(p.area for p in profiles) / max_pieces),
        sum(p.length for p in profiles) / max_pieces,
    )


def _occupied_intervals(
    boxes: DataFrame, axis: str, low: float, high: float, margin: float
) -> tuple[list[float], list[float]]:
    """Return the core interval along one axis, and the endpoints of all intervals in which boxes begin or end.

    Plausible coordinates form one interval, and each further power of two forms another. Intervals are padded so
    that no shape comes within rounding error of the much wider adjacent tiles.
    """
    coords = boxes.selectExpr(
        f"explode(array(greatest({axis}min, {low}D), least({axis}max, {high}D))) AS side"
    )
    coords = coords.selectExpr(f"least(greatest(side, {low}D), {high}D) AS side")
    magnitude = f"sign(side) * greatest(floor(log2(abs(side))) + 1 - {_PLAUSIBLE_COORD_BITS}, 0)"
    quantiles = f"approx_percentile(side, array({_OUTLIER_FRACTION}D, {1 - _OUTLIER_FRACTION}D), 1000) AS bulk"
    buckets = aggregate(
        coords,
        [magnitude],
        "count(*) AS n",
        "min(side) AS low",
        "max(side) AS high",
        quantiles,
    ).collect()

    def pad_interval(start: float, end: float, fraction: float) -> list[float]:
        padding = max(
            fraction * (end - start), margin, 2.0**-36 * max(abs(start), abs(end))
        )
        return [start - padding, end + padding]

    largest_bucket = max(buckets, key=lambda bucket: (bucket.n, -abs(bucket.low)))
    intervals = {
        bucket.low: pad_interval(bucket.low, bucket.high, 1 / MIN_TILES_ACROSS)
        for bucket in buckets
    }
    core_interval = sorted(
        intervals[largest_bucket.low] + pad_interval(*largest_bucket.bulk, 1)
    )[1:3]
    return core_interval, sorted(
        {*core_interval, *(end for interval in intervals.values() for end in interval)}
    )


def _build_graded_axis(
    core_interval: list[float], breakpoints: list[float], size: float, min_size: float
) -> Axis:
    """Build an axis with tiles of ``size`` in the core interval, and a few tiles in every other interval."""
    steps = [
        (
            min(size, end - start)
            if core_interval[0] <= start < core_interval[1]
            else max((end - start) / MIN_TILES_ACROSS, min_size)
        )
        for start, end in zip(breakpoints, breakpoints[1:])
    ]
    min_steps = [
        2.0**-44 * max(1.0, abs(start), abs(end))
        for start, end in zip(breakpoints, breakpoints[1:])
    ]
    return Axis(
        [nearest_power_of_two(max(pair)) for pair in zip(steps, min_steps)],
        breakpoints[1:-1],
    )


@dataclass(frozen=True)
class Grid:
    """A tile grid over ``extent``. Core tiles have side length ``size``, a power of two so that borders are exact.

    ``largest`` is the largest area that a single shape is expected to cover in the core extent. ``graded`` holds the
    column and row axes of a non-uniform grid. ``cover`` estimates the fraction of the first table passed to ``fit``
    that is covered by the last.
    """

    size: float
    extent: Extent
    largest: float = math.inf
    graded: tuple[Axis, Axis] | None = None
    cover: float = 1.0

    @classmethod
    def fit(
        cls,
        *tables: DataFrame,
        edges_across: float = 12,
        min_size: float = 0.0,
        max_size: float = math.inf,
        all_of_first: bool = False,
    ) -> "Grid":
        """Fit a grid for joining feature tables over the intersection of their extents.

        A tile is about ``edges_across`` edges wide, based on the lower quartile of edge lengths so that dense urban
        areas determine the size, not rural ones. With ``all_of_first`` the grid covers the whole first table.
        ``max_size`` is respected unless it would produce thousands of times more pieces than the shapes have points.
        """

        def get_target_size(profiles: list[Row], core_extent: Extent) -> float:
            return min(
                edges_across * max(p.short_edge for p in profiles),
                _max_tile_size(profiles, core_extent),
            )

        def choose_tile_size(profiles: list[Row], core_extent: Extent) -> float:
            budget_floor = _min_tile_size(profiles)
            precision_floor = max(1.0, *map(abs, core_extent)) * 2.0**-44
            size = min(
                max(get_target_size(profiles, core_extent), min_size, budget_floor),
                max_size,
            )
            return nearest_power_of_two(max(size, budget_floor / 64, precision_floor))

        def fits_piece_budget(profiles: list[Row], core_extent: Extent) -> bool:
            return _min_tile_size(profiles) <= 2 * get_target_size(
                profiles, core_extent
            )

        def estimate_coverage(profiles: list[Row]) -> float:
            return _area_of(profiles, len(tables) - 1) / (first_table_area or math.inf)

        profiles = _profile_boxes(boxes := _union_bounding_boxes(list(tables)))
        first_table_area = _area_of(profiles, 0)
        if profiles:
            extent = _common_extent(profiles[:1] if all_of_first else profiles)
            has_plausible_coords = max(map(abs, extent)) < 2**_PLAUSIBLE_COORD_BITS
            if (
                has_plausible_coords
                and len(tables) > 1
                and not fits_piece_budget(profiles, extent)
            ):
                # One table may extend far beyond the common extent, where it produces no pieces.
                profiles = _profile_boxes(boxes, extent)
            if has_plausible_coords and fits_piece_budget(profiles, extent):
                max_area = max(p.largest for p in profiles)
                return cls(
                    choose_tile_size(profiles, extent),
                    extent,
                    max_area,
                    cover=estimate_coverage(profiles),
                )
            # There are outliers. Invalid ones are never clipped, and valid ones must not coarsen the whole grid.
            validated = [
                (
                    filter_valid_shapes(t)
                    if "geom" in t.columns and "problem" not in t.columns
                    else t
                )
                for t in tables
            ]
            boxes = materialize(_union_bounding_boxes(validated))
            profiles = _profile_boxes(boxes)
        if not profiles:
            return cls(1.0, (0.0, 0.0, 0.0, 0.0), 0.0)

        extent = _common_extent(profiles[:1] if all_of_first else profiles)
        x_intervals, y_intervals = (
            _occupied_intervals(boxes, axis, *extent[i::2], max(min_size, 1.0))
            for i, axis in enumerate("xy")
        )
        core_extent = (
            x_intervals[0][0],
            y_intervals[0][0],
            x_intervals[0][1],
            y_intervals[0][1],
        )
        profiles = _profile_boxes(boxes, core_extent)
        size = choose_tile_size(profiles, core_extent)
        graded_axes = _build_graded_axis(
            *x_intervals, size, min_size
        ), _build_graded_axis(*y_intervals, size, min_size)
        return cls(
            size,
            extent,
            max(p.largest for p in profiles),
            graded_axes,
            estimate_coverage(profiles),
        )

    @cached_property
    def columns(self) -> Axis:
        return self.graded[0] if self.graded else Axis([self.size])

    @cached_property
    def rows(self) -> Axis:
        return self.graded[1] if self.graded else Axis([self.size])

    def sides(self, prefix: str = "") -> tuple[str, str]:
        """Return SQL for the width and height of a row's tile. ``prefix`` qualifies its columns, such as ``a.``."""
        return self.columns.width_sql(f"{prefix}tile_x"), self.rows.width_sql(
            f"{prefix}tile_y"
        )

    def corner(self, prefix: str = "") -> tuple[str, str]:
        """Return SQL for the coordinates of the south-west corner of a row's tile."""
        return self.columns.border_sql(f"{prefix}tile_x"), self.rows.border_sql(
            f"{prefix}tile_y"
        )

    def near(self, shapes: DataFrame) -> DataFrame:
        """Keep shapes whose bounding boxes intersect the extent. With few parcels, this avoids clipping most zones."""
        west, south, east, north = self.extent
        intersects_extent = f"xmax >= {west}D AND ymax >= {south}D AND xmin <= {east}D AND ymin <= {north}D"
        with_bbox = shapes if "xmin" in shapes.columns else with_bounding_box(shapes)
        return with_bbox.where(intersects_extent).selectExpr(*shapes.columns)

    def cut(
        self, shapes: DataFrame, whole_edges: bool = False, all_valid: bool = False
    ) -> DataFrame:
        """Clip each valid ``geom`` into pieces, each with its tile, ``area``, bounding box and ``spans``.

        A piece that fills its tile has null spans. ``whole_edges`` is for exact intersection tests: pieces keep
        the original coordinates, and the area and bounding box of their whole shape. Set ``all_valid`` to skip
        validation for shapes already known to be valid.
        """
        tile_bounds = tuple(
            int(axis.tile(bound))
            for axis, bound in zip((self.columns, self.rows) * 2, self.extent)
        )
        clipper = make_tile_clipper(
            self.columns, self.rows, tile_bounds, whole_edges, all_valid
        )
        stacked_pieces = shapes.mapInArrow(
            clipper, to_ddl(dict(shapes.drop("geom").dtypes) | STACKED_PIECE_FIELDS)
        )
        if self.largest > MAX_TILES_PER_TASK * self.size**2:
            # An explicit partition count stops AQE from coalescing the few rows that explode into many tiles.
            stacked_pieces = stacked_pieces.repartition(
                int(shapes.sparkSession.conf.get("spark.sql.shuffle.partitions")), *TILE
            )
        return stacked_pieces.withColumn(
            "tile_y", expr("explode(sequence(tile_y, last_tile_y))")
        ).drop("last_tile_y")

    def spans(self, prefix: str = "") -> str:
        """Return SQL for a piece's spans, using a single span along the top edge if the piece fills its tile."""
        width, height = self.sides(prefix)
        return f"coalesce({prefix}spans, array(struct(0D AS x1, {height} AS y1, {width} AS x2, {height} AS y2)))"

    def locate(self, points: DataFrame) -> DataFrame:
        """Keep points with finite ``x`` and ``y`` and add the key of the tile that contains each."""
        tile_exprs = (
            f"{self.columns.tile_sql('x')} AS tile_x",
            f"{self.rows.tile_sql('y')} AS tile_y",
        )
        return points.where(all_finite_sql("x", "y")).selectExpr("*", *tile_exprs)
