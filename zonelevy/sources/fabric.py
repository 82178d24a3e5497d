"""Polygon records clustered by Z-order, so that spatial queries read only the geometries they need.

The Z-order curve preserves spatial locality. Each record is stored with its bounding box and the ID of its *segment*,
a run of consecutive records. A job selects records by bounding box alone and then filters on their segments,
which lets Parquet skip all other row groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, flatten

from zonelevy.functions.shapes import BBOX_COLUMNS, with_bounding_box
from zonelevy.functions.wkb import shape_from_wkb
from zonelevy.operators.relational import skew_join
from zonelevy.session import materialize
from zonelevy.sources.layout import LAYOUT_PREFIX, Layout, drop_layout_columns

# Segment size scales with the fabric, so the segments a job needs always fit in an IN filter.
SHORTEST_STRETCH, MOST_STRETCHES = 2**10, 2**16

_CURVE_SEGMENT = f"{LAYOUT_PREFIX}stretch"


def _z_order_sql(x: str, y: str) -> str:
    """Build SQL for a point's Z-order index on an integer grid. Parsing bits as base 4 spreads them to interleave."""
    cells = (
        f"least(greatest(floor({axis}), {-(2**30)}), {2**30 - 1}) + {2**30}L"
        for axis in (x, y)
    )
    return " + 2 * ".join(f"bigint(conv(bin({cell}), 4, 10))" for cell in cells)


def sort_by_z_order(parcels: DataFrame) -> tuple[DataFrame, Layout]:
    """Sort parcels by Z-order, add bounding box and segment columns, and return them with their storage layout."""
    parcels = drop_layout_columns(parcels)
    points_col = f"{LAYOUT_PREFIX}points"
    z_col = f"{LAYOUT_PREFIX}position"
    segment_size = max(
        SHORTEST_STRETCH, 2 ** (parcels.count() // MOST_STRETCHES).bit_length()
    )
    geometry = (
        shape_from_wkb("geom") if ("geom", "binary") in parcels.dtypes else col("geom")
    )
    bbox_exprs = (
        f"array_{bound[1:]}({points_col}.{bound[0]}) AS {LAYOUT_PREFIX}{bound}"
        for bound in BBOX_COLUMNS
    )
    center_exprs = (
        f"{LAYOUT_PREFIX}{axis}min / 2 + {LAYOUT_PREFIX}{axis}max / 2" for axis in "xy"
    )
    # Break ties on object_id so that many records at the same location can be split across files.
    sorted_df = (
        parcels.withColumn(points_col, flatten(flatten(geometry)))
        .selectExpr(
            f"* EXCEPT ({points_col})",
            *bbox_exprs,
            f"array_size({points_col}) AS {LAYOUT_PREFIX}n_points",
        )
        .selectExpr("*", f"{_z_order_sql(*center_exprs)} AS {z_col}")
        .orderBy(z_col, "object_id")
        .selectExpr(
            f"* EXCEPT ({z_col})",
            f"monotonically_increasing_id() DIV {segment_size} AS {_CURVE_SEGMENT}",
        )
    )
    return sorted_df, Layout(searched_by=("pid",), most_rows_per_group=segment_size)


class Fabric:
    """Parcel reader that loads bounding boxes first and geometries on demand. Results do not depend on the layout."""

    def __init__(self, parcels: DataFrame):
        self._rows = parcels
        self.is_along_curve = _CURVE_SEGMENT in parcels.columns

    @property
    def boxes(self) -> DataFrame:
        """Each record's ``object_id``, ``pid``, ``n_points`` and bounding box, even if its geometry is invalid."""
        if self.is_along_curve:
            layout_exprs = (
                f"{LAYOUT_PREFIX}{name} AS {name}"
                for name in ("n_points", *BBOX_COLUMNS)
            )
            return self._rows.selectExpr("object_id", "pid", *layout_exprs)
        df = self._rows.selectExpr(
            "object_id", "pid", "geom", "array_size(flatten(flatten(geom))) AS n_points"
        )
        return with_bounding_box(df).drop("geom")

    def shapes(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return ``object_id``, ``pid`` and ``geom``, optionally filtered by a single column of object IDs or pids."""
        df = self._rows
        if keys_df is not None:
            (join_key,), keys_df = keys_df.columns, materialize(keys_df.distinct())
            if self.is_along_curve:
                segments = (
                    skew_join(df, keys_df, join_key, "semi")
                    .select(_CURVE_SEGMENT)
                    .distinct()
                    .collect()
                )
                df = df.where(
                    f"{_CURVE_SEGMENT} IN ({', '.join(str(segment) for (segment,) in segments) or 'NULL'})"
                )
            df = skew_join(df, keys_df, join_key, "semi")
        return df.selectExpr("object_id", "pid", "geom")
