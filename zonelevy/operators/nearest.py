"""Compute the distance from each point to the nearest parcel record of its account, with no radius limit."""

from pyspark.sql import DataFrame

from zonelevy.functions.shapes import BBOX_COLUMNS, explode_edges
from zonelevy.operators.grid import Grid
from zonelevy.operators.proximity import distance_to_segment
from zonelevy.operators.relational import aggregate, skew_join
from zonelevy.session import materialize

# Fan-out of the search: each expanded node has at most MAX_BOXES children, an account's records or 8 x 8 cells.
_BITS_PER_LEVEL = 3
MAX_BOXES = 4**_BITS_PER_LEVEL

_POINT_KEY = ("aan", "x", "y")
_DISTANCE_LOWER_BOUND = (
    "hypot(greatest(xmin - x, x - xmax, 0), greatest(ymin - y, y - ymax, 0))"
)
# Each side of a bounding box touches a shape, so the nearest shape is no further than the far end of a near side.
_DISTANCE_UPPER_BOUND = """least(hypot(least(abs(x - xmin), abs(x - xmax)), greatest(abs(y - ymin), abs(y - ymax))),
                    hypot(greatest(abs(x - xmin), abs(x - xmax)), least(abs(y - ymin), abs(y - ymax))))"""


def _candidate_boxes(
    points: DataFrame, boxes: DataFrame, join_keys: list[str], *extra_columns: str
) -> DataFrame:
    """Join points to bounding boxes on ``join_keys``, pruning boxes that cannot contain a point's nearest shape."""
    bounds = f"{_DISTANCE_LOWER_BOUND} AS low", f"{_DISTANCE_UPPER_BOUND} AS high"
    pairs = materialize(
        skew_join(points, boxes, join_keys).selectExpr(
            *_POINT_KEY, *extra_columns, *bounds
        )
    )
    with_bound = skew_join(
        pairs, aggregate(pairs, _POINT_KEY, "min(high) AS bound"), _POINT_KEY
    )
    return with_bound.where("low <= bound").drop("low", "high", "bound")


def _descend(points: DataFrame, account_boxes: DataFrame, grid: Grid) -> DataFrame:
    """Search a per-account cell tree top-down, to avoid joining a point to all records of a large account."""
    west, south, east, north = grid.extent
    axes = (grid.columns, "xmin", west, east), (grid.rows, "ymin", south, north)
    column_index, row_index = (
        f"{axis.tile_sql(coord)} - ({int(axis.tile(low))}L)"
        for axis, coord, low, _ in axes
    )
    index_bits = max(
        int(axis.tile(high) - axis.tile(low)) for axis, _, low, high in axes
    ).bit_length()

    def cell_sql(shift: int, alias: str) -> str:
        return f"struct(shiftright({column_index}, {shift}) AS x, shiftright({row_index}, {shift}) AS y) AS {alias}"

    points = points.selectExpr("*", "struct(0L AS x, 0L AS y) AS parent")
    bbox_aggs = (
        "min(xmin) AS xmin",
        "min(ymin) AS ymin",
        "max(xmax) AS xmax",
        "max(ymax) AS ymax",
    )
    for shift in reversed(range(0, index_bits, _BITS_PER_LEVEL)):
        cells = aggregate(
            account_boxes,
            [
                "aan",
                cell_sql(shift + _BITS_PER_LEVEL, "parent"),
                cell_sql(shift, "cell"),
            ],
            *bbox_aggs,
        )
        points = _candidate_boxes(points, cells, ["aan", "parent"], "cell AS parent")
    return _candidate_boxes(
        points,
        account_boxes.selectExpr("*", cell_sql(0, "parent")),
        ["aan", "parent"],
        "object_id",
    )


def distance_to_own_parcels(
    points: DataFrame, account_boxes: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Return each distinct ``aan, x, y`` whose account has records, with the ``distance`` to their nearest ring.

    ``account_boxes`` has each valid record's ``aan``, ``object_id`` and box. It and ``points`` are read several times.
    """
    large_accounts = materialize(
        aggregate(account_boxes, ["aan"], "count(*) AS n").where(f"n > {MAX_BOXES}")
    )
    candidates = _candidate_boxes(
        skew_join(points, large_accounts, "aan", "anti"),
        account_boxes,
        ["aan"],
        "object_id",
    )
    if not large_accounts.isEmpty():
        large_account_boxes = materialize(
            skew_join(account_boxes, large_accounts, "aan", "semi")
        )
        grid = Grid.fit(
            large_account_boxes.select(*BBOX_COLUMNS).toDF("x1", "y1", "x2", "y2"),
            edges_across=8,
        )
        candidates = candidates.unionByName(
            _descend(
                skew_join(points, large_accounts, "aan", "semi"),
                large_account_boxes,
                grid,
            )
        )
    edges = explode_edges(
        skew_join(candidates, parcels.select("object_id", "geom"), "object_id"),
        *_POINT_KEY,
    )
    return aggregate(
        edges, _POINT_KEY, f"min({distance_to_segment('x', 'y')}) AS distance"
    )
