"""Tests that invalid, distant or very large shapes are handled correctly without affecting other results."""

import numpy as np
import pytest

from tests.support import to_multiset, box, make_df, polygon, make_zone
from zonelevy import Inputs
from zonelevy.functions.axis import Axis
from zonelevy.operators.grid import Grid
from zonelevy.plans import quality, season

NODATA_SHAPE = polygon((-3.4e38, -3.4e38), (-3.4e38, -3.4e38), (-3.4e38, -3.4e38))
FAR_LOT = box(1e15, -1e15, 1e15 + 10, -1e15 + 10)
HUGE_BOX = box(-(2.0**127), -(2.0**127), -(2.0**126), -(2.0**126))
LOTS = [
    (1, "a", box(-30, 10, -10, 30)),
    (2, "b", box(-20, 10, -5, 30)),
    (3, "c", box(-16, -4, 4, 4)),
]
ZONES = [
    make_zone(1, "bid", "B000", box(-100, 0, -15, 100)),
    make_zone(2, "taxdes", "M010", box(-100, -50, -50, 50)),
    make_zone(3, "taxdes", "M030", box(-60, -50, -10, 50)),
]


@pytest.fixture(
    params=[[], [(FAR_LOT, 100), (HUGE_BOX, 2.0**252)]],
    ids=["invalid", "also far and vast"],
)
def outliers(request):
    """Return (shape, area) pairs for valid spatial outliers. The ``tables`` fixture also adds an invalid shape."""
    return request.param


@pytest.fixture
def tables(spark, outliers):
    shapes = [NODATA_SHAPE, *(shape for shape, _ in outliers)]
    parcels = [(10 + n, "far", shape) for n, shape in enumerate(shapes)]
    zones = [make_zone(10 + n, "bid", "B010", shape) for n, shape in enumerate(shapes)]
    zones += [
        make_zone(20 + n, "downtown", None, shape) for n, shape in enumerate(shapes)
    ]
    return Inputs(
        spark,
        parcels=make_df(spark, "parcels", LOTS + parcels),
        zones=make_df(spark, "zones", ZONES + zones),
    )


def test_outliers_do_not_affect_overlaps_within_a_table(spark, tables):
    assert to_multiset(
        quality.overlapping_parcels(spark, tables), "pid_a", "pid_b", "overlap_area"
    ) == {("a", "b", 200): 1}
    assert to_multiset(
        quality.overlapping_zones(spark, tables), "zone_a", "zone_b", "overlap_area"
    ) == {(2, 3, 1000): 1}


def test_huge_enclosing_parcel_does_not_inflate_tile_size(spark):
    lots = [
        (
            n,
            "p",
            box(n % 30 * 10 - 150, n // 30 * 10, n % 30 * 10 - 140, n // 30 * 10 + 10),
        )
        for n in range(900)
    ]
    parcels_df = make_df(
        spark,
        "parcels",
        [
            *lots,
            (900, "world", box(-1e30, -1e30, 1e30, 1e30)),
            (901, "p", NODATA_SHAPE),
        ],
    )
    assert Grid.fit(parcels_df).size <= 32
    overlaps_df = quality.overlapping_parcels(spark, Inputs(spark, parcels=parcels_df))
    assert to_multiset(overlaps_df, "pid_b", "overlap_area") == {("world", 100): 900}


def test_numpy_and_sql_tiles_match_on_non_uniform_axis(spark):
    axis = Axis([2.0**60, 4.0, 2.0**30, 0.5], [-10.5, 21.0, 1e10])
    x = np.array(
        [
            -1e20,
            -10.6,
            -10.5,
            -8.0,
            0.0,
            20.9,
            21.0,
            2.0**30,
            1e10 - 1,
            1e10,
            1e10 + 7.25,
        ]
    )
    tiles = axis.tile(x).astype(np.int64)
    assert ((axis.border(tiles) <= x) & (x < axis.border(tiles + 1))).all()
    tiled_df = make_df(spark, "x double", zip(x)).selectExpr(
        "x", f"{axis.tile_sql('x')} AS tile"
    )
    actual = tiled_df.selectExpr(
        "x", "tile", axis.border_sql("tile"), axis.width_sql("tile")
    ).collect()
    assert sorted(actual) == list(
        zip(x, tiles, axis.border(tiles), axis.border(tiles + 1) - axis.border(tiles))
    )
