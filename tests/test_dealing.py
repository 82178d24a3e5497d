"""Tests that fragments are built and aggregated after one shuffle, with skewed keys still spread across partitions."""

import re
from datetime import date
from functools import partial

import pytest

from tests.support import (
    to_multiset,
    box,
    executed_plan,
    make_df,
    write_inputs,
    make_zone,
)
from zonelevy import Assessment, Inputs
from zonelevy.operators import dealing
from zonelevy.operators.grid import Grid
from zonelevy.operators.overlay import TiledZones, measure_records, with_attributes
from zonelevy.session import materialize

GRID = Grid(64.0, (0, 0, 400, 10), largest=2050)


def lot_row_inputs(spark):
    """Build a row of 40 lots, where every other lot shares one pid, and a zone covering the first 20.5 lots."""
    lots = [
        (n, str(n) if n % 2 else "road", box(10 * n, 0, 10 * n + 10, 10))
        for n in range(40)
    ]
    parcels_df = make_df(spark, "parcels", lots)
    zones_df = make_df(
        spark,
        "zones",
        [make_zone(1, "bid", "B000", box(0, 0, 205, 10), descrip="West")],
    )
    tiled_zones = TiledZones(zones_df, ["bid", "fire"], GRID).keep_stencil()
    return parcels_df, materialize(measure_records(parcels_df)), zones_df, tiled_zones


@pytest.mark.parametrize(
    "crowd", [2, 10, dealing.CROWD], ids=["crowded tiles", "a crowded pid", "no crowd"]
)
def test_summary_is_independent_of_partitioning_strategy(cluster, monkeypatch, crowd):
    monkeypatch.setattr(dealing, "CROWD", crowd)
    parcels_df, records_df, _, tiled_zones = lot_row_inputs(cluster)
    expected = [
        ("bid", "road", "B000", 11, 1050),
        ("bid", "road", None, 10, 950),
        ("fire", "road", None, 20, 2000),
    ]
    for n in range(1, 40, 2):
        expected += [
            ("bid", str(n), "B000" if n < 20 else None, 1, 100),
            ("fire", str(n), None, 1, 100),
        ]
    summary_df = tiled_zones.summary(parcels_df, records_df)
    assert to_multiset(summary_df) == dict.fromkeys(expected, 1)
    assert ("ReusedExchange" in executed_plan(summary_df)) == (crowd < 20)
    assert dealing.PartitionPlan(records_df, 2).has_crowded_tile(GRID) == (crowd == 2)


def test_each_record_is_clipped_once_with_skewed_pid(spark, monkeypatch, handled):
    monkeypatch.setattr(dealing, "CROWD", 10)
    parcels_df, records_df, zones_df, tiled_zones = lot_row_inputs(spark)
    summary_df = tiled_zones.summary(
        parcels_df.replace("1", None, "pid"), records_df.replace("1", None, "pid")
    )
    assert len(summary_df.where("pid IS NOT NULL").collect()) == 41
    assert handled()["cut"] == parcels_df.count() + zones_df.count()
    assert to_multiset(summary_df.where("pid IS NULL")) == {
        ("bid", None, "B000", 1, 100): 1,
        ("fire", None, None, 1, 100): 1,
    }


def test_skewed_pid_is_spread_across_partitions(spark):
    records_df = spark.range(90_000).selectExpr(
        "id AS object_id", "string(if(id % 3 = 0, 0, id)) AS pid"
    )
    non_skewed_df, skewed_df = dealing.PartitionPlan(records_df, 9).by_pid(records_df)
    assert (non_skewed_df.count(), to_multiset(skewed_df, "pid")) == (
        60_000,
        {("0",): 30_000},
    )
    assert skewed_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("step", ["fragments", "summary"])
def test_adds_one_shuffle_after_two_tile_join_shuffles(cluster, step):
    parcels_df, records_df, _, tiled_zones = lot_row_inputs(cluster)
    assert (
        executed_plan(getattr(tiled_zones, step)(parcels_df, records_df)).count(
            "Exchange hashpartitioning"
        )
        == 3
    )


def test_fragment_attributes_are_joined_before_stored_geometries(spark):
    parcels_df, records_df, zones_df, tiled_zones = lot_row_inputs(spark)
    add_attributes = partial(
        with_attributes, parcels=parcels_df.selectExpr("*", "1 AS area"), zones=zones_df
    )
    geom_row_counts = []

    def add_attributes_spy(df):
        geom_row_counts.append(df.count() if "geom" in df.columns else 0)
        return add_attributes(df)

    fragments_df = tiled_zones.fragments_with_shapes(
        parcels_df, records_df, add_attributes_spy
    ).where("geom IS NOT NULL")
    expected = {
        ("West", 100, 1): 20,
        ("West", 50, 1): 1,
        (None, 50, 1): 1,
        (None, 100, 1): 59,
    }
    assert to_multiset(fragments_df, "descrip", "area", "parcel_area") == expected
    assert sum(geom_row_counts) == 2


def test_assessment_aggregates_overlay_without_shuffling_fragments(cluster, tmp_path):
    lots = [(1, "a", box(0, 0, 10, 10))]
    zones = [make_zone(1, "bid", "B000", box(0, 0, 8, 10))]
    plan = executed_plan(
        Assessment(
            Inputs(cluster, write_inputs(tmp_path, parcels=lots, zones=zones))
        ).overlay
    )
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*pid#", plan)) == 1
