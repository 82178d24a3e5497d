"""Tests for the tables that shape repair writes and the levies it changes. The invalid shapes are intentional."""

import pytest

from tests.support import to_multiset, box, box_ring, polygon, write_inputs, make_zone
from zonelevy import Inputs, Store
from zonelevy.config import CONDO_COMMON_PARCEL, CURRENT_SEASON
from zonelevy.functions.shapes import with_measures
from zonelevy.operators.roll import LEVY_KEY
from zonelevy.plans import repair, season

FIRE_SEASON = CURRENT_SEASON.with_layers("fire")


def make_lot(index: int):
    return box(10 * index, 0, 10 * index + 10, 10)


def drop_closing_points(shape):
    return [[points[:-1] for points in rings] for rings in shape]


@pytest.fixture(scope="module")
def street(tmp_path_factory):
    """Write a row of lots with a valid zone over the first six and invalid zones over the sixth and eighth."""
    return write_inputs(
        tmp_path_factory.mktemp("street"),
        parcels=[
            (1, "common", polygon((0, 0), (10, 10), (10, 0), (0, 10))),
            (2, "outgrown", make_lot(1)),
            (3, "outgrown", drop_closing_points(box(0, 20, 20, 30))),
            (4, "removed", drop_closing_points(make_lot(2))),
            (5, "flat", polygon((30, 0), (35, 5), (40, 10))),
            (6, "speck", drop_closing_points(box(30, 8, 30.0625, 8.0625))),
            (7, "sound", make_lot(4)),
            (8, "recoded", make_lot(5)),
            (9, "gains", make_lot(7)),
            (10, "undrawn", None),
        ],
        zones=[
            make_zone(1, "fire", "M050", box(0, 0, 60, 10)),
            make_zone(2, "fire", "M040", drop_closing_points(make_lot(5))),
            make_zone(3, "fire", "M050", [[*make_lot(7)[0], box_ring(90, 0, 95, 5)]]),
            make_zone(4, "retired", None, []),
        ],
        accounts=[
            (pid, "a")
            for pid in (
                "unit",
                "outgrown",
                "removed",
                "flat",
                "speck",
                "sound",
                "recoded",
                "gains",
            )
        ]
        + [("unit", "church")],
        relations=[("common", "unit", CONDO_COMMON_PARCEL)],
        exemptions=[("church",)],
        manual_lists=[("removal", "removed", None, "M050")],
    )


def test_only_repaired_shapes_change_and_rerun_reports_only_unrepairable(
    spark, street, tmp_path
):
    tables = Inputs(spark, street)
    store = Store(spark, tmp_path)
    tables = tables.replace(
        parcels=tables.parcels.selectExpr("*", "'own column' AS problem")
    )
    unrepairable = {("parcels", n, "UNREPAIRABLE", None): 1 for n in (5, 6, 10)} | {
        ("zones", 4, "UNREPAIRABLE", None): 1
    }
    areas = {
        ("parcels", 1): 50,
        ("parcels", 3): 200,
        ("parcels", 4): 100,
        ("zones", 2): 100,
        ("zones", 3): 100,
    }
    repaired = {(*shape_key, "REPAIRED", area): 1 for shape_key, area in areas.items()}
    assert (
        to_multiset(repair.repair_shapes(spark, tables, store.root))
        == unrepairable | repaired
    )

    proposed_df = repair.proposal_store(store).read("parcels")
    assert to_multiset(proposed_df.drop("geom")) == to_multiset(
        tables.whole("parcels").drop("geom")
    )
    changed_df = with_measures(
        proposed_df.exceptAll(tables.whole("parcels")).drop("problem")
    )
    assert to_multiset(changed_df, "object_id", "area") == {
        (1, 50): 1,
        (3, 200): 1,
        (4, 100): 1,
    }
    quarantined_df = season.quarantine(store).read("unrepairable_parcels")
    assert to_multiset(quarantined_df, "reason") == {
        ("SELF_INTERSECTION",): 1,
        ("OPEN_RING",): 1,
        ("NULL_SHAPE",): 1,
    }
    assert (
        to_multiset(repair.repair_shapes(spark, repair.proposal_store(store).root))
        == unrepairable
    )


def test_rebill_proposes_levy_changes_without_modifying_live_tables(
    spark, street, tmp_path
):
    store = Store(spark, tmp_path)
    season.season_roll(spark, street, store.root, FIRE_SEASON)
    initial_state = {
        name: store.latest(name) for name in store.names()
    }, season.serving_store(store).latest("roll")
    assert to_multiset(
        repair.repair_and_rebill(spark, street, store.root, FIRE_SEASON)
    ) == {
        ("unit", "a", "M050", 0, 1): 1,
        ("outgrown", "a", "M050", 1, 0): 1,
        ("recoded", "a", "M050", 1, 0): 1,
        ("recoded", "a", "M040", 0, 1): 1,
        ("gains", "a", "M050", 0, 1): 1,
    }
    expected_roll = {(pid, "a", "M050"): 1 for pid in ("unit", "sound", "gains")} | {
        ("recoded", "a", "M040"): 1
    }
    assert (
        to_multiset(repair.proposal_store(store).read("roll"), *LEVY_KEY)
        == expected_roll
    )
    assert (
        {name: store.latest(name) for name in store.names()},
        season.serving_store(store).latest("roll"),
    ) == initial_state
