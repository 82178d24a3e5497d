"""Tests for deriving zone boundaries and snapping them to the parcel fabric."""

from math import hypot

import pytest

from tests.support import to_multiset, box, make_df, polygon, write_inputs, make_zone
from zonelevy import Inputs, Store
from zonelevy.config import CONDO_COMMON_PARCEL
from zonelevy.functions.shapes import with_measures
from zonelevy.operators.grid import Grid
from zonelevy.operators.overlay import zone_overlaps
from zonelevy.operators.snapping import snap_to_fabric
from zonelevy.plans import boundaries, quality


def test_commercial_zone_precedence_is_configurable(spark):
    zones_df = make_df(
        spark,
        "zones",
        [
            make_zone(1, "a", None, box(0, 0, 10, 10)),
            make_zone(2, "b", None, box(6, 0, 20, 10)),
        ],
    )
    precedence = ["X1: layer = 'b'", "X2: layer = 'a'", "X3: layer = 'c'"]
    areas_df = boundaries.derive_commercial_zones(
        spark, Inputs(spark, zones=zones_df), precedence=precedence
    )
    assert to_multiset(areas_df) == {("X1", 140): 1, ("X2", 60): 1, ("X3", 0): 1}


def test_fire_boundary_includes_whole_parcels_along_served_streets(spark, tmp_path):
    """One hydrant serves its street up to x = 530 and, around a corner, a side street up to y = 230."""
    corners = [(x, y) for x in range(0, 800, 40) for y in range(-80, 320, 40)]
    served_points = [(x, 0) for x in range(531)] + [(300, y) for y in range(231)]
    protected_ids = {
        object_id
        for object_id, (x, y) in enumerate(corners)
        if any(
            hypot(max(x - px, px - x - 40, 0), max(y - py, py - y - 40, 0)) <= 25
            for px, py in served_points
        )
    }
    input_dir = write_inputs(
        tmp_path,
        parcels=[
            (n, "p", box(x, y, x + 40, y + 40)) for n, (x, y) in enumerate(corners)
        ]
        + [(-1, "p", None)],
        streets=[
            (1, 1, 2, 0, 0, 300, 0),
            (2, 3, 2, 800, 0, 300, 0),
            (3, 2, 4, 300, 0, 300, 300),
            (4, 2, 2, 300, 0, 300, 0),
            (5, 5, 6, 0, 200, 200, 200),
            (6, 2, 5, None, 0, 0, 200),
        ],
        hydrants=[
            (1, "Y", None, None, 130, 5),
            (2, "N", None, None, 700, 5),
            (3, "Y", None, None, 700, 200),
        ],
    )
    boundary_df = boundaries.derive_fire_boundary(spark, input_dir)
    assert to_multiset(boundary_df.groupBy("layer", "code").sum("area")) == {
        ("fire", "M050", 1600 * len(protected_ids)): 1
    }
    overlaps_df = zone_overlaps(Inputs(spark, input_dir).fabric, boundary_df)
    assert to_multiset(overlaps_df, "object_id", "area") == {
        (object_id, 1600): 1 for object_id in protected_ids
    }


STREET = (1, 1, 2, 0, 0, 100, 0)
HYDRANT = (1, "Y", None, None, 98, 1)


def test_frontage_uses_euclidean_distance_and_perimeter_excludes_tile_seams(
    spark, tmp_path
):
    dead_end = box(102, -10, 122, 10)
    diagonal = box(115, 20, 125, 30)
    out_of_range = box(-30, 18, -18, 30)
    intersecting = box(40, -500, 41, 500)
    invalid = polygon((1e14, 1e14), (1e14, 1e14), (1e14, 1e14))
    parcels = [
        (n, "p", shape)
        for n, shape in enumerate(
            [dead_end, diagonal, out_of_range, intersecting, invalid]
        )
    ]
    input_dir = write_inputs(
        tmp_path, parcels=parcels, streets=[STREET], hydrants=[HYDRANT]
    )
    boundary_df = boundaries.derive_fire_boundary(spark, input_dir)
    assert to_multiset(boundary_df, "area", "perimeter") == {
        (200, 40): 2,
        (100, 40): 1,
        (500, 1001): 2,
    }


def test_derived_zones_are_independent_of_tile_size(spark, tmp_path, monkeypatch):
    islands = box(400, 5, 410, 9), box(420, 1, 430, 9)
    shapes = [
        polygon((-300, -200), (340, -40), (20, 280)),
        box(-100, -100, 60, 60),
        *islands,
    ]
    zones_df = make_df(
        spark,
        "zones",
        [
            make_zone(n, "b" if n == 1 else "a", None, shape)
            for n, shape in enumerate(shapes)
        ],
    )
    results = []
    for size in (16.0, 128.0):
        monkeypatch.setattr(
            boundaries,
            "_sheet_grid",
            lambda *_, size=size: Grid(size, (-300, -200, 430, 280)),
        )
        inputs = Inputs(spark, zones=zones_df)
        precedence = ["X1: layer = 'b'", "X2: layer = 'a'"]
        boundaries.derive_commercial_zones(
            spark, inputs, str(tmp_path), precedence=precedence, sheet=256
        )
        results.append(
            sorted(Store(spark, tmp_path).read("commercial_zones").collect())
        )
    assert results[0] == results[1] and len(results[0]) > 10


def test_fire_protection_cycle_reports_added_and_dropped_accounts(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        parcels=[
            (1, "around", box(-200, -200, 300, 200)),
            (2, "inside", box(0, 100, 10, 110)),
            (3, "far", box(0, 195, 10, 210)),
        ],
        zones=[make_zone(1, "fire", "M050", box(0, 100, 10, 210))],
        accounts=[("unit", "new")] * 2
        + [("inside", "stays"), ("far", "stays"), ("far", "goes"), ("unit", "x")],
        relations=[("around", "unit", CONDO_COMMON_PARCEL)],
        exemptions=[("x",)],
        streets=[STREET],
        hydrants=[
            HYDRANT,
            (2, "y", None, None, 5, 0),
            (3, "Y", None, None, 0, 900),
            (4, "Y"),
            (5, "N"),
        ],
    )
    assert to_multiset(
        boundaries.fire_protection_cycle(spark, input_dir, str(tmp_path / "out"))
    ) == {
        ("unit", "new", 0, 2, "ADD", "ADD"): 1,
        ("inside", "stays", 1, 1, "KEEP", "KEEP"): 1,
        ("far", "stays", 1, 0, "DROP", "KEEP"): 1,
        ("far", "goes", 1, 0, "DROP", "DROP"): 1,
    }
    store = Store(spark, tmp_path / "out")
    problems = to_multiset(
        store.folder("review").read("hydrant_problems"), "hydrant_id", "problem"
    )
    assert set(problems) == {(2, "UNUSABLE_FLAG"), (3, "NO_STREET"), (4, "NO_POSITION")}
    assert (
        store.folder("review").read("fire_deletions").count() == 2
        and store.names() == []
    )


LOTS = [
    (1, "west", box(0, 0, 10, 10)),
    (2, "east", box(10, 0, 20, 10)),
    (3, "north", box(0, 10, 10, 20)),
]


def test_snaps_vertices_and_edges_only_within_tolerance(spark):
    cases = {
        "corners near lot corners": (box(0.05, -0.05, 10.05, 9.95), 100),
        "corners near a lot line": (box(2, 2, 10.08, 8), 48),
        "edge passing lot corners": (
            polygon((-5, -5), (25, -5), (25, 0.0625), (-5, 0.0625)),
            150 + 5 * 0.0625,
        ),
        "out of range": (box(2, 2, 10.25, 8), 49.5),
        "would collapse": (box(9.96, 2, 10.04, 8), 0.48),
    }
    zones = [
        make_zone(n, "bid", case, shape)
        for n, (case, (shape, _)) in enumerate(cases.items())
    ]
    zones = make_df(spark, "zones", [*zones, make_zone(9, "bid", "invalid", [])])
    snapped_df = with_measures(
        snap_to_fabric(zones, make_df(spark, "parcels", [*LOTS, (4, "p", None)]), 0.1)
    )
    assert to_multiset(snapped_df, "code", "area") == {
        (case, area): 1 for case, (_, area) in cases.items()
    }
    assert to_multiset(snapped_df.where("NOT is_snapped"), "code") == {
        ("would collapse",): 1
    }
