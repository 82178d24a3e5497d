"""Small examples with hand-computed results, covering every status their jobs can report."""

import random
from collections import Counter
from datetime import date
from math import hypot, inf

import pytest

from tests.support import (
    to_multiset,
    box,
    box_ring,
    make_edit_row,
    encode_wkb,
    write_inputs,
    make_zone,
)
from zonelevy import Assessment
from zonelevy.config import CONDO_COMMON_PARCEL, CURRENT_SEASON, CONDO_UNIT_PARCEL
from zonelevy.operators.roll import LEVY_KEY
from zonelevy.plans import (
    boundaries,
    corrections,
    fabric_audit,
    finance,
    layers,
    quality,
    season,
)

TWO_LAYERS = CURRENT_SEASON.with_layers("fire", "taxdes")


def make_lot(index: int):
    return box(10 * index, 0, 10 * index + 10, 10)


@pytest.fixture(scope="module")
def street(tmp_path_factory):
    """Write a row of parcels. The first three are urban, rural and unranked; the fire zone ends inside the eighth."""
    pids = [
        "urban",
        "rural",
        "common",
        "removed",
        "too-long-pid",
        "unlinked",
        "blank",
        "edge",
        "outside",
    ]
    return write_inputs(
        tmp_path_factory.mktemp("street"),
        parcels=[
            *((n, pid, make_lot(n)) for n, pid in enumerate(pids)),
            (20, "invalid", None),
            (21, "exempt", make_lot(5)),
        ],
        zones=[
            make_zone(1, "fire", "M050", box(0, 0, 72, 10)),
            *(
                make_zone(2 + n, "taxdes", code, make_lot(n))
                for n, code in enumerate(["M010", "M030", "M999"])
            ),
            make_zone(8, "taxdes", " ", make_lot(3)),
            make_zone(9, "fire", "M050", None),
        ],
        accounts=[
            *[
                ("urban", "both"),
                ("rural", "both"),
                ("unit", "both"),
                ("urban", "town"),
                ("unit", "flat"),
            ],
            *[
                ("unit2", "flat"),
                ("too-long-unit", "flat"),
                ("blank", " "),
                ("removed", "gone"),
                ("undrawn", "new"),
            ],
            *[("exempt", "CHURCH"), ("removed", "CHURCH"), ("too-long-pid", "CHURCH")],
            *[("edge", "e"), ("outside", "o"), ("invalid", None)],
        ],
        relations=[
            ("common", unit, CONDO_COMMON_PARCEL)
            for unit in ("unit", "unit2", "too-long-unit", "vacant")
        ],
        exemptions=[("CHURCH",), ("church ",), ("closed",)],
        manual_lists=[
            *[
                ("removal", pid, None, "M050")
                for pid in ("removed", "unit2", "nowhere")
            ],
            ("addition", "rural", " both", "M052"),
        ],
    )


@pytest.fixture(scope="module")
def stored(spark, street, tmp_path_factory):
    """Run a season on the ``street`` inputs and return the arguments for jobs that read its output."""
    output = str(tmp_path_factory.mktemp("street_season"))
    season.season_roll(spark, street, output, TWO_LAYERS)
    return spark, street, output, TWO_LAYERS


def test_account_gets_highest_ranked_designation(spark, street, stored):
    expected_rows = [
        ("urban", "both", "M010", "M030"),
        ("rural", "both", "M030", "M030"),
        ("unit", "both", "M999", "M030"),
        ("urban", "town", "M010", "M010"),
        ("unit", "flat", "M999", "M999"),
        ("unit2", "flat", "M999", "M999"),
    ]
    assert to_multiset(layers.taxdes_account_priority(*stored)) == Counter(
        expected_rows
    )
    prioritized_df = layers.layer_taxdes(
        spark, street, season=CURRENT_SEASON.with_account_priority()
    )
    assert to_multiset(prioritized_df) == Counter(
        (pid, aan, code) for pid, aan, _, code in expected_rows
    )


def test_inherited_and_exempted_levies_include_only_roll_eligible_rows(stored):
    fire_levies = [("fire", "common", "unit", aan, "M050") for aan in ("both", "flat")]
    units = ("unit", "both"), ("unit", "flat"), ("unit2", "flat")
    assert to_multiset(finance.inherited_levies(*stored)) == Counter(
        fire_levies + [("taxdes", "common", *u, "M999") for u in units]
    )
    assert to_multiset(finance.exempted_levies(*stored)) == {
        ("fire", "exempt", "CHURCH", "M050"): 1
    }


def test_exempted_and_inherited_levies_reconcile_with_roll(spark, town, output):
    run = Assessment.as_run(spark, town, output, CURRENT_SEASON)
    no_exemptions = run.tables.replace(exemptions=run.tables.exemptions.limit(0))
    roll = to_multiset(run.roll, *LEVY_KEY)
    full_roll = to_multiset(
        Assessment(no_exemptions).given(overlay=run.overlay).roll, *LEVY_KEY
    )
    assert (
        to_multiset(finance.exempted_levies(spark, town, output), *LEVY_KEY)
        == full_roll - roll
    )
    assert (
        to_multiset(
            finance.inherited_levies(spark, town, output), "unit_pid", "aan", "code"
        )
        <= roll
    )


def test_preflight_checks_report_each_violation(spark, street):
    violations = {
        "NOT_IN_FABRIC": ["unit", "unit2", "too-long-unit", "undrawn"],
        "INVALID_PARCEL": ["20"],
        "NO_ACCOUNT": ["common", "unlinked", "invalid"],
        "NO_ZONE": ["outside"],
        "ZONE_WITHOUT_CODE": ["8"],
        "INVALID_ZONE": ["9"],
        "UNIT_WITHOUT_ACCOUNT": ["vacant"],
        "EMPTY_LAYER": ["bid"],
    }
    result_df = quality.preflight_checks(
        spark, street, season=CURRENT_SEASON.with_layers("fire", "taxdes", "bid")
    )
    assert to_multiset(result_df) == {
        (check, subject): 1
        for check, subjects in violations.items()
        for subject in subjects
    }


def test_reduced_fire_rate_supersedes_standard_rate_on_all_account_parcels(
    spark, street
):
    roll = corrections.supersede_code(
        spark, street, season=CURRENT_SEASON.with_layers("fire")
    )
    assert to_multiset(roll) == {
        ("rural", "both", "M052"): 1,
        ("urban", "town", "M050"): 1,
        ("unit", "flat", "M050"): 1,
    }


def test_catch_up_sweep_assigns_new_parcels_and_flags_unassigned_for_review(
    spark, tmp_path
):
    inputs = write_inputs(
        tmp_path,
        parcels=[(1, "billed", make_lot(0)), (2, "outside", make_lot(9))],
        zones=[make_zone(1, "fire", "M050", box(0, 0, 50, 10))],
        accounts=[(pid, "a", "T") for pid in ("billed", "outside", "drawn", "undrawn")]
        + [("retired", "a", "F")],
        parcel_edits=[
            make_edit_row(
                1, 5, "insert", object_id=3, pid="drawn", wkb=encode_wkb(make_lot(1))
            )
        ],
    )
    assert to_multiset(
        corrections.catch_up_sweep(
            spark, inputs, season=CURRENT_SEASON.with_layers("fire")
        )
    ) == {
        ("drawn", "a", "M050", "ASSIGN"): 1,
        ("outside", None, None, "REVIEW"): 1,
        ("undrawn", None, None, "REVIEW"): 1,
    }


def test_hydrants_snap_to_nearest_street_in_range(spark, tmp_path):
    hydrant_coords = {1: (30, 4), 2: (103, -4), 3: (60, 20), 4: (0, 91), 5: (70, 90)}
    inputs = write_inputs(
        tmp_path,
        streets=[
            (7, 1, 2, 0, 0, 100, 0),
            (6, 3, 4, 100, 40, 0, 40),
            (5, 1, 3, None, 0, 30, 4),
        ],
        hydrants=[(n, "Y", None, None, *coords) for n, coords in hydrant_coords.items()]
        + [(8, "N", None, None, 1, 1), (9, "Y", None, date(2026, 7, 6), 1, 1)],
    )
    expected_rows = [
        (1, 7, 4, 30),
        (2, 7, 5, 100),
        (3, 6, 20, 40),
        (4, None, None, None),
        (5, 6, 50, 30),
    ]
    assert to_multiset(boundaries.hydrant_street_snap(spark, inputs)) == Counter(
        expected_rows
    )


def test_condo_link_audit_reports_each_violation(spark, tmp_path):
    # Each key is a common parcel PID followed by a unit PID; values are (common-to-unit, unit-to-common) link counts.
    link_counts = {
        "c1": (1, 1),
        "c2": (0, 1),
        "c3": (1, 0),
        "c4": (2, 2),
        "c5": (1, 1),
        "d5": (1, 1),
    }
    relations = [
        row
        for (common, unit), (n_forward, n_reverse) in link_counts.items()
        for row in [(common, unit, CONDO_COMMON_PARCEL)] * n_forward
        + [(unit, common, CONDO_UNIT_PARCEL)] * n_reverse
    ]
    assert to_multiset(
        fabric_audit.condo_link_audit(
            spark, write_inputs(tmp_path, relations=relations)
        )
    ) == {
        ("c", "2", 0, 1, "NOT_LISTED_BY_COMMON"): 1,
        ("c", "3", 1, 0, "NOT_LISTED_BY_UNIT"): 1,
        ("c", "4", 2, 2, "LISTED_TWICE"): 1,
        ("c", "4", 2, 2, "LISTED_TWICE_BY_UNIT"): 1,
        ("c", "5", 1, 1, "SEVERAL_COMMON_PARCELS"): 1,
        ("d", "5", 1, 1, "SEVERAL_COMMON_PARCELS"): 1,
    }


def test_point_parcel_audit_reports_status_and_distance_to_own_parcel(spark, tmp_path):
    rng = random.Random(4)
    parcel_origins = {
        (100 * rng.randrange(5, 300), 100 * rng.randrange(-150, 150))
        for _ in range(700)
    }
    outside_coords = [
        (100 * rng.randrange(-50, 400) + 50, rng.randrange(-20_000, 20_000))
        for _ in range(150)
    ] + [(-1e9, 5)]
    points = [
        (" a", 10, 5),
        ("a", 15, 5),
        ("flat", 15, 5),
        ("a", 5, 5.5),
        (None, 15, 5),
        ("a", inf, 0),
        ("b", 99, 0),
    ]
    inputs = write_inputs(
        tmp_path,
        parcels=[
            (3, "holed", [[*make_lot(0)[0], box_ring(4, 4, 6, 6)]]),
            (2, "common", make_lot(1)),
            (1, "common", make_lot(1)),
        ]
        + [(4, "invalid", None)]
        + [
            (10 + n, "utility", box(x, y, x + 10, y + 10))
            for n, (x, y) in enumerate(parcel_origins)
        ],
        accounts=[
            ("holed", "a "),
            ("holed", "a"),
            ("unit", "flat"),
            ("invalid", "b"),
            ("utility", "u"),
        ],
        relations=[("common", "unit", CONDO_COMMON_PARCEL)],
        account_points=[
            (n, *point)
            for n, point in enumerate(
                points + [("u", *coords) for coords in outside_coords]
            )
        ],
    )
    audit_rows = sorted(quality.point_parcel_audit(spark, inputs).collect())
    assert [row[1:] for row in audit_rows[:7]] == [
        (" a", "ON_OWN", 3, "holed", 0),
        ("a", "ON_OTHER", 1, "common", 5),
        ("flat", "ON_OWN", 1, "common", 0),
        ("a", "OFF_FABRIC", None, None, 0.5),
        (None, "ON_OTHER", 1, "common", None),
        ("a", "NO_POSITION", None, None, None),
        ("b", "OFF_FABRIC", None, None, None),
    ]
    for row, (px, py) in zip(audit_rows[7:], outside_coords, strict=True):
        distances = (
            hypot(max(x - px, px - x - 10, 0), max(y - py, py - y - 10, 0))
            for x, y in parcel_origins
        )
        assert row.distance == pytest.approx(min(distances), rel=1e-12)
