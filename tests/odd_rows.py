"""Edge-case rows appended to the sample tables. All data is synthetic, including the corrupt binary values."""

from datetime import date
from math import inf, nan

from tests.support import (
    box,
    box_ring,
    make_edit_row,
    polygon,
    ring,
    encode_wkb,
    make_zone,
)
from zonelevy.config import CONDO_COMMON_PARCEL, INFANT_PARCEL, CONDO_UNIT_PARCEL

X, Y = 99_000, 199_000
BEFORE = date(2020, 1, 1)
RUN_DAY = date(2025, 8, 11)
AFTER = date(2026, 3, 1)


def make_lot(position, width=10):
    return box(X + 10 * position, Y, X + 10 * position + width, Y + 10)


def make_diamond_ring(west, east):
    center_x = X + (west + east) / 2
    return ring(
        (X + west, Y + 5), (center_x, Y + 3), (X + east, Y + 5), (center_x, Y + 7)
    )


EDGE_CASE_ROWS = {
    "parcels": [
        (1, "common", make_lot(0), AFTER),
        (2, "common", make_lot(0), None),
        (3, "unit", make_lot(1), AFTER),
        (4, "é😀", make_lot(2)),
        (5, " padded", make_lot(3)),
        (6, "too-long-pid", make_lot(4)),
        (7, "", make_lot(5)),
        (8, "broken", None),
        (9, "broken", []),
        (10, "broken", [None]),
        (11, "broken", [[None, box_ring(X, Y, X + 1, Y + 1)]]),
        (12, "broken", polygon((X, Y), None, (X + 1, Y + 1))),
        (13, "broken", polygon((X, Y), (nan, Y), (X + 1, Y + 1))),
        (14, "broken", polygon((X, Y), (inf, None), (X + 1, Y + 1))),
        (15, "notched", [[*make_lot(6)[0], make_diamond_ring(60, 65)]]),
        (16, "halved", [[*make_lot(7)[0], make_diamond_ring(70, 80)]]),
        (17, "parent", make_lot(8)),
        (18, "parent", make_lot(9, width=5)),
    ],
    "zones": [
        make_zone(1, "bid", "B010", make_lot(0, width=15)),
        make_zone(2, "bid", "B000", make_lot(1.5, width=100)),
        make_zone(3, "bid", "B000", make_lot(1.5, width=100)),
        make_zone(4, "bid", "  ", make_lot(3, width=20)),
        make_zone(5, "bid", None, make_lot(3, width=10)),
        make_zone(6, "taxdes", "M005", make_lot(0, width=30)),
        make_zone(7, "taxdes", "M020", make_lot(3, width=70)),
        make_zone(
            8, "fire", "M050", make_lot(0, width=100), valid_from=date(2026, 7, 6)
        ),
        make_zone(9, "comfac", "A0100", make_lot(0, width=100)),
        make_zone(10, "priv_road", "R210", make_lot(0, width=20.05)),
        make_zone(11, "priv_road", "r000", make_lot(0, width=100)),
        make_zone(
            12, "priv_road", "R000", make_lot(0, width=35), valid_to=date(2026, 7, 6)
        ),
        make_zone(
            13, "transit", "M060", make_lot(0, width=100), descrip="2026 Local Transit"
        ),
        make_zone(14, "stormwater", "M090", [None]),
    ],
    "accounts": [
        ("common", "one", "T"),
        ("common", "one", "T"),
        ("unit", " one ", "T", "7"),
        ("unit", None, "F"),
        ("unit", "   "),
        ("unit", "exempt", "T"),
        ("é😀", "two\t", "t"),
        (" padded", ""),
        ("too-long-pid", "three", "T"),
        ("", "x" * 25, "T"),
        ("broken", "four", "T"),
        ("notched", "exempt", "T"),
        ("parent", None, "F"),
        ("child", "five", "T"),
        ("orphan", "six", "T"),
        ("loop-a", "seven", "T"),
    ],
    "relations": [
        ("common", "unit", CONDO_COMMON_PARCEL, BEFORE),
        ("common", "unit", CONDO_COMMON_PARCEL, None),
        ("common", "common", CONDO_COMMON_PARCEL),
        ("common", "empty", CONDO_COMMON_PARCEL),
        ("unit", "common", CONDO_UNIT_PARCEL),
        ("child", "between", INFANT_PARCEL, AFTER),
        ("child", "parent", INFANT_PARCEL, AFTER),
        ("between", "parent", INFANT_PARCEL, RUN_DAY),
        ("orphan", "gone", INFANT_PARCEL, AFTER),
        ("loop-a", "loop-b", INFANT_PARCEL),
        ("loop-b", "loop-c", INFANT_PARCEL),
        ("loop-c", "loop-a", INFANT_PARCEL),
        ("broken", "parent", None),
    ],
    "parcel_master": [
        ("child", AFTER),
        ("orphan", AFTER),
        ("common", RUN_DAY),
        ("unit", None),
    ],
    "account_points": [
        (1, "one", X + 15, Y + 10),
        (2, " one", X - 1, Y),
        (3, "exempt", nan, Y),
        (4, "two\t", inf, Y),
        (5, "", X + 1, Y + 1),
        (6, None, X, Y),
        (7, "exempt", 1e300, -1e300),
    ],
    "exemptions": [("exempt",), ("exempt",), (" one",), (None,)],
    "manual_lists": [
        ("removal", "common", None, "M060"),
        ("removal", "common", None, "M060"),
        ("removal", "unit", None, None),
        ("addition", "unit", " one", "M052"),
        ("addition", "unit", "one ", "M052"),
        ("addition", "common", "one", "B010"),
        ("addition", None, None, None),
        ("addition", "unit", "one", "M0520"),
        ("watch", None, " one "),
        ("watch", None, "nobody"),
        ("trace", "common"),
        ("trace", "unit"),
        ("trace", "broken"),
        ("trace", None),
    ],
    "parcel_edits": [
        make_edit_row(
            1,
            1,
            "update",
            object_id=1,
            pid="moved",
            wkb=encode_wkb(make_lot(0), ">", multi=True),
        ),
        make_edit_row(
            2, 2, "update", object_id=1, pid="common", wkb=encode_wkb(make_lot(1))[:-1]
        ),
        make_edit_row(
            3, 3, "delete", object_id=2, pid="common", wkb=encode_wkb(make_lot(0))
        ),
        make_edit_row(
            5, 4, "update", object_id=3, pid="unit", wkb=encode_wkb(make_lot(1.5))
        ),
        make_edit_row(4, 4, "delete", object_id=3, pid="unit"),
        make_edit_row(6, 5, "redraw", object_id=4, pid="é😀", wkb=encode_wkb([])),
        make_edit_row(
            7, 5, "update", object_id=5, pid=" padded", wkb=encode_wkb([[], [[]]])
        ),
        make_edit_row(
            8,
            5,
            "update",
            object_id=6,
            pid="x",
            wkb=encode_wkb(polygon((nan, 0), (1, 1), (1, 0))),
        ),
        make_edit_row(
            9, 5, "update", object_id=7, pid="x", wkb=encode_wkb(make_lot(0)) + b"\0"
        ),
        make_edit_row(
            10, 70, "insert", object_id=20, pid="new", wkb=encode_wkb(make_lot(9))
        ),
        make_edit_row(
            10, 70, "insert", object_id=20, pid="new", wkb=encode_wkb(make_lot(9))
        ),
        make_edit_row(11, 6, "insert", object_id=21, pid="child"),
    ],
    "account_edits": [
        make_edit_row(1, 1, "delete", pid="common", aan="one"),
        make_edit_row(2, 1, "delete", pid="unit", aan="one"),
        make_edit_row(3, 2, "upsert", pid="unit", aan=None, tax_confirm=None),
        make_edit_row(4, 10, "upsert", pid="new", aan="exempt ", tax_confirm="T"),
        make_edit_row(4, 10, "upsert", pid="new", aan="exempt ", tax_confirm="T"),
        make_edit_row(6, 10, "delete", pid="notched", aan="exempt"),
        make_edit_row(5, 10, "upsert", pid="notched", aan="exempt", tax_confirm="F"),
    ],
    "streets": [
        (1, 1, 2, X, Y - 5, X + 300, Y - 5),
        (2, 2, 1, X + 300, Y - 5, X, Y - 5),
        (3, 2, 3, X + 300, Y - 5, X + 300, Y - 115),
        (4, 3, 4, X + 300, Y - 115, X + 300, Y - 115),
        (5, 4, 4, X - 500, Y, X - 500, Y),
        (6, 4, 5, X, nan, X, Y),
    ],
    "hydrants": [
        (1, "Y", None, None, X + 10, Y + 45),
        (2, "Y", date(2026, 7, 6), None, X + 10, Y + 45),
        (3, "Y", RUN_DAY, date(2026, 7, 6), X, Y),
        (4, "Y", None, None, X - 530, Y - 40),
        (5, "Y", None, None, nan, nan),
        (6, None, None, None, nan, nan),
    ],
}
