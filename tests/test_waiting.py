"""Tests for seasons billed from stored or frozen account links."""

from datetime import date, datetime

import pytest

from tests.support import (
    to_multiset,
    box,
    make_edit_row,
    make_df,
    encode_wkb,
    write_inputs,
    make_zone,
)
from zonelevy import Inputs, Store
from zonelevy.config import CONDO_COMMON_PARCEL, CURRENT_SEASON
from zonelevy.plans import assessment, layers, season, waiting
from zonelevy.sources.links import StoredLinks

ONE_LAYER = CURRENT_SEASON.with_layers("taxdes")
DAYS_TO_FABRIC_DAY = 62


def make_lot(index: int):
    return box(10 * index, 0, 10 * index + 10, 10)


@pytest.fixture(scope="module")
def street(tmp_path_factory):
    """Write inputs whose parcel edits include an on-time insert, a late-arriving insert, a delete and a PID change."""
    return write_inputs(
        tmp_path_factory.mktemp("street"),
        parcels=[
            (1, "still", make_lot(1)),
            (2, "deleted", make_lot(2)),
            (3, "old", make_lot(3)),
        ],
        zones=[
            make_zone(
                1, "taxdes", "M010", box(0, 0, 90, 10), valid_to=date(2026, 8, 1)
            ),
            make_zone(
                2, "taxdes", "M030", box(0, 0, 90, 10), valid_from=date(2026, 8, 1)
            ),
        ],
        accounts=[
            ("still", "s"),
            ("deleted", "d"),
            ("old", "r"),
            ("new", "r"),
            ("unit", "i"),
            ("late", "l"),
        ],
        relations=[("infant", "unit", CONDO_COMMON_PARCEL)],
        parcel_edits=[
            make_edit_row(
                1,
                DAYS_TO_FABRIC_DAY - 0.01,
                "insert",
                object_id=4,
                pid="infant",
                wkb=encode_wkb(make_lot(4)),
            ),
            make_edit_row(
                2,
                5,
                "insert",
                object_id=5,
                pid="late",
                wkb=encode_wkb(make_lot(5)),
                received_at=datetime(2026, 9, 6),
            ),
            make_edit_row(3, 5, "delete", object_id=2, pid="deleted"),
            make_edit_row(
                4, 5, "update", object_id=3, pid="new", wkb=encode_wkb(make_lot(3))
            ),
            # Deliberately invalid WKB.
            make_edit_row(5, 5, "update", object_id=1, pid="still", wkb=b"junk"),
        ],
        account_edits=[make_edit_row(1, 1, "delete", pid="still", aan="s")],
    )


def test_links_use_live_tables_until_freeze_is_fully_committed(spark, street, tmp_path):
    class FailingStore(Store):
        def commit(self, name, **metadata):
            if name.startswith("Relations"):
                raise InterruptedError
            super().commit(name, **metadata)

    def make_inputs(*aans: str) -> Inputs:
        return Inputs(spark, street).replace(
            accounts=make_df(spark, "accounts", [("p", aan) for aan in aans])
        )

    def get_billed_accounts(tables: Inputs) -> list[str]:
        return sorted(
            row.aan
            for row in StoredLinks(Store(spark, tmp_path), CURRENT_SEASON)
            .payers(tables)
            .rows.collect()
        )

    assert get_billed_accounts(make_inputs("first")) == ["first"]
    with pytest.raises(InterruptedError):
        StoredLinks(FailingStore(spark, tmp_path), CURRENT_SEASON).copy(
            make_inputs("half"), date(2026, 7, 7), frozen=True
        )
    assert get_billed_accounts(make_inputs("first", "first")) == ["first", "first"]

    for tables in (make_inputs("frozen"), make_inputs("too", "late")):
        frozen_counts = waiting.freeze_account_links(
            spark, tables, str(tmp_path), link_day=date(2026, 7, 7)
        )
        assert to_multiset(frozen_counts) == {("accounts", 1): 1, ("relations", 1): 1}
    assert get_billed_accounts(make_inputs("later")) == ["frozen"]


def test_fabric_day_before_link_day_raises(spark, street):
    with pytest.raises(ValueError, match="must not be before"):
        waiting.run_frozen_links_season(spark, street, fabric_day=date(2026, 7, 5))


def test_codes_are_recomputed_only_for_edited_parcels(spark, street, monkeypatch):
    original_assign_codes = assessment.assign_codes
    pids_per_call = []

    def assign_codes_spy(overlay, *args):
        pids_per_call.append({row.pid for row in overlay.collect()})
        return original_assign_codes(overlay, *args)

    monkeypatch.setattr(assessment, "assign_codes", assign_codes_spy)
    levies = waiting.run_frozen_links_season(spark, street, season=ONE_LAYER)
    assert to_multiset(levies.where("plain_rows = 1"), "pid") == {
        ("still",): 1,
        ("deleted",): 1,
        ("old",): 1,
    }
    assert pids_per_call == [{"still", "new", "infant"}, {"deleted", "old"}]


def test_unit_of_deleted_parcel_keeps_levy_from_other_common_parcel(spark, street):
    relations = make_df(
        spark,
        "relations",
        [
            ("deleted", "unit", CONDO_COMMON_PARCEL),
            ("still", "unit", CONDO_COMMON_PARCEL),
        ],
    )
    levies = waiting.run_frozen_links_season(
        spark, Inputs(spark, street).replace(relations=relations), season=ONE_LAYER
    )
    assert to_multiset(levies.where("pid = 'unit'")) == {
        ("unit", "i", "M010", 1, 2, "KEPT"): 1
    }
