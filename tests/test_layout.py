"""Tests that a season's storage layout enables data skipping for queries on a few locations, parcels or accounts.

To verify that a row group is skipped, these tests deliberately corrupt its pages in a copy of the season.
"""

import random
import re
import shutil
from collections import Counter
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_multiset,
    box,
    executed_plan,
    make_df,
    write_inputs,
    make_zone,
)
from zonelevy import Assessment, Inputs, Store
from zonelevy.config import CONDO_COMMON_PARCEL, CURRENT_SEASON, CONDO_UNIT_PARCEL
from zonelevy.operators import billing, keys
from zonelevy.operators.keys import Keys
from zonelevy.plans import inquiries, layers, season
from zonelevy.sources import fabric, layout
from zonelevy.sources.catalog import read_bucketed
from zonelevy.sources.links import StoredLinks

TWO_LAYERS = CURRENT_SEASON.with_layers("bid", "taxdes")
SIDE, SNAPSHOT = 80, "Parcel_20260706"
EXPECTED_DISTRICT_ROWS = Counter(
    (f"{pid_prefix}{n}", f"{aan_prefix}{n}", code)
    for n, code in ((0, "B000"), (SIDE**2 - 1, "B010"))
    for pid_prefix, aan_prefix in (("p", "a"), ("u", "b"))
)


def make_lot(n: int):
    return box(n % SIDE * 10, n // SIDE * 10, n % SIDE * 10 + 10, n // SIDE * 10 + 10)


@pytest.fixture(scope="module")
def county(tmp_path_factory):
    """Write a grid of lots in random order, each with an account and a condo unit.

    Districts cover two lots in one corner and one in the opposite corner. The second lot's pid has more geometry
    elsewhere. The road parcels intersect a district but have no account.
    """
    lot_ids = random.Random(1).sample(range(SIDE**2), SIDE**2)
    extra_parcels = [(-1, "p1", make_lot(3000) + make_lot(3002)), (-2, "p1", None)]
    extra_parcels += [(-3 - n, "road", make_lot(100 * n)) for n in range(60)]
    return write_inputs(
        tmp_path_factory.mktemp("county"),
        parcels=[*((n, f"p{n}", make_lot(n)) for n in lot_ids), *extra_parcels],
        zones=[
            make_zone(1, "bid", "B000", box(0, 0, 20, 10)),
            make_zone(2, "bid", "B010", make_lot(SIDE**2 - 1)),
            make_zone(3, "taxdes", "M010", box(0, 0, 10 * SIDE, 10 * SIDE)),
            make_zone(4, "priv_road", "R000", box(11, 1, 12, 2)),
        ],
        accounts=[
            (f"{pid_prefix}{n}", f" {aan_prefix}{n}")
            for n in lot_ids
            for pid_prefix, aan_prefix in (("p", "a"), ("u", "b"))
        ],
        relations=[
            link
            for n in lot_ids
            for link in (
                (f"p{n}", f"u{n}", CONDO_COMMON_PARCEL),
                (f"u{n}", f"p{n}", CONDO_UNIT_PARCEL),
            )
        ],
        parcel_master=[(f"p{n}", date(2020, 1, 1)) for n in lot_ids],
    )


@pytest.fixture(scope="module")
def stored(spark, county, tmp_path_factory):
    """Write the county's season with small row groups and return the store directory."""
    store_dir = tmp_path_factory.mktemp("stored")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fabric, "SHORTEST_STRETCH", 128)
        patch.setattr(layout, "ROWS_PER_GROUP", 128)
        season.season_roll(spark, county, str(store_dir), TWO_LAYERS)
    return store_dir


def copy_stored_tables(store_dir: Path, tmp_path: Path, *exclude_patterns: str) -> Path:
    return shutil.copytree(
        store_dir,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("*.crc", *exclude_patterns),
    )


def corrupt_row_groups(
    root: Path, should_preserve: Callable[[pa.Table], bool], column_prefix: str = ""
) -> dict[Path, list[bool]]:
    """Zero the data pages of columns matching ``column_prefix``, except in row groups that satisfy ``should_preserve``.

    Return a mapping from each data directory to flags indicating which row groups were preserved.
    """
    preserved = {}
    for path in root.rglob("*.parquet"):
        content = bytearray(path.read_bytes())
        parquet_file = pq.ParquetFile(path)
        for index in range(parquet_file.num_row_groups):
            preserved.setdefault(path.parent, []).append(
                should_preserve(parquet_file.read_row_group(index))
            )
            row_group = parquet_file.metadata.row_group(index)
            for chunk in map(row_group.column, range(row_group.num_columns)):
                if (
                    chunk.path_in_schema.startswith(column_prefix)
                    and not preserved[path.parent][-1]
                ):
                    end = (
                        chunk.dictionary_page_offset or chunk.data_page_offset
                    ) + chunk.total_compressed_size
                    content[chunk.data_page_offset : end] = bytes(
                        end - chunk.data_page_offset
                    )
        path.write_bytes(content)
    return preserved


def contains_any(*values: str) -> Callable[[pa.Table], bool]:
    return lambda table: any(
        set(values) & set(column.to_pylist())
        for column in table
        if column.type == pa.string()
    )


def test_snapshot_is_spatially_clustered(stored):
    (table,) = (
        pq.read_table(data_dir) for data_dir in (stored / SNAPSHOT).glob("data-*")
    )
    aggregations = [
        (f"zonelevy_{axis}{agg}", agg) for agg in ("min", "max") for axis in "xy"
    ]
    bounding_boxes = table.group_by("zonelevy_stretch").aggregate(aggregations)
    xmin, ymin, xmax, ymax = (
        column.to_numpy() for column in bounding_boxes.columns[1:]
    )
    assert (
        len(xmin) >= 50 and ((xmax - xmin) * (ymax - ymin)).sum() < 4 * (10 * SIDE) ** 2
    )


def test_sparse_layer_reads_validates_and_tiles_only_candidates(
    cluster, county, stored, tmp_path, handled
):
    store_copy = copy_stored_tables(stored, tmp_path, "parcel_records", "links_of_2026")
    (preserved,) = corrupt_row_groups(
        store_copy / SNAPSHOT, contains_any("p0", "p1", f"p{SIDE**2 - 1}"), "geom"
    ).values()
    assert sum(preserved) <= 4 and len(preserved) >= 50
    assert (
        to_multiset(layers.layer_bid(cluster, county, str(store_copy)))
        == EXPECTED_DISTRICT_ROWS
    )
    assert handled() == {"validated": 2 + 5, "cut": 2 + 4}
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Store(cluster, store_copy).read(SNAPSHOT).collect()


def test_any_overlap_layer_skips_non_overlapping_records(cluster, county, handled):
    assert to_multiset(layers.layer_priv_road(cluster, county)) == {
        ("p1", "a1", "R000"): 1
    }
    assert handled() == {"validated": 2, "cut": 2}


def test_stages_are_sorted_by_pid_within_each_file(stored):
    files = [
        *stored.glob("data-*/layer=*/*.parquet"),
        *stored.glob("roll/data-*/*.parquet"),
    ]
    assert len(files) >= 5
    assert all(
        pids == sorted(pids)
        for pids in (pq.ParquetFile(file).read()["pid"].to_pylist() for file in files)
    )


def test_lookup_raises_for_missing_season(spark, stored):
    with pytest.raises(FileNotFoundError, match="no finished season"):
        inquiries.look_up(spark, str(stored), CURRENT_SEASON, pids=["p1"])


@pytest.mark.parametrize("most_pushed", [1, 2, 10])
def test_keys_select_same_rows_with_filter_pushdown_and_join(
    spark, monkeypatch, most_pushed
):
    monkeypatch.setattr(keys, "MOST_PUSHED_KEYS", most_pushed)
    df = make_df(
        spark,
        "`n.o` int, pid string",
        list(enumerate(["a", "a", "it's", "\\", "", None, "A"])),
    )
    selected_keys = Keys(
        make_df(spark, "other string", [("a",), ("it's",), ("a",), (None,)])
    ) | Keys(["\\", None])
    assert sorted(selected_keys.filter(df).collect()) == [
        (0, "a"),
        (1, "a"),
        (2, "it's"),
        (3, "\\"),
    ]
    assert sorted(selected_keys.exclude(df).collect()) == [(4, ""), (5, None), (6, "A")]
    assert (selected_keys | Keys()).is_all and Keys([]).filter(df).isEmpty()


def test_bucketed_link_tables_are_not_shuffled_in_joins(cluster, county, stored):
    store = Store(cluster, stored)
    tables = Inputs(cluster, county)
    accounts, relations = (
        read_bucketed(store, f"{name}_20260706") for name in ("Accounts", "Relations")
    )
    plan = executed_plan(billing.payers(accounts, relations))
    assert plan.count("Bucketed: true") == 2 and "Exchange" not in plan

    initial_version = store.version("payers")
    run = Assessment.as_run(cluster, tables, str(stored), TWO_LAYERS).keep("assigned")
    plan = executed_plan(run.paid_by(run.links, run.links.payers(tables)).billed)
    assert plan.count("Bucketed: true") == 1 and plan.count("Exchange") == 1
    assert store.version("payers") == initial_version
    assert not [
        table
        for table in cluster.catalog.listTables()
        if table.name.startswith("zonelevy")
    ]


def test_hot_keys_are_excluded_from_buckets_but_still_billed(cluster, tmp_path):
    # Skew the data: one parcel has a third of the accounts, and another is the unit in a third of the relations.
    ids_df = cluster.range(0, 30_000, 1, 4)
    accounts_df = ids_df.selectExpr(
        "string(if(id % 3 = 0, 1, id)) AS pid", "md5(string(id)) AS aan"
    )
    units_df = ids_df.selectExpr(
        "'c' || id % 9 AS pid", "string(if(id % 3 = 0, 2, id)) AS related_pid"
    )
    tables = Inputs(
        cluster,
        accounts=accounts_df.selectExpr("*", "'T' AS tax_confirm", "'' AS tax_no"),
        relations=units_df.selectExpr(
            "*", f"'{CONDO_COMMON_PARCEL}' AS rel_name", "date(NULL) AS created_on"
        ),
        exemptions=make_df(cluster, "exemptions", []),
    )
    store = Store(cluster, tmp_path)
    bucketed_payers = StoredLinks(store, CURRENT_SEASON).payers(tables)
    for name, key in (
        ("Accounts_20260706", "pid"),
        ("Relations_20260706", "related_pid"),
    ):
        assert set(
            to_multiset(read_bucketed(store, name).in_buckets, key).values()
        ) == {1}
    assert (
        max(to_multiset(bucketed_payers.in_buckets, "pid").values())
        <= 5000
        < max(to_multiset(bucketed_payers.rows, "pid").values())
    )

    codes = [("bid", pid, "B000") for pid in ("1", "5", "c0", "c1")]
    assigned_df = make_df(cluster, "layer string, pid string, code string", codes)
    unbucketed_payers = billing.payers(tables.accounts, tables.relations)
    assert to_multiset(
        billing.build_bills(assigned_df, bucketed_payers, CURRENT_SEASON.layers)
    ) == to_multiset(
        billing.build_bills(assigned_df, unbucketed_payers, CURRENT_SEASON.layers)
    )
