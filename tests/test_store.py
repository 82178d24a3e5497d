"""Tests for the versioned table store, input validation and parcel snapshots."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import to_multiset, box, make_df
from zonelevy import Inputs, Store
from zonelevy.cli import write_report
from zonelevy.config import CURRENT_SEASON
from zonelevy.plans import season
from zonelevy.sources.schemas import SchemaError
from zonelevy.sources.snapshot import clear_snapshot_record, get_or_create_snapshot

LATER_SEASON = replace(CURRENT_SEASON, snapshot_day=date(2026, 7, 20))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def records(spark, count):
    return make_df(
        spark, "parcels", [(n, "p", box(n, 0, n + 1, 1)) for n in range(count)]
    )


def inject_failure(df):
    return df.where("raise_error('the job was stopped') IS NULL")


def test_reader_keeps_its_version_after_overwrite(spark, store):
    old_df = store.write("numbers", spark.range(3))
    store.write("numbers", spark.range(5))
    assert (old_df.count(), store.read("numbers").count()) == (3, 5)
    assert len(store.unused_folders()) == 1


def test_failed_write_preserves_previous_version(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.write(
            "numbers",
            spark.range(0, 80, 1, 8).where("if(id < 79, true, raise_error('stopped'))"),
        )
    assert store.read("numbers").count() == 3


def test_append_keeps_existing_rows_and_validates_schema(spark, store):
    store.append("numbers", spark.range(2))
    store.append("numbers", spark.range(1))
    assert to_multiset(store.read("numbers")) == {(0,): 2, (1,): 1}
    with pytest.raises(ValueError, match="Cannot append"):
        store.append("numbers", spark.range(1).toDF("other"))


def test_partitioned_overwrite_leaves_no_stale_rows(spark, store):
    table_names = {"007": "first", "R010": "second"}
    store.write_each(
        make_df(spark, "code string, n int", [("007", 1), ("R010", 2)]),
        "code",
        table_names,
    )
    stored_df = store.write_each(
        make_df(spark, "code string, n int", [("007", 3)]), "code", table_names
    )
    assert (
        to_multiset(stored_df)
        == to_multiset(store.read_each("code", table_names))
        == {("007", 3): 1}
    )
    assert store.read("second").dtypes == [("n", "int")]
    assert store.names() == ["first", "second"]


def test_store_rejects_path_traversal_and_unknown_tables(spark, store):
    with pytest.raises(ValueError, match="cannot name"):
        store.write("../elsewhere", spark.range(1))
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_schema_error_lists_every_invalid_column(spark):
    expected_message = (
        "pid should be string but is bigint; start_date should be date but is missing"
    )
    with pytest.raises(SchemaError, match=expected_message):
        Inputs(spark, parcel_master=spark.range(1).toDF("pid"))


def test_inputs_accept_narrower_types_different_case_and_extra_columns(spark):
    points = make_df(
        spark,
        "note string, Y float, X double, AAN string, POINT_ID int",
        [("n", 2, 1, "a", 7)],
    )
    assert to_multiset(Inputs(spark, account_points=points).account_points) == {
        (7, "a", 1, 2): 1
    }


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_strings_round_trip_in_each_file_format(spark, tmp_path, file_format):
    accounts = make_df(
        spark,
        "accounts",
        [("00000001", " 007 ", "T"), ("é", "", None, 'a,"b"'), ("2", None)],
    )
    write_report(accounts, str(tmp_path / f"accounts.{file_format}"), file_format)
    assert to_multiset(Inputs(spark, tmp_path).accounts) == to_multiset(accounts)


def test_missing_table_or_mismatched_header_raises(spark, tmp_path):
    (tmp_path / "exemptions.csv").write_text("pid\n00000001\n")
    with pytest.raises(FileNotFoundError, match="no table zones"):
        Inputs(spark, tmp_path).check("zones")
    with pytest.raises(Exception, match="header does not conform"):
        Inputs(spark, tmp_path).exemptions.collect()


def test_snapshot_is_reused_within_tax_year_until_record_is_cleared(spark, store):
    def get_snapshot_summary(n_records, season):
        name, parcels = get_or_create_snapshot(records(spark, n_records), store, season)
        return name, parcels.count()

    assert (
        get_snapshot_summary(3, CURRENT_SEASON)
        == get_snapshot_summary(2, LATER_SEASON)
        == ("Parcel_20260706", 3)
    )
    assert get_snapshot_summary(
        4, replace(CURRENT_SEASON, snapshot_day=date(2027, 7, 5), tax_year=2027)
    ) == ("Parcel_20270705", 4)
    clear_snapshot_record(store, CURRENT_SEASON)
    assert get_snapshot_summary(2, LATER_SEASON) == ("Parcel_20260720", 2)


def test_incomplete_or_missing_snapshot_is_recreated(spark, store):
    with pytest.raises(PySparkException):
        get_or_create_snapshot(inject_failure(records(spark, 3)), store, CURRENT_SEASON)
    assert (
        get_or_create_snapshot(records(spark, 2), store, CURRENT_SEASON).parcels.count()
        == 2
    )

    store.commit(
        "Parcel_20260706", schema="id bigint", data=["Parcel_20260706/data-gone"]
    )
    assert (
        get_or_create_snapshot(records(spark, 1), store, LATER_SEASON).name
        == "Parcel_20260720"
    )
