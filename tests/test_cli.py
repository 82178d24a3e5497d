"""Tests for the CLI, season configuration, and report ordering and filtering."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import to_multiset, make_df, polygon
from zonelevy import Layer, Season, Store, cli
from zonelevy.config import CURRENT_SEASON


def read_csv(folder):
    return [
        row
        for part in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_example_config_matches_defaults():
    assert Season.load(Path(__file__).parents[1] / "season.toml") == CURRENT_SEASON


def test_config_defines_layers_and_derives_dates_from_snapshot_day(tmp_path):
    path = tmp_path / "season.toml"
    path.write_text(
        'snapshot_day = 2027-07-05\nlayers = ["fire", "lights"]\n[layer.lights]\ncodes = ["L000"]\n'
    )
    season = Season.load(path, vintage_year=2026)
    assert season.layers == (
        Layer("fire", exemptions=True),
        Layer("lights", codes=("L000",)),
    )
    assert (season.tax_year, season.run_time, season.vintage_year) == (
        2027,
        datetime(2027, 7, 5, 12),
        2026,
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="Unknown layers"):
        Season.load(layers=["bdi"])
    with pytest.raises(ValueError, match="each only once"):
        Season.load(layers=["bid", "bid"])
    with pytest.raises(ValueError, match="choose one of"):
        Layer("bid", rule="largest")


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--report" in capsys.readouterr().out


def test_cli_arguments_override_season_layers_and_dates(spark, town, tmp_path):
    date_args = ["--snapshot-day", "2025-08-11", "--run-time", "2025-08-12T08:30"]
    cli.main(
        [
            "season_roll",
            "--inputs",
            town,
            "--output",
            str(tmp_path),
            "--layers",
            "priv_road",
            *date_args,
        ]
    )
    store = Store(spark, tmp_path)
    assert store.has("Parcel_20250811") and not store.has("bid_final")
    assert ("unit", "one", "R000", 2025, datetime(2025, 8, 12, 8, 30)) in to_multiset(
        store.folder("serving").read("roll")
    )


def test_audit_filters_to_accounts_listed_in_file(spark, town, tmp_path):
    (tmp_path / "accounts").write_text(" one \nsix\n")
    report_args = ["--report", str(tmp_path / "report"), "--format", "csv"]
    cli.main(
        [
            "fabric_status_report",
            "--inputs",
            town,
            "--aans",
            f"@{tmp_path / 'accounts'}",
            *report_args,
        ]
    )
    actual = [(row["aan"], row["status"]) for row in read_csv(tmp_path / "report")]
    assert actual == [("six", "MISSING_BOTH")] + [(" one ", "VIA_PARENT")] * 4


def test_writes_geometries_to_csv_as_wkt(spark, tmp_path):
    parcels = [
        (1, "a", polygon((0, 0), (1.5, 0), (0, 1))),
        (2, "b", []),
        (3, "c", None),
    ]
    cli.write_report(
        make_df(spark, "parcels", parcels), str(tmp_path / "shapes"), "csv"
    )
    wkt_values = [row["geom"] for row in read_csv(tmp_path / "shapes")]
    assert wkt_values == [
        "MULTIPOLYGON (((0.0 0.0, 1.5 0.0, 0.0 1.0, 0.0 0.0)))",
        "MULTIPOLYGON EMPTY",
        "",
    ]


def test_streaming_monitor_runs_from_cli(spark, town, capsys):
    cli.main(["stream_timing_gap", "--inputs", town])
    assert "WAITING" in capsys.readouterr().out
