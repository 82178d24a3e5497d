"""Tests for a season's stored outputs and its handling of interruptions, reruns and corrected inputs."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import to_multiset, box, make_df, write_inputs, make_zone
from zonelevy import Inputs, Layer, Store
from zonelevy.config import CONDO_COMMON_PARCEL, CURRENT_SEASON
from zonelevy.operators.roll import LEVY_KEY
from zonelevy.plans import layers, quality, season
from zonelevy.sources.schemas import FINAL_SCHEMA, SchemaError


def count_levies(table):
    return Counter(zip(*(table[name].to_pylist() for name in LEVY_KEY)))


def test_rerun_recomputes_overlays_only_for_layers_with_changed_zones(
    spark, town, output
):
    tables = Inputs(spark, town)
    store = Store(spark, output)
    old_versions = {
        layer: store.version(f"{layer}_overlay") for layer in CURRENT_SEASON.layer_names
    }
    recoded_zones = tables.zones.selectExpr(
        "* EXCEPT (code)", "if(zone_id = 1, 'B080', code) AS code"
    )
    corrected_tables = tables.replace(zones=recoded_zones.where("zone_id <> 8"))

    assert ("common", "one", "B080") in to_multiset(
        layers.layer_bid(spark, corrected_tables, output)
    )
    assert [
        layer
        for layer in old_versions
        if store.version(f"{layer}_overlay") != old_versions[layer]
    ] == ["bid"]
    assert (14,) in to_multiset(
        season.quarantine(store).read("stormwater_zones"), "zone_id"
    )
    roll = to_multiset(season.season_roll(spark, corrected_tables, output), *LEVY_KEY)
    assert ("common", "one", "B080") in roll and ("common", "one", "M050") not in roll
    assert [
        layer
        for layer in old_versions
        if store.version(f"{layer}_overlay") != old_versions[layer]
    ] == ["bid", "fire"]


def test_empty_inputs_produce_empty_roll_and_warning(spark, tmp_path, caplog):
    assert (
        season.season_roll(
            spark, write_inputs(tmp_path / "in"), str(tmp_path / "out")
        ).count()
        == 0
    )
    assert "Layer transit has no zone in force" in caplog.text
    assert Store(spark, tmp_path / "out").latest("zone_selection")[
        "empty_layers"
    ] == list(CURRENT_SEASON.layer_names)


def test_new_layer_requires_only_configuration(spark, tmp_path):
    inputs = write_inputs(
        tmp_path,
        parcels=[(1, "common", box(0, 0, 10, 10))],
        zones=[
            make_zone(n, "lights", f"L00{n}", box(0, 0, width, 10))
            for n, width in enumerate([4, 5, 9])
        ],
        relations=[("common", "unit", CONDO_COMMON_PARCEL)],
        accounts=[("unit", " 01 "), ("unit", "01"), ("unit", "02"), ("unit", " ")],
        exemptions=[("02",)],
    )
    config = replace(CURRENT_SEASON, merge_repeats=True).with_layers(
        Layer("lights", rule="majority", exemptions=True)
    )
    levies = layers.layer_table(spark, inputs, "lights", season=config)
    assert to_multiset(levies) == {("unit", "01", "L001"): 1, ("unit", "01", "L002"): 1}


def test_consolidation_finds_final_tables_by_name(spark, output, expected):
    store = Store(spark, output)
    extra_df = make_df(spark, FINAL_SCHEMA, [("p", "a", "L000")])
    for name in (
        "gis.Lights_Final",
        "Regtrans_final",
        "taxdes_pre_final",
        "final_notes",
    ):
        store.write(name, extra_df)
    roll = season.consolidate_roll(spark, output)
    assert to_multiset(roll, *LEVY_KEY) == count_levies(
        expected["final_rows"]
    ) + to_multiset(extra_df)
    assert to_multiset(roll.where("code = 'L000'"), "source_table") == {
        ("LIGHTS_FINAL",): 1
    }


def test_invalid_final_table_leaves_previous_roll_unchanged(spark, output):
    store = Store(spark, output)
    previous_commit = store.latest("roll")
    store.write("lights_final", make_df(spark, "pid string, aan string", []))
    with pytest.raises(SchemaError, match="lights_final"):
        season.consolidate_roll(spark, output)
    store.write("lights_final", make_df(spark, FINAL_SCHEMA, [("p", "a", "L0000")]))
    with pytest.raises(PySparkException, match="CODE_TOO_LONG in table LIGHTS_FINAL"):
        season.consolidate_roll(spark, output)
    assert store.latest("roll") == previous_commit


def test_restart_recomputes_only_unfinished_or_stale_layers(spark, tmp_path):
    class FailingStore(Store):
        def commit(self, name, **metadata):
            if name == "fire_final":
                raise InterruptedError
            super().commit(name, **metadata)

    geom = box(0, 0, 10, 10)
    two_layers = CURRENT_SEASON.with_layers("bid", "fire")
    zones = [make_zone(1, "bid", "B000", geom), make_zone(2, "fire", "M050", geom)]
    accounts = [("p", "1"), ("p", "2")]
    tables = Inputs(
        spark,
        write_inputs(
            tmp_path / "in", parcels=[(1, "p", geom)], zones=zones, accounts=accounts
        ),
    )
    store = Store(spark, tmp_path / "out")

    def run_and_collect(**overrides) -> list[tuple]:
        return sorted(
            season.run_season(tables.replace(**overrides), store, two_layers)
            .select("code", "aan")
            .collect()
        )

    with pytest.raises(InterruptedError):
        season.run_season(tables, FailingStore(spark, store.root), two_layers)
    bid_version = store.version("bid_final")
    assert run_and_collect() == [
        ("B000", "1"),
        ("B000", "2"),
        ("M050", "1"),
        ("M050", "2"),
    ]
    assert store.version("bid_final") == bid_version

    exemptions = make_df(spark, "exemptions", [("2",)])
    recoded_zones = tables.zones.replace("B000", "B010")
    assert run_and_collect(exemptions=exemptions) == [
        ("B000", "1"),
        ("B000", "2"),
        ("M050", "1"),
    ]
    assert run_and_collect(exemptions=exemptions, zones=recoded_zones) == [
        ("B010", "1"),
        ("B010", "2"),
        ("M050", "1"),
    ]
