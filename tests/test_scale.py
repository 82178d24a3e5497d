"""Query plan and scalability tests: skew handling, partitioning, shuffles and pruning."""

import re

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
from zonelevy.config import DESIGNATION_RANKS
from zonelevy.operators import regions
from zonelevy.operators.billing import prioritize_by_account
from zonelevy.operators.grid import Grid
from zonelevy.operators.overlay import TiledZones, overlay_summary
from zonelevy.operators.predicates import locate_in_layer
from zonelevy.operators.relational import (
    skew_safe_left_join,
    concat_sorted_values,
    repeat_rows,
)
from zonelevy.plans import fabric_audit, layers, season
from zonelevy.session import new_scratch_path
from zonelevy.sources import inputs

# A third of the rows share one key.
HOT_KEY = "string(if(id % 3 = 0, 0, id))"


def test_prioritize_by_account_uses_skew_join_for_hot_account(cluster):
    final_df = cluster.range(0, 60_000, 1, 8).selectExpr(
        "md5(string(id)) AS pid", f"{HOT_KEY} AS aan", "'M010' AS code"
    )
    assert "skew=true" in executed_plan(
        prioritize_by_account(final_df, DESIGNATION_RANKS)
    )


def test_skew_safe_left_join_splits_skewed_right_side(cluster):
    left = cluster.range(-5, 100).selectExpr("string(id) AS pid")
    right = cluster.range(0, 60_000, 1, 8).selectExpr(
        f"{HOT_KEY} AS pid", "md5(string(id)) AS aan"
    )
    joined = skew_safe_left_join(left, right, "pid")
    assert "skew=true" in executed_plan(joined)
    assert to_multiset(joined) == to_multiset(left.join(right, "pid", "left"))


def test_locate_in_layer_uses_skew_join_for_coincident_points(cluster):
    coord_exprs = (
        "if(id % 3 = 0, 5D, id % 250) AS x",
        "if(id % 3 = 0, 5D, id DIV 250) AS y",
    )
    points = cluster.range(0, 60_000, 1, 8).selectExpr(
        "md5(string(id)) AS aan", *coord_exprs, "'bid' AS layer"
    )
    zones = make_df(
        cluster, "zones", [make_zone(1, "bid", "B000", box(0, 0, 200, 200))]
    )
    assert "skew=true" in executed_plan(
        locate_in_layer(points, zones, Grid(8.0, (0, 0, 250, 250)))
    )


def test_file_with_one_large_row_group_is_repartitioned(spark, town, monkeypatch):
    def count_partitions():
        return (
            Inputs(spark, town)
            .parcels.selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )

    assert count_partitions() == 1
    monkeypatch.setattr(inputs, "SMALL_FILE", 1000)
    assert count_partitions() == spark.sparkContext.defaultParallelism


def test_file_with_row_groups_for_all_cores_is_not_shuffled(spark, town, monkeypatch):
    monkeypatch.setattr(inputs, "SMALL_FILE", 10)
    monkeypatch.setattr(inputs, "ROW_GROUP", 10)
    assert "Exchange" not in executed_plan(Inputs(spark, town).parcels)


def test_overlay_summary_counts_duplicate_shapes_without_join_explosion(spark):
    id_expr = "explode(sequence(1L, 30000L))"
    parcels = make_df(spark, "parcels", [(0, "p", box(0, 0, 10, 10))]).selectExpr(
        f"{id_expr} AS object_id", "pid", "geom"
    )
    zones = make_df(spark, "zones", [make_zone(0, "bid", "B000", box(0, 0, 4, 10))])
    summary = overlay_summary(
        parcels,
        zones.selectExpr(f"{id_expr} AS zone_id", "layer", "code", "geom"),
        ["bid"],
    )
    assert to_multiset(summary, "code", "frequency", "area") == {
        ("B000", 9e8, 36e9): 1,
        (None, 30_000, 1_800_000): 1,
    }


def test_repeat_rows_handles_large_counts(spark):
    df = make_df(
        spark, "name string, n bigint", [("one", 1), ("edge", 10_000), ("many", 35_001)]
    )
    assert dict(repeat_rows(df, "n").groupBy("name").count().collect()) == dict(
        df.collect()
    )


def test_concat_sorted_values_keeps_all_values_in_code_point_order(spark):
    values = [
        "",
        "ab",
        "abc",
        "abc ",
        "abcd",
        "abd",
        "B",
        "é",
        "😀",
        "￿",
        *map(str, range(3000)),
        "ab",
        "",
    ]
    df = make_df(spark, "k int, v string", [(1, value) for value in values])
    assert concat_sorted_values(
        df, "k", "v", "text", "count(*)"
    ).first().text == ", ".join(sorted(values))


def test_roll_plan_has_no_nested_loop_join_or_single_partition(cluster, town):
    plan = executed_plan(Assessment(Inputs(cluster, town)).roll)
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Broadcast|BatchEvalPython", plan
    )
    assert plan.count("MapInArrow") == 1


def test_overlay_computes_covered_and_uncovered_areas_in_one_join(cluster, town):
    plan = executed_plan(Assessment(Inputs(cluster, town)).overlay)
    assert len(re.findall(r"SortMergeJoin.*xmin", plan)) == 1


@pytest.mark.parametrize("n_stacked", [2, regions.PIECES_PER_MERGE + 1])
def test_only_zones_that_share_a_tile_are_merged(spark, n_stacked):
    overlapping_zones = [
        make_zone(n, "bid", "B000", box(1, 1, 5, 5)) for n in range(n_stacked)
    ]
    zones = make_df(
        spark,
        "zones",
        [*overlapping_zones, make_zone(100, "bid", "B010", box(17, 1, 19, 5))],
    )
    tiled = TiledZones(zones, ["bid"], Grid(16.0, (0, 0, 30, 10)))
    assert to_multiset(tiled.stencil.where("is_cover"), "zone_id", "area") == {
        (None, 16): 1,
        (100, 8): 1,
    }
    fragments = tiled.fragments(
        make_df(spark, "parcels", [(1, "p", box(0, 0, 30, 10))])
    )
    assert to_multiset(fragments, "code", "area") == {
        ("B000", 16): n_stacked,
        ("B010", 8): 1,
        (None, 276): 1,
    }


def test_account_coverage_reads_no_geometry_and_runs_no_python_udfs(spark, town):
    plan = executed_plan(fabric_audit.account_coverage(spark, town))
    assert not re.search("geom|Python|Arrow", plan)


@pytest.fixture
def sparse_town(tmp_path):
    """Write 400 valid parcels and an invalid record, with a zone on each of two opposite corner parcels."""
    parcels = [
        (n, str(n), box(n % 20 * 10, n // 20 * 10, n % 20 * 10 + 8, n // 20 * 10 + 8))
        for n in range(400)
    ]
    zones = [
        make_zone(1, "bid", "B000", box(0, 0, 8, 8)),
        make_zone(2, "bid", "B010", box(190, 190, 198, 198)),
    ]
    accounts = [(pid, f"a{pid}") for _, pid, _ in parcels]
    return write_inputs(
        tmp_path / "in",
        parcels=[*parcels, (400, "0", None)],
        zones=zones,
        accounts=accounts,
    )


def test_season_validates_each_shape_once(spark, sparse_town, handled):
    assert season.season_roll(spark, sparse_town).count() == 2
    assert handled()["validated"] == 403


def test_single_layer_tiles_only_parcels_near_its_zones(spark, sparse_town, handled):
    assert to_multiset(layers.layer_bid(spark, sparse_town)) == {
        ("0", "a0", "B000"): 1,
        ("399", "a399", "B010"): 1,
    }
    assert handled() == {"validated": 5, "cut": 4}


def test_fabric_presence_measures_only_parcels_of_requested_accounts(
    spark, sparse_town, handled
):
    assert to_multiset(
        fabric_audit.fabric_presence(spark, sparse_town, ["a7"]), "pid", "area"
    ) == {("7", 64): 1}
    assert handled() == {"validated": 1}


def test_dense_tile_yields_few_candidate_pairs_per_parcel(spark):
    origins = [(n % 40 * 10, n // 40 * 10) for n in range(1600)]
    parcels = make_df(
        spark,
        "parcels",
        [(n, "p", box(x, y, x + 10, y + 10)) for n, (x, y) in enumerate(origins)],
    )
    zones = [
        make_zone(n, "bid", "B000", box(x + 5, y + 1, x + 13, y + 9))
        for n, (x, y) in enumerate(origins)
    ]
    tiled = TiledZones(
        make_df(spark, "zones", zones), ["bid"], Grid(1024.0, (0, 0, 410, 410))
    )
    parcel_counts, zone_counts = (
        to_multiset(tiled.cells.place(df), "cell")
        for df in (tiled.lots(parcels), tiled.pieces)
    )
    assert sum(
        parcel_counts[cell] * zone_counts[cell] for cell in parcel_counts
    ) < 20 * len(origins)
    assert to_multiset(tiled.overlaps(tiled.lots(parcels)), "area") == {
        (40,): 1600,
        (24,): 1560,
    }


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    sc = spark.sparkContext
    assert new_scratch_path(spark).startswith(
        sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    )
    assert new_scratch_path(spark) != new_scratch_path(spark)
