"""Finance reports for a season: account counts, parcel counts and land area per levy."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import CURRENT_SEASON, Season
from zonelevy.functions.shapes import filter_valid_shapes, with_measures
from zonelevy.operators.billing import build_bills, rekey_by_payer
from zonelevy.operators.predicates import grid_for_points, containing_zones
from zonelevy.operators.relational import aggregate, union_all
from zonelevy.plans.assessment import Assessment

# HyperLogLog sketches with 2 ** 14 buckets have a standard error under 1%, within finance's 5% tolerance.
SKETCH_BITS = 14

# Private-road rows can have an empty account number, which must not count as an account.
_ACCOUNT = "nullif(aan, '')"


def counts_by_code(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Count distinct accounts, distinct parcels and rows for each code on the roll."""
    roll = Assessment.as_run(spark, inputs, output, season).roll
    count_exprs = (
        f"count(DISTINCT {_ACCOUNT}) AS n_accounts",
        "count(DISTINCT pid) AS n_pids",
        "count(*) AS n_rows",
    )
    return aggregate(roll, ["code"], *count_exprs)


def exempted_levies(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """List the levies that exempt accounts would otherwise owe, one row per waived bill."""
    exemption_season = season.with_layers(
        *(layer for layer in season.layers if layer.exemptions)
    )
    run = Assessment.as_run(spark, inputs, output, exemption_season)
    layers_without_exemptions = [
        replace(layer, exemptions=False) for layer in exemption_season.layers
    ]
    return run.reaching_the_roll(
        rekey_by_payer(
            build_bills(
                run.assigned, run.payers.where("exempt"), layers_without_exemptions
            )
        )
    )


def inherited_levies(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """List the levies that condo units inherit from a common parcel, with that parcel's pid."""
    run = Assessment.as_run(spark, inputs, output, season)
    unit_bills = build_bills(
        run.assigned, run.payers.where("unit_pid IS NOT NULL"), season.layers
    )
    bills_on_roll = run.reaching_the_roll(
        rekey_by_payer(unit_bills, "pid AS common_pid")
    )
    return bills_on_roll.selectExpr(
        "layer", "common_pid", "pid AS unit_pid", "aan", "code"
    )


def approx_counts_by_code(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Estimate distinct account and parcel counts per code, with the roll's grand total under a null code.

    Only fixed-size sketches are shuffled, never the account numbers themselves.
    """
    roll = Assessment.as_run(spark, inputs, output, season).roll
    sketch_inputs = {"accounts": _ACCOUNT, "pids": "pid"}
    sketch_exprs = (
        f"hll_sketch_agg({expr}, {SKETCH_BITS}) AS {name}"
        for name, expr in sketch_inputs.items()
    )
    per_code = aggregate(roll, ["code"], "count(*) AS n_rows", *sketch_exprs)
    rollup_rows = per_code.selectExpr(
        "explode(array(code, NULL)) AS code", "n_rows", *sketch_inputs
    )
    default_total_row = spark.sql("SELECT string(NULL) AS code, 0L AS n_rows")

    # Union each sketch with itself so that the estimate does not depend on insertion order.
    merged_sketches = {
        name: f"hll_union(hll_union_agg({name}), hll_union_agg({name}))"
        for name in sketch_inputs
    }
    estimate_exprs = (
        f"hll_sketch_estimate({sketch}) AS approx_{name}"
        for name, sketch in merged_sketches.items()
    )
    return aggregate(
        union_all([rollup_rows, default_total_row]),
        ["code"],
        "sum(n_rows) AS n_rows",
        *estimate_exprs,
    )


def approx_levied_area_preview(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Estimate the parcel record count and parcel area of each zone without computing an overlay.

    Each record is attributed in full to the zones containing its first vertex, so only records on a boundary can be
    misclassified.
    """
    run = Assessment.fresh(spark, inputs, output, season)
    first_vertex_expr = "get(flatten(flatten(geom)), 0)"
    valid_records = with_measures(run.tables.parcels).where("problem IS NULL")
    first_vertices = valid_records.selectExpr(
        "area", f"{first_vertex_expr}.x AS x", f"{first_vertex_expr}.y AS y"
    )
    zone_matches = containing_zones(
        first_vertices, run.zones, grid_for_points(run.tables.parcels, run.zones)
    )

    # Sum as decimals so that the total does not depend on row order.
    area_expr = "double(sum(CAST(area AS decimal(38, 12)))) AS approx_area"
    totals = aggregate(
        zone_matches, ["zone_id"], "count(*) AS approx_records", area_expr
    )
    return (
        filter_valid_shapes(run.zones)
        .selectExpr("zone_id", "layer", "code")
        .join(totals, "zone_id", "left")
        .fillna(0)
    )
