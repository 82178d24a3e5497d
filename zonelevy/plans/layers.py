"""Rebuild the final table of a single levy, for example after a boundary correction.

Each job returns ``pid``, ``aan`` and ``code``. Levy-specific rules are defined in ``zonelevy.config``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import CURRENT_SEASON, DESIGNATION_RANKS, PRIVATE_ROADS, Season
from zonelevy.operators.billing import prioritize_by_account
from zonelevy.plans.assessment import Assessment
from zonelevy.plans.season import (
    get_billing_dependencies,
    store_final_tables,
    store_overlay,
)
from zonelevy.session import run_concurrently


def layer_table(
    spark: SparkSession,
    inputs: str,
    layer: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Replace the final table of any configured layer, warning if it has no zone in force.

    A sparse layer works only on the parcels near its zones. In a season that has been run, the layer's stored overlay
    and the stored links are brought up to date as well.
    """
    run = Assessment.fresh(spark, inputs, output, season.with_layers(layer))
    run.tables.check("parcels", "zones", "accounts")
    if run.links.version:
        run.paid_by(run.links, run.links.payers(run.tables))
    if is_stored := run.has_stored_records():
        store_overlay(run)
    else:
        run_concurrently(spark, lambda: run.billed, run.report_empty_layers)
    return store_final_tables(
        run, get_billing_dependencies(run) if is_stored and run.links.version else None
    ).drop("layer")


def layer_bid(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild the table of accounts that owe a business-district levy, including condo units."""
    return layer_table(spark, inputs, "bid", output, season)


def layer_comfac(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild the table of accounts that owe a community-facility levy, including condo units."""
    return layer_table(spark, inputs, "comfac", output, season)


def layer_commercial(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild the table of commercial tax zones by account, including condo units."""
    return layer_table(spark, inputs, "commercial", output, season)


def layer_active_trans(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild the table of accounts that owe the active-transportation levy, including condo units."""
    return layer_table(spark, inputs, "active_trans", output, season)


def layer_stormwater(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild the table of accounts that owe the stormwater levy, using the zones as of the season's boundary date."""
    return layer_table(spark, inputs, "stormwater", output, season)


def layer_transit(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild the table of accounts that owe the local-transit levy, using the zones of the season's vintage year."""
    return layer_table(spark, inputs, "transit", output, season)


def layer_fire(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild the table of accounts that owe the fire-protection levy, excluding exempt accounts."""
    return layer_table(spark, inputs, "fire", output, season)


def layer_taxdes(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild the table of urban, suburban or rural tax designations for each account's parcels."""
    return layer_table(spark, inputs, "taxdes", output, season)


def layer_priv_road(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild the table of accounts that owe private-road fees. Any overlap counts, and a parcel can owe several fees."""
    return layer_table(spark, inputs, "priv_road", output, season)


def layer_regtrans(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild the table of accounts under the retired regional-transit levy, for historical queries."""
    return layer_table(spark, inputs, "regtrans", output, season)


def taxdes_account_priority(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Apply each account's top-priority tax designation to all its parcels, writing the result to a separate table."""
    run = Assessment.as_run(spark, inputs, output, season.with_layers("taxdes")).keep(
        "final"
    )
    return run.store.write(
        "taxdes_prioritized",
        prioritize_by_account(run.final.drop("layer"), DESIGNATION_RANKS),
    )


def priv_road_majority(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Compute private-road fees as if a road had to cover at least half of a parcel, without writing any output."""
    (road_layer,) = season.with_layers(PRIVATE_ROADS.name).layers
    run = Assessment.fresh(
        spark, inputs, output, season.with_layers(replace(road_layer, rule="majority"))
    )
    return run.final.drop("layer")
