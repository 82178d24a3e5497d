"""Reduce the timing gap by snapshotting the account links first and the parcel fabric later.

A new parcel gets its account weeks before it is mapped. Freezing the links while the fabric catches up matches parcels
to accounts that would be missed if both snapshots were taken on the same day.
"""

from dataclasses import replace
from datetime import date
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import CURRENT_SEASON, Season
from zonelevy.operators import edits
from zonelevy.operators.keys import Keys
from zonelevy.operators.relational import aggregate, skew_join, union_all
from zonelevy.operators.roll import LEVY_KEY, compare_row_counts
from zonelevy.plans.assessment import Assessment
from zonelevy.plans.feeds import quarantine_edits
from zonelevy.plans.season import run_season
from zonelevy.session import run_concurrently, materialize
from zonelevy.sources.inputs import Inputs
from zonelevy.sources.links import StoredLinks
from zonelevy.sources.snapshot import (
    get_recorded_snapshot,
    snapshot_name,
    take_snapshot,
)
from zonelevy.sources.store import Store

FABRIC_LAG_MONTHS = 2


def freeze_account_links(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    link_day: date | None = None,
    afresh: bool = False,
) -> DataFrame:
    """Freeze the live accounts and relations for the season, and return their row counts.

    Snapshots that are already frozen are reused unless ``afresh`` is set. All later runs and audits of that tax year
    in ``output`` use them. ``link_day`` defaults to the season's snapshot day.
    """
    tables = Inputs.of(spark, inputs)
    links = StoredLinks(Store(spark, output), season)
    if afresh or not links.is_frozen:
        links.copy(tables, link_day or season.snapshot_day, frozen=True)
    frozen_tables = links.in_place_of(tables)
    return union_all(
        frozen_tables.as_stored(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS n_rows"
        )
        for name in ("accounts", "relations")
    )


def _freeze_fabric_with_edits(tables: Inputs, store: Store, season: Season) -> None:
    """Merge edits received before the snapshot day and snapshot the parcels, unless that day's snapshot is recorded."""
    snapshot = get_recorded_snapshot(store, season)
    if snapshot is None or snapshot.name != snapshot_name(season):
        received_edits = tables.parcel_edits.where(
            f"received_at < TIMESTAMP_NTZ '{season.snapshot_day}'"
        )
        decoded_edits = materialize(edits.decode(received_edits))
        quarantine_edits(decoded_edits, store)
        latest_edits = materialize(edits.winning_parcel_edits(decoded_edits))
        take_snapshot(
            edits.merge_parcels(tables.whole("parcels"), latest_edits), store, season
        )


def run_frozen_links_season(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    link_day: date | None = None,
    fabric_day: date | None = None,
) -> DataFrame:
    """Bill frozen links against a later parcel snapshot, publish the roll, and report the effect of the delay.

    ``link_day`` defaults to the season's snapshot day, and ``fabric_day`` to two months after ``link_day``. Zones and
    all other season settings are unchanged. Each levy is returned with its row counts in the published roll and in a
    baseline roll built from the unedited input parcels. Each account and code, aggregated over all parcels, is
    classified as RECOVERED, LOST or KEPT relative to that baseline.
    """
    tables = Inputs.of(spark, inputs)
    store = Store(spark, output)
    link_day = link_day or season.snapshot_day
    fabric_day = (
        fabric_day or (link_day + pd.DateOffset(months=FABRIC_LAG_MONTHS)).date()
    )
    if fabric_day < link_day:
        raise ValueError("The fabric day must not be before the link day.")
    delayed_season = replace(
        season, snapshot_day=fabric_day, boundary_day=season.zone_day
    )
    tables.check("parcels", "parcel_edits", "zones", "exemptions", "manual_lists")
    run_concurrently(
        spark,
        partial(freeze_account_links, spark, tables, store.root, season, link_day),
        partial(_freeze_fabric_with_edits, tables, store, delayed_season),
    )
    published = run_season(tables, store, delayed_season)

    delayed_run = Assessment.as_run(spark, tables, store.root, delayed_season)
    redrawn_pids = Keys(edits.redrawn_pids(tables.parcels, delayed_run.tables.parcels))
    baseline = delayed_run.redrawn(
        delayed_run.tables.replace(parcels=tables.parcels),
        redrawn_pids,
        same_payers=True,
    )
    levies = materialize(
        compare_row_counts(published, baseline.roll).toDF(
            *LEVY_KEY, "waited_rows", "plain_rows"
        )
    )
    change_sql = "CASE WHEN sum(plain_rows) = 0 THEN 'RECOVERED' WHEN sum(waited_rows) = 0 THEN 'LOST' ELSE 'KEPT' END"
    changed_accounts = aggregate(
        levies, ["aan", "code"], f"{change_sql} AS change"
    ).where("change <> 'KEPT'")
    classified_levies = skew_join(levies, changed_accounts, ["aan", "code"], "left")
    return classified_levies.selectExpr(
        *levies.columns, "coalesce(change, 'KEPT') AS account_change"
    )
