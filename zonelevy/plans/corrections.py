"""Idempotent jobs that correct the working roll between seasons.

These jobs do not modify the serving copy; use ``publish_roll`` to publish the corrected roll. They reject a stored
roll that was built for a different tax year, snapshot, boundary date or set of rules.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import CURRENT_SEASON, FULL_FIRE_RATE, REDUCED_FIRE_RATE, Season
from zonelevy.operators import edits
from zonelevy.operators.billing import condo_links
from zonelevy.operators.keys import Keys
from zonelevy.operators.relational import skew_safe_left_join, skew_join, union_all
from zonelevy.operators.roll import (
    LEVY_KEY,
    classify_additions,
    mark_removed,
    compare_row_counts,
    to_roll_rows,
    supersede,
)
from zonelevy.plans.assessment import ROLL, Assessment
from zonelevy.plans.feeds import live_parcels
from zonelevy.plans.season import quarantine
from zonelevy.session import run_concurrently, materialize
from zonelevy.sources.inputs import Inputs


def apply_removals(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Delete the roll rows that match the manual removal list, and return the deleted rows."""
    run = Assessment.as_run(spark, inputs, output, season)
    roll = (
        run.roll
        if run.has_stored_roll(or_fail=True)
        else run.save_roll(to_roll_rows(run.final, season))
    )
    flagged_roll = mark_removed(roll, run.tables.manual_list("removal"))
    deleted_rows = materialize(flagged_roll.where("removed").select(*LEVY_KEY))
    if not deleted_rows.isEmpty():
        run.save_roll(flagged_roll.where("NOT removed").drop("removed"))
    return deleted_rows


def _merge_additions(run: Assessment) -> DataFrame:
    roll = run.stored_roll()
    additions = materialize(
        classify_additions(run.tables.manual_list("addition"), roll)
    )
    quarantine(run.store).write(
        "additions", additions.where("outcome = 'REJECTED'").drop("outcome")
    )
    new_rows = to_roll_rows(
        additions.where("outcome = 'ADDED'"), run.season, "'ADDITION' AS origin"
    )
    if not new_rows.isEmpty():
        run.store.append(
            ROLL, union_all([roll.limit(0), new_rows]).select(roll.columns)
        )
    return additions.drop("reason")


def apply_additions(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Merge the manual additions into the roll and return each with its outcome: ADDED, PRESENT or REJECTED.

    Additions do not require a polygon, and they override removals and exemptions.
    """
    return _merge_additions(Assessment.as_run(spark, inputs, output, season))


def supersede_code(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    loser: str = FULL_FIRE_RATE,
    winner: str = REDUCED_FIRE_RATE,
) -> DataFrame:
    """Drop the ``loser`` levy code from accounts that also have the ``winner`` code, and return the remaining roll.

    Additions are merged first because the reduced fire rate is only ever added manually.
    """
    run = Assessment.as_run(spark, inputs, output, season)
    _merge_additions(run)
    return run.save_roll(supersede(run.stored_roll(), loser, winner)).select(*LEVY_KEY)


def catch_up_sweep(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Find confirmed parcels missing from the roll. Mark them ASSIGN if billable from live parcel data, otherwise REVIEW.

    The overlay is recomputed only for the missing parcels. The roll itself is not modified.
    """
    run = Assessment.as_run(spark, inputs, output, season)
    tables = Assessment.fresh(spark, inputs, output, season).tables
    confirmed_pids = tables.accounts.where("tax_confirm = 'T'").select("pid").distinct()
    missing_pids = materialize(
        confirmed_pids.join(run.roll.select("pid").distinct(), "pid", "anti")
    )
    live_run = Assessment(
        tables.replace(parcels=live_parcels(tables)), season, run.store
    ).around(Keys(missing_pids))
    reassessed_rows = skew_safe_left_join(
        missing_pids, live_run.keep("roll").roll.select(*LEVY_KEY).distinct(), "pid"
    )
    actions = reassessed_rows.selectExpr(
        *LEVY_KEY, "if(code IS NULL, 'REVIEW', 'ASSIGN') AS action"
    )
    return run.store.write_each(
        actions,
        "action",
        {"ASSIGN": "catch_up_assignments", "REVIEW": "catch_up_review"},
    )


def _affected_pids(tables: Inputs) -> DataFrame:
    """Return the old and new pids of edited records, their condo units, and the pids with edited account links."""
    edited_records = tables.parcels.join(
        tables.parcel_edits.select("object_id").distinct(), "object_id", "semi"
    )
    edited_pids = (
        edited_records.select("pid").union(tables.parcel_edits.select("pid")).distinct()
    )
    unit_pids = skew_join(
        condo_links(tables.relations), edited_pids, "pid", "semi"
    ).selectExpr("unit_pid AS pid")
    return union_all(
        [edited_pids, unit_pids, tables.account_edits.select("pid")]
    ).distinct()


def _reassess(run: Assessment, pids: DataFrame) -> DataFrame:
    """Recompute roll rows for ``pids`` after applying both edit feeds. ``pids`` must include every pid with an edited link."""
    merged_accounts = edits.merge_accounts(
        skew_join(run.tables.accounts, pids, "pid", "semi"), run.tables.account_edits
    )
    live_tables = run.tables.replace(
        parcels=live_parcels(run.tables), accounts=materialize(merged_accounts)
    )
    return (
        Assessment(live_tables, run.season, run.store)
        .around(Keys(pids))
        .keep("roll")
        .roll
    )


def incremental_roll_refresh(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Update the roll from both edit feeds for the interim bill, and return the row counts that changed.

    Only parcels that an edit can affect are reassessed, and those with unchanged rows keep their ``updated``
    timestamp. As after a full rerun, manual additions must be reapplied to the parcels whose rows changed.
    """
    run = Assessment.as_run(spark, inputs, output, season)
    affected_pids = materialize(_affected_pids(run.tables))
    roll, new_rows = run_concurrently(
        spark, run.stored_roll, partial(_reassess, run, affected_pids)
    )
    row_counts = compare_row_counts(
        skew_join(roll, affected_pids, "pid", "semi"), new_rows
    )
    changes = materialize(row_counts.where("old_rows <> new_rows"))
    if not changes.isEmpty():
        changed_pids = changes.select("pid").distinct()
        unchanged = skew_join(roll, changed_pids, "pid", "anti")
        updated = skew_join(new_rows, changed_pids, "pid", "semi")
        run.save_roll(union_all([unchanged, updated]))
    return changes
