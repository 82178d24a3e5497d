"""Look up the links, assigned codes and billed codes of accounts and parcels in a stored season.

A season's tables are sorted and have Bloom filters, and each step passes a list of keys to filter the next. Small
lookups therefore read only a few row groups per table, and the same joins handle any number of requests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import CURRENT_SEASON, Season
from zonelevy.functions.text import blank, code_list_sql
from zonelevy.operators.billing import account_links, condo_links, inherited_unit_codes
from zonelevy.operators.keys import Keys
from zonelevy.operators.relational import (
    aggregate,
    skew_safe_left_join,
    skew_join,
    union_all,
)
from zonelevy.plans.assessment import Assessment
from zonelevy.plans.season import run_season
from zonelevy.session import materialize
from zonelevy.sources.inputs import Inputs
from zonelevy.sources.store import Store


def _join_requests_to_links(kind: str, keys: Keys, links: DataFrame) -> DataFrame:
    """Left join the requested keys to their distinct links, keeping one row for each unmatched request."""
    join_key = kind.lower()
    joined = skew_safe_left_join(
        keys.as_table(links.sparkSession, join_key),
        keys.filter(links, join_key).distinct(),
        join_key,
    )
    return joined.selectExpr(
        f"'{kind}' AS kind", f"{join_key} AS request", "pid", "aan"
    )


def answer(assessment: Assessment, aans: Keys, pids: Keys) -> DataFrame:
    """Return one row per request and link, with the parcel's record count and its own, inherited and billed codes."""
    parcel_requests = _join_requests_to_links(
        "PID", pids, account_links(assessment.tables.accounts)
    )
    requests = materialize(
        parcel_requests.union(
            _join_requests_to_links("AAN", aans, assessment.links.by_account())
        )
    )
    requested_pids = Keys(requests.select("pid"))
    run = assessment.around(requested_pids).keep("assigned")

    units = condo_links(requested_pids.filter(run.tables.relations, "related_pid"))
    inherited = inherited_unit_codes(run.assigned, units, run.season.layers).selectExpr(
        "unit_pid AS pid", "code AS passed"
    )
    per_parcel = aggregate(
        union_all(
            [
                run.records.select("pid", "object_id"),
                run.assigned.select("pid", "code"),
                inherited,
            ]
        ),
        ["pid"],
        "count(object_id) AS n_records",
        f"{code_list_sql()} AS own_codes",
        f"{code_list_sql('passed')} AS inherited_codes",
    )
    per_link = aggregate(run.roll, ["pid", "aan"], f"{code_list_sql()} AS billed_codes")
    results = skew_join(
        skew_join(requests, per_parcel, "pid", "left"), per_link, ["pid", "aan"], "left"
    )
    return results.fillna(0).select(
        *requests.columns, "n_records", "own_codes", "inherited_codes", "billed_codes"
    )


def look_up(
    spark: SparkSession,
    output: str,
    season: Season = CURRENT_SEASON,
    aans: Sequence[str] = (),
    pids: Sequence[str] = (),
) -> DataFrame:
    """Return the links, assigned codes and billed codes of the given accounts and parcels.

    Account numbers are trimmed, and blank requests are ignored. ``own_codes`` come from the parcel's geometry,
    ``inherited_codes`` from that of its common parcels, and ``billed_codes`` from the working roll with its
    corrections. A request without any link returns one row. Requires only the season's folder and does not modify it.
    """
    assessment = Assessment.as_run(spark, Inputs(spark), output, season)
    if not assessment.is_wholly_stored():
        raise FileNotFoundError(
            f"{output} holds no finished season on these terms; run season_roll there first."
        )
    trimmed_aans = (aan.strip(" ") for aan in aans)
    nonblank_pids = (pid for pid in pids if pid.strip(" "))
    return answer(assessment, Keys(filter(None, trimmed_aans)), Keys(nonblank_pids))


def stored_season_lookup(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Look up the ``watch`` list's accounts and the ``trace`` list's parcels, first storing the season if needed."""
    tables = Inputs.of(spark, inputs)
    store = Store(spark, output)
    if not Assessment(tables, season, store).is_wholly_stored():
        run_season(tables, store, season)
    aans = Keys(
        tables.manual_list("watch")
        .where(f"NOT {blank('aan')}")
        .selectExpr("trim(aan) AS aan")
    )
    pids = Keys(tables.manual_list("trace").where(f"NOT {blank('pid')}").select("pid"))
    return answer(
        Assessment.as_run(spark, Inputs(spark), store.root, season), aans, pids
    )
