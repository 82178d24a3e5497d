"""Streaming jobs that monitor drift between the live data and the season's snapshot.

Each job processes the data that has arrived since its last run on the same ``output``, then updates and returns its
stored result. With ``every_seconds`` it keeps running instead. Spark's state store holds one small row per key and
no geometries. Static tables are materialized once per stored season, and each micro-batch prunes them to its own
keys. Results are unaffected by out-of-order or duplicate delivery.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import CURRENT_SEASON, FIELD_WIDTHS, Season
from zonelevy.functions.shapes import with_measures
from zonelevy.functions.text import code_list_sql
from zonelevy.operators import edits
from zonelevy.operators.billing import condo_links, inherited_unit_codes
from zonelevy.operators.grid import Grid
from zonelevy.operators.keys import Keys
from zonelevy.operators.overlay import (
    TiledZones,
    deduplicate_zones,
    summarize_fragments,
)
from zonelevy.operators.ranking import dominant_code
from zonelevy.operators.relational import aggregate, skew_join, union_all
from zonelevy.operators.timing import first_events, timing_gaps
from zonelevy.plans.assessment import Assessment
from zonelevy.plans.season import quarantine
from zonelevy.session import run_concurrently
from zonelevy.sources.inputs import Inputs
from zonelevy.sources.store import Store
from zonelevy.streaming.live import (
    LiveTable,
    cached,
    run_streams,
    prune_to_batch_keys,
    hash_slot_sql,
    static_table,
)

# Zones are tiled before any parcels arrive, so tiles must be large enough for a typical lot.
MIN_TILE_SIZE = 64.0
NUM_SALTS = 256

_BLOCK_EXPR = "concat(tile_x >> 4, ' ', tile_y >> 4) AS block"
_ACTIVITY_SCHEMA = (
    "edit_day date, op string, n_edits bigint, n_pids bigint, n_late bigint"
)
_GAPS_SCHEMA = (
    "pid string, linked_at timestamp_ntz, drawn_at timestamp_ntz, status string"
)
_CODES_TYPE = "array<struct<layer:string,code:string,area:double>>"
_ASSIGNMENTS_SCHEMA = f"object_id bigint, edit_id bigint, edited_at timestamp_ntz, pid string, codes {_CODES_TYPE}"
_REJECTS_SCHEMA = "edit_id bigint, object_id bigint, reason string"
_LINKS_SCHEMA = (
    "slot int, pid string, aan string, account string, linked boolean, billable boolean"
)
_VERDICTS_SCHEMA = "aan string, old_codes string, n_current_pids bigint, reason string"


def stream_edit_activity(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Count parcel edits, distinct edited parcels and late arrivals per day and operation."""
    store = Store(spark, output)
    group_keys = ["edit_day", "op"]
    activity = LiveTable(store, "edit_activity", group_keys, _ACTIVITY_SCHEMA)
    feed = Inputs.of(spark, inputs).feed("parcel_edits")
    late_expr = "received_at > edited_at + INTERVAL 24 HOURS AS late"

    # Streaming does not support distinct counts, so explode each row into an edit row and a parcel row and deduplicate.
    # Deduplicate on a salted key first, so that a frequently edited parcel does not skew a single task.
    explode_expr = "inline(array(struct(edit_id, string(NULL) AS pid), struct(bigint(NULL) AS edit_id, pid)))"
    salted = feed.selectExpr(
        "date(edited_at) AS edit_day",
        "op",
        late_expr,
        f"pmod(hash(edit_id), {NUM_SALTS}) AS salt",
        explode_expr,
    )
    deduplicated = salted.dropDuplicates(
        [*group_keys, "edit_id", "pid", "salt"]
    ).dropDuplicates([*group_keys, "edit_id", "pid"])
    count_exprs = (
        "count(edit_id) AS n_edits",
        "count(pid) AS n_pids",
        "count_if(late AND edit_id IS NOT NULL) AS n_late",
    )
    run_streams(
        store,
        {
            activity.name: (
                aggregate(deduplicated, group_keys, *count_exprs),
                activity.update,
            )
        },
        every_seconds,
    )
    return activity.read()


def stream_timing_gap(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    every_seconds: int | None = None,
) -> DataFrame:
    """Monitor both feeds for parcels linked to an account before they have a polygon, and track the delay."""
    run = Assessment.fresh(spark, inputs, output, season)
    gaps = LiveTable(run.store, "timing_gaps", ["pid"], _GAPS_SCHEMA)
    mapped_parcels = run.records if run.has_stored_records() else run.tables.parcels

    @cached
    def upsert_gaps(batch_df: DataFrame, batch_id: int) -> None:
        gaps.update(
            timing_gaps(batch_df, prune_to_batch_keys(batch_df, mapped_parcels, "pid")),
            batch_id,
        )

    events = first_events(
        run.tables.feed("account_edits"), run.tables.feed("parcel_edits")
    )
    run_streams(run.store, {gaps.name: (events, upsert_gaps)}, every_seconds)
    return gaps.read()


def stream_zone_assignment(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    every_seconds: int | None = None,
) -> DataFrame:
    """Assign dominant zone codes to new or updated parcel records as their edits arrive.

    Only each record's latest usable geometry is assessed. Unreadable and invalid geometries are quarantined.
    """
    run = Assessment.fresh(spark, inputs, output, season.single_code_layers())
    grid = Grid.fit(run.zones, min_size=MIN_TILE_SIZE)
    layers = run.season.layer_names

    def tile_zones() -> DataFrame:
        return TiledZones(
            deduplicate_zones(run.zones), layers, grid
        ).stencil.selectExpr("*", _BLOCK_EXPR)

    basis = [
        run.zone_fingerprints,
        *grid.extent,
        grid.columns.tile_sql("x"),
        grid.rows.tile_sql("y"),
    ]
    zone_tiles = static_table(run.store, basis, "zone_tiles", "block", tile_zones)
    # The table resolves each record's latest edit on read, so the stream can be stateless.
    assignments = LiveTable(
        run.store,
        "live_codes",
        ["object_id"],
        _ASSIGNMENTS_SCHEMA,
        "struct(edited_at, edit_id)",
    )
    rejects = LiveTable(
        quarantine(run.store), "live_shapes", ["edit_id"], _REJECTS_SCHEMA
    )

    @cached
    def assign_codes(batch_df: DataFrame, batch_id: int) -> None:
        invalid_edits = batch_df.where("op <> 'delete' AND problem IS NOT NULL")
        rejects.update(
            invalid_edits.selectExpr(
                "edit_id", "object_id", "if(status = 'OK', problem, status) AS reason"
            ),
            batch_id,
        )
        latest_edits = edits.latest(batch_df.where(edits.USABLE), ["object_id"])
        upserts = latest_edits.where("op <> 'delete'")
        blocks = grid.cut(
            upserts.where("problem IS NULL").select("object_id", "geom"), all_valid=True
        ).selectExpr(_BLOCK_EXPR)
        nearby_zones = TiledZones(
            prune_to_batch_keys(blocks, zone_tiles, "block"), layers, grid
        )
        dominant_codes = dominant_code(
            summarize_fragments(
                nearby_zones.fragments(upserts, upserts), ["layer", "object_id"]
            ),
            "object_id",
        )
        codes = aggregate(
            dominant_codes,
            ["object_id"],
            "collect_list(struct(layer, code, area)) AS codes",
        )
        updates = latest_edits.select("object_id", "edit_id", "edited_at", "pid").join(
            codes, "object_id", "left"
        )
        assignments.update(updates, batch_id)

    feed = with_measures(edits.decode(run.tables.feed("parcel_edits")).drop("wkb"))
    run_streams(run.store, {assignments.name: (feed, assign_codes)}, every_seconds)
    per_layer = assignments.read().selectExpr("*", "inline(codes)")
    return per_layer.selectExpr("object_id", "layer", "edit_id", "pid", "code", "area")


def _get_account_billing_state(run: Assessment) -> list[DataFrame]:
    """Return the billable pids, the codes per account and the account-parcel links for a single-layer run."""
    (layer,), stages = run.season.layer_names, ("overlay", "final")
    is_stored = (
        all(run.has_stored(stage, layer) for stage in stages) and run.has_stored_links()
    )
    basis = (
        [run.store.version(f"{layer}_{stage}") for stage in stages]
        + [run.links.version]
        if is_stored
        else None
    )
    get_static_table = partial(static_table, run.store, basis)

    def build_billable_pids() -> DataFrame:
        assignments = run.keep("assigned").assigned.where(
            f"length(code) <= {FIELD_WIDTHS['code']}"
        )
        unit_pids = inherited_unit_codes(
            assignments, condo_links(run.tables.relations), run.season.layers
        ).select("unit_pid")
        pids = (
            assignments.select("pid")
            .union(unit_pids)
            .where(f"length(pid) <= {FIELD_WIDTHS['pid']}")
            .distinct()
        )
        return pids.selectExpr("pid", "true AS billable")

    def build_codes() -> DataFrame:
        return aggregate(
            run.final, ["aan AS account"], f"{code_list_sql()} AS old_codes"
        )

    def build_links() -> DataFrame:
        baseline_links = run.tables.accounts.selectExpr(
            "pid", "aan", "trim(aan) AS account", "true AS linked"
        )
        return skew_join(baseline_links, billable_pids, "pid", "left")

    billable_pids = get_static_table("billable_pids", "pid", build_billable_pids)
    steps = partial(get_static_table, "account_codes", "account", build_codes), partial(
        get_static_table, "account_links", "account", build_links
    )
    return [billable_pids, *run_concurrently(run.tables.spark, *steps)]


def stream_dropped_accounts(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    every_seconds: int | None = None,
) -> DataFrame:
    """Track accounts that a rerun against the parcel snapshot would drop from the tax designation.

    The reason is either UNLINKED or MOVED_TO_UNASSIGNED. Each micro-batch rechecks only the accounts it contains.
    """
    run = Assessment.as_run(spark, inputs, output, season.with_layers("taxdes"))
    billable_pids, account_codes, baseline_links = _get_account_billing_state(run)
    edited_links = LiveTable(
        run.store, "live_links", ["slot", "pid", "aan"], _LINKS_SCHEMA
    )
    account_statuses = LiveTable(
        run.store, "dropped_accounts", ["aan"], _VERDICTS_SCHEMA
    )

    @cached
    def recheck_accounts(batch_df: DataFrame, batch_id: int) -> None:
        enriched_links = skew_join(
            batch_df, prune_to_batch_keys(batch_df, billable_pids, "pid"), "pid", "left"
        )
        edited_links.update(
            enriched_links.select(*batch_df.columns, "billable"), batch_id
        )
        slots = ", ".join(
            str(row.slot) for row in batch_df.select("slot").distinct().collect()
        )
        account_keys = Keys.if_few(batch_df.select("account"))
        affected_accounts = account_keys.filter(account_codes, "account").join(
            batch_df.select("account").distinct(), "account"
        )
        versions = account_keys.filter(baseline_links, "account"), edited_links.read(
            f"slot IN ({slots or 'NULL'})"
        )
        versions = skew_join(union_all(versions), affected_accounts, "account", "semi")
        active_links = aggregate(
            versions,
            ["account", "pid", "aan", "billable"],
            "bool_and(linked) AS linked",
        ).where("linked")
        link_summary = aggregate(
            active_links,
            ["account"],
            "count(DISTINCT pid) AS n",
            "bool_or(billable) AS billed",
        )
        reason_expr = "CASE WHEN n IS NULL THEN 'UNLINKED' WHEN billed IS NULL THEN 'MOVED_TO_UNASSIGNED' END AS reason"
        columns = (
            "account AS aan",
            "old_codes",
            "coalesce(n, 0) AS n_current_pids",
            reason_expr,
        )
        account_statuses.update(
            affected_accounts.join(link_summary, "account", "left").selectExpr(
                *columns
            ),
            batch_id,
        )

    latest_edits = edits.latest(
        run.tables.feed("account_edits").where("trim(aan) <> ''"), ["pid", "aan"]
    )
    slot_expr = f"{hash_slot_sql('trim(aan)')} AS slot"
    latest_edits = latest_edits.selectExpr(
        slot_expr, "pid", "aan", "trim(aan) AS account", "op <> 'delete' AS linked"
    )
    run_streams(
        run.store,
        {account_statuses.name: (latest_edits, recheck_accounts)},
        every_seconds,
    )
    return account_statuses.read().where("reason IS NOT NULL")
