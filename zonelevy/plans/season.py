"""Annual pipeline: snapshot the parcel fabric, overlay zones, bill each layer, consolidate, publish and archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import (
    ACTIVE_LAYERS,
    CURRENT_SEASON,
    PRIVATE_ROADS,
    RETIRED_LAYERS,
    Season,
)
from zonelevy.functions.shapes import N_POINTS
from zonelevy.functions.text import isin_sql, literal, length_violation_sql
from zonelevy.operators.buckets import Bucketed
from zonelevy.operators.overlay import summarize_fragments, zone_overlaps
from zonelevy.operators.relational import aggregate, text_column, union_all
from zonelevy.operators.roll import to_roll_rows
from zonelevy.plans.assessment import RECORDS, ROLL, Assessment
from zonelevy.plans.serving import SERVED, release
from zonelevy.session import run_concurrently
from zonelevy.sources.catalog import read_served, quote_table_name
from zonelevy.sources.inputs import Inputs
from zonelevy.sources.layout import BY_PID, drop_layout_columns
from zonelevy.sources.links import PAYERS, StoredLinks
from zonelevy.sources.schemas import FINAL_SCHEMA, conform
from zonelevy.sources.snapshot import (
    clear_snapshot_record,
    get_or_create_snapshot,
    get_recorded_snapshot,
)
from zonelevy.sources.store import Store

# Tables with the _FINAL suffix that are excluded from the roll: a retired levy, auxiliary lists and intermediates.
EXCLUDED_FROM_ROLL = (
    "REGTRANS_FINAL",
    "FIRE_REDUCED_RATE_FINAL",
    "FIRE_WORSHIP_EXPT_FINAL",
    "TAXDES_MAX_FINAL",
    "TAXDES_PRE_FINAL",
)


def quarantine(store: Store) -> Store:
    """Return the store for rejected rows, which are saved with a ``reason`` for manual correction."""
    return store.folder("quarantine")


def serving_store(store: Store) -> Store:
    """Return the store that serves the published roll, separate from the working roll."""
    return store.folder("serving")


def archive_store(store: Store, season: Season) -> Store:
    """Return the archive store for the season's tax year."""
    return store.folder("archive").folder(str(season.tax_year))


def assessment_on_snapshot(tables: Inputs, store: Store, season: Season) -> Assessment:
    """Build an assessment on the season's parcel snapshot, creating the snapshot if none is recorded."""
    snapshot_parcels = get_or_create_snapshot(
        tables.as_stored("parcels"), store, season
    ).parcels
    return Assessment(tables.replace(parcels=snapshot_parcels), season, store)


def quarantine_shapes(run: Assessment) -> None:
    """Quarantine parcels and active zones with null or invalid geometries."""
    quarantine_store = quarantine(run.store)

    def select_invalid(measured_df: DataFrame, *columns: str) -> DataFrame:
        return measured_df.where("problem IS NOT NULL").selectExpr(
            *columns, "problem AS reason"
        )

    invalid_zones = select_invalid(
        run.measure().measured_zones, "layer", "zone_id", "code"
    )
    run_concurrently(
        run.tables.spark,
        lambda: quarantine_store.write(
            "parcels", select_invalid(run.records, "object_id", "pid")
        ),
        lambda: quarantine_store.write_each(
            invalid_zones, "layer", run.table_names("zones")
        ),
    )


def _store_record_measures(run: Assessment) -> None:
    """Persist the snapshot's record measurements so that each geometry is validated only once per season."""
    if not run.has_stored_records():
        run.store.write(RECORDS, run.records, run.snapshot, BY_PID)
    run.given(records=run.store.read(RECORDS))


def store_overlay(run: Assessment) -> DataFrame:
    """Refresh each layer's overlay summary of the parcel snapshot, and report any excluded data.

    A stored summary is reused if its snapshot and zones are unchanged. A restart therefore skips the most expensive
    step, and a boundary correction recomputes only the affected layer.
    """
    spark = run.tables.spark
    names = run.table_names("overlay")
    terms = run.terms("overlay")

    def find_stale_layers() -> tuple[dict[str, dict], list[str]]:
        run.report_empty_layers()
        basis = {
            layer: terms[layer] | {"zones": run.zone_fingerprints.get(layer)}
            for layer in names
        }
        stale = [
            layer
            for layer in names
            if not run.store.is_current(names[layer], basis[layer])
        ]
        if stale:
            run.keep("measured_zones")
        return basis, stale

    (basis, stale), _ = run_concurrently(
        spark, find_stale_layers, partial(_store_record_measures, run)
    )
    if len(stale) == len(names):
        return run_concurrently(
            spark, partial(run.save, "overlay", basis), partial(quarantine_shapes, run)
        )[0]
    if stale:
        quarantine_shapes(run)
        rerun = Assessment(run.tables, run.season.with_layers(*stale), run.store)
        rerun.given(
            records=run.records,
            measured_zones=run.measured_zones.where(isin_sql("layer", stale)),
        )
        rerun.save("overlay", basis)
    return run.load("overlay")


def store_final_tables(
    run: Assessment, basis: dict[str, dict] | None = None
) -> DataFrame:
    """Overwrite each layer's final table, and quarantine rows that exceed its column length limits."""
    rejected = run.keep("billed").billed.where("reason IS NOT NULL")
    basis = basis or run.terms("final")
    write_rejected = partial(
        quarantine(run.store).write_each,
        rejected,
        "layer",
        run.table_names("final"),
        basis,
    )
    return run_concurrently(
        run.tables.spark, partial(run.save, "final", basis), write_rejected
    )[0]


def refresh_final_tables(
    run: Assessment, links: StoredLinks, payers: Bucketed
) -> DataFrame:
    """Refresh each layer's final table from its stored overlay and the stored payers.

    Tables with unchanged dependencies are reused, so a restart bills only the unfinished layers.
    """
    store = run.store
    names = run.table_names("final")
    basis = get_billing_dependencies(run.paid_by(links, payers))
    stores = store, quarantine(store)
    stale = [
        layer
        for layer in names
        if not all(target.is_current(names[layer], basis[layer]) for target in stores)
    ]
    if len(stale) == len(names):
        return store_final_tables(run, basis)
    if stale:
        rerun = Assessment(run.tables, run.season.with_layers(*stale), store).given(
            records=run.records
        )
        rerun.paid_by(links, payers).load("overlay")
        store_final_tables(rerun, basis)
    return run.load("final")


def get_billing_dependencies(run: Assessment) -> dict[str, dict]:
    """Return the dependencies of each layer's final table when it is built from the stored overlay and payers."""
    store = run.store
    overlay_names = run.table_names("overlay")
    versions = {"links": run.links.version, "payers": store.version(PAYERS)}
    terms = run.terms("final")
    return {
        layer: terms[layer] | versions | {"overlay": store.version(name)}
        for layer, name in overlay_names.items()
    }


def publish(roll: DataFrame, store: Store, table: str | None = None) -> DataFrame:
    """Publish a roll atomically. Readers see the previous version until the new one is complete.

    If given, the catalog ``table`` is also updated. Its name is recorded so that later publications keep it in sync.
    """
    serving = serving_store(store)
    roll = roll.selectExpr("pid", "aan", "code", "tax_year", "updated")
    recorded_table = (serving.latest("catalog") or {}).get("table")
    if not (table or recorded_table):
        return serving.write(ROLL, roll, layout=SERVED)
    published_roll = release(roll, table or recorded_table, serving)
    if table not in (None, recorded_table):
        serving.commit("catalog", table=table)
    return published_roll


def compute_control_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the row counts of two published rolls by code and tax year."""
    rolls = union_all(
        [
            before.selectExpr("*", "false AS later"),
            after.selectExpr("*", "true AS later"),
        ]
    )
    return aggregate(
        rolls,
        ["code", "tax_year"],
        "count_if(NOT later) AS rows_before",
        "count_if(later) AS rows_after",
    )


def store_stages(tables: Inputs, store: Store, season: Season) -> Assessment:
    """Persist the snapshot, links, overlay and final tables, reusing any that are up to date."""
    links = StoredLinks(store, season)
    tables = links.if_frozen(tables).check(
        "parcels", "zones", "accounts", "relations", "exemptions", "manual_lists"
    )

    def run_overlay() -> Assessment:
        run = assessment_on_snapshot(tables, store, season)
        store_overlay(run)
        return run

    run, payers = run_concurrently(
        tables.spark, run_overlay, partial(links.payers, tables)
    )
    refresh_final_tables(run, links, payers)
    return run


def run_season(
    tables: Inputs, store: Store, season: Season, table: str | None = None
) -> DataFrame:
    """Run every stage from polygons to the published roll. A failure aborts the run before anything is published."""
    run = store_stages(tables, store, season)
    return publish(run.save_roll(run.roll), store, table)


def season_roll(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    table: str | None = None,
) -> DataFrame:
    """Run the full season and return the published roll, optionally registering it as a catalog ``table``.

    The job is safe to restart: the snapshot, unchanged links and any completed overlay or final table are
    reused, and every other table is fully overwritten.
    """
    return run_season(Inputs.of(spark, inputs), Store(spark, output), season, table)


def freeze_parcel_snapshot(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    afresh: bool = False,
) -> DataFrame:
    """Snapshot the live parcel fabric and list its records. An existing snapshot is reused unless ``afresh`` is set."""
    store = Store(spark, output)
    if afresh:
        clear_snapshot_record(store, season)
    name, parcels = get_or_create_snapshot(
        Inputs.of(spark, inputs).as_stored("parcels"), store, season
    )
    return parcels.selectExpr(
        f"{literal(name)} AS snapshot_name",
        "object_id",
        "pid",
        "edited_on",
        f"{N_POINTS} AS n_points",
    )


def overlay_all_layers(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Overlay every configured layer on the parcel snapshot, and store the area per layer, parcel and code."""
    tables = Inputs.of(spark, inputs).check("parcels", "zones")
    return store_overlay(assessment_on_snapshot(tables, Store(spark, output), season))


def split_private_road_overlay(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Overlay the parcels with all private roads at once, and store the summary as one table per road."""
    run = Assessment.fresh(
        spark, inputs, output, season.with_layers(PRIVATE_ROADS.name)
    )
    (roads,) = run.season.layers
    fragments = zone_overlaps(
        run.tables.fabric, run.zones.where(isin_sql("code", roads.codes)), [roads.name]
    )
    summary = summarize_fragments(fragments, ["pid"]).selectExpr(
        "code", "pid", "frequency", "area"
    )
    return run.store.write_each(
        summary, "code", {code: f"{roads.name}_{code}" for code in roads.codes}
    )


def consolidate_roll(
    spark: SparkSession,
    output: str,
    season: Season = CURRENT_SEASON,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the working roll from the stored final tables, without applying removals.

    Tables are discovered by name in the catalog ``database`` if given, otherwise in ``output``. A schema mismatch or
    length violation fails the job and leaves the previous roll in place.
    """
    store = Store(spark, output)
    if database:
        catalog_tables = spark.catalog.listTables(quote_table_name(database))
        names = [
            f"{database}.{table.name}"
            for table in catalog_tables
            if not table.isTemporary
        ]
    else:
        names = store.names()
    read_table = partial(read_served, spark) if database else store.read
    unqualified_names = {name: name.rsplit(".", 1)[-1].upper() for name in names}
    final_dfs = [
        conform(read_table(name), FINAL_SCHEMA, name).selectExpr(
            "*", f"{literal(unqualified_name)} AS source_table"
        )
        for name, unqualified_name in unqualified_names.items()
        if unqualified_name.endswith("_FINAL")
        and unqualified_name not in EXCLUDED_FROM_ROLL
    ]
    if not final_dfs:
        raise FileNotFoundError(f"There is no final table in {database or store.root}.")
    length_check = f"if({length_violation_sql()} IS NULL, true, raise_error({length_violation_sql()} || ' in table ' || source_table))"
    basis = {"tax year": season.tax_year} | {
        layer: store.basis(f"{layer}_final") for layer in season.layer_names
    }
    roll = to_roll_rows(
        union_all(final_dfs).where(length_check), season, "source_table"
    )
    return store.write(ROLL, roll, None if database else basis, BY_PID)


def publish_roll(
    spark: SparkSession, output: str, table: str | None = None
) -> DataFrame:
    """Publish the working roll, and return the row counts per code before and after publication.

    If ``table`` is given, this and all later publications can be queried in SQL under that name.
    """
    store = Store(spark, output)
    roll = store.read(ROLL)
    previous_roll = (
        serving_store(store).read(ROLL)
        if serving_store(store).has(ROLL)
        else roll.limit(0)
    )
    return compute_control_totals(previous_roll, publish(roll, store, table))


def archive_season(
    spark: SparkSession, output: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Copy the stored final tables and their source snapshot to the year's archive, and return the manifest.

    Tables whose current version is already archived are not copied again. A table built from a different snapshot
    raises an error if its layer is in the season, and is skipped otherwise.
    """
    store = Store(spark, output)
    archive = archive_store(store, season)
    snapshot = get_recorded_snapshot(store, season)
    names = {
        layer.name: f"{layer.name}_final"
        for layer in (*ACTIVE_LAYERS, *RETIRED_LAYERS, *season.layers)
    }
    finals = {layer: name for layer, name in names.items() if store.has(name)}
    if not finals or snapshot is None:
        raise FileNotFoundError(
            f"{store.root} lacks the final tables or the snapshot of {season.tax_year}."
        )
    parcel_versions = {
        layer: (store.basis(name) or {}).get("parcels")
        for layer, name in finals.items()
    }
    mismatched = [
        layer
        for layer, version in parcel_versions.items()
        if version not in (None, store.version(snapshot.name))
    ]
    if set(mismatched) & set(season.layer_names):
        raise ValueError(
            f"The final tables of {mismatched} were not made from {snapshot.name}."
        )
    finals = {layer: name for layer, name in finals.items() if layer not in mismatched}

    versions = {layer: store.version(name) for layer, name in finals.items()}
    if changed := {
        layer: name
        for layer, name in finals.items()
        if not archive.is_current(name, versions[layer])
    }:
        archive.write_each(
            store.read_each("layer", changed), "layer", changed, versions
        )
    if not archive.is_current(snapshot.name, store.version(snapshot.name)):
        archive.write(
            snapshot.name,
            drop_layout_columns(snapshot.parcels),
            store.version(snapshot.name),
        )

    archived = [*finals.values(), snapshot.name]
    pids = union_all(
        archive.read(name).selectExpr(f"{literal(name)} AS table_name", "pid")
        for name in archived
    )
    counts = aggregate(
        pids, ["table_name"], "count(*) AS n_rows", "count(DISTINCT pid) AS n_pids"
    )
    manifest = (
        text_column(spark, "table_name", archived)
        .join(counts, "table_name", "left")
        .fillna(0)
    )
    return manifest.selectExpr(f"'{season.tax_year}' AS season", "*")
