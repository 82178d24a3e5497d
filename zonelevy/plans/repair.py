"""Repair the invalid geometries excluded from a season and report their billing impact.

All results are written as proposals to the ``repaired`` folder. The inputs, snapshot and active rolls are not modified.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from zonelevy.config import CURRENT_SEASON, SLIVER_THRESHOLD, Season
from zonelevy.functions.repair import shape_repair
from zonelevy.operators.grid import Grid
from zonelevy.operators.keys import Keys
from zonelevy.operators.overlay import TiledZones, deduplicate_zones
from zonelevy.operators.relational import union_all
from zonelevy.operators.roll import compare_row_counts, to_roll_rows
from zonelevy.operators.zones import select_zones
from zonelevy.plans.assessment import ROLL, Assessment
from zonelevy.plans.season import quarantine
from zonelevy.session import run_concurrently, materialize
from zonelevy.sources.inputs import Inputs
from zonelevy.sources.layout import BY_PID, LAYOUT_PREFIX
from zonelevy.sources.store import Store

_ID_COLUMNS = {"parcels": "object_id", "zones": "zone_id"}
# Helper columns: the geometry's validation error, and its repaired area if the repair succeeded.
_PROBLEM = f"{LAYOUT_PREFIX}problem"
_AREA = f"{LAYOUT_PREFIX}area"


def proposal_store(store: Store) -> Store:
    """Return the store where the repaired ``parcels`` and ``zones`` and the resulting ``roll`` are staged for approval."""
    return store.folder("repaired")


def _repair_table(tables: Inputs, name: str, store: Store) -> DataFrame:
    """Write a repaired copy of a table, quarantine unrepairable rows, and return the rows that were invalid."""
    df = tables.whole(name)
    repair_result = shape_repair("geom")
    is_repaired = repair_result["area"] >= SLIVER_THRESHOLD
    outcome_columns = {
        _PROBLEM: repair_result["problem"],
        _AREA: when(is_repaired, repair_result["area"]),
    }
    geom = when(is_repaired, repair_result["repaired"]).otherwise(col("geom"))
    df = materialize(df.withColumns({"geom": geom, **outcome_columns}))
    proposal_store(store).write(name, df.drop(*outcome_columns))

    invalid_rows = df.where(f"{_PROBLEM} IS NOT NULL")
    unrepairable_rows = invalid_rows.where(f"{_AREA} IS NULL").selectExpr(
        *getattr(tables, name).columns, f"{_PROBLEM} AS reason"
    )
    quarantine(store).write(f"unrepairable_{name}", unrepairable_rows)
    return invalid_rows


def _repair_tables(tables: Inputs, store: Store) -> dict[str, DataFrame]:
    tasks = (partial(_repair_table, tables, name, store) for name in _ID_COLUMNS)
    return dict(
        zip(_ID_COLUMNS, run_concurrently(tables.check(*_ID_COLUMNS).spark, *tasks))
    )


def repair_shapes(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Repair invalid parcels and zones, reporting each as REPAIRED, with its new area, or UNREPAIRABLE.

    Invalid vertices are dropped and rings are closed. Ring interiors follow the even-odd rule, each polygon is its
    first ring minus the others, and the polygons are unioned. A geometry whose repaired area is below the sliver
    threshold is quarantined for manual redrawing. The stored tables differ from the inputs only in repaired geometries.
    """
    outcome_exprs = (
        f"if({_AREA} IS NULL, 'UNREPAIRABLE', 'REPAIRED') AS outcome",
        f"{_AREA} AS area",
    )
    return union_all(
        df.selectExpr(
            f"'{name}' AS source", f"{_ID_COLUMNS[name]} AS shape_id", *outcome_exprs
        )
        for name, df in _repair_tables(
            Inputs.of(spark, inputs), Store(spark, output)
        ).items()
    )


def _affected_pids(
    invalid_by_table: dict[str, DataFrame], repaired_tables: Inputs, season: Season
) -> Keys:
    """Return the pids with a repaired record, or with any record near an active zone that was repaired."""
    records, zones = (
        invalid_by_table[name].where(f"{_AREA} IS NOT NULL") for name in _ID_COLUMNS
    )
    zones = select_zones(zones.select(repaired_tables.zones.columns), season)
    bboxes = repaired_tables.fabric.boxes
    tiled_zones = TiledZones(
        deduplicate_zones(zones),
        season.layer_names,
        Grid.fit(bboxes, zones),
        all_valid=True,
    )
    return Keys(records.select("pid").union(tiled_zones.met_by(bboxes, "pid")))


def repair_and_rebill(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Rebill the season with repaired geometries and list the levies whose row counts change.

    The overlay is recomputed only for parcels that a repair can affect. Exemptions and removals apply to both sides of
    the comparison, and manual additions are excluded from both.
    """
    run = Assessment.as_run(spark, inputs, output, season)
    invalid_by_table, _ = run_concurrently(
        spark,
        partial(_repair_tables, run.tables, run.store),
        partial(run.keep, "overlay"),
    )
    repaired_tables = run.tables.replace(
        **{name: proposal_store(run.store).read(name) for name in _ID_COLUMNS}
    )
    proposed_run = run.keep("payers").redrawn(
        repaired_tables, _affected_pids(invalid_by_table, repaired_tables, season)
    )
    new_roll = proposal_store(run.store).write(ROLL, proposed_run.roll, layout=BY_PID)
    return compare_row_counts(
        to_roll_rows(run.reaching_the_roll(run.final), season), new_roll
    ).where("old_rows <> new_rows")
