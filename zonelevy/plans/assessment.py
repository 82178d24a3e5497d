"""Pipeline stages from parcel polygons to the tax roll. Shared by all jobs and evaluated lazily."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import CURRENT_SEASON, Season
from zonelevy.functions.shapes import with_measures, with_profile
from zonelevy.functions.text import length_violation_sql
from zonelevy.operators.billing import (
    apply_priorities,
    build_bills,
    condo_links,
    rekey_by_payer,
    payers,
)
from zonelevy.operators.buckets import Bucketed
from zonelevy.operators.grid import Grid
from zonelevy.operators.keys import Keys
from zonelevy.operators.overlay import (
    SPARSE_THRESHOLD,
    TiledZones,
    deduplicate_zones,
    measure_records,
    summarize_fragments,
)
from zonelevy.operators.ranking import assign_codes
from zonelevy.operators.relational import aggregate, broadcast_if_small, union_all
from zonelevy.operators.roll import mark_removed, to_roll_rows
from zonelevy.operators.zones import fingerprints, select_zones
from zonelevy.session import run_concurrently, materialize
from zonelevy.sources.inputs import Inputs
from zonelevy.sources.layout import BY_PID
from zonelevy.sources.links import StoredLinks
from zonelevy.sources.snapshot import get_recorded_snapshot, snapshot_version
from zonelevy.sources.store import Store

ROLL, RECORDS = "roll", "parcel_records"
_STAGES_BY_PID = {"records", "overlay", "assigned", "final", "roll"}

log = logging.getLogger(__name__)


def _matches_basis(stored: object, expected: object) -> bool:
    """Return whether the stored basis metadata matches the expected values, ignoring extra keys."""
    if isinstance(stored, dict) and isinstance(expected, dict):
        return expected.items() <= stored.items()
    return stored == expected


class Assessment:
    """The levy assessment pipeline for one season and one set of input tables.

    Each stage is a DataFrame built on first access. Jobs that reuse a stage should call ``keep`` or ``save``
    first, so that downstream stages read the materialized result.
    """

    def __init__(
        self,
        tables: Inputs,
        season: Season = CURRENT_SEASON,
        store: Store | None = None,
    ):
        self.tables = tables
        self.season = season
        self.store = store or Store(tables.spark)
        self._computed = set()
        self._billed_pids = Keys()
        self._stored_payers = None

    @classmethod
    def fresh(
        cls,
        spark: SparkSession,
        inputs: str | Inputs,
        output: str | None,
        season: Season,
    ) -> "Assessment":
        """Create a run from scratch, using the season's frozen parcels and links if they exist in ``output``."""
        run = cls(Inputs.of(spark, inputs), season, Store(spark, output))
        run.tables = run.links.if_frozen(run.tables)
        if snapshot := get_recorded_snapshot(run.store, season):
            run.tables = run.tables.replace(parcels=snapshot.parcels)
        return (
            run.given(records=run.store.read(RECORDS))
            if run.has_stored_records()
            else run
        )

    @classmethod
    def as_run(
        cls,
        spark: SparkSession,
        inputs: str | Inputs,
        output: str | None,
        season: Season,
    ) -> "Assessment":
        """Create a run that reuses the stages stored in ``output`` and computes only the missing ones.

        Stages stored for a different snapshot, dates or rules are recomputed. Stored final tables are loaded
        together with the copies of the links they were built from.
        """
        run = cls.fresh(spark, inputs, output, season)
        for stage in ("overlay", "final"):
            if all(run.has_stored(stage, layer) for layer in season.layer_names):
                run.load(stage)
        if "final" in run._computed and run.has_stored_links():
            run.tables = run.links.in_place_of(run.tables)
        if run.has_stored_roll():
            run._set("roll", run.store.read(ROLL))
        return run

    @cached_property
    def links(self) -> StoredLinks:
        """The stored copies of the accounts and relations tables."""
        return StoredLinks(self.store, self.season)

    @cached_property
    def zones(self) -> DataFrame:
        """The active zones, including those with invalid geometries."""
        return select_zones(self.tables.zones, self.season)

    @cached_property
    def zone_fingerprints(self) -> dict[str, int]:
        """A fingerprint of each layer's active zones. Layers with no active zones are omitted."""
        return fingerprints(self.zones)

    @cached_property
    def measured_zones(self) -> DataFrame:
        """The active zones with their geometries, validation results and measurements."""
        return with_profile(self.zones.select("layer", "zone_id", "code", "geom"))

    @cached_property
    def records(self) -> DataFrame:
        """All parcel records, validated and measured: ``object_id``, ``pid``, ``problem``, ``area`` and bounding box."""
        return measure_records(self.tables.parcels)

    @cached_property
    def invalid_ids(self) -> DataFrame | None:
        """The ids of invalid records, or None if there are too many to broadcast."""
        return broadcast_if_small(
            self.records.where("problem IS NOT NULL").select("object_id"),
            bytes_per_row=8,
        )

    @cached_property
    def grid(self) -> Grid:
        """A grid fitted to the parcels and zones. It needs only bounding boxes, so it triggers no geometry validation."""
        parcels = (
            self.records if "records" in self._computed else self.tables.fabric.boxes
        )
        return Grid.fit(
            parcels,
            self.measured_zones if "measured_zones" in self._computed else self.zones,
        )

    @cached_property
    def tiled_zones(self) -> TiledZones:
        """The valid active zones, clipped to grid tiles."""
        is_measured = "measured_zones" in self._computed
        zones = self.grid.near(
            self.measured_zones.where("problem IS NULL") if is_measured else self.zones
        )
        return TiledZones(
            deduplicate_zones(zones),
            self.season.layer_names,
            self.grid,
            all_valid=is_measured,
        )

    @cached_property
    def overlay(self) -> DataFrame:
        """Each parcel's area per code, including the null code: ``layer``, ``pid``, ``code``, ``frequency``, ``area``."""
        tasks = (
            lambda: self.tiled_zones.prepare("stencil"),
            lambda: self.keep("records").invalid_ids,
        )
        zones, invalid_ids = run_concurrently(self.tables.spark, *tasks)
        if self.grid.cover >= SPARSE_THRESHOLD:
            return zones.summary(self.tables.parcels, self.records, invalid_ids)
        nearby_parcels = self.tables.fabric.shapes(
            zones.met_by(self.records.where("problem IS NULL"), "object_id")
        )
        return zones.summary(nearby_parcels, self.records, all_valid=True)

    @cached_property
    def assigned(self) -> DataFrame:
        """The codes assigned to each parcel: ``layer``, ``pid``, ``code``, ``area``."""
        return self._assign()

    @cached_property
    def payers(self) -> DataFrame:
        """The paying accounts for each parcel: ``pid``, ``unit_pid``, ``aan``, ``exempt``."""
        exemptions = (
            self.tables.exemptions
            if any(layer.exemptions for layer in self.season.layers)
            else None
        )
        return payers(
            self._billed_pids.filter(self.tables.accounts),
            self._relations_to_follow(),
            exemptions,
        )

    @cached_property
    def billed(self) -> DataFrame:
        """Billing rows: ``layer``, ``pid``, ``aan``, ``code``, and a ``reason`` if the billing system would reject the row."""

        def get_assigned_codes() -> DataFrame:
            return (
                self.assigned
                if "assigned" in vars(self)
                else self._assign(only_with_payers=True)
            )

        # Payers do not depend on geometry, so compute them concurrently with zone tiling.
        assigned_codes, _ = run_concurrently(
            self.tables.spark, get_assigned_codes, lambda: self.keep("payers")
        )
        bills = rekey_by_payer(
            build_bills(
                assigned_codes, self._stored_payers or self.payers, self.season.layers
            )
        )
        return bills.selectExpr("*", f"{length_violation_sql()} AS reason")

    @cached_property
    def final(self) -> DataFrame:
        """The final tables of all layers: ``layer``, ``pid``, ``aan``, ``code``."""
        bills = apply_priorities(
            self.billed.where("reason IS NULL").drop("reason"), self.season.layers
        )
        return bills.distinct() if self.season.merge_repeats else bills

    @cached_property
    def roll(self) -> DataFrame:
        """The final rows, excluding manual removals: ``pid``, ``aan``, ``code``, ``tax_year``, ``updated``."""
        return to_roll_rows(self.reaching_the_roll(self.final), self.season)

    @cached_property
    def snapshot(self) -> list[str] | None:
        """The season's snapshot version, or None if no snapshot is stored."""
        return snapshot_version(self.store, self.season)

    def separate_zones(self, all_ground: bool = False) -> TiledZones:
        """Return ``tiled_zones`` without deduplication. If ``all_ground`` is set, the grid fully covers all parcels."""
        grid = Grid.fit(
            self.measure().records, self.measured_zones, all_of_first=all_ground
        )
        valid_zones = grid.near(self.measured_zones.where("problem IS NULL"))
        return TiledZones(valid_zones, self.season.layer_names, grid, all_valid=True)

    def reaching_the_roll(self, bills: DataFrame) -> DataFrame:
        """Drop ``pid``, ``aan``, ``code`` rows that violate the billing system's length limits or match a removal."""
        valid_bills = bills.where(f"{length_violation_sql()} IS NULL")
        return (
            mark_removed(valid_bills, self.tables.manual_list("removal"))
            .where("NOT removed")
            .drop("removed")
        )

    def terms(self, stage: str) -> dict[str, dict]:
        """Return the snapshot version and parameters that each layer's ``overlay`` or ``final`` table depends on."""
        rules_by_layer = {
            layer.name: self.season.terms(layer, billing=stage == "final")
            for layer in self.season.layers
        }
        return {
            layer: {"parcels": self.snapshot, "rules": rules}
            for layer, rules in rules_by_layer.items()
        }

    def has_stored(self, stage: str, layer: str) -> bool:
        """Return whether a layer's ``overlay`` or ``final`` table is stored and matches this run's parameters."""
        table_name = self.table_names(stage)[layer]
        return _matches_basis(
            self.store.basis(table_name), self.terms(stage)[layer]
        ) and self.store.has(table_name)

    def has_stored_records(self) -> bool:
        """Return whether measured records are stored for the season's snapshot."""
        return self.snapshot is not None and self.store.is_current(
            RECORDS, self.snapshot
        )

    def has_stored_links(self) -> bool:
        """Return whether every layer's final table was built from the stored version of the links."""
        version = self.links.version
        final_tables = self.table_names("final").values()
        return version is not None and all(
            _matches_basis(self.store.basis(name), {"links": version})
            for name in final_tables
        )

    def is_wholly_stored(self) -> bool:
        """Return whether the store contains every stage of this season, plus the source parcels and links."""
        checks = (
            self.has_stored(stage, layer)
            for stage in ("overlay", "final")
            for layer in self.season.layer_names
        )
        return (
            self.has_stored_records()
            and all(checks)
            and self.has_stored_links()
            and self.has_stored_roll()
        )

    def has_stored_roll(self, or_fail: bool = False) -> bool:
        """Return whether this season's working roll is stored. If ``or_fail`` is set, raise on a parameter mismatch.

        A roll with no recorded parameters was written externally and is assumed to match.
        """
        if not self.store.has(ROLL):
            return False
        expected = self.roll_terms()
        stored = self.store.basis(ROLL) or expected
        mismatches = sorted(
            key
            for key in stored.keys() | expected
            if not _matches_basis(stored.get(key), expected.get(key))
        )
        if mismatches and or_fail:
            raise ValueError(
                f"The roll in {self.store.root} was made on other terms, for {', '.join(mismatches)}."
            )
        return not mismatches

    def roll_terms(self) -> dict:
        """Return the tax year and the parameters of every layer's final table."""
        return {"tax year": self.season.tax_year} | self.terms("final")

    def table_names(self, suffix: str) -> dict[str, str]:
        """Map each layer to its table name for a suffix such as ``overlay`` or ``final``."""
        return {layer: f"{layer}_{suffix}" for layer in self.season.layer_names}

    def measure(self) -> "Assessment":
        """Validate and measure the parcels and zones, materializing both so each geometry is processed once."""
        run_concurrently(
            self.tables.spark,
            lambda: self.keep("records"),
            lambda: self.keep("measured_zones"),
        )
        return self

    def given(self, **stages: DataFrame) -> "Assessment":
        """Set stages from precomputed DataFrames."""
        for stage, df in stages.items():
            self._set(stage, df)
        return self

    def paid_by(self, links: StoredLinks, stored_payers: Bucketed) -> "Assessment":
        """Bill the payers stored with ``links``, whose version is recorded when the final tables are saved."""
        self.links, self._stored_payers = links, stored_payers
        return self.given(payers=stored_payers.rows)

    def keep(self, *stages: str) -> "Assessment":
        """Materialize the given stages in order, skipping any that are already computed."""
        for stage in stages:
            if stage not in self._computed:
                self._set(stage, materialize(getattr(self, stage)))
        return self

    def save(self, stage: str, basis: dict[str, dict] | None = None) -> DataFrame:
        """Overwrite each layer's ``overlay`` or ``final`` table and record its parameters."""
        df, table_names, basis = (
            getattr(self, stage),
            self.table_names(stage),
            basis or self.terms(stage),
        )
        if stage == "final" and self._stored_payers:
            links_basis = {"links": self.links.version}
            basis = {
                layer: layer_basis | links_basis for layer, layer_basis in basis.items()
            }
        return self._set(
            stage, self.store.write_each(df, "layer", table_names, basis, BY_PID)
        )

    def save_roll(self, df: DataFrame) -> DataFrame:
        """Overwrite the working roll and record this season's parameters."""
        return self._set("roll", self.store.write(ROLL, df, self.roll_terms(), BY_PID))

    def load(self, stage: str) -> DataFrame:
        """Load the ``overlay`` or ``final`` stage from the stored per-layer tables."""
        return self._set(stage, self.store.read_each("layer", self.table_names(stage)))

    def stored_roll(self) -> DataFrame:
        """Return the stored working roll for correction jobs, writing this season's roll first if none exists."""
        if self.has_stored_roll(or_fail=True):
            return self._set("roll", self.store.read(ROLL))
        return self.save_roll(self.roll)

    def report_empty_layers(self) -> list[str]:
        """Log a warning for each layer with no active zones, and record those layers in the store."""
        empty_layers = [
            layer
            for layer in self.season.layer_names
            if layer not in self.zone_fingerprints
        ]
        for layer in empty_layers:
            log.warning("Layer %s has no zone in force, so it bills nobody.", layer)
        self.store.commit(
            "zone_selection", layers=self.season.layer_names, empty_layers=empty_layers
        )
        return empty_layers

    def ground_of(self, pids: Keys) -> "Assessment":
        """Return a run with the parcel records and already computed stages filtered to ``pids``."""
        if pids.is_all:
            return self
        parcels = pids.filter(self.tables.whole("parcels"))
        tables = self.tables.replace(
            parcels=parcels if "overlay" in self._computed else materialize(parcels)
        )
        filtered_stages = {
            stage: pids.filter(getattr(self, stage))
            for stage in self._computed & _STAGES_BY_PID
        }
        return Assessment(tables, self.season, self.store).given(**filtered_stages)

    def around(self, pids: Keys) -> "Assessment":
        """Return a run filtered to the accounts, records and condo common parcels of ``pids``, valid only for those pids.

        With account priority, a bill also depends on the account's other parcels, so the run is returned unfiltered
        unless its final stage is already computed.
        """
        if (
            pids.is_all
            or "final" not in self._computed
            and any(layer.priority for layer in self.season.layers)
        ):
            return self
        common_parcels = condo_links(pids.filter(self.tables.relations, "related_pid"))
        run = self.ground_of(pids | Keys(common_parcels.select("pid")))
        run._billed_pids = pids
        return run

    def redrawn(
        self, tables: Inputs, pids: Keys, same_payers: bool = False
    ) -> "Assessment":
        """Return a run on updated parcels or zones, recomputing the overlay only for ``pids``. Other pids must be unaffected.

        Set ``same_payers`` if the final rows were built from the same payers as in ``tables``, to rank and bill only
        those pids and their units. With account priority, bills also depend on other parcels, so all are recomputed.
        """
        run = Assessment(tables, self.season, self.store)
        if same_payers and not any(layer.priority for layer in self.season.layers):
            unit_pids = condo_links(pids.filter(tables.relations)).select("unit_pid")
            payer_pids = Keys(
                pids.filter(tables.accounts).select("pid").union(unit_pids)
            )
            return run.given(
                final=payer_pids.exclude(self.final).unionByName(
                    run.around(payer_pids).final
                )
            )
        overlay = pids.exclude(self.overlay).unionByName(run.ground_of(pids).overlay)
        return run.given(
            overlay=overlay,
            **{stage: getattr(self, stage) for stage in self._computed & {"payers"}},
        )

    def _relations_to_follow(self) -> DataFrame | None:
        if not any(layer.condos for layer in self.season.layers):
            return None
        return self._billed_pids.filter(self.tables.relations, "related_pid")

    def _assign(self, only_with_payers: bool = False) -> DataFrame:
        """Assign codes to parcels using the cheapest strategy. ``only_with_payers`` allows skipping pids with no payer."""
        layers, has_overlay = self.season.layers, "overlay" in vars(self)
        if not has_overlay and all(layer.rule == "any" for layer in layers):
            zones = self.tiled_zones
            return assign_codes(
                summarize_fragments(
                    zones.overlaps(zones.nearby_lots(self.tables.fabric))
                ),
                self.records,
                layers,
            )
        if has_overlay or self.grid.cover >= SPARSE_THRESHOLD:
            return assign_codes(self.overlay, self.records, layers)

        zones, fabric = self.tiled_zones, self.tables.fabric

        def load_candidate_records() -> DataFrame:
            """Load all valid records of pids near a zone, since their area outside the zone also affects the ranking."""
            pids = zones.met_by(fabric.boxes, "pid")
            pids = (
                self._with_payers(pids)
                if only_with_payers and fabric.is_along_curve
                else pids
            )
            return materialize(
                with_measures(fabric.shapes(pids)).where("problem IS NULL")
            )

        records, _ = run_concurrently(
            self.tables.spark, load_candidate_records, zones.keep_stencil
        )
        return assign_codes(
            zones.summary(records, records, all_valid=True), records, layers
        )

    def _with_payers(self, pids: DataFrame) -> DataFrame:
        """Filter ``pids`` to those with an account or a condo unit.

        This drops the road placeholder pid, which is near every zone and in every row group, so it would prevent pruning.
        """
        links = [self._billed_pids.filter(self.tables.accounts)]
        relations = self._relations_to_follow()
        if relations is not None:
            links.append(condo_links(relations))
        tagged_pids = union_all(
            [
                pids.selectExpr("pid", "true AS is_given"),
                *(df.select("pid") for df in links),
            ]
        )
        has_both_expr = "bool_or(is_given) AND bool_or(is_given IS NULL) AS has_both"
        return (
            aggregate(tagged_pids, ["pid"], has_both_expr)
            .where("has_both")
            .select("pid")
        )

    def _set(self, stage: str, df: DataFrame) -> DataFrame:
        setattr(self, stage, df)
        self._computed.add(stage)
        return df
