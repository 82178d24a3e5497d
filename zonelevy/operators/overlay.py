"""Overlay parcel records with levy zones, for all layers in one pass over the parcels."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from zonelevy.config import SLIVER_THRESHOLD
from zonelevy.functions.shapes import BBOX_COLUMNS, all_finite_sql, with_profile
from zonelevy.functions.text import array_literal_sql, blank, quoted
from zonelevy.operators import regions
from zonelevy.operators.dealing import PartitionPlan
from zonelevy.operators.grid import TILE, Grid
from zonelevy.operators.quadtree import EMPTY_QUADTREE, Quadtree
from zonelevy.operators.relational import aggregate, skew_join, union_all
from zonelevy.session import run_concurrently, materialize
from zonelevy.sources.fabric import Fabric

FRAGMENT_KEY = ("layer", "object_id", "zone_id", "pid", "code")

# Areas this small can only result from floating-point error.
AREA_EPSILON = 1e-7
# Zones that cover less than this fraction of the parcel area are sparse, so it pays to prefilter to nearby records.
SPARSE_THRESHOLD = 0.5
# A bounding box more tiles across than this is assumed to intersect a zone, rather than being checked per tile.
_MAX_TILES_ACROSS = 32

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def measure_records(parcels: DataFrame) -> DataFrame:
    """Return each record's ``object_id``, ``pid``, ``problem``, ``area``, bounding box and ``n_points``, without ``geom``."""
    return with_profile(parcels.select("object_id", "pid", "geom")).drop(
        "geom", "perimeter"
    )


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Deduplicate zones by layer, code and geometry, recording the count as ``copies``.

    Where individual zone ids do not matter, this avoids joining each parcel to every duplicate.
    """
    return aggregate(
        zones,
        ["layer", "code", "geom"],
        "min(zone_id) AS zone_id",
        "count(*) AS copies",
    )


def intersecting_box_keys(
    boxes: DataFrame,
    key: str,
    pieces: DataFrame,
    grid: Grid,
    quadtree: Quadtree = EMPTY_QUADTREE,
) -> DataFrame:
    """Return the ``key`` of each box that overlaps a stored piece's box, possibly duplicated. Uses no Python UDFs."""
    first_tile, last_tile = {}, {}
    for name, axis, low, high in zip(
        "xy", (grid.columns, grid.rows), grid.extent[:2], grid.extent[2:]
    ):
        first_tile[name], last_tile[name] = map(
            axis.tile_sql,
            (f"greatest({name}min, {low}D)", f"least({name}max, {high}D)"),
        )
    is_large = f"greatest({last_tile['x']} - {first_tile['x']}, {last_tile['y']} - {first_tile['y']}) > {_MAX_TILES_ACROSS} AS is_large"
    tiled = (
        grid.near(boxes)
        .where(all_finite_sql(*BBOX_COLUMNS))
        .selectExpr(key, *BBOX_COLUMNS, is_large)
    )
    for name in "xy":
        tiles = f"sequence({first_tile[name]}, if(is_large, {first_tile[name]}, {last_tile[name]}))"
        tiled = tiled.selectExpr("*", f"explode({tiles}) AS tile_{name}")
    local_bbox = (
        f"{column} - {origin} AS {column}"
        for column, origin in zip(BBOX_COLUMNS, grid.corner() * 2)
    )
    tiled = tiled.selectExpr(key, "is_large", *TILE, *local_bbox)
    joined = regions.join_on_tile(
        tiled, pieces, regions.BOXES_OVERLAP, "left", quadtree, right_is_stored=True
    )
    return joined.where("is_large OR b.xmin IS NOT NULL").selectExpr(f"a.{key}")


class TiledZones:
    """Zones clipped to a grid, reusable for overlays with any number of parcel tables. Invalid shapes are ignored."""

    def __init__(
        self,
        zones: DataFrame,
        layers: Sequence[str],
        grid: Grid,
        all_valid: bool = False,
    ):
        """Accept ``zones`` with a ``geom`` column, or stored pieces or a stored ``stencil`` already on this grid."""
        self.layers, self.grid = layers, grid
        zones = (
            zones
            if "copies" in zones.columns
            else zones.selectExpr("*", "1L AS copies")
        )
        if "geom" in zones.columns:
            shapes = zones.selectExpr("layer", "zone_id", "code", "copies", "geom")
            zones = materialize(grid.cut(shapes, all_valid=all_valid))
        self.pieces = zones

    @cached_property
    def stencil(self) -> DataFrame:
        """The zone pieces, plus a dissolved piece with a null zone for each layer and tile that has several.

        Rows flagged ``is_cover`` count a layer's coverage exactly once; summing its zones would double-count overlaps.
        A layer's only piece in a tile is both zone and coverage, so it is neither dissolved nor overlaid twice.
        """
        if "is_cover" in self.pieces.columns:
            return self.pieces
        group_keys = ["layer", *TILE]
        multi_piece_tiles = aggregate(self.pieces, group_keys, "count(*) AS n").where(
            "n > 1"
        )
        flagged = skew_join(
            self.pieces, multi_piece_tiles, group_keys, "left"
        ).selectExpr("* EXCEPT (n)", "n IS NULL AS is_cover")
        dissolved = regions.dissolve(
            self.pieces, ["layer"], self.grid, only_several=True
        )
        return union_all([flagged, dissolved.selectExpr("*", "true AS is_cover")])

    @cached_property
    def cells(self) -> Quadtree:
        """A quadtree that subdivides tiles with many zones. Fitted to the zones only, so it works with any parcels."""
        return Quadtree.fit(self.pieces, self.pieces)

    def prepare(self, *property_names: str) -> "TiledZones":
        """Compute the named cached properties concurrently, along with those that every overlay needs."""
        tasks = (
            lambda name=name: getattr(self, name) for name in ("cells", *property_names)
        )
        run_concurrently(self.pieces.sparkSession, *tasks)
        return self

    def keep_stencil(self) -> "TiledZones":
        """Materialize ``stencil``, for zones that will be used several times."""
        self.stencil = materialize(self.stencil)
        return self

    def met_by(self, boxes: DataFrame, key: str) -> DataFrame:
        """Return the ``object_id`` or ``pid`` of every record that may overlap a zone, based on its bounding box."""
        return intersecting_box_keys(boxes, key, self.pieces, self.grid, self.cells)

    def lots(
        self,
        parcels: DataFrame,
        invalid_ids: DataFrame | None = None,
        all_valid: bool = False,
    ) -> DataFrame:
        """Clip parcel records into pieces. Validation is skipped if ``all_valid`` is set or ``invalid_ids`` is given."""
        shapes = parcels.selectExpr("object_id", "pid", "geom")
        if invalid_ids is not None:
            shapes = shapes.join(invalid_ids, "object_id", "anti")
        return self.grid.cut(shapes, all_valid=all_valid or invalid_ids is not None)

    def nearby_lots(self, fabric: Fabric) -> DataFrame:
        """Clip the records that may overlap a zone into pieces. If zones are sparse, other records are skipped."""
        return self.lots(
            fabric.shapes(
                self.met_by(fabric.boxes, "object_id")
                if self.grid.cover < SPARSE_THRESHOLD
                else None
            )
        )

    def overlaps(self, parcel_pieces: DataFrame) -> DataFrame:
        """Return the intersection ``area`` of each record with each zone, dropping slivers."""
        intersections = regions.shared_area(
            parcel_pieces, self.pieces, [*FRAGMENT_KEY, "copies"], cells=self.cells
        )
        return intersections.where(f"area >= {SLIVER_THRESHOLD}")

    def fragments(
        self,
        parcels: DataFrame,
        records: DataFrame | None = None,
        invalid_ids: DataFrame | None = None,
        all_valid: bool = False,
    ) -> DataFrame:
        """Return each record's intersection ``area`` per zone, and its uncovered area per layer under a null zone.

        Slivers are dropped. ``records`` is ``measure_records(parcels)``, for callers that already have it.
        """
        build_terms, partition_plan = self._terms(
            parcels, records, invalid_ids, all_valid
        )
        return self._settled(partition_plan.by_record(build_terms())).drop(
            "record_area"
        )

    def summary(
        self,
        parcels: DataFrame,
        records: DataFrame | None = None,
        invalid_ids: DataFrame | None = None,
        all_valid: bool = False,
        per_pid: Transform = _identity,
    ) -> DataFrame:
        """Apply ``summarize_fragments`` to the ``fragments``, computing them in the same task that aggregates their pid.

        ``per_pid`` is an optional transform that processes each pid independently and runs in that task too.
        """
        build_terms, partition_plan = self._terms(
            parcels, records, invalid_ids, all_valid
        )
        return union_all(
            per_pid(summarize_fragments(self._settled(part)))
            for part in partition_plan.made_apart(build_terms)
        )

    def fragments_with_shapes(
        self, parcels: DataFrame, records: DataFrame, enrich: Transform = _identity
    ) -> DataFrame:
        """Return the fragments with their ``geom`` and any columns ``enrich`` adds. The grid must cover all parcels.

        Most fragments are whole records and reuse the stored geometry; only those split by a boundary are rebuilt.
        Stored geometries are joined last, so that each is shuffled once rather than several times per layer.
        """
        build_terms, partition_plan = self.keep_stencil()._terms(parcels, records)
        fragment_areas = materialize(
            self._settled(partition_plan.by_record(build_terms()))
        )
        is_whole = f"area > record_area - {AREA_EPSILON}"
        whole_fragments = enrich(
            fragment_areas.where(is_whole).select(*FRAGMENT_KEY, "area")
        )
        whole_fragments = whole_fragments.join(
            parcels.select("object_id", "geom"), "object_id"
        )

        split_fragments = fragment_areas.where(f"NOT {is_whole}").selectExpr(
            *FRAGMENT_KEY, "area AS fragment_area"
        )
        split_parcels = parcels.select("object_id", "geom").join(
            split_fragments.select("object_id").distinct(), "object_id", "semi"
        )
        pieces = materialize(
            skew_join(
                split_fragments,
                self.grid.cut(split_parcels, all_valid=True).hint("merge"),
                "object_id",
            )
        )
        output_columns = [f"a.{name}" for name in split_fragments.columns]
        inside = regions.intersect(
            pieces, self.pieces, output_columns, "a.zone_id = b.zone_id", self.grid
        )
        coverage = self.stencil.where("is_cover")
        outside = regions.subtract(
            pieces.where("zone_id IS NULL"),
            coverage,
            output_columns,
            "a.layer = b.layer",
            self.grid,
        )
        rebuilt = regions.outline(
            partition_plan.by_record(inside.union(outside)),
            split_fragments.columns,
            self.grid,
        )
        return enrich(rebuilt.withColumnRenamed("fragment_area", "area")).unionByName(
            whole_fragments
        )

    def _terms(
        self,
        parcels: DataFrame,
        records: DataFrame | None,
        invalid_ids: DataFrame | None = None,
        all_valid: bool = False,
    ) -> tuple[Callable[..., DataFrame], PartitionPlan]:
        """Return an area term builder and a partition plan. Given a ``pid`` predicate, the builder clips only those records.

        The terms are partial intersection areas with ``stencil``, plus each valid record's ``area`` under a null layer.
        """
        stencil = self.prepare("stencil").stencil
        keys = [*FRAGMENT_KEY, "copies", "is_cover"]
        partition_plan = PartitionPlan(
            parcels if records is None else records, len(self.layers) + 1
        )
        area_fn = (
            regions.shared_area
            if partition_plan.has_crowded_tile(self.grid)
            else regions.shared_area_by_tile
        )

        def build_terms(condition: str = "true") -> DataFrame:
            selected = parcels.where(condition)
            intersections = area_fn(
                self.lots(selected, invalid_ids, all_valid),
                stencil,
                keys,
                cells=self.cells,
            ).where("area <> 0")
            valid_records = (
                measure_records(selected)
                if records is None
                else records.where(condition)
            ).where("problem IS NULL")
            return union_all(
                [intersections, valid_records.select("object_id", "pid", "area")]
            )

        return build_terms, partition_plan

    def _settled(self, terms: DataFrame) -> DataFrame:
        """Aggregate ``_terms`` into fragments with their ``record_area``, including each layer's uncovered remainder."""
        # Each term also contributes to a layer's remainder: record area is added, and covered area is subtracted.
        remainder_layers = f"CASE WHEN layer IS NULL THEN {array_literal_sql(self.layers)} WHEN is_cover THEN array(layer) ELSE array() END"
        exploded = terms.selectExpr(
            "*", f"explode(array(string(NULL)) || {remainder_layers}) AS left_by"
        )
        signed_terms = exploded.where(
            "left_by IS NOT NULL OR zone_id IS NOT NULL OR layer IS NULL"
        ).selectExpr(
            "coalesce(left_by, layer) AS layer",
            "object_id",
            "pid",
            "if(left_by IS NULL, zone_id, NULL) AS zone_id",
            "if(left_by IS NULL, code, NULL) AS code",
            "if(left_by IS NULL, copies, 1L) AS copies",
            "if(left_by = layer, -area, area) AS area",
        )
        totals = aggregate(signed_terms, [*FRAGMENT_KEY, "copies"], "sum(area) AS area")
        record_area = "sum(if(layer IS NULL, area, NULL)) OVER (PARTITION BY object_id, pid) AS record_area"
        return totals.selectExpr("*", record_area).where(
            f"layer IS NOT NULL AND area >= {SLIVER_THRESHOLD}"
        )


def overlay_summary(
    parcels: DataFrame,
    zones: DataFrame,
    layers: Sequence[str],
    per_pid: Transform = _identity,
) -> DataFrame:
    """Overlay each named layer on the parcels and return the summary, applying ``per_pid`` to it if given."""
    return TiledZones(
        deduplicate_zones(zones), layers, Grid.fit(parcels, zones)
    ).summary(parcels, per_pid=per_pid)


def zone_overlaps(
    fabric: Fabric, zones: DataFrame, layers: Sequence[str] = ()
) -> DataFrame:
    """Return only the fragments inside deduplicated zones. This is cheaper when uncovered area is not needed."""
    tiled = TiledZones(deduplicate_zones(zones), layers, Grid.fit(fabric.boxes, zones))
    return tiled.overlaps(tiled.nearby_lots(fabric))


def with_attributes(
    fragments: DataFrame, parcels: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add the non-geometry columns of each fragment's record and zone, prefixing any names that collide.

    Uncovered fragments skip the zone join. The result is partitioned by record. Reads ``fragments`` twice.
    """
    lookups = (parcels.drop("pid"), "object_id", "parcel_"), (
        zones.drop("layer", "code"),
        "zone_id",
        "zone_",
    )
    output_columns, attributes = ["zone_id", "object_id", *fragments.columns], {}
    for table, key, prefix in lookups:
        table, used_names = table.drop("geom"), {
            name.lower() for name in output_columns
        } - {key}
        attributes[key] = table.toDF(
            *(
                prefix + name if name.lower() in used_names else name
                for name in table.columns
            )
        )
        output_columns += attributes[key].drop(key).columns
    in_zones = skew_join(
        fragments.where("zone_id IS NOT NULL"), attributes["zone_id"], "zone_id", "left"
    )
    enriched = union_all([in_zones, fragments.where("zone_id IS NULL")])
    return enriched.join(attributes["object_id"], "object_id", "left").selectExpr(
        *map(quoted, dict.fromkeys(output_columns))
    )


def summarize_fragments(
    fragments: DataFrame, keys: Sequence[str] = ("layer", "pid")
) -> DataFrame:
    """Count fragments and sum their area per code. Blank codes are grouped with uncovered area under the null code."""
    code = f"if({blank('code')}, NULL, code) AS code"
    return aggregate(
        fragments,
        [*keys, code],
        "sum(copies) AS frequency",
        "coalesce(sum(copies * area), 0) AS area",
    )
