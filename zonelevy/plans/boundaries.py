"""Build the two levy boundaries that are derived from other data: commercial zones and fire protection."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import AREA_TOLERANCE, CURRENT_SEASON, FULL_FIRE_RATE, Season
from zonelevy.functions.shapes import all_finite_sql, with_measures
from zonelevy.functions.text import array_literal_sql, literal
from zonelevy.operators import network, regions
from zonelevy.operators.grid import Grid
from zonelevy.operators.overlay import TiledZones, deduplicate_zones
from zonelevy.operators.predicates import grid_for_points, locate_in_layer, records_near
from zonelevy.operators.relational import (
    aggregate,
    union_versions,
    skew_join,
    text_column,
    union_all,
)
from zonelevy.operators.zones import select_zones
from zonelevy.plans.assessment import Assessment
from zonelevy.session import run_concurrently, materialize
from zonelevy.sources.inputs import Inputs
from zonelevy.sources.store import Store

# Commercial codes and the SQL predicates that select their source zones. Where zones overlap, the first match applies.
COMMERCIAL_PRECEDENCE = (
    "M100: layer = 'business_park' AND descrip = 'Business Park'",
    "M110: layer = 'business_park' AND descrip = 'Industrial Park'",
    "M120: layer = 'downtown'",
    "M130: layer = 'taxdes' AND code IN ('M010', 'M020')",
    "M140: layer = 'taxdes' AND code = 'M030'",
)

# Maximum distance for snapping a hydrant to a street, and maximum network distance that a hydrant serves.
SNAP_RADIUS = 50.0
SERVICE_DISTANCE = 400.0
# Maximum distance from a protected parcel to a served street.
FRONTAGE = 25.0
# Side length of a square map sheet. Derived zones are split at sheet edges to bound polygon size.
SHEET = 4096.0


def _sheet_grid(geometries: DataFrame, sheet: float) -> Grid:
    """Fit a grid whose tiles evenly divide the map sheets."""
    if sheet <= 0 or not math.log2(sheet).is_integer():
        raise ValueError("The side of a map sheet must be a power of two.")
    return Grid.fit(geometries, edges_across=6, max_size=sheet)


def _as_zones(
    fragments: DataFrame, layer: str, grid: Grid, sheet: float, season: Season
) -> DataFrame:
    """Convert fragments with a ``code`` to zone rows. Each id hashes the layer, code, date, sheet and polygon number."""
    return regions.as_polygons(fragments, ["code"], grid, sheet).selectExpr(
        f"xxhash64({literal(layer)}, code, '{season.zone_day}', sheet_x, sheet_y, number) >>> 1 AS zone_id",
        f"{literal(layer)} AS layer",
        "code",
        f"'Derived for {season.tax_year}' AS descrip",
        f"DATE '{season.zone_day}' AS valid_from",
        "date(NULL) AS valid_to",
        "geom",
    )


def derive_commercial_zones(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    precedence: Sequence[str] = COMMERCIAL_PRECEDENCE,
    sheet: float = SHEET,
) -> DataFrame:
    """Derive the commercial tax zones, write them to ``commercial_zones`` and return the area per code.

    Each ``precedence`` rule has the form ``<code>: <SQL predicate selecting its source zones>``.
    """
    codes, conditions = zip(*(rule.split(":", 1) for rule in precedence))
    rank_cases = " ".join(
        f"WHEN {condition} THEN {rank}" for rank, condition in enumerate(conditions)
    )
    as_of_date = f"DATE '{season.zone_day}'"
    active_zones = Inputs.of(spark, inputs).zones.where(
        f"(valid_from > {as_of_date} OR valid_to <= {as_of_date}) IS NOT TRUE"
    )
    source_zones = active_zones.selectExpr(
        f"CASE {rank_cases} END AS rank", "geom"
    ).where("rank IS NOT NULL")

    grid = _sheet_grid(source_zones, sheet)
    dissolved = materialize(
        regions.dissolve(materialize(grid.cut(source_zones)), ["rank"], grid)
    )
    blocked_ranks_expr = (
        f"explode(filter(sequence(0, {len(codes) - 1}), r -> r > rank)) AS blocked"
    )
    exclusions = regions.dissolve(
        dissolved.selectExpr("*", blocked_ranks_expr), ["blocked"], grid
    )
    code_expr = f"{array_literal_sql(codes)}[a.rank] AS code"
    fragments = materialize(
        regions.subtract(dissolved, exclusions, [code_expr], "a.rank = b.blocked", grid)
    )

    Store(spark, output).write(
        "commercial_zones", _as_zones(fragments, "commercial", grid, sheet, season)
    )
    areas = union_all(
        [fragments.select("code", "area"), text_column(spark, "code", codes)]
    )
    return aggregate(
        areas, ["code"], f"if(sum(area) >= {AREA_TOLERANCE}D, sum(area), 0) AS area"
    )


def hydrant_data_audit(
    spark: SparkSession, inputs: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Audit the annual hydrant data for changes since last year's run, invalid flags and invalid or duplicate coordinates."""
    hydrants = Inputs.of(spark, inputs).hydrants
    was_active = network.in_service(season.earlier_runs[0])
    is_active = network.in_service(season.zone_day)
    change_expr = f"""CASE WHEN {was_active} AND {is_active} THEN 'UNCHANGED' WHEN {is_active} THEN 'ADDED'
                      WHEN {was_active} THEN 'RETIRED' ELSE 'OUT_OF_SERVICE' END"""
    duplicates = aggregate(
        hydrants.where(all_finite_sql("x", "y")), ["x", "y"], "count(*) - 1 AS others"
    ).where("others > 0")
    return skew_join(hydrants, duplicates, ["x", "y"], "left").selectExpr(
        "hydrant_id",
        f"{change_expr} AS change",
        "(fire_flag IN ('Y', 'N')) IS TRUE AS flag_ok",
        f"{all_finite_sql('x', 'y')} AS located",
        "coalesce(others, 0) AS n_same_spot",
    )


def hydrant_street_snap(
    spark: SparkSession,
    inputs: str,
    season: Season = CURRENT_SEASON,
    radius: float = SNAP_RADIUS,
) -> DataFrame:
    """Snap each fire-protection hydrant to its nearest street, returning nulls if no street is within ``radius``."""
    tables = Inputs.of(spark, inputs)
    return network.snap_to_streets(
        network.active_fire_hydrants(tables.hydrants, season.zone_day),
        tables.streets,
        radius,
    )


def hydrant_street_reach(
    spark: SparkSession,
    inputs: str,
    season: Season = CURRENT_SEASON,
    service_distance: float = SERVICE_DISTANCE,
) -> DataFrame:
    """Find the junctions within ``service_distance`` of a fire-protection hydrant, measured along the street network."""
    tables = Inputs.of(spark, inputs)
    return network.reachable_nodes(
        hydrant_street_snap(spark, tables, season), tables.streets, service_distance
    )


def fire_boundary_review(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    service_distance: float = SERVICE_DISTANCE,
) -> DataFrame:
    """Propose ADD for served junctions outside the fire boundary and DROP for unserved junctions inside it."""
    tables = Inputs.of(spark, inputs)
    served_nodes = hydrant_street_reach(spark, tables, season, service_distance)
    nodes = network.junctions(tables.streets).selectExpr("*", "'fire' AS layer")
    boundary = select_zones(tables.zones, season.with_layers("fire"))
    grid = grid_for_points(network.valid_streets(tables.streets), boundary)
    located_nodes = locate_in_layer(nodes, deduplicate_zones(boundary), grid)
    proposals = (
        aggregate(located_nodes, ["node_id", "x", "y"], "count(zone_id) > 0 AS inside")
        .join(served_nodes, "node_id", "left")
        .where("inside = (distance IS NULL)")
        .selectExpr("node_id", "x", "y", "if(inside, 'DROP', 'ADD') AS proposal")
    )
    return (
        Store(spark, output)
        .folder("review")
        .write("fire_boundary_proposals", proposals)
    )


def _build_protected_area(
    tables: Inputs,
    snapped_hydrants: DataFrame,
    service_distance: float,
    frontage: float,
    sheet: float,
) -> tuple[DataFrame, Grid]:
    """Dissolve the parcel records near served street segments. Return fragments with the fire code, and their grid."""
    segments = materialize(
        network.served_segments(snapped_hydrants, tables.streets, service_distance)
    )
    nearby_records = records_near(
        tables.parcels, segments, frontage + network.DISTANCE_TOLERANCE
    )
    protected_parcels = materialize(
        tables.parcels.join(nearby_records, "object_id", "semi").select("geom")
    )
    grid = _sheet_grid(protected_parcels, sheet)
    fragments = materialize(
        grid.cut(protected_parcels, all_valid=True).selectExpr(
            "*", f"'{FULL_FIRE_RATE}' AS code"
        )
    )
    return materialize(regions.dissolve(fragments, ["code"], grid)), grid


def derive_fire_boundary(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    service_distance: float = SERVICE_DISTANCE,
    frontage: float = FRONTAGE,
    sheet: float = SHEET,
) -> DataFrame:
    """Derive the fire-protection boundary, write it to ``fire_zones`` and return its polygons with area and perimeter.

    A parcel record is protected if it is within ``frontage`` of a street segment served by a hydrant. The boundary
    is the union of those records, so it follows lot lines and never partially covers a lot. Polygons are split at
    map sheet edges, and these seams are excluded from ``perimeter``. The zones table is not modified: the new
    polygons are a proposal pending approval.
    """
    tables = Inputs.of(spark, inputs)
    snapped_hydrants = materialize(hydrant_street_snap(spark, tables, season))
    protected_area, grid = _build_protected_area(
        tables, snapped_hydrants, service_distance, frontage, sheet
    )
    zones = Store(spark, output).write(
        "fire_zones", _as_zones(protected_area, "fire", grid, sheet, season)
    )
    measured_zones = with_measures(zones).join(
        regions.seam_lengths(zones, sheet), "zone_id", "left"
    )
    perimeter_expr = "greatest(perimeter - coalesce(seams, 0), 0) AS perimeter"
    return measured_zones.selectExpr(
        "zone_id", "layer", "code", "valid_from", "area", perimeter_expr, "geom"
    )


def _hydrant_problems(
    hydrants: DataFrame, snapped_hydrants: DataFrame, season: Season
) -> DataFrame:
    """Return hydrants that fail validation: UNUSABLE_FLAG for any hydrant, NO_POSITION or NO_STREET for active fire hydrants."""
    problem_expr = f"""CASE WHEN (fire_flag IN ('Y', 'N')) IS NOT TRUE THEN 'UNUSABLE_FLAG'
                       WHEN fire_flag = 'Y' AND {network.in_service(season.zone_day)} AND street_id IS NULL
                       THEN if({all_finite_sql("x", "y")}, 'NO_STREET', 'NO_POSITION') END AS problem"""
    validated_hydrants = hydrants.join(
        snapped_hydrants, "hydrant_id", "left"
    ).selectExpr(*hydrants.columns, problem_expr)
    return validated_hydrants.where("problem IS NOT NULL")


def fire_protection_cycle(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    service_distance: float = SERVICE_DISTANCE,
    frontage: float = FRONTAGE,
) -> DataFrame:
    """Build a proposed fire levy from the hydrant data and compare it with the current levy.

    Returns each parcel and account pair in either table, with its row count in each and a change type (ADD, DROP or
    KEEP) at both parcel and account level. Writes the invalid hydrants, the proposed boundary and levy table, and
    the additions and deletions to the review folder. The current zones and levies are not modified.
    """
    current_run = Assessment.as_run(spark, inputs, output, season.with_layers("fire"))
    tables = current_run.tables
    review_store = current_run.store.folder("review")

    def build_boundary() -> TiledZones:
        snapped_hydrants = materialize(hydrant_street_snap(spark, tables, season))
        review_store.write(
            "hydrant_problems",
            _hydrant_problems(tables.hydrants, snapped_hydrants, season),
        )
        protected_area, grid = _build_protected_area(
            tables, snapped_hydrants, service_distance, frontage, SHEET
        )
        review_store.write(
            "proposed_fire_zones",
            _as_zones(protected_area, "fire", grid, SHEET, season),
        )
        return TiledZones(
            protected_area.selectExpr("*", "'fire' AS layer", "0L AS zone_id"),
            ["fire"],
            grid,
        )

    boundary, _ = run_concurrently(
        spark, build_boundary, partial(current_run.keep, "records", "final")
    )
    overlay = boundary.summary(
        tables.parcels, current_run.records, current_run.invalid_ids
    )
    proposed_run = Assessment(tables, current_run.season).given(
        records=current_run.records, overlay=overlay
    )
    combined = union_versions(
        current_run.final,
        review_store.write("proposed_fire_final", proposed_run.final.drop("layer")),
    )

    def change_type_sql(old_count: str, new_count: str) -> str:
        return f"CASE WHEN {old_count} = 0 THEN 'ADD' WHEN {new_count} = 0 THEN 'DROP' ELSE 'KEEP' END"

    count_exprs = (
        "count_if(side = 'old') AS current_rows",
        "count_if(side = 'new') AS proposed_rows",
    )
    links = aggregate(
        combined,
        ["pid", "aan"],
        *count_exprs,
        f"{change_type_sql('current_rows', 'proposed_rows')} AS change",
    )
    accounts = aggregate(
        links,
        ["aan"],
        f"{change_type_sql('sum(current_rows)', 'sum(proposed_rows)')} AS account_change",
    )
    report = materialize(
        skew_join(links, accounts, "aan").select(*links.columns, "account_change")
    )
    review_store.write_each(
        report.where("change <> 'KEEP'"),
        "change",
        {"ADD": "fire_additions", "DROP": "fire_deletions"},
    )
    return report
