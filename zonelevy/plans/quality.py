"""Data quality checks on a season's inputs before it runs, and on its results before release."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import AREA_TOLERANCE, CURRENT_SEASON, SLIVER_THRESHOLD, Season
from zonelevy.functions.shapes import (
    BBOX_COLUMNS,
    SHAPE_HASH,
    all_finite_sql,
    with_measures,
)
from zonelevy.functions.text import isin_sql, blank, code_list_sql
from zonelevy.operators import regions
from zonelevy.operators.audit import with_start_date
from zonelevy.operators.billing import condo_links, payers, with_account_counts
from zonelevy.operators.grid import Grid
from zonelevy.operators.nearest import distance_to_own_parcels
from zonelevy.operators.network import DISTANCE_TOLERANCE
from zonelevy.operators.overlay import deduplicate_zones, zone_overlaps
from zonelevy.operators.predicates import grid_for_points, locate, locate_in_layer
from zonelevy.operators.ranking import assign_codes, rank_codes
from zonelevy.operators.relational import aggregate, skew_join, text_column, union_all
from zonelevy.plans.assessment import Assessment
from zonelevy.session import run_concurrently, materialize
from zonelevy.sources.inputs import Inputs


def preflight_checks(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Validate all inputs and write one row per violation, with the check name and the failing key."""
    run = Assessment.fresh(spark, inputs, output, season)
    tables = run.tables.check("parcels", "zones", "accounts", "relations")
    records = run.keep("records").records
    zones = materialize(with_measures(run.zones).drop("geom", "descrip"))
    units = condo_links(tables.relations).selectExpr("unit_pid AS pid")
    layers = text_column(spark, "layer", season.layer_names)

    def find_unmatched_keys(
        left: DataFrame, right: DataFrame, join_key: str = "pid"
    ) -> DataFrame:
        return (
            left.select(join_key)
            .distinct()
            .join(right.select(join_key).distinct(), join_key, "anti")
        )

    violations_by_check = {
        "NOT_IN_FABRIC": find_unmatched_keys(tables.accounts, records),
        "INVALID_PARCEL": records.where("problem IS NOT NULL").select("object_id"),
        "NO_ACCOUNT": find_unmatched_keys(
            records, tables.accounts.where("aan IS NOT NULL")
        ),
        "NO_ZONE": find_unmatched_keys(
            records.where("problem IS NULL"), zone_overlaps(tables.fabric, run.zones)
        ),
        "ZONE_WITHOUT_CODE": zones.where(blank("code")).select("zone_id"),
        "INVALID_ZONE": zones.where("problem IS NOT NULL").select("zone_id"),
        "UNIT_WITHOUT_ACCOUNT": find_unmatched_keys(units, tables.accounts),
        "EMPTY_LAYER": find_unmatched_keys(
            layers, zones.where("problem IS NULL"), "layer"
        ),
    }
    violations = union_all(
        df.selectExpr(f"'{check}' AS check_name", f"string({df.columns[0]}) AS subject")
        for check, df in violations_by_check.items()
    )
    return run.store.write("violations", violations)


def overlapping_zones(
    spark: SparkSession, inputs: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """Find pairs of overlapping zones within the same layer."""
    zones = Assessment(Inputs.of(spark, inputs), season).zones.selectExpr(
        "layer", "zone_id", "code", "geom"
    )
    grid = Grid.fit(zones)
    pieces = materialize(grid.cut(zones))
    pair_columns = [
        "a.zone_id AS zone_a",
        "b.zone_id AS zone_b",
        "a.layer",
        "a.code AS code_a",
        "b.code AS code_b",
    ]
    overlaps = regions.shared_area_within(
        pieces, pair_columns, "a.layer = b.layer AND a.zone_id < b.zone_id"
    )
    same_code_expr = (
        f"code_a <=> code_b OR {blank('code_a')} AND {blank('code_b')} AS same_code"
    )
    return overlaps.where(f"area >= {SLIVER_THRESHOLD}").selectExpr(
        "* EXCEPT (area)", same_code_expr, "area AS overlap_area"
    )


def overlapping_parcels(
    spark: SparkSession, inputs: str, tolerance: float = AREA_TOLERANCE
) -> DataFrame:
    """Find pairs of overlapping parcel records, classified as duplicates (SAME_GROUND) or a partial OVERLAP."""
    parcels = Inputs.of(spark, inputs).parcels
    grid = Grid.fit(parcels, edges_across=8)
    valid_records = (
        with_measures(parcels)
        .where("problem IS NULL")
        .selectExpr("object_id", "pid", "area AS whole", "geom")
    )
    pieces = materialize(grid.cut(valid_records, all_valid=True))
    pair_columns = [
        "a.object_id AS object_a",
        "b.object_id AS object_b",
        "a.pid AS pid_a",
        "b.pid AS pid_b",
    ]
    area_sum_expr = "a.whole + b.whole AS together"
    overlaps = regions.shared_area_within(
        pieces, [*pair_columns, area_sum_expr], "a.object_id < b.object_id"
    )
    kind_expr = (
        f"if(together - 2 * area < {tolerance}D, 'SAME_GROUND', 'OVERLAP') AS kind"
    )
    return overlaps.where(f"area > {tolerance}D").selectExpr(
        "* EXCEPT (together, area)", "area AS overlap_area", kind_expr
    )


def codes_lost_to_overlap(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Find codes silently dropped because their zones overlap those of the assigned code within a parcel."""
    run = Assessment.fresh(spark, inputs, output, season.single_code_layers())
    parcels = run.tables.parcels
    zones = run.tiled_zones.pieces
    grid = run.tiled_zones.grid
    assigned_codes = run.assigned.selectExpr("layer", "pid", "code AS kept_code")

    dissolved = materialize(
        regions.dissolve(zones.where(f"NOT {blank('code')}"), ["layer", "code"], grid)
    )
    pair_columns = ["a.layer", "a.code AS one", "b.code AS other"]
    code_overlaps = regions.intersect(
        dissolved,
        dissolved,
        pair_columns,
        "a.layer = b.layer AND a.code < b.code",
        grid,
    )
    parcel_pieces = grid.cut(parcels.select("pid", "geom"))
    cells = run.tiled_zones.cells
    parcel_overlaps = regions.shared_area(
        parcel_pieces, code_overlaps, ["layer", "pid", "one", "other"], cells=cells
    )
    return (
        parcel_overlaps.join(assigned_codes, ["layer", "pid"])
        .where(f"area >= {SLIVER_THRESHOLD} AND kept_code IN (one, other)")
        .selectExpr(
            "layer",
            "pid",
            "if(kept_code = one, other, one) AS lost_code",
            "kept_code",
            "area AS shared_area",
        )
    )


def borderline_parcels(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
    tolerance: float = AREA_TOLERANCE,
) -> DataFrame:
    """Find levies sensitive to small boundary changes: a NEAR_TIE for the top rank, or a fee owed for a SLIVER."""
    run = Assessment.as_run(spark, inputs, output, season).keep("overlay")

    def filter_by_rule(df: DataFrame, rule: str) -> DataFrame:
        return df.where(
            isin_sql(
                "layer", [layer.name for layer in season.layers if layer.rule == rule]
            )
        )

    rank_window = "OVER (PARTITION BY layer, pid ORDER BY area_rank)"
    near_ties = (
        rank_codes(filter_by_rule(run.overlay, "dominant"))
        .selectExpr(
            "*",
            f"lead(code) {rank_window} AS rival_code",
            f"lead(area) {rank_window} AS rival_area",
        )
        .where(f"area_rank = 1 AND abs(area - rival_area) <= {tolerance}D")
        .selectExpr("* EXCEPT (area_rank, share)", "'NEAR_TIE' AS reason")
    )
    assigned_codes = assign_codes(
        filter_by_rule(run.overlay, "any"), run.records, season.layers
    )
    slivers = assigned_codes.where(f"area <= {tolerance}D").selectExpr(
        "*", "'SLIVER' AS reason"
    )
    return union_all([near_ties, slivers])


def taxdes_coverage_gaps(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Find parcels inside the core boundary (the stormwater layer) that have no tax designation."""
    run = Assessment.as_run(
        spark, inputs, output, season.with_layers("stormwater", "taxdes")
    )
    run.keep("overlay", "assigned")
    core_parcels = run.assigned.where("layer = 'stormwater'").selectExpr(
        "pid", "area AS core_area"
    )
    areas = aggregate(
        run.overlay.where("layer = 'taxdes'"),
        ["pid"],
        "sum(if(code IS NULL, area, 0)) AS undesignated_area",
        "sum(if(code IS NULL, 0, area)) AS designated_area",
    )
    gaps = (
        core_parcels.join(run.assigned.where("layer = 'taxdes'"), "pid", "anti")
        .join(areas, "pid", "left")
        .fillna(0)
    )
    return with_account_counts(gaps, run.tables.accounts)


def conflicting_levy_rows(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Find accounts billed more than once per layer and parcel, under one code (DUPLICATE) or several (CONFLICT)."""
    final = Assessment.as_run(spark, inputs, output, season.single_code_layers()).final
    problem_expr = "if(min(code) = max(code), 'DUPLICATE', 'CONFLICT') AS problem"
    bills = aggregate(
        final,
        ["layer", "pid", "aan"],
        "count(*) AS n_rows",
        f"{code_list_sql()} AS codes",
        problem_expr,
    )
    return bills.where("n_rows > 1")


def parcels_edited_after(
    spark: SparkSession, inputs: str, season: Season = CURRENT_SEASON
) -> DataFrame:
    """List the records CREATED or CHANGED after the last run, with the number of accounts on each."""
    tables = Inputs.of(spark, inputs)
    run_date = f"DATE '{season.earlier_runs[-1]}'"
    edited_records = with_start_date(
        tables.parcels.where(f"edited_on > {run_date}"), tables.parcel_master
    )
    change_expr = f"if(start_date > {run_date}, 'CREATED', 'CHANGED') AS change"
    return with_account_counts(
        edited_records.selectExpr("object_id", "pid", "edited_on", change_expr),
        tables.accounts,
    )


def _billed_points(run: Assessment, *columns: str) -> DataFrame:
    """Join each assessment point to the distinct values of ``columns`` in its account's final rows."""
    points = run.tables.account_points.selectExpr(
        "point_id", "trim(aan) AS aan", "x", "y"
    )
    return skew_join(
        points, run.final.where("aan <> ''").select("aan", *columns).distinct(), "aan"
    )


def export_qc_tables(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Export each final table, with row ids, and its accounts' points to the review folder; return the points."""
    run = Assessment.as_run(spark, inputs, output, season).keep("final")
    final_with_ids = run.final.selectExpr(
        "monotonically_increasing_id() AS row_id", "*"
    )
    points = _billed_points(run, "layer", "code").selectExpr(
        "layer", "point_id", "code", "aan", "x", "y"
    )
    export = run.store.folder("review").write_each
    return run_concurrently(
        spark,
        partial(export, points, "layer", run.table_names("points")),
        partial(export, final_with_ids, "layer", run.table_names("final")),
    )[0]


def points_outside_zone(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Export the points of billed accounts that lie outside the levy's boundary, with a reason where known."""
    run = Assessment.as_run(spark, inputs, output, season).keep("overlay")
    grid = grid_for_points(run.tables.account_points, run.zones)
    located_points = locate_in_layer(
        _billed_points(run, "layer"), deduplicate_zones(run.zones), grid
    )
    located_points = materialize(located_points.drop("x", "y", "code"))

    point_matches = located_points.where("zone_id IS NOT NULL").selectExpr(
        "layer", "aan", "true AS has_point"
    )
    parcel_accounts = skew_join(
        run.overlay.where("code IS NOT NULL"), run.tables.accounts, "pid"
    )
    parcel_matches = parcel_accounts.selectExpr(
        "layer", "trim(aan) AS aan", "false AS has_point"
    )
    accounts_inside = aggregate(
        point_matches.union(parcel_matches),
        ["layer", "aan"],
        "bool_or(has_point) AS has_point",
    )

    verdict_expr = """CASE WHEN has_point THEN 'OTHER_POINT_INSIDE' WHEN NOT has_point THEN 'OWNS_PARCEL_INSIDE'
                      ELSE 'UNEXPLAINED' END AS verdict"""
    points_outside = skew_join(
        located_points.where("zone_id IS NULL"),
        accounts_inside,
        ["layer", "aan"],
        "left",
    )
    return run.store.folder("review").write(
        "points_outside",
        points_outside.selectExpr("layer", "point_id", "aan", verdict_expr),
    )


def point_parcel_audit(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Classify each assessment point's location as ON_OWN, ON_OTHER, OFF_FABRIC or NO_POSITION.

    An account's own land consists of its parcels and their common parcels. Each row identifies the record containing
    the point, preferring the account's own, and gives the ``distance`` to the account's nearest record. Points that
    are not ON_OWN are exported to the review folder.
    """
    run = Assessment.fresh(spark, inputs, output, season).keep("records")
    tables = run.tables
    valid_records = run.records.where("problem IS NULL")
    location_key = ["aan", "x", "y"]
    points = tables.account_points.selectExpr(
        "* EXCEPT (aan)", "aan AS as_stored", "coalesce(trim(aan), '') AS aan"
    )
    locations = materialize(
        points.where(all_finite_sql("x", "y")).select(location_key).distinct()
    )
    payer_links = materialize(
        payers(tables.accounts, tables.relations)
        .where("aan <> ''")
        .select("aan", "pid")
        .distinct()
    )

    # Deduplicate by pid and geometry, since duplicates give identical containment and distance results.
    deduplicated_ids = aggregate(
        tables.parcels, ["pid", SHAPE_HASH], "min(object_id) AS object_id"
    ).select("object_id")
    valid_records = materialize(
        valid_records.join(deduplicated_ids, "object_id", "semi")
    )
    shapes = tables.parcels.select("object_id", "pid", "geom").join(
        valid_records.select("object_id"), "object_id", "semi"
    )
    matches = locate(
        locations, shapes, grid_for_points(locations, valid_records)
    ).where("object_id IS NOT NULL")
    matches = skew_join(
        matches, payer_links.selectExpr("*", "true AS is_own"), ["aan", "pid"], "left"
    )
    best_matches = materialize(
        aggregate(
            matches,
            location_key,
            "min(struct(is_own IS NULL AS is_other, object_id, pid)) AS holder",
        )
    )

    off_own_land = materialize(
        locations.join(best_matches.where("NOT holder.is_other"), location_key, "anti")
    )
    own_records = skew_join(
        skew_join(payer_links, off_own_land.select("aan").distinct(), "aan", "semi"),
        valid_records,
        "pid",
    )
    distances = distance_to_own_parcels(
        off_own_land,
        materialize(own_records.select("aan", "object_id", *BBOX_COLUMNS)),
        tables.parcels,
    )

    status_expr = f"""CASE WHEN NOT {all_finite_sql("x", "y")} THEN 'NO_POSITION' WHEN holder IS NULL THEN 'OFF_FABRIC'
                      WHEN holder.is_other THEN 'ON_OTHER' ELSE 'ON_OWN' END AS status"""
    distance_expr = f"if(NOT holder.is_other OR distance < {DISTANCE_TOLERANCE}, 0D, distance) AS distance"
    enriched_points = skew_join(
        skew_join(points, best_matches, location_key, "left"),
        distances,
        location_key,
        "left",
    )
    columns = (
        "point_id",
        "as_stored AS aan",
        status_expr,
        "holder.object_id",
        "holder.pid",
        distance_expr,
        "x",
        "y",
    )
    audit = materialize(enriched_points.selectExpr(*columns))
    run.store.folder("review").write(
        "points_off_own_land", audit.where("status <> 'ON_OWN'")
    )
    return audit.drop("x", "y")
