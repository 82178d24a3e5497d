"""Select the zones that apply to a season."""

from pyspark.sql import DataFrame

from zonelevy.config import Season
from zonelevy.functions.shapes import SHAPE_HASH
from zonelevy.functions.text import isin_sql, literal
from zonelevy.operators.relational import aggregate


def with_status(zones: DataFrame, season: Season) -> DataFrame:
    """Filter zones to the season's layers and add ``status``: SELECTED or the first matching exclusion reason."""
    as_of_date = season.zone_day
    vintage_mismatches = [
        f"(layer = {literal(layer.name)} AND NOT descrip <=> {literal(season.vintage_of(layer))})"
        for layer in season.layers
        if layer.vintage
    ]
    status_expr = f"""CASE WHEN valid_from > DATE '{as_of_date}' THEN 'NOT_YET'
                      WHEN valid_to <= DATE '{as_of_date}' THEN 'EXPIRED'
                      WHEN {" OR ".join(vintage_mismatches) or "false"} THEN 'OTHER_VINTAGE'
                      WHEN {isin_sql("code", season.omitted_codes)} THEN 'OMITTED'
                      ELSE 'SELECTED' END"""
    return zones.where(isin_sql("layer", season.layer_names)).selectExpr(
        "*", f"{status_expr} AS status"
    )


def select_zones(zones: DataFrame, season: Season) -> DataFrame:
    """Return zones in the season's layers that are in effect and not omitted, without validating their geometry."""
    return with_status(zones, season).where("status = 'SELECTED'").drop("status")


def fingerprints(zones: DataFrame) -> dict[str, int]:
    """Return a hash per non-empty layer that changes when a zone is added, removed, recoded or redrawn."""
    return dict(
        aggregate(
            zones, ["layer"], f"bit_xor(xxhash64(zone_id, code, {SHAPE_HASH}))"
        ).collect()
    )
