"""Assign codes to parcels based on an overlay summary.

The summary has one row per code, so a parcel's group stays small regardless of how many records its pid has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonelevy.config import SLIVER_THRESHOLD, Layer
from zonelevy.functions.text import isin_sql, literal
from zonelevy.operators.relational import aggregate


def dominant_code(
    overlay: DataFrame, parcel_col: str = "pid", uncontested: Sequence[str] = ()
) -> DataFrame:
    """Return the ``code`` with the largest ``area`` for each parcel and ``layer``.

    Uncovered area is treated as the null code, and no row is returned where it is dominant. Areas within
    ``SLIVER_THRESHOLD`` of the largest are tied, and ties go to the lowest code, nulls last. All non-null codes are
    kept in ``uncontested`` layers.
    """
    candidates = overlay.selectExpr(
        "*", f"if({isin_sql('layer', uncontested)}, code, NULL) AS contest"
    )
    # Treat each (layer, contest) group as peer rows in the parcel's window; this is cheaper than a tiny partition each.
    peer_window = f"PARTITION BY {parcel_col} ORDER BY layer, contest RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    with_max_area = candidates.selectExpr(
        "*", f"max(area) OVER ({peer_window}) AS largest"
    )
    top_candidates = with_max_area.where(
        f"code IS NOT NULL AND area >= largest - {SLIVER_THRESHOLD}"
    )
    dominant = aggregate(
        top_candidates,
        [parcel_col, "layer", "contest"],
        "min(code) AS code",
        "min_by(area, code) AS area",
    )
    return dominant.selectExpr("layer", parcel_col, "code", "area")


def rank_codes(overlay: DataFrame) -> DataFrame:
    """Rank each parcel's codes by repeatedly applying the dominant rule, adding ``area_rank`` and ``share``.

    A window sorts by area. The rule can deviate from that order only within a run of consecutive near-ties, so only
    those runs need to be collected and ranked iteratively.
    """
    area_window = "PARTITION BY layer, pid ORDER BY area DESC, code NULLS LAST"
    with_first_rank = overlay.selectExpr(
        "*",
        "area / sum(area) OVER (PARTITION BY layer, pid) AS share",
        f"if(area >= lag(area) OVER ({area_window}) - {SLIVER_THRESHOLD}, NULL, row_number() OVER ({area_window})) AS opens_chain",
    ).selectExpr("*", f"max(opens_chain) OVER ({area_window}) AS first_rank")
    entry_struct = "struct(code IS NULL AS uncovered, code, area, share)"
    tie_groups = aggregate(
        with_first_rank,
        ["layer", "pid", "first_rank"],
        f"collect_list({entry_struct}) AS chain",
    )
    largest_first = "array_sort(chain, (p, q) -> int(sign(q.area - p.area)))"
    next_entry = f"array_min(filter(s.waiting, c -> c.area >= s.waiting[0].area - {SLIVER_THRESHOLD}))"
    tiebreak_expr = f"""aggregate(
        chain,
        struct(slice(chain, 1, 0) AS ranked, {largest_first} AS waiting),
        (s, _) -> struct(array_append(s.ranked, {next_entry}) AS ranked, array_remove(s.waiting, {next_entry}) AS waiting),
        s -> s.ranked)"""
    explode_expr = (
        f"posexplode(if(size(chain) = 1, chain, {tiebreak_expr})) AS (place, entry)"
    )
    return tie_groups.selectExpr("layer", "pid", "first_rank", explode_expr).selectExpr(
        "layer",
        "pid",
        "entry.code",
        "entry.area",
        "first_rank + place AS area_rank",
        "entry.share",
    )


def assign_codes(
    overlay: DataFrame, records: DataFrame, layers: Sequence[Layer]
) -> DataFrame:
    """Assign codes to parcels using each layer's rule, returning ``layer``, ``pid``, ``code`` and ``area``.

    ``records`` provides each record's ``pid`` and ``area``, and is used only by the majority rule.
    """
    non_dominant_layers = [layer.name for layer in layers if layer.rule != "dominant"]
    has_dominant_layers = len(non_dominant_layers) < len(layers)
    assigned = (
        dominant_code(overlay, uncontested=non_dominant_layers)
        if has_dominant_layers
        else overlay.where("code IS NOT NULL")
    )
    if majority_layers := [layer.name for layer in layers if layer.rule == "majority"]:
        with_parcel_area = assigned.join(
            aggregate(records, ["pid"], "sum(area) AS own_area"), "pid"
        )
        assigned = with_parcel_area.where(
            f"NOT {isin_sql('layer', majority_layers)} OR area >= own_area / 2 - {SLIVER_THRESHOLD}"
        )
    for layer in layers:
        if layer.codes:
            assigned = assigned.where(
                f"layer <> {literal(layer.name)} OR {isin_sql('code', layer.codes)}"
            )
    return assigned.selectExpr("layer", "pid", "code", "area")
