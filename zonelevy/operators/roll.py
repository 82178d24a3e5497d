"""Corrections to the tax roll of ``pid``, ``aan``, ``code`` rows."""

from pyspark.sql import DataFrame

from zonelevy.config import Season
from zonelevy.functions.text import blank, literal, length_violation_sql
from zonelevy.operators.relational import aggregate, union_versions, skew_join

LEVY_KEY = ("pid", "aan", "code")


def to_roll_rows(df: DataFrame, season: Season, *extra_exprs: str) -> DataFrame:
    """Project rows to the roll schema, adding the season's tax year and run time."""
    updated_expr = f"TIMESTAMP_NTZ '{season.run_time.replace(tzinfo=None)}' AS updated"
    return df.selectExpr(
        *LEVY_KEY, f"{season.tax_year:d} AS tax_year", updated_expr, *extra_exprs
    )


def compare_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count ``old_rows`` and ``new_rows`` for each levy in either roll, including duplicates."""
    count_exprs = (
        "count_if(side = 'old') AS old_rows",
        "count_if(side = 'new') AS new_rows",
    )
    return aggregate(union_versions(old, new), LEVY_KEY, *count_exprs)


def mark_removed(df: DataFrame, removals: DataFrame) -> DataFrame:
    """Add a ``removed`` flag indicating whether a removal matches the row's parcel and code, regardless of account."""
    removal_keys = removals.selectExpr("pid", "code", "true AS listed").distinct()
    return skew_join(df, removal_keys, ["pid", "code"], "left").selectExpr(
        *df.columns, "listed IS NOT NULL AS removed"
    )


def classify_additions(additions: DataFrame, roll: DataFrame) -> DataFrame:
    """Deduplicate additions and set each ``outcome``: REJECTED (with a ``reason``), already PRESENT, or ADDED."""
    distinct_additions = additions.selectExpr(
        "pid", "trim(aan) AS aan", "code"
    ).distinct()
    existing = (
        skew_join(roll, distinct_additions, LEVY_KEY, "semi")
        .selectExpr(*LEVY_KEY, "true AS present")
        .distinct()
    )
    reason_expr = f"if({' OR '.join(map(blank, LEVY_KEY))}, 'BLANK_VALUE', {length_violation_sql()}) AS reason"
    outcome_expr = "CASE WHEN reason IS NOT NULL THEN 'REJECTED' WHEN present THEN 'PRESENT' ELSE 'ADDED' END AS outcome"
    return (
        distinct_additions.selectExpr("*", reason_expr)
        .join(existing, list(LEVY_KEY), "left")
        .selectExpr(*LEVY_KEY, outcome_expr, "reason")
    )


def supersede(
    roll: DataFrame, superseded_code: str, superseding_code: str
) -> DataFrame:
    """Drop ``superseded_code`` from every account that has ``superseding_code`` on any parcel."""
    superseded_keys = (
        roll.where(f"code = {literal(superseding_code)}")
        .selectExpr("aan", f"{literal(superseded_code)} AS code")
        .distinct()
    )
    return skew_join(roll, superseded_keys, ["aan", "code"], "anti").select(
        roll.columns
    )
