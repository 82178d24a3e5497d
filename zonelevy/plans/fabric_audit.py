"""Audit accounts against the parcel fabric to check that each account's parcels have matching records.

Jobs that take ``aans`` cover all accounts by default. Account numbers are compared untrimmed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from zonelevy.config import (
    AREA_TOLERANCE,
    CONDO_COMMON_PARCEL,
    INFANT_PARCEL,
    CONDO_UNIT_PARCEL,
)
from zonelevy.functions.shapes import with_measures
from zonelevy.functions.text import blank
from zonelevy.operators.audit import (
    HAS_PARENT,
    select_audit_links,
    join_account_links,
    pids_to_check,
    resolve_lookup_pids,
    with_record_count,
)
from zonelevy.operators.billing import condo_links
from zonelevy.operators.keys import Keys
from zonelevy.operators.relational import (
    aggregate,
    skew_safe_left_join,
    concat_sorted_values,
    repeat_rows,
    skew_join,
    union_all,
)
from zonelevy.session import materialize
from zonelevy.sources.inputs import Inputs

_IS_VALID = "if(problem = 'NULL_SHAPE', NULL, problem IS NULL)"


def _case_by_relation(condo_label: str, infant_label: str, default_label: str) -> str:
    return f"""CASE WHEN contains(rel_name, 'CONDO') THEN '{condo_label}'
                    WHEN rel_name = '{INFANT_PARCEL}' THEN '{infant_label}' ELSE '{default_label}' END"""


def _tables(spark: SparkSession, inputs: str, aans: Sequence[str] | None) -> Inputs:
    return Inputs.of(spark, inputs).of_accounts(aans, "parcels")


def _resolve_links(tables: Inputs, aans: Sequence[str] | None) -> DataFrame:
    return resolve_lookup_pids(
        select_audit_links(tables.accounts, aans), tables.relations, tables.parcels
    )


def _join_lookup_records(tables: Inputs, aans: Sequence[str] | None) -> DataFrame:
    """Left join the resolved links to parcel records on the lookup pid, adding ``problem`` and ``area``."""
    resolved_links = materialize(repeat_rows(_resolve_links(tables, aans), "copies"))
    records = with_measures(tables.parcels).selectExpr(
        "pid AS lookup_pid", "problem", "area"
    )
    return union_all(
        [
            skew_join(resolved_links, records, "lookup_pid"),
            resolved_links.where("n_lookup = 0"),
        ]
    )


def _checked_pids(tables: Inputs, aans: Sequence[str] | None) -> DataFrame:
    """Return the pids that accounts depend on, each with its record count ``n``."""
    pids = pids_to_check(select_audit_links(tables.accounts, aans), tables.relations)
    return with_record_count(pids, tables.parcels, "pid", "n")


def _duplicated_records(tables: Inputs, aans: Sequence[str] | None) -> DataFrame:
    return with_measures(
        skew_join(
            tables.parcels, _checked_pids(tables, aans).where("n > 1"), "pid", "semi"
        )
    )


def account_parcels(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """List each account's parcels, with the link's confirmation flag and the parcel's record count."""
    tables = _tables(spark, inputs, aans)
    links_with_counts = with_record_count(
        select_audit_links(tables.accounts, aans), tables.parcels, "pid", "n_records"
    )
    return links_with_counts.selectExpr("aan", "pid", "tax_confirm", "n_records")


def account_relationships(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """List each account's parcels with their relations and the strategy for choosing the fabric lookup pid."""
    tables = Inputs.of(spark, inputs).of_accounts(aans)
    strategy_expr = f"""CASE WHEN {HAS_PARENT} THEN 'USE_PARENT'
                        WHEN rel_name = '{CONDO_COMMON_PARCEL}' THEN 'IS_PARENT' ELSE 'USE_SELF' END AS strategy"""
    link_relations = skew_safe_left_join(
        select_audit_links(tables.accounts, aans), tables.relations, "pid"
    )
    return link_relations.selectExpr(
        "aan",
        "pid",
        "tax_confirm",
        "related_pid",
        "rel_name",
        "created_on",
        strategy_expr,
    )


def resolve_fabric_pid(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """Resolve each account's parcel to its fabric lookup pid, with the method used: DIRECT or VIA_PARENT."""
    method_expr = "if(lookup_pid = pid, 'DIRECT', 'VIA_PARENT') AS method"
    resolved_links = _resolve_links(_tables(spark, inputs, aans), aans)
    return repeat_rows(
        resolved_links.selectExpr(
            "aan", "pid", "rel_name", "lookup_pid", method_expr, "copies"
        ),
        "copies",
    )


def fabric_presence(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """Report whether each account's resolved parcel is in the fabric, with each record's validity and area."""
    link_records = _join_lookup_records(_tables(spark, inputs, aans), aans)
    is_valid_expr = f"if(n_lookup > 0, {_IS_VALID}, NULL) AS is_valid"
    return link_records.selectExpr(
        "aan",
        "pid",
        "rel_name",
        "lookup_pid",
        "n_lookup > 0 AS in_fabric",
        is_valid_expr,
        "area",
    )


def fabric_status_report(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """Report whether each account's parcel matches directly, via a parent, or not at all, sorting missing rows first."""
    status_expr = """CASE WHEN n_lookup = 0 THEN if(related_pid IS NULL, 'MISSING', 'MISSING_BOTH')
                     WHEN related_pid IS NULL THEN 'DIRECT'
                     WHEN related_pid = lookup_pid THEN 'VIA_PARENT' ELSE 'VIA_SELF' END AS status"""
    kind_expr = f"if(rel_name IS NULL, 'REGULAR', {_case_by_relation('CONDO', 'INFANT', 'OTHER')}) AS kind"
    link_records = _join_lookup_records(_tables(spark, inputs, aans), aans)
    report = link_records.selectExpr(
        "aan",
        "pid",
        "rel_name",
        "related_pid",
        "lookup_pid",
        kind_expr,
        "area",
        status_expr,
    )
    return report.orderBy(
        expr("NOT startswith(status, 'MISSING')"), "aan", "pid", "related_pid", "area"
    )


def missing_from_fabric(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """List the accounts whose parcel has no fabric match, directly or via its parent, with a suggested action."""
    missing = _resolve_links(_tables(spark, inputs, aans), aans).where("n_lookup = 0")
    reason_expr = "if(related_pid IS NULL, 'OWN', 'OWN_AND_PARENT') AS what_is_missing"
    action_expr = f"{_case_by_relation('CHECK_COMMON_PARCEL', 'CHECK_PARENT', 'CHECK_PARCEL')} AS action"
    return repeat_rows(
        missing.selectExpr(
            "aan", "pid", "rel_name", "related_pid", reason_expr, action_expr, "copies"
        ),
        "copies",
    )


def account_fabric_summary(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """Count and list each account's own and resolved parcels, and flag whether any of them is in the fabric."""
    resolved_links = materialize(_resolve_links(_tables(spark, inputs, aans), aans))
    count_exprs = (
        "count(DISTINCT pid) AS n_pids",
        "count(DISTINCT lookup_pid) AS n_lookup_pids",
    )
    row_count_expr = "sum(copies * greatest(n_lookup, 1))"
    return (
        aggregate(
            resolved_links, ["aan"], *count_exprs, "max(n_lookup) > 0 AS any_found"
        )
        .join(
            concat_sorted_values(resolved_links, "aan", "pid", "pids", row_count_expr),
            "aan",
        )
        .join(
            concat_sorted_values(
                resolved_links, "aan", "lookup_pid", "lookup_pids", row_count_expr
            ),
            "aan",
        )
        .selectExpr("* EXCEPT (any_found)", "any_found")
    )


def account_coverage(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """Report the fabric coverage of each account's parcels, sorted by missing count in descending order."""
    totals = aggregate(
        _resolve_links(_tables(spark, inputs, aans), aans),
        ["aan"],
        "count(DISTINCT pid) AS n_pids",
        f"max({_case_by_relation('Condo', 'Infant', 'Regular')}) AS kind",
        "sum(copies * n_lookup) AS n_found",
        "sum(if(n_lookup = 0, copies, 0)) AS n_missing",
    )
    status_expr = "CASE WHEN n_missing = 0 THEN 'ALL' WHEN n_found = 0 THEN 'NONE' ELSE 'PARTIAL' END AS status"
    rounded_permille_expr = "(2000 * n_found DIV (n_found + n_missing) + 1) DIV 2"
    report = totals.selectExpr(
        "*", status_expr, f"({rounded_permille_expr}) / 10D AS percent_found"
    )
    return report.orderBy(desc("n_missing"), "aan")


def duplicate_parcels(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """Classify account-linked pids with multiple records as likely duplicates (SAME_SIZE) or split parcels."""
    tables = _tables(spark, inputs, aans)
    summary = aggregate(
        _duplicated_records(tables, aans),
        ["pid"],
        "count(*) AS n_records",
        "sum(area) AS total_area",
        "min(area) AS min_area",
        "max(area) AS max_area",
        "min(object_id) AS first_object_id",
        "max(object_id) AS last_object_id",
        f"if(max(area) - min(area) < {AREA_TOLERANCE}D, 'SAME_SIZE', 'DIFFERENT_SIZE') AS duplicate_type",
    )
    summary = materialize(summary)
    links = skew_join(
        pids_to_check(
            select_audit_links(tables.accounts, aans), tables.relations, "aan"
        ),
        summary,
        "pid",
        "semi",
    )
    return summary.join(concat_sorted_values(links, "pid", "aan", "aans"), "pid")


def duplicate_parcel_details(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """List every record of a duplicated, account-linked pid with its measurements."""
    return _duplicated_records(_tables(spark, inputs, aans), aans).selectExpr(
        "object_id",
        "pid",
        f"{_IS_VALID} AS is_valid",
        "array_size(geom) AS n_polygons",
        "area",
        "perimeter",
    )


def fabric_quality_summary(
    spark: SparkSession, inputs: str, aans: Sequence[str] | None = None
) -> DataFrame:
    """Compute five fabric coverage metrics for the pids that accounts depend on."""
    metrics = {
        "checked": "true",
        "found": "n > 0",
        "missing": "n = 0",
        "duplicated": "n > 1",
        "exactly_one": "n = 1",
    }
    checked_pids = _checked_pids(_tables(spark, inputs, aans), aans)
    counts = checked_pids.selectExpr(
        *(f"count_if({condition}) AS {metric}" for metric, condition in metrics.items())
    )
    return counts.unpivot([], list(metrics), "metric", "n")


def condo_unit_accounts(
    spark: SparkSession, inputs: str, pids: Sequence[str] | None = None
) -> DataFrame:
    """List the units of all or selected common parcels with their accounts, to identify units that cannot be billed."""
    tables = Inputs.of(spark, inputs)
    links = Keys(pids).filter(condo_links(tables.relations))
    accounts = (
        tables.accounts
        if pids is None
        else Keys.if_few(links.select("unit_pid")).filter(tables.accounts)
    )
    units = join_account_links(links, accounts, "unit_pid", "aan")
    return units.selectExpr(
        "pid AS common_pid", "unit_pid", "aan", f"NOT {blank('aan')} AS has_account"
    )


def condo_link_audit(spark: SparkSession, inputs: str) -> DataFrame:
    """Find one-directional or duplicate condo links, returning one row per problem.

    Billing uses only the common parcel's rows, so a unit that is NOT_LISTED_BY_COMMON inherits no levy, and one
    that is LISTED_TWICE or has SEVERAL_COMMON_PARCELS can be billed twice. Audits use the unit's rows: they miss
    links that are NOT_LISTED_BY_UNIT and duplicate those LISTED_TWICE_BY_UNIT.
    """
    is_from_common = f"rel_name = '{CONDO_COMMON_PARCEL}'"
    pairs = aggregate(
        Inputs.of(spark, inputs).relations.where(
            f"rel_name IN ('{CONDO_COMMON_PARCEL}', '{CONDO_UNIT_PARCEL}')"
        ),
        [
            f"if({is_from_common}, pid, related_pid) AS common_pid",
            f"if({is_from_common}, related_pid, pid) AS unit_pid",
        ],
        f"count_if({is_from_common}) AS n_from_common",
        f"count_if(NOT {is_from_common}) AS n_from_unit",
    )
    checks = {
        "NOT_LISTED_BY_COMMON": "n_from_common = 0",
        "LISTED_TWICE": "n_from_common > 1",
        "NOT_LISTED_BY_UNIT": "n_from_unit = 0",
        "LISTED_TWICE_BY_UNIT": "n_from_unit > 1",
        "SEVERAL_COMMON_PARCELS": "n_commons > 1",
    }
    checks_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    shared_units = aggregate(pairs, ["unit_pid"], "count(*) AS n_commons").where(
        "n_commons > 1"
    )
    pairs_with_counts = skew_join(pairs, shared_units, "unit_pid", "left")
    return pairs_with_counts.selectExpr(
        *pairs.columns, f"explode(array_compact(array({checks_sql}))) AS problem"
    )
