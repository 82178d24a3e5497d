"""Carry the codes of parcels over to the accounts that pay them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonelevy.config import CONDO_COMMON_PARCEL, Layer
from zonelevy.functions.text import isin_sql, array_literal_sql
from zonelevy.operators.buckets import Table, all_rows, bucket_join
from zonelevy.operators.relational import aggregate, skew_join, union_all


def account_links(accounts: DataFrame) -> DataFrame:
    """The ``pid`` and trimmed ``aan`` of every link whose account number is not blank."""
    return accounts.selectExpr("pid", "trim(aan) AS aan").where("aan <> ''")


def condo_links(relations: DataFrame) -> DataFrame:
    """Each common parcel's ``pid`` with the ``unit_pid`` of each of its units."""
    return relations.where(f"rel_name = '{CONDO_COMMON_PARCEL}'").selectExpr(
        "pid", "related_pid AS unit_pid"
    )


def inherited_unit_codes(
    assigned: DataFrame, units: DataFrame, layers: Sequence[Layer]
) -> DataFrame:
    """The ``layer``, ``pid``, ``unit_pid`` and ``code`` of every code that a common parcel passes to a unit."""
    inherited = assigned.where(
        isin_sql("layer", [layer.name for layer in layers if layer.condos])
    )
    return skew_join(inherited, units, "pid").selectExpr(
        "layer", "pid", "unit_pid", "code"
    )


def payers(
    accounts: Table,
    relations: Table | None = None,
    exemptions: DataFrame | None = None,
    *keep: str,
) -> DataFrame:
    """Who pays for the ground of each ``pid``: its own accounts and, given relations, those of its condo units.

    Returns ``pid``, ``unit_pid`` (null for the parcel's own accounts), the trimmed ``aan``, ``exempt`` and the columns
    to ``keep``. None of this depends on the layer, so it is worked out once and not once per levy.
    """

    def named(rows: DataFrame) -> DataFrame:
        return rows.where("aan IS NOT NULL").selectExpr(
            "pid AS unit_pid", "trim(aan) AS aan", *keep
        )

    links = named(all_rows(accounts)).selectExpr(
        "unit_pid AS pid", "string(NULL) AS unit_pid", "aan", *keep
    )
    if relations is not None:
        links = links.unionByName(
            bucket_join(
                relations.transform(condo_links), accounts.transform(named), "unit_pid"
            )
        )
    if exemptions is None:
        return links.selectExpr("*", "false AS exempt")
    listed = exemptions.selectExpr("aan", "true AS listed").distinct()
    return skew_join(links, listed, "aan", "left").selectExpr(
        *links.columns, "listed IS NOT NULL AS exempt"
    )


def build_bills(
    assigned: DataFrame, paying: Table, layers: Sequence[Layer], *keep: str
) -> DataFrame:
    """One row per assignment and payer that its layer bills: ``layer``, ``pid``, ``unit_pid``, ``aan``, ``code``.

    Nothing is merged: a repeated link, or a unit with a polygon of its own, is billed once for each.
    """

    def allows(rule: str) -> str:
        return isin_sql(
            "layer", [layer.name for layer in layers if getattr(layer, rule)]
        )

    billed = f"""(unit_pid IS NULL OR {allows("condos")})
                 AND (aan <> '' OR {allows("empty_accounts")})
                 AND NOT (exempt AND {allows("exemptions")})"""
    bills = bucket_join(assigned, paying, "pid").where(billed)
    return bills.selectExpr("layer", "pid", "unit_pid", "aan", "code", *keep)


def rekey_by_payer(billed: DataFrame, *keep: str) -> DataFrame:
    """Bills as ``layer``, ``pid``, ``aan``, ``code``, where a condo unit's stand under its own pid."""
    return billed.selectExpr(
        "layer", "coalesce(unit_pid, pid) AS pid", "aan", "code", *keep
    )


def with_account_counts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``n_accounts``, the distinct trimmed, non-blank accounts of each row's own ``pid``."""
    counts = aggregate(
        accounts.where("trim(aan) <> ''"),
        ["pid"],
        "count(DISTINCT trim(aan)) AS n_accounts",
    )
    return skew_join(rows, counts, "pid", "left").selectExpr(
        *rows.columns, "coalesce(n_accounts, 0) AS n_accounts"
    )


def prioritize_by_account(
    final: DataFrame, ranks: Sequence[str], account: Sequence[str] = ("aan",)
) -> DataFrame:
    """Give every row of an account its highest-ranked code, keeping the row's own as ``spatial_code``.

    ``ranks`` runs from lowest to highest. An aggregate joined back, unlike a window, lets a hot account split.
    """
    ranked = final.where(isin_sql("code", ranks))
    best = aggregate(
        ranked,
        account,
        f"max(array_position({array_literal_sql(ranks)}, code)) AS rank",
    )
    highest = (
        f"coalesce(try_element_at({array_literal_sql(ranks)}, int(rank)), code) AS code"
    )
    others = final.drop("code").columns
    return skew_join(final, best, account, "left").selectExpr(
        *others, "code AS spatial_code", highest
    )


def apply_priorities(
    final: DataFrame, layers: Sequence[Layer], account: Sequence[str] = ("aan",)
) -> DataFrame:
    """The rows of all layers, after account priority in those that have that rule."""
    ranked = {layer.name: layer.priority for layer in layers if layer.priority}
    if not ranked:
        return final
    parts = (
        prioritize_by_account(
            final.where(isin_sql("layer", [name])), ranked[name], account
        )
        for name in ranked
    )
    return union_all([final.where(f"NOT {isin_sql('layer', ranked)}"), *parts]).drop(
        "spatial_code"
    )
