"""Join account links to their relations and the parcel fabric, the first step of every account audit.

An audit has one row per combination of matching rows, including duplicate polygon records. Records are
counted per pid before the join, and the count is carried as ``copies`` until a report needs the expanded rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonelevy.config import INFANT_PARCEL, CONDO_UNIT_PARCEL
from zonelevy.operators.keys import Keys
from zonelevy.operators.relational import (
    aggregate,
    skew_safe_left_join,
    repeat_rows,
    skew_join,
    union_all,
)
from zonelevy.session import materialize

HAS_PARENT = f"rel_name IN ('{CONDO_UNIT_PARCEL}', '{INFANT_PARCEL}')"


def select_audit_links(
    accounts: DataFrame, aans: Sequence[str] | None = None
) -> DataFrame:
    """Return the untrimmed links of the given accounts, or of all accounts if ``aans`` is None."""
    return Keys(aans).filter(accounts.where("aan IS NOT NULL"), "aan")


def with_record_count(
    df: DataFrame, parcels: DataFrame, pid_col: str, output_col: str
) -> DataFrame:
    """Add the number of polygon records for ``pid_col``, regardless of geometry, or 0 if there are none."""
    counts = aggregate(parcels, [f"pid AS {pid_col}"], f"count(*) AS {output_col}")
    return skew_join(df, counts, pid_col, "left").fillna(0, [output_col])


def with_start_date(
    df: DataFrame,
    master: DataFrame,
    pid_col: str = "pid",
    output_col: str = "start_date",
) -> DataFrame:
    """Add the creation date of the parcel in ``pid_col``, or null if unknown."""
    return skew_join(
        df,
        master.selectExpr(f"pid AS {pid_col}", f"start_date AS {output_col}"),
        pid_col,
        "left",
    )


def join_account_links(
    df: DataFrame, accounts: DataFrame, pid_col: str, output_col: str
) -> DataFrame:
    """Left join account links on ``pid_col``, adding each link's untrimmed aan, or null if there is no match."""
    return skew_safe_left_join(
        df, accounts.selectExpr(f"pid AS {pid_col}", f"aan AS {output_col}"), pid_col
    )


def join_parcel_records(
    df: DataFrame, parcels: DataFrame, pid_col: str, output_col: str
) -> DataFrame:
    """Repeat each row per polygon record matching ``pid_col`` and add a match flag. Unmatched rows appear once."""
    with_counts = with_record_count(df, parcels, pid_col, "n")
    return repeat_rows(
        with_counts.selectExpr(
            "* EXCEPT (n)", f"n > 0 AS {output_col}", "greatest(n, 1) AS copies"
        ),
        "copies",
    )


def resolve_lookup_pids(
    links: DataFrame, relations: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Return one row per link and relation, with the ``lookup_pid`` to look up in the parcel fabric.

    Condo units and infant parcels resolve to their parent if it has a polygon. Other links use their own pid.
    ``n_lookup`` is the record count of the resolved pid. Each row represents ``copies`` rows, one per record of
    the related parcel.
    """
    related = skew_safe_left_join(
        links, with_record_count(relations, parcels, "related_pid", "n_related"), "pid"
    )
    use_parent = f"{HAS_PARENT} AND n_related > 0"
    return with_record_count(related, parcels, "pid", "n_own").selectExpr(
        "aan",
        "pid",
        "rel_name",
        "related_pid",
        f"if({use_parent}, related_pid, pid) AS lookup_pid",
        f"if({use_parent}, n_related, n_own) AS n_lookup",
        "greatest(n_related, 1) AS copies",
    )


def pids_to_check(
    links: DataFrame, relations: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the distinct pids that links depend on. Units and infants map to their parent, even without a polygon."""
    pid_mapping = relations.selectExpr(
        "pid", f"if({HAS_PARENT}, related_pid, pid) AS named"
    ).distinct()
    joined = skew_safe_left_join(
        links.select("pid", *extra_cols).distinct(), pid_mapping, "pid"
    )
    return joined.selectExpr("coalesce(named, pid) AS pid", *extra_cols).distinct()


def with_parent_context(
    links: DataFrame,
    relations: DataFrame,
    accounts: DataFrame,
    parcels: DataFrame,
    master: DataFrame,
) -> DataFrame:
    """Return one row per link, relation, record of either parcel and account of the related parcel (``parent_aan``).

    Adds ``start_date``, ``in_fabric`` and ``parent_in_fabric``, which is null without a relation.

    A per-pid summary supplies placeholder rows for pids with no account or no relation. All joins can then be inner
    joins, where Spark can split skewed partitions on either side, and no input is planned twice.
    """
    relation_pids = relations.selectExpr(
        "stack(2, pid, 1, related_pid, NULL) AS (pid, relation)"
    )
    indicators = parcels.selectExpr("pid", "1 AS record"), accounts.selectExpr(
        "pid", "1 AS link"
    )
    pid_occurrences = union_all([*indicators, relation_pids, master])
    count_exprs = (
        "count(record) AS n_own",
        "count(link) AS n_links",
        "count(relation) AS n_relations",
    )
    pid_stats = materialize(
        aggregate(
            pid_occurrences, ["pid"], *count_exprs, "max(start_date) AS start_date"
        )
    )

    pid_accounts = union_all(
        [accounts.select("pid", "aan"), pid_stats.where("n_links = 0").select("pid")]
    )
    parents = skew_join(pid_accounts, pid_stats, "pid").selectExpr(
        "pid AS related_pid", "aan AS parent_aan", "n_own AS n_parent"
    )
    related = union_all(
        [
            skew_join(relations, parents, "related_pid"),
            pid_stats.where("n_relations = 0").select("pid"),
        ]
    )
    joined = skew_join(skew_join(links, pid_stats, "pid"), related, "pid")
    with_copies = joined.selectExpr(
        "aan",
        "pid",
        "start_date",
        "rel_name",
        "related_pid",
        "created_on",
        "n_own > 0 AS in_fabric",
        "n_parent > 0 AS parent_in_fabric",
        "parent_aan",
        "greatest(n_own, 1) * greatest(n_parent, 1) AS copies",
    )
    return repeat_rows(with_copies, "copies")
