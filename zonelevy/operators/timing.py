"""Track how long new parcels have an account but no polygon, during which they cannot be billed from an overlay."""

from pyspark.sql import DataFrame

from zonelevy.operators.relational import aggregate

IS_LINK = "op <> 'delete' AND trim(aan) <> ''"
MAX_POLYGON_LAG_DAYS = 60


def first_events(account_edits: DataFrame, parcel_edits: DataFrame) -> DataFrame:
    """Return when each ``pid`` was first linked to an account and first drawn. Inputs may be batch or streaming."""
    null_timestamp = "CAST(NULL AS timestamp_ntz)"
    linked = account_edits.where(IS_LINK).selectExpr(
        "pid", "edited_at AS linked_at", f"{null_timestamp} AS drawn_at"
    )
    drawn = parcel_edits.where("op <> 'delete'").selectExpr(
        "pid", f"{null_timestamp} AS linked_at", "edited_at AS drawn_at"
    )
    return aggregate(
        linked.union(drawn),
        ["pid"],
        "min(linked_at) AS linked_at",
        "min(drawn_at) AS drawn_at",
    )


def timing_gaps(events: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return the ``first_events`` of linked pids missing from the parcel fabric, adding a ``status`` column."""
    status_expr = f"""CASE WHEN drawn_at IS NULL THEN 'WAITING'
                      WHEN drawn_at <= linked_at THEN 'NO_GAP'
                      WHEN drawn_at <= linked_at + INTERVAL {MAX_POLYGON_LAG_DAYS} DAYS THEN 'CLOSED'
                      ELSE 'CLOSED_LATE' END AS status"""
    unmapped = events.where("linked_at IS NOT NULL").join(
        parcels.select("pid").distinct(), "pid", "anti"
    )
    return unmapped.selectExpr("*", status_expr)
