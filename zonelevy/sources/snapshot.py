"""Create and load the season's snapshot of the parcel fabric.

The live fabric is edited daily, while a season takes weeks of runs and reruns. Every run reads the same dated
snapshot, so all layers are built from the same parcels. Snapshots are stored in Z-order; see ``fabric``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import Season
from zonelevy.sources.fabric import sort_by_z_order
from zonelevy.sources.store import Store


class Snapshot(NamedTuple):
    """A stored snapshot. ``parcels`` includes the layout columns, which ``Inputs`` uses but does not expose."""

    name: str
    parcels: DataFrame


def _record_name(season: Season) -> str:
    return f"snapshot_of_{season.tax_year}"


def get_recorded_snapshot(store: Store, season: Season) -> Snapshot | None:
    """Return the snapshot for the season's tax year, or ``None`` if none is recorded or its data is missing."""
    name = (store.latest(_record_name(season)) or {}).get("table")
    return (
        Snapshot(name, store.read(name, with_layout=True))
        if name and store.has(name)
        else None
    )


def open_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read parcels from a stored table such as ``<output>/Parcel_20260706``, or from a plain Parquet path."""
    folder, _, name = str(path).rstrip("/").rpartition("/")
    store = Store(spark, folder or ".")
    return store.read(name) if store.has(name) else spark.read.parquet(str(path))


def snapshot_version(store: Store, season: Season) -> list[str] | None:
    """Return the version of the snapshot recorded for the season's tax year, or ``None`` if there is none."""
    name = (store.latest(_record_name(season)) or {}).get("table")
    return store.version(name) if name and store.has(name) else None


def snapshot_name(season: Season) -> str:
    """Return the table name for a snapshot taken on the season's snapshot day."""
    return f"Parcel_{season.snapshot_day:%Y%m%d}"


def take_snapshot(live_parcels: DataFrame, store: Store, season: Season) -> Snapshot:
    """Write a dated snapshot of the live fabric, and record it for the tax year once the write completes."""
    sorted_df, layout = sort_by_z_order(live_parcels)
    store.write(snapshot_name(season), sorted_df, layout=layout)
    store.commit(_record_name(season), table=snapshot_name(season))
    return get_recorded_snapshot(store, season)


def get_or_create_snapshot(
    live_parcels: DataFrame, store: Store, season: Season
) -> Snapshot:
    """Return the recorded snapshot, creating one if none exists."""
    return get_recorded_snapshot(store, season) or take_snapshot(
        live_parcels, store, season
    )


def clear_snapshot_record(store: Store, season: Season) -> None:
    """Clear the snapshot record so that the next run takes a new snapshot of the live fabric."""
    store.commit(_record_name(season), table=None)
