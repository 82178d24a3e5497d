"""Register stored tables in the Spark catalog: permanently for downstream readers, or temporarily for bucketing.

Tables are always external, so catalog changes never delete data files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from zonelevy.functions.text import literal, quoted
from zonelevy.operators.buckets import Bucketed
from zonelevy.operators.keys import Keys
from zonelevy.operators.relational import aggregate
from zonelevy.sources.layout import Layout
from zonelevy.sources.store import Store, serialize_schema


def quote_table_name(table: str) -> str:
    """Quote a table name, optionally database-qualified, for use in SQL."""
    return ".".join(map(quoted, table.split(".")))


def default_store(spark: SparkSession, table: str) -> Store:
    """Return the default store for a catalog table's files, under its database location."""
    database, _, name = table.lower().rpartition(".")
    location = spark.catalog.getDatabase(
        quote_table_name(database or spark.catalog.currentDatabase())
    ).locationUri
    return Store(spark, location).folder(f"{name}.versions")


def register_table(
    store: Store, name: str, table: str, **properties: object
) -> DataFrame:
    """Point the catalog ``table`` at the latest version of the stored table ``name``, and return it.

    A single location update switches readers atomically, so they never see a missing or partially written table.
    The ``properties`` are set afterwards. An existing table is rejected unless it is external and has the same schema.
    """
    spark = store.spark
    metadata = store.latest(name)
    quoted_name = quote_table_name(table)
    (folder,) = metadata["data"]
    location_sql = f"LOCATION {literal(store.uri(folder))}"
    property_pairs = ", ".join(
        f"{literal(key)} = {literal(str(value))}" for key, value in properties.items()
    )
    properties_sql = f"TBLPROPERTIES ({property_pairs})" if property_pairs else ""
    if not spark.catalog.tableExists(quoted_name):
        spark.sql(
            f"CREATE TABLE {quoted_name} ({metadata['schema']}) USING parquet {location_sql} {properties_sql}"
        )
    elif (
        spark.catalog.getTable(quoted_name).tableType != "EXTERNAL"
        or serialize_schema(spark.table(quoted_name)) != metadata["schema"]
    ):
        raise ValueError(
            f"{table} exists, but is not an external table of {metadata['schema']}."
        )
    else:
        spark.sql(f"ALTER TABLE {quoted_name} SET {location_sql}")
        if properties_sql:
            spark.sql(f"ALTER TABLE {quoted_name} SET {properties_sql}")
    return read_served(spark, table)


def read_served(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a catalog table, in case this session has cached an earlier version."""
    spark.catalog.refreshTable(quote_table_name(table))
    return spark.table(quote_table_name(table))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Spark supports bucketing only for catalog tables."""
    temp_table = f"zonelevy_{uuid.uuid4().hex}"
    try:
        yield temp_table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def write_bucketed(
    store: Store,
    name: str,
    df: DataFrame,
    layout: Layout,
    n_buckets: int,
    max_rows_per_key: int,
    basis: object = None,
) -> None:
    """Overwrite a stored table, bucketed by the layout's first sort column. Hot keys are stored separately."""
    key = layout.sorted_by[0]
    folders = [store.new_folder(name)]
    hot_keys = Keys(
        aggregate(df, [key], "count(*) AS n")
        .where(f"n > {max_rows_per_key}")
        .select(key)
    )
    # Repartitioning and bucketing use the same hash function, so each task writes one bucket as one file.
    writer = (
        layout.writer(hot_keys.exclude(df, key).repartition(n_buckets, key))
        .bucketBy(n_buckets, key)
        .sortBy(key)
    )
    with _temporary_table_name(store.spark) as temp_table:
        writer.saveAsTable(temp_table, path=store.uri(folders[0]))
    if not hot_keys.is_empty:
        folders.append(store.new_folder(name))
        layout.writer(hot_keys.filter(df, key)).save(store.uri(folders[1]))
    store.commit(
        name,
        schema=serialize_schema(df),
        data=folders,
        basis=basis,
        buckets=[key, n_buckets],
    )


def read_bucketed(store: Store, name: str) -> Bucketed:
    """Read a table written by ``write_bucketed``."""
    spark, metadata = store.spark, store.latest(name)
    (key, n_buckets), (path, *hot_key_paths) = metadata["buckets"], map(
        store.uri, metadata["data"]
    )
    bucket_sql = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS"
    with _temporary_table_name(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({metadata['schema']}) USING parquet {bucket_sql} LOCATION {literal(path)}"
        )
        bucketed_df = spark.table(temp_table)
    hot_keys = Keys(
        spark.read.schema(metadata["schema"]).parquet(*hot_key_paths).select(key)
        if hot_key_paths
        else []
    )
    return Bucketed(store.read(name), bucketed_df, hot_keys)
