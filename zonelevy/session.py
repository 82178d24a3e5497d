"""Spark session configuration, and cluster-safe helpers for intermediate results and scratch storage."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 6

# A season generates more classes than the default codegen cache holds, so each later job would recompile them.
STARTUP_SETTINGS = {"spark.sql.codegen.cache.maxEntries": "2000"}

# Applied only where the cluster sets no value. Tile joins are CPU-heavy per byte, so split skewed partitions
# early and avoid coalescing small ones. Streams retain one state row per key indefinitely,
# so use RocksDB to keep that state off the heap.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. The settings affect performance only, not results."""
    spark = (builder or SparkSession.builder).config(map=STARTUP_SETTINGS).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="zonelevy-"))
        checkpoint_dir = sc.getCheckpointDir()
    return (
        f"{checkpoint_dir.rstrip('/')}/zonelevy-{sc.applicationId}/{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that downstream steps survive executor loss.

    Unlike an RDD checkpoint, Parquet is compressed and columnar, and gives the planner accurate size statistics. A
    checkpoint inherits size estimates, which would compound with every iteration of a loop.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_ordered(rows: DataFrame) -> DataFrame:
    """Checkpoint a sorted DataFrame to shared storage. Unlike a Parquet round trip, this preserves row order."""
    path = new_scratch_path(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps in a thread pool, since running short Spark jobs sequentially underuses the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
