"""Shared DataFrame utilities for the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from zonelevy.operators.relational import skew_join
from zonelevy.session import materialize

# Approximate bytes of text per Python batch, regardless of Spark's batch size. Individual texts are never split.
BATCH_BYTES = 2**21

Columns = Mapping[str, np.ndarray | pa.Array | list]


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named arrays or lists, casting them to ``schema``."""

    def to_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _slice_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // batch_bytes)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by the Unicode replacement character."""
    return make_valid_utf8("text").alias("text")


def make_text_udf(
    func: Callable[[pa.Array], Columns], schema: str, batch_bytes: int = BATCH_BYTES
) -> Callable:
    """Create an Arrow UDF that maps strings or binaries to structs by calling ``func`` on size-limited batches."""
    output_schema = arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = (
            record_batch(func(texts[chunk]), output_schema)
            for chunk in _slice_by_bytes(texts, batch_bytes)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    apply.__name__ = func.__name__
    return arrow_udf(apply, StructType.fromDDL(schema))


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map ``func`` over record batches, limiting the amount of ``text`` in each batch."""
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_by_bytes(batch["text"], BATCH_BYTES):
                yield record_batch(func(batch[chunk]), output_schema)

    apply.__name__ = func.__name__
    return rows.mapInArrow(apply, schema)


def aggregate_counts(
    rows: DataFrame, update: Callable[[pa.RecordBatch, np.ndarray], None], *shape: int
) -> np.ndarray:
    """Accumulate a fixed-shape array of counts by calling ``update`` on each batch. Requires a ``text`` column.

    Each task fills a local array and Spark sums them element-wise, so the driver collects a single array regardless of
    the number of tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for chunk in _slice_by_bytes(batch["text"], BATCH_BYTES):
                update(batch[chunk], counts)
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "n": counts.ravel()[indices]})

    sums = (
        rows.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.ravel()[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return totals


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete upstream shuffle files without waiting for Spark's next garbage collection."""
    conf = rows.sparkSession.conf
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = conf.get(conf_key)
    conf.set(conf_key, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(conf_key, previous_value)


def deterministic_uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys and seed to a uniform value in the open interval (0, 1) that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / 2.0**52


def join_sampled_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample up to ``max_labels`` rows of ``labels`` and join them to the document ``text`` on ``doc_id``.

    The limit allows the labels to be broadcast, which avoids shuffling the text.
    """
    sample_key = deterministic_uniform("doc_id", seed=1)
    candidates = labels.where(
        sample_key < (2 * max_labels + 100) / max(labels.count(), 1)
    )
    sample = candidates.orderBy(sample_key, *labels.columns).limit(max_labels)
    return docs.select("doc_id", valid_text()).join(broadcast(sample), "doc_id")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def require_integer_ids(docs: DataFrame) -> None:
    """Fail fast unless ``doc_id`` is an integer column, since IDs are sorted and stored as numbers."""
    (field,) = docs.select("doc_id").schema
    if not isinstance(field.dataType, IntegralType):
        dtype = field.dataType.simpleString()
        raise TypeError(
            f"doc_id must be an integer, not {dtype}. Rename the column, and use its xxhash64 as doc_id."
        )


def row_key() -> Column:
    """Return a composite key that handles null or duplicate IDs. Rows with equal keys are the same document."""
    return struct("doc_id", xxhash64("text")).cast(ROW_KEY_TYPE).alias("key")


def join_results(
    rows: DataFrame, key: Column, results: DataFrame, output: str
) -> DataFrame:
    """Left join ``results`` (one row per ``key``) as the struct column ``output``, which is null for unmatched rows."""
    rows = rows.drop(output)
    join_key = unique_column_name(rows, f"{output.lower()}_key")
    lookup = results.select(
        col("key").alias(join_key), struct(*results.drop("key").columns).alias(output)
    )
    return rows.withColumn(join_key, key).join(lookup, join_key, "left").drop(join_key)


def with_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a zero-based row number within each ``group_by`` group, sorted by ``order_by``.

    A window function would process each group in a single task. Instead, range partitions are numbered in parallel and
    offset by a cumulative sum of their row counts. The partitions are materialized first so that a retry cannot break
    ties differently.
    """
    part_id, row_id, offset = (
        unique_column_name(rows, column) for column in ("part", "serial", "shift")
    )
    ranges = rows.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    ranges = materialize(
        ranges.withColumns(
            {part_id: spark_partition_id(), row_id: monotonically_increasing_id()}
        )
    )
    counts = ranges.groupBy(*group_by, part_id).agg(
        count("*").alias(offset), F.min(row_id).alias(row_id)
    )
    preceding_rows = F.sum(offset).over(
        Window.partitionBy(*group_by).orderBy(part_id)
    ) - col(offset)
    offsets = counts.select(
        *group_by, part_id, (preceding_rows - col(row_id)).alias(offset)
    )
    joined = skew_join(ranges, offsets, [*group_by, part_id])
    return joined.withColumn(name, col(row_id) + col(offset)).drop(
        part_id, row_id, offset
    )
