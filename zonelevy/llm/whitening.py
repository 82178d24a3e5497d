"""Whiten embeddings with MLlib's distributed block matrices, so that their covariance becomes the identity.

Vectors are deduplicated, packed into indexed row blocks and centred. Multiplying the transpose of that matrix by
itself gives the scatter matrix, which is small enough for eigendecomposition on the driver. A second multiplication,
by the whitening matrix, projects every row.

MLlib partitions a multiplication by the block grid of its result. The scatter matrix of a plain tall matrix is a
single block, so one task would process all rows. The blocks are therefore laid out so that each result is a square
grid with one cell per partition.
"""

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    concat,
    desc,
    lit,
    lpad,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from zonelevy.llm.frames import (
    arrow_schema,
    join_results,
    materialize_and_release,
    record_batch,
)
from zonelevy.llm.ragged import Ragged
from zonelevy.operators.relational import aggregate
from zonelevy.session import materialize_ordered

# Target block and partition sizes in bytes. MLlib holds a partition's blocks in memory twice during multiplication.
BLOCK_BYTES, PARTITION_BYTES = 2**23, 2**26
# Components below this fraction of the largest variance are rounding error, which whitening would amplify into noise.
_MIN_VARIANCE = 1e-12
# Approximate limit on the number of matrices that one task, or the driver, sums in the tree reduction.
_FAN_IN = 16

_BLOCKS_SCHEMA = "number int, keys array<binary>, sums array<double>, cells binary"
_MATRIX_BLOCK_SCHEMA = (
    StructType()
    .add("place", StructType().add("row", "long").add("column", "long"))
    .add("matrix", MatrixUDT())
)


@dataclass(frozen=True)
class WhiteningModel:
    """The ``sums`` of ``n`` vectors and their principal ``components`` as columns, by descending ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to centred rows."""
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and all its elements are finite. A null element makes the NaN check null."""
    return (
        (array_max(vector) < math.inf)
        & (array_min(vector) > -math.inf)
        & ~array_contains(vector, math.nan)
    )


def vector_key(vector: Column) -> Column:
    """Return a 128-bit hash key for a finite vector, or null otherwise."""
    vector = vector.cast("array<double>")
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), vector)), 16, "0") for seed in range(2)
    )
    return when(is_finite(vector), unhex(concat(*hex_hashes))).alias("key")


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return Ragged(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]).to_lists()


def _rebatch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``length`` rows. The last table may be shorter."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        yield from (
            table.slice(start, length)
            for start in range(0, len(table) - length + 1, length)
        )
        remainder = table.slice(len(table) - len(table) % length).to_batches()
    if sum(map(len, remainder)):
        yield pa.Table.from_batches(remainder)


class VectorBlocks:
    """Distinct finite vectors of one dimension, checkpointed as indexed row blocks.

    The dimension defaults to the most common one. There are ``side`` squared partitions, and a block's index modulo
    that count is its partition ID, so indexing the blocks needs no extra pass.
    """

    def __init__(
        self, df: DataFrame, column: str = "embedding", width: int | None = None
    ):
        self._spark = df.sparkSession
        vectors = df.where(is_finite(df[column])).select(
            vector_key(df[column]), df[column].alias("vector")
        )
        widths = aggregate(vectors, ["size(vector) AS width"], "count(*) AS n")
        selected = (
            widths.orderBy(desc("n"), desc("width"))
            if width is None
            else widths.where(f"width = {width}")
        )
        self.width, max_rows = selected.first() or (width or 0, 0)
        if not max_rows:
            self._blocks = None
            return

        n_bytes = 8 * self.width * max_rows
        n_tasks = max(
            n_bytes / PARTITION_BYTES,
            min(self._spark.sparkContext.defaultParallelism, n_bytes / 2**18),
        )
        self.side = math.ceil(math.sqrt(n_tasks))
        # Each partition's last block is zero-padded. Using several blocks per partition keeps that overhead small.
        self.height = math.ceil(
            min(BLOCK_BYTES / 8 / self.width, max_rows / self.side**2 / 8)
        )
        deduped = (
            vectors.where(f"size(vector) = {self.width}")
            .dropDuplicates(["key"])
            .repartition(self.side**2, "key")
        )
        self._blocks = materialize_ordered(
            deduped.sortWithinPartitions("key").mapInArrow(
                self._packer(), _BLOCKS_SCHEMA
            )
        )
        self._n_blocks = self._blocks.selectExpr("max(number) + 1").first()[0]

    def fit(self, n_components: int | None = None) -> WhiteningModel:
        """Fit a whitening model with at most ``n_components``, using the population covariance (divisor ``n``)."""
        if self._blocks is None:
            return WhiteningModel(
                0, np.zeros(self.width), np.zeros((self.width, 0)), np.zeros(0), 0.0
            )
        *sums, n = _elementwise_sum(
            self._blocks.selectExpr("array_append(sums, double(size(keys))) AS values")
        )
        sums, n = np.array(sums), int(n)
        covariance = _sum_of_blocks(self.partial_scatters(sums / n)) / n

        variances, components = np.linalg.eigh(covariance)
        top_indices = np.flatnonzero(variances > max(_MIN_VARIANCE * variances[-1], 0))[
            ::-1
        ][:n_components]
        # The sign of an eigenvector is arbitrary, so make its largest-magnitude element positive.
        components *= np.sign(
            components[np.abs(components).argmax(axis=0), np.arange(self.width)]
        )
        return WhiteningModel(
            n,
            sums,
            components[:, top_indices],
            variances[top_indices],
            float(np.trace(covariance)),
        )

    def partial_scatters(self, mean: np.ndarray) -> BlockMatrix:
        """Return a grid of per-partition scatter matrices that sum to the full scatter matrix around ``mean``."""
        left = self._centred(mean, 1, f"number DIV {self.side} % {self.side}")
        return left.transpose().multiply(
            self._centred(mean, 1, f"number % {self.side}")
        )

    def project(self, model: WhiteningModel) -> DataFrame:
        """Apply the model and return each vector's ``vector_key`` and ``whitened`` values."""
        if self._blocks is None:
            return self._spark.createDataFrame([], "key binary, whitened array<double>")
        side, (width, n_components) = self.side, model.matrix.shape
        if not n_components:
            return self._blocks.selectExpr(
                "explode(keys) AS key", "CAST(array() AS array<double>) AS whitened"
            )

        # A block-diagonal matrix multiplies each column of blocks by its own copy of the whitening matrix.
        weights = DenseMatrix(width, n_components, model.matrix.ravel("F"))
        diagonal_blocks = self._spark.sparkContext.parallelize(range(side), side).map(
            lambda i: ((i, i), weights)
        )
        diagonal = BlockMatrix(
            diagonal_blocks, width, n_components, side * width, side * n_components
        )
        product = self._centred(model.mean, side, f"number % {side}").multiply(diagonal)

        projected = _block_values(self._spark, product).selectExpr(
            f"row * {side} + column AS number", "values"
        )
        keyed = projected.join(
            self._blocks.select("number", "keys").hint("merge"), "number"
        )
        exploded = keyed.selectExpr("values", "posexplode(keys) AS (row, key)")
        whitened_expr = (
            f"slice(values, row * {n_components} + 1, {n_components}) AS whitened"
        )
        return materialize_and_release(exploded.selectExpr("key", whitened_expr))

    def _packer(self):
        width = self.width
        height = self.height
        n_partitions = self.side**2
        schema = arrow_schema(_BLOCKS_SCHEMA)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index, table in enumerate(_rebatch(batches, height)):
                vectors = (
                    table["vector"]
                    .combine_chunks()
                    .flatten()
                    .to_numpy()
                    .astype(np.float64)
                    .reshape(-1, width)
                )
                keys = pa.ListArray.from_arrays(
                    [0, len(table)], table["key"].combine_chunks()
                )
                block = {
                    "keys": keys,
                    "sums": _to_list_array(vectors.sum(axis=0, keepdims=True)),
                    "cells": [vectors.tobytes()],
                }
                yield record_batch(
                    block
                    | {
                        "number": [
                            index * n_partitions + TaskContext.get().partitionId()
                        ]
                    },
                    schema,
                )

        return pack_blocks

    def _centred(
        self, mean: np.ndarray, blocks_per_row: int, column_expr: str
    ) -> BlockMatrix:
        """Build the mean-centred block matrix. ``column_expr`` maps a block's ``number`` to its column index."""
        height = self.height
        width = self.width
        schema = arrow_schema(_MATRIX_BLOCK_SCHEMA)
        null_indices = pa.nulls(1, pa.list_(pa.int32()))

        def centre_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                centred = (
                    np.frombuffer(block["cells"][0].as_buffer()).reshape(-1, width)
                    - mean
                )
                values = np.pad(centred, ((0, height - len(centred)), (0, 0))).reshape(
                    1, -1, order="F"
                )
                # Dense MatrixUDT fields: type, shape, null sparse indices, column-major values, isTransposed.
                dense_fields = [
                    [1],
                    [height],
                    [width],
                    null_indices,
                    null_indices,
                    _to_list_array(values),
                    [False],
                ]
                matrix = pa.StructArray.from_arrays(
                    dense_fields, MatrixUDT.sqlType().names
                )
                yield record_batch({"place": block["place"], "matrix": matrix}, schema)

        index_expr = f"struct(number DIV {blocks_per_row} AS row, bigint({column_expr}) AS column) AS place"
        matrices = self._blocks.selectExpr(index_expr, "cells").mapInArrow(
            centre_blocks, _MATRIX_BLOCK_SCHEMA
        )
        shape = height * math.ceil(self._n_blocks / blocks_per_row), width * self.side
        # The constructor makes the same call for an RDD, but first converts every value to a Python object.
        return BlockMatrix(
            callMLlibFunc("createBlockMatrix", matrices, height, width, *shape),
            height,
            width,
        )


def _sum_of_blocks(matrix: BlockMatrix) -> np.ndarray:
    """Sum blocks of the same shape using a tree reduction."""
    blocks = matrix.blocks.map(lambda block: block[1].toArray())
    return blocks.treeReduce(
        np.add, depth=max(math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN)), 1)
    )


def _block_values(spark: SparkSession, matrix: BlockMatrix) -> DataFrame:
    """Return each block's ``row`` and ``column`` indices and its ``values`` in row-major order."""
    blocks = matrix.blocks.map(
        lambda block: (*block[0], array("d", block[1].toArray().tobytes()))
    )
    # Skip schema verification, which would call a Python function for every value.
    return spark.createDataFrame(
        blocks, "row int, column int, values array<double>", verifySchema=False
    )


def _elementwise_sum(df: DataFrame) -> np.ndarray:
    """Return the element-wise sum of the equal-length arrays in ``values``."""
    elements = df.selectExpr("posexplode(values) AS (place, value)")
    return (
        aggregate(elements, ["place"], "sum(value) AS value")
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )


def fit_whitening(
    df: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on the distinct vectors in a column.

    Ignores vectors that are null or empty, contain null or non-finite elements, or are not of the most common dimension.
    Zero-variance components are dropped, so fewer than two distinct vectors yield no components.
    """
    return VectorBlocks(df, column).fit(n_components)


def with_whitened(
    df: DataFrame, projected: DataFrame, column: str, output: str
) -> DataFrame:
    """Join the result of ``VectorBlocks.project`` to each row as ``output``, which is null for unmatched vectors."""
    return join_results(df, vector_key(col(column)), projected, output).withColumn(
        output, col(output)["whitened"]
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add ``output``: each vector centred, projected onto the components and scaled to unit variance along each.

    The result is null for vectors that are null, non-finite or of the wrong dimension. Duplicate rows get the same
    result, other columns may have any name or type, and empty input gives empty output. Components with equal
    variances have arbitrary directions.
    """
    return with_whitened(
        df, VectorBlocks(df, column, len(model.sums)).project(model), column, output
    )
