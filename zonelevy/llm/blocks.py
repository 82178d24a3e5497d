"""Partition documents into blocks of bounded size, for operators that make several passes over the same texts.

Within a query, the texts are shuffled once and every pass reuses that shuffle. Between passes, blocks exchange
packets with an equal number of groups, each of which owns one partition of a hash space.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from zonelevy.llm.frames import (
    Columns,
    arrow_schema,
    record_batch,
    require_integer_ids,
    row_key,
)
from zonelevy.llm.packets import ShuffleRouter, apply_per_address

# A task needs about 30 times the block size in memory. Larger blocks produce fewer, larger packets.
BLOCK_BYTES = 2**23
# Minimum block size when spreading a small input across the shuffle partitions.
_SMALL_BLOCK_BYTES = 2**18
# Used to size sketches; an inaccurate estimate affects performance but not results.
_BYTES_PER_WORD = 6


class DocumentBlocks:
    """Documents as rows of ``key``, ``text`` and any extra columns, partitioned evenly into ``count`` blocks.

    Rows are hash-partitioned on both id and text, so neither duplicate texts nor null ids cause skew.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, *extra_cols):
        require_integer_ids(docs)
        n_bytes = (
            docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 1
        )
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.count = max(
            math.ceil(n_bytes / block_bytes),
            min(n_partitions, n_bytes // _SMALL_BLOCK_BYTES),
        )
        self.likely_words = math.ceil(n_bytes / _BYTES_PER_WORD)
        self.routes = ShuffleRouter(self.count)
        keyed_df = docs.select(row_key(), "text", *extra_cols)
        self.rows = keyed_df.withColumn(
            "block", pmod(xxhash64("key"), lit(self.count)).cast("int")
        )

    def answer(
        self, packets: DataFrame, func: Callable[[int, pa.Table], Columns]
    ) -> DataFrame:
        """Apply ``func(group, packets)`` to the packets sent to each group and return the reply packets."""
        return apply_per_address(self.routes.deliver(packets), func)

    def read(
        self,
        func: Callable[..., Columns],
        schema: str | StructType,
        packets: DataFrame | None = None,
    ):
        """Apply ``func(block, documents)`` to each block, also passing the block's packets if ``packets`` is given.

        Documents are sorted by key with null ids last, so their order is deterministic across passes and retries.
        """
        output_schema = arrow_schema(schema)

        def process_block(key, docs, *received):
            sorted_docs = docs.sort_by(
                [(("key", "doc_id"), "ascending"), (("key", "text_hash"), "ascending")]
            )
            columns = {
                name: sorted_docs[name].combine_chunks()
                for name in sorted_docs.column_names
            }
            return pa.Table.from_batches(
                [record_batch(func(key[0].as_py(), columns, *received), output_schema)]
            )

        blocks = self.rows.groupBy("block")
        if packets is None:
            return blocks.applyInArrow(
                lambda key, docs: process_block(key, docs), schema
            )
        cogrouped = blocks.cogroup(self.routes.deliver(packets).groupBy("address"))
        return cogrouped.applyInArrow(
            lambda key, docs, received: process_block(key, docs, received), schema
        )
