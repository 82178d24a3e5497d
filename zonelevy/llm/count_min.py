"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) of a corpus, never collected on one machine.

Distinguishing unique keys from duplicates takes several counters per key, so the sketch grows with the corpus and
cannot be broadcast. Its counters are partitioned into as many slices as there are blocks. Each block sketches its own
keys and sends its nonzero counters to their slices. Each slice sums the counts and returns to each block those of its
counters that total at least two. A hot key present in every document costs one counter per block and sketch row, the
same as any other key.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from zonelevy.llm.blocks import DocumentBlocks
from zonelevy.llm.frames import Columns
from zonelevy.llm.packets import PACKET_SCHEMA, decode_packets
from zonelevy.llm.words import mix64


class CountMinSketch:
    """Frequency estimates for 64-bit keys. Estimates are capped at ``ceiling`` but otherwise never undercount.

    With the default dimensions, about 5% of unique keys are falsely reported as duplicates.
    """

    def __init__(
        self,
        blocks: DocumentBlocks,
        ceiling: int,
        depth: int = 2,
        counters_per_word: float = 4,
    ):
        self.ceiling = ceiling
        self.depth = depth
        self.routes = blocks.routes
        self.width = max(1, int(blocks.likely_words * counters_per_word))
        self.slice_width = -(-depth * self.width // blocks.count)

    def count(
        self, blocks: DocumentBlocks, extract_keys: Callable[[Columns], np.ndarray]
    ) -> DataFrame:
        """Sketch each block's keys and merge the sketches, returning the packets that ``estimate`` reads."""
        sketches_df = blocks.read(
            lambda block_id, docs: self._sketch(block_id, extract_keys(docs)),
            PACKET_SCHEMA,
        )
        return blocks.answer(sketches_df, self._merge)

    def estimate(self, keys: np.ndarray, packets: pa.Table) -> np.ndarray:
        """Estimate the frequencies of keys that a block sketched, using that block's reply packets."""
        _, cells, counts = decode_packets(packets, 2)
        # Counters that were not returned resolve to index -1, which holds the default count of 1.
        cells = pd.Index(cells)
        counts = np.append(counts, 1)
        estimates = np.full(len(keys), self.ceiling)
        for row in range(self.depth):
            candidates = np.flatnonzero(estimates > 1)
            indices = cells.get_indexer(self._cells(keys[candidates], row))
            estimates[candidates] = np.minimum(estimates[candidates], counts[indices])
        return estimates

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        return (mix64(keys + np.uint64(row)) % np.uint64(self.width)).view(
            np.int64
        ) + row * self.width

    def _sketch(self, block_id: int, keys: np.ndarray) -> Columns:
        hashed_cells = np.concatenate(
            [self._cells(keys, row) for row in range(self.depth)]
        )
        cells, counts = np.unique(hashed_cells, return_counts=True)
        return self.routes.send(
            block_id, cells // self.slice_width, cells, counts.clip(0, self.ceiling)
        )

    def _merge(self, slice_id: int, packets: pa.Table) -> Columns:
        block_ids, cells, counts = decode_packets(packets, 2)
        offsets = cells - slice_id * self.slice_width
        totals = np.bincount(offsets, counts)[offsets].astype(np.int64)
        repeated = np.flatnonzero(totals > 1)
        return self.routes.send(
            slice_id,
            block_ids[repeated],
            cells[repeated],
            totals[repeated].clip(0, self.ceiling),
        )
