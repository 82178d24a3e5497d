"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

1. Each block of documents builds a sketch of its word windows, and the sketches are merged.
2. Only windows that the sketch flags as possible duplicates are grouped exactly, by a 96-bit fingerprint. The sketch
   never underestimates, so no duplicate is missed. Each block emits a fingerprint once, with its earliest document, so
   even a passage that occurs in a third of the corpus costs only one entry per block.
3. Each block removes the windows that first occur in an earlier document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from zonelevy.llm.blocks import BLOCK_BYTES, DocumentBlocks
from zonelevy.llm.count_min import CountMinSketch
from zonelevy.llm.frames import Columns, unique_column_name
from zonelevy.llm.packets import PACKET_SCHEMA, decode_packets
from zonelevy.llm.ragged import Ragged, offsets_from_lengths
from zonelevy.llm.words import Words, hash_windows

_MAX_DOC_ID = 2**63 - 1


def _fingerprints(high: np.ndarray, low: np.ndarray) -> pa.Array:
    halves = np.stack([high.view(np.int64), low.view(np.int64)], axis=1)
    return pa.Array.from_buffers(
        pa.binary(16), len(high), [None, pa.py_buffer(halves.ravel())]
    )


class _Windows:
    """Sliding windows over a block, one per word, each with a fingerprint, a document id and a completeness flag."""

    def __init__(self, docs: Columns, length: int):
        self.words = Words.between_spaces(docs["text"])
        self.length = length
        self.high, self.whole = hash_windows(self.words.hashes(), range(length))
        self._ids = docs["key"].field("doc_id").fill_null(_MAX_DOC_ID).to_numpy()

    def low(self) -> np.ndarray:
        return hash_windows(self.words.hashes(seed=1), range(self.length))[0] >> 32

    def doc_ids(self) -> np.ndarray:
        return np.repeat(self._ids, np.diff(self.words.bounds))


def _first_occurrences(windows: _Windows, candidates: np.ndarray) -> list[np.ndarray]:
    """Return each distinct candidate's first position, fingerprint, doc id, and whether a later doc in the block has it."""
    high = windows.high[candidates]
    low = windows.low()[candidates]
    doc_ids = windows.doc_ids()[candidates]
    codes = _fingerprints(high, low).dictionary_encode().indices.to_numpy()
    # Documents are sorted by ascending id, and dictionary codes are assigned in order of first appearance.
    first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    in_later_doc = np.zeros(len(first_idx), bool)
    in_later_doc[codes[doc_ids > doc_ids[first_idx[codes]]]] = True
    return [
        candidates[first_idx],
        high[first_idx],
        low[first_idx],
        doc_ids[first_idx],
        in_later_doc,
    ]


def _resolve_owners(candidates: pa.Table) -> list[np.ndarray]:
    """Return the block, position and earliest doc id of each candidate that has duplicates to remove in its block."""
    blocks, positions, high, low, doc_ids, in_later_doc = decode_packets(candidates, 5)
    codes = _fingerprints(high, low).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(codes), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = (min_doc_ids[codes] < doc_ids) | (in_later_doc > 0)
    return [
        blocks[is_duplicate],
        positions[is_duplicate],
        min_doc_ids[codes[is_duplicate]],
    ]


def _removed_word_mask(windows: _Windows, packets: pa.Table) -> np.ndarray:
    """Return a mask of the words covered by a window that also occurs in an earlier document."""
    _, positions, min_doc_ids = decode_packets(packets, 2)
    fingerprints = _fingerprints(windows.high, windows.low())
    match_idx = (
        pc.index_in(fingerprints, fingerprints.take(positions))
        .fill_null(len(positions))
        .to_numpy()
    )
    is_duplicate = windows.whole & (
        np.append(min_doc_ids, _MAX_DOC_ID)[match_idx] < windows.doc_ids()
    )
    running_count = np.cumsum(is_duplicate)
    return (
        running_count
        > np.append(np.zeros(windows.length, np.int64), running_count)[
            : len(running_count)
        ]
    )


def _rebuild_texts(words: Words, removed: np.ndarray, single_spaces: bool) -> pa.Array:
    """Drop removed words and their trailing whitespace, or with ``single_spaces`` join the remaining words by a space."""
    if single_spaces:
        retained = words.per_text(np.arange(len(removed))).where(~removed)
        word_bytes = words.spellings().to_binary().cast(pa.binary())
        return pc.binary_join(
            retained.holding(word_bytes.take(retained.values)).to_lists(), b" "
        )
    text_ends = np.repeat(words.texts.bounds[1:], np.diff(words.bounds))
    span_ends = np.minimum(
        np.append(words.starts, len(words.texts.values))[1:], text_ends
    )
    toggles = np.zeros(len(words.texts.values) + 1, bool)
    toggles[words.starts[removed]] = True
    toggles[span_ends[removed]] ^= True
    lengths = (
        words.texts.lengths
        - words.per_text((span_ends - words.starts) * removed).sums()
    )
    return Ragged(
        words.texts.values[~np.logical_xor.accumulate(toggles)[:-1]],
        offsets_from_lengths(lengths),
    ).to_binary()


def find_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    single_spaces: bool = False,
    output: str = "unique",
    block_bytes: int = BLOCK_BYTES,
    counters_per_word: float = 4,
) -> DataFrame:
    """Add ``output.n_words``, ``output.n_removed`` and the deduplicated ``output.text`` to every row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of ``window`` consecutive
    words that also occur in an input document with a smaller ``doc_id``. The original spacing is preserved unless
    ``single_spaces`` is set, which joins the remaining words with one space.

    Null texts stay null and have no words. Texts shorter than a window keep all their words. Long texts are not
    truncated, and a task needs about 30 times a text's size in memory. Duplicates within a document or across rows
    with the same id are kept. Null ids are treated as one id that sorts last. Empty input gives empty output.
    ``block_bytes`` and ``counters_per_word`` trade memory against run time.
    """
    docs = docs.drop(output)
    blocks = DocumentBlocks(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest")),
        block_bytes,
        "rest",
    )
    sketch = CountMinSketch(blocks, ceiling=2, counters_per_word=counters_per_word)
    routes = blocks.routes
    n_groups = np.uint64(blocks.count)

    def get_window_hashes(block_docs: Columns) -> np.ndarray:
        windows = _Windows(block_docs, window)
        return windows.high[windows.whole]

    def emit_candidates(block: int, block_docs: Columns, counters: pa.Table) -> Columns:
        windows = _Windows(block_docs, window)
        valid = np.flatnonzero(windows.whole)
        positions, high, *rest = _first_occurrences(
            windows, valid[sketch.estimate(windows.high[valid], counters) > 1]
        )
        return routes.send(
            block, (high % n_groups).view(np.int64), positions, high, *rest
        )

    def deduplicate_block(_: int, block_docs: Columns, packets: pa.Table) -> Columns:
        windows = _Windows(block_docs, window)
        removed = _removed_word_mask(windows, packets)
        counts = {
            "n_words": np.diff(windows.words.bounds),
            "n_removed": windows.words.per_text(removed).sums(),
        }
        return {
            **block_docs,
            **counts,
            "kept": _rebuild_texts(windows.words, removed, single_spaces),
        }

    candidates = blocks.read(
        emit_candidates, PACKET_SCHEMA, sketch.count(blocks, get_window_hashes)
    )
    schema = StructType.fromDDL(
        "text string, kept binary, n_words long, n_removed long"
    )
    duplicates = blocks.answer(
        candidates, lambda group, packets: routes.send(group, *_resolve_owners(packets))
    )
    deduped = blocks.read(
        deduplicate_block, schema.add(blocks.rows.schema["rest"]), duplicates
    )
    deduped_text = when(col("text").isNotNull(), col("kept").cast("string")).alias(
        "text"
    )
    columns = [
        (col("text") if name.lower() == "text" else col("rest")[name]).alias(name)
        for name in docs.columns
    ]
    return deduped.select(
        *columns, struct("n_words", "n_removed", deduped_text).alias(output)
    )


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove duplicate passages from ``text`` and drop documents that lose all their words."""
    result_name = unique_column_name(docs, "unique")
    annotated = find_repeated_passages(docs, window, output=result_name)
    result = col(result_name)
    all_removed = (result["n_removed"] == result["n_words"]) & (result["n_words"] > 0)
    return (
        annotated.where(~all_removed)
        .withColumn("text", result["text"])
        .drop(result_name)
    )
