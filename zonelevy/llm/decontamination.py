"""Detect benchmark contamination in training text with spaced-seed hashing, which tolerates word substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes the words under a fixed mask and ignores those at its gaps. The masks
are chosen together so that every window within the substitution limit keeps one seed intact (Kucherov, Noé and
Roytberg, 2005). Document and benchmark seeds are joined, and each hit is verified against its context words.

A size-capped Bloom filter drops nearly all training seeds before the join. A benchmark that exceeds its capacity
only raises the false positive rate.

A seed shared by many items, such as part of a template, would join them all to every text containing that template.
Each such *hot* seed is replaced by extended seeds, one per combination of extra words that would complete an overlap.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest

from zonelevy.llm.frames import (
    ROW_KEY_TYPE,
    join_results,
    map_texts,
    require_integer_ids,
    row_key,
    unique_column_name,
    valid_text,
)
from zonelevy.llm.ragged import Ragged
from zonelevy.llm.words import Words, alphanumeric, hash_windows, mix64
from zonelevy.operators.relational import aggregate
from zonelevy.session import materialize

# The Bloom filter has 2 ** 14 to 2 ** 22 64-bit slots (32 MB at most). Each shift of a seed selects a bit in its slot.
_FILTER_BITS = range(14, 23)
_FILTER_SHIFTS = (0, 6, 12, 18)
# Broadcast up to this many contaminated documents to avoid shuffling the text of the clean ones.
MAX_BROADCAST_LEAKS = 500_000
# A seed is hot if it occurs in more than this many distinct contexts in the benchmark.
MOST_SURROUNDINGS = 32
# At least one of these masks tolerates any single substitution in eight words, the minimum item length that allows one.
_SHORT_MASKS, _SHORT_WINDOW = ("###-###", "#-###-##", "##-###-#"), 8

log = logging.getLogger(__name__)
Test = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ or are missing at an end.

    Shorter items must match in full, with one substitution allowed if they have at least eight words. Items with fewer
    than ``shortest_item`` words would match too many clean texts and are skipped; see ``find_skipped_items``. In a
    mask, ``#`` marks a hashed word. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 4
    masks: tuple[str, ...] = ("####-###", "###-##--##", "##-#--#-###")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets(self.full_length)
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"These masks miss a window with substitutions at {substituted}."
                )
        if not 0 < self.shortest_item <= self.full_length:
            raise ValueError(
                f"The shortest item must have 1 to {self.full_length} words."
            )

    @property
    def full_length(self) -> int:
        """The cap on item length: items with at least this many words are all matched the same way."""
        return self.window - self.substitutions + 1

    def needed(self, length: int) -> int:
        """Return the number of matching words required for an item of this length."""
        return length - (
            length == self.full_length
            or length >= _SHORT_WINDOW
            and self.substitutions > 0
        )

    def offsets(self, length: int) -> list[list[int]]:
        """Return the offsets of the hashed words in each mask for items of this length."""
        short_masks = _SHORT_MASKS if self.needed(length) < length else ["#" * length]
        masks = self.masks if length == self.full_length else short_masks
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in masks
        ]

    def completions(self, length: int, offsets: list[int]) -> Iterator[tuple[int, ...]]:
        """Yield each combination of extra offsets that, if matched, extends a seed to a full overlap."""
        span = self.window if length == self.full_length else length
        unused_offsets = [
            offset for offset in range(-self.lead, self.window) if offset not in offsets
        ]
        for extra_offsets in combinations(
            unused_offsets, self.needed(length) - len(offsets)
        ):
            if max((*offsets, *extra_offsets)) - min((0, *extra_offsets)) < span:
                yield extra_offsets

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed in the same window."""
        return self.window - min(map(len, self.masks))


def _hash_words(batch: pa.RecordBatch) -> Ragged:
    return Words.of_kinds(batch["text"], alphanumeric).hashes()


def _context_windows(
    words: Ragged, positions: np.ndarray, rule: OverlapRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's text index, its context word hashes, and a mask of those outside that text."""
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    windows = positions[:, None] + np.arange(-rule.lead, rule.window)
    out_of_bounds = (windows < words.bounds[text_indices, None]) | (
        windows >= words.bounds[text_indices + 1, None]
    )
    return text_indices, words.values.take(windows, mode="clip"), out_of_bounds


def _seeds_for_length(
    words: Ragged,
    length: int,
    rule: OverlapRule,
    is_hot: Test | None,
    seed_filter: Test | None,
) -> Iterator:
    """Yield seed positions, seed hashes and a mask of ignored context words for items of the given length.

    An extended seed is already a full overlap, so it ignores all other words and items sharing it are deduplicated.
    """
    context_offsets = np.arange(-rule.lead, rule.window)
    for mask_index, offsets in enumerate(rule.offsets(length)):
        hashes, is_valid = hash_windows(words, offsets)
        hashes += np.uint64((length << 8 | mask_index) << 24)
        if is_hot and len(hot_positions := np.flatnonzero(is_valid & is_hot(hashes))):
            is_valid[hot_positions] = False
            _, context, out_of_bounds = _context_windows(words, hot_positions, rule)
            terms = mix64(context + np.arange(context.shape[1], dtype=np.uint64))
            for extra_offsets in rule.completions(length, offsets):
                columns = [rule.lead + offset for offset in extra_offsets]
                extended_hashes = mix64(
                    hashes[hot_positions] + terms[:, columns].sum(axis=1)
                )
                keep = ~out_of_bounds[:, columns].any(axis=1) & (
                    seed_filter(extended_hashes) if seed_filter else True
                )
                yield hot_positions[keep], extended_hashes[keep], ~np.isin(
                    context_offsets, (*offsets, *extra_offsets)
                )
        positions = np.flatnonzero(
            is_valid & seed_filter(hashes) if seed_filter else is_valid
        )
        yield positions, hashes[positions], np.zeros(len(context_offsets), bool)


def _extract_seeds(
    df: DataFrame,
    id_column_ddl: str,
    rule: OverlapRule,
    lengths: Sequence[int] | None = None,
    is_hot: Test | None = None,
    seed_filter: Test | None = None,
) -> DataFrame:
    """Return one row per seed, with the column declared by ``id_column_ddl`` and context word hashes in ``around``.

    Documents get seeds for every item length in ``lengths``; benchmark items only get seeds for their own length.
    """
    id_column = id_column_ddl.split()[0]

    def hash_seeds(batch: pa.RecordBatch) -> dict:
        words, chunks = _hash_words(batch), []
        for length in lengths or range(rule.shortest_item, rule.full_length + 1):
            matches_length = (
                None
                if lengths
                else np.repeat(
                    words.lengths.clip(0, rule.full_length) == length, words.lengths
                )
            )
            for positions, hashes, is_ignored in _seeds_for_length(
                words, length, rule, is_hot, seed_filter
            ):
                if matches_length is not None:
                    positions, hashes = (
                        positions[matches_length[positions]],
                        hashes[matches_length[positions]],
                    )
                metadata = (
                    np.repeat([value], len(positions), axis=0)
                    for value in (is_ignored, length, rule.needed(length))
                )
                chunks.append((positions, hashes, *metadata))
        positions, seeds, is_ignored, item_lengths, min_matches = map(
            np.concatenate, zip(*chunks)
        )
        text_indices, context, out_of_bounds = _context_windows(words, positions, rule)
        masked_context = pa.array(
            context.astype(np.int32).ravel(), mask=(out_of_bounds | is_ignored).ravel()
        )
        return {
            id_column: batch[id_column].take(text_indices),
            "length": item_lengths,
            "needed": min_matches,
            "place": positions - words.bounds[text_indices],
            "seed": seeds.view(np.int64),
            "around": pa.FixedSizeListArray.from_arrays(
                masked_context, context.shape[1]
            ),
        }

    return map_texts(
        df,
        hash_seeds,
        f"{id_column_ddl}, length int, needed int, place int, seed long, around array<int>",
    )


def _build_bloom_filter(seeds: DataFrame) -> Test:
    """Build a Bloom filter over the seeds and return its membership test, which may give a few false positives."""
    bits = min(max((2 * seeds.count()).bit_length(), _FILTER_BITS[0]), _FILTER_BITS[-1])
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    slots = aggregate(
        seeds,
        [f"shiftrightunsigned(seed, {64 - bits}) AS slot"],
        f"bit_or({bitmask_expr}) AS marks",
    ).toArrow()
    table = np.zeros(2**bits, np.uint64)
    table[slots["slot"].to_numpy()] = slots["marks"].to_numpy().view(np.uint64)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bitmasks = table[(hashes >> (64 - bits)).view(np.int64)]
        candidates = np.flatnonzero(bitmasks)
        for shift in _FILTER_SHIFTS:
            candidates = candidates[
                (bitmasks[candidates] >> (hashes[candidates] >> shift & 63)) & 1 > 0
            ]
        is_candidate = np.zeros(len(hashes), bool)
        is_candidate[candidates] = True
        return is_candidate

    return might_contain


def find_skipped_items(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the ``item_id``, ``text`` and ``n_words`` of items that have words but are too short to match."""

    def count_words(batch: pa.RecordBatch) -> dict:
        return {
            "item_id": batch["item_id"],
            "text": batch["text"],
            "n_words": _hash_words(batch).lengths,
        }

    items = benchmark.select(col("item_id").cast("long"), valid_text())
    word_counts = map_texts(
        items, count_words, "item_id long, text string, n_words int"
    )
    return word_counts.where(f"n_words > 0 AND n_words < {rule.shortest_item}")


def find_seed_hits(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Join each document seed to every distinct benchmark context (``expected``) for that seed.

    Items with the same context are deduplicated, keeping the lowest ``item_id``.
    """
    require_integer_ids(docs)
    items = benchmark.select(col("item_id").cast("long"), valid_text())

    def deduplicate_seeds(seeds: DataFrame) -> DataFrame:
        group_keys = ["seed", "around AS expected", "length", "needed"]
        return materialize(aggregate(seeds, group_keys, "min(item_id) AS item_id"))

    item_seeds = deduplicate_seeds(_extract_seeds(items, "item_id long", rule))
    is_hot = None
    flagged_seeds = aggregate(
        item_seeds, ["length", "seed"], f"count(*) > {MOST_SURROUNDINGS} AS is_hot"
    )
    has_hot_seeds = dict(
        aggregate(flagged_seeds, ["length"], "bool_or(is_hot)").collect()
    )
    if any(has_hot_seeds.values()):
        is_hot = _build_bloom_filter(flagged_seeds.where("is_hot"))
        item_seeds = deduplicate_seeds(
            _extract_seeds(items, "item_id long", rule, is_hot=is_hot)
        )
    lengths = sorted(has_hot_seeds) or [rule.full_length]
    texts = docs.select(row_key(), valid_text())
    candidate_seeds = _extract_seeds(
        texts,
        f"key {ROW_KEY_TYPE}",
        rule,
        lengths,
        is_hot,
        _build_bloom_filter(item_seeds),
    )
    return candidate_seeds.drop("length", "needed").join(item_seeds, "seed")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return document spans that overlap a benchmark item: ``key``, ``first_word``, ``last_word`` and ``item_id``.

    Word positions are zero-based, and spans may overlap each other. Logs a warning if any items are skipped.
    """
    if n_skipped := find_skipped_items(benchmark, rule).count():
        log.warning(
            "%d benchmark items have fewer than %d words and are left out.",
            n_skipped,
            rule.shortest_item,
        )
    matches_expr = f"filter(sequence(0, {rule.lead + rule.window - 1}), i -> around[i] = expected[i]) AS agreeing"
    runs_expr = "transform(agreeing, (i, n) -> named_struct('first', i, 'last', get(agreeing, n + needed - 1)))"
    valid_runs_expr = (
        f"filter({runs_expr}, run -> run.last - run.first < {rule.window}) AS runs"
    )
    span_expr = "named_struct('first_word', origin + runs[0].first, 'last_word', origin + element_at(runs, -1).last)"
    # Use a generator to drop rows: a filter would be pushed down into the join, duplicating all these expressions.
    verified = (
        find_seed_hits(docs, benchmark, rule)
        .selectExpr(
            "key", "item_id", f"place - {rule.lead} AS origin", "needed", matches_expr
        )
        .selectExpr("key", "item_id", "origin", valid_runs_expr)
        .selectExpr(
            "key", "item_id", f"inline(if(size(runs) > 0, array({span_expr}), NULL))"
        )
    )
    return aggregate(
        verified, ["key", "first_word", "last_word"], "min(item_id) AS item_id"
    )


def _aggregate_by_document(leaks: DataFrame) -> DataFrame:
    """Materialize ``leaks`` (one small row per contaminated document) and add a broadcast hint if it is small enough."""
    leaks = materialize(leaks)
    return broadcast(leaks) if leaks.count() <= MAX_BROADCAST_LEAKS else leaks


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    output: str = "leak",
) -> DataFrame:
    """Add an ``output`` column: null for clean rows, else ``n_words`` in overlaps, ``first_word`` and ``item_id``.

    ``benchmark`` has an integer ``item_id`` and a ``text``; the lowest matching id is reported. Words are lowercased
    alphanumeric runs, so matching ignores case, punctuation and spacing. Null, empty and wordless texts never match
    on either side, and long texts are not truncated. Null ids are treated like any other id, duplicate rows get the
    same result, and an empty benchmark leaves all documents clean.
    """
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("first_word", "last_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_counted_word = greatest(
        F.max("last_word").over(preceding_rows), col("first_word") - 1
    )
    overlaps = find_overlaps(docs, benchmark, rule).withColumn(
        "new_words", col("last_word") - last_counted_word
    )
    agg_exprs = (
        "sum(greatest(new_words, 0)) AS n_words",
        "min(first_word) AS first_word",
        "min(item_id) AS item_id",
    )
    return join_results(
        docs,
        row_key(),
        _aggregate_by_document(aggregate(overlaps, ["key"], *agg_exprs)),
        output,
    )


def _find_residual_overlaps(
    docs: DataFrame, uncut: DataFrame, overlaps: DataFrame, n_words: int
) -> DataFrame:
    """Return the ``key`` of documents that retain ``n_words`` consecutive words of an overlap in their uncut text."""
    candidate_ids = _aggregate_by_document(overlaps.select("key.doc_id").distinct())

    def hash_phrases(batch: pa.RecordBatch) -> dict:
        words = _hash_words(batch)
        hashes, is_valid = hash_windows(words, range(n_words))
        return {
            "key": batch["key"],
            "phrases": words.holding(hashes.view(np.int64)).where(is_valid).to_lists(),
        }

    def extract_phrases(df: DataFrame) -> DataFrame:
        texts = df.join(candidate_ids, "doc_id", "semi").select(row_key(), valid_text())
        hashed = map_texts(
            texts, hash_phrases, f"key {ROW_KEY_TYPE}, phrases array<long>"
        )
        return hashed.selectExpr(
            "key", "key.doc_id", "posexplode(phrases) AS (place, phrase)"
        )

    positions = overlaps.selectExpr(
        "key", f"explode(sequence(first_word, last_word - {n_words - 1})) AS place"
    ).distinct()
    leaked_phrases = (
        extract_phrases(uncut)
        .join(positions, ["key", "place"], "semi")
        .select("doc_id", "phrase")
        .distinct()
    )
    return (
        extract_phrases(docs)
        .join(leaked_phrases, ["doc_id", "phrase"], "semi")
        .select("key")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Drop documents that overlap a benchmark item and return the rest unchanged.

    Removing passages from a text can delete an item's question but leave its answer. If the original texts are passed
    as ``uncut``, a document is also dropped when the original with the same id overlapped an item and
    ``shortest_item`` consecutive words of that overlap remain.
    """
    texts = docs.select("doc_id", "text")
    if uncut is None:
        keys = find_overlaps(texts, benchmark, rule).select("key")
    else:
        uncut = uncut.select("doc_id", "text")
        overlaps = materialize(find_overlaps(texts.union(uncut), benchmark, rule))
        keys = overlaps.select("key").union(
            _find_residual_overlaps(texts, uncut, overlaps, rule.shortest_item)
        )
    join_key = unique_column_name(docs, "key")
    return (
        docs.withColumn(join_key, row_key())
        .join(_aggregate_by_document(keys.distinct().toDF(join_key)), join_key, "anti")
        .drop(join_key)
    )
