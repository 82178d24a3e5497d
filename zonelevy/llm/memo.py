"""Memoize per-word computations across batches."""

from collections.abc import Callable

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from zonelevy.llm.ragged import Ragged
from zonelevy.llm.words import hash_to_buckets, hash_spans

_SLOT_BITS = 23


def remembering(
    work: Callable[[Ragged], Ragged], most_bytes: int = 2**24
) -> Callable[[Ragged], Ragged]:
    """Memoize ``work``, which maps words to result rows, so that it only receives distinct, uncached words.

    The cache stops growing once its keys reach ``most_bytes``; frequent words tend to be cached early. The cache is
    direct-mapped: each word hashes to a single slot, and a hit is confirmed by comparing the full key.
    """
    hash_table = cached_words = cached_results = None

    def look_up(words: Ragged) -> Ragged:
        nonlocal hash_table, cached_words, cached_results
        words, inverse = words.distinct()
        if hash_table is None:
            # Unused slots point to the empty word at index 0.
            hash_table, cached_words = np.zeros(
                2**_SLOT_BITS, np.int32
            ), Ragged.of_lists([()], words.values.dtype)
            cached_results = work(cached_words)
        slots = hash_to_buckets(
            hash_spans(words.values, words.bounds[:-1], words.lengths), _SLOT_BITS
        )
        row_idx = hash_table[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(cached_words.to_binary().take(row_idx), words.to_binary())
        ).to_numpy()
        row_idx[misses] = len(cached_words) + np.arange(len(misses))
        results = cached_results.followed_by(work(words.take(misses)))
        if cached_words.values.nbytes < most_bytes:
            cached_words, cached_results = (
                cached_words.followed_by(words.take(misses)),
                results,
            )
            to_insert = misses[hash_table[slots[misses]] == 0]
            hash_table[slots[to_insert]] = row_idx[to_insert]
        return results.take(row_idx).take(inverse)

    return look_up


def cache_per_worker(spark: SparkSession, factory: Callable[[], Callable]) -> Callable:
    """Lazily build a function with ``factory`` once per Python worker, and reuse it across its tasks in a stage."""
    cache = spark.sparkContext.broadcast([])

    def wrapper(*args):
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0](*args)

    return wrapper
