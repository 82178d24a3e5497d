import math
import random
import re
import struct
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_output
from zonelevy.llm.importance import fit_log_ratios, hashed_grams, resample


def get_ngram_hashes(text: str | None, bits: int) -> np.ndarray:
    return np.concatenate(
        [hashes.values for hashes in hashed_grams(pa.array([text], pa.string()), bits)]
    )


def test_log_ratios_match_smoothed_models(spark):
    target = ["Good text.", "good words", None]
    raw = ["Good text.", "good words", "$$$ junk", "", "junk junk"]
    dfs = (documents(spark, list(enumerate(texts))) for texts in (target, raw))
    target_counts, raw_counts = (
        sum(np.bincount(get_ngram_hashes(t, 4), minlength=16) for t in texts)
        for texts in (target, raw)
    )
    assert (target_counts.sum(), raw_counts.sum()) == (8, 14)
    raw_probs = (raw_counts + 1) / 30
    assert fit_log_ratios(*dfs, bits=4) == pytest.approx(
        np.log((target_counts + 16 * raw_probs) / 24 / raw_probs)
    )


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.zeros(2**20)
    log_ratios[get_ngram_hashes("heavy", 20)] = np.log(3)
    rows = [
        (doc_id, ["light", "heavy"][doc_id % 2], "en") for doc_id in range(8000)
    ] + EDGE_CASE_ROWS
    actual = collect_output(
        resample(documents(spark, rows), log_ratios, k=400), "importance"
    )
    assert len(actual) == len(rows)

    ranked = sorted(
        {(row[2]["rank"], -row[2]["priority"], row[2]["selected"]) for row in actual}
    )
    assert [rank for rank, _, _ in ranked] == list(range(len(rows) - 1))
    assert ranked == sorted(ranked, key=lambda row: row[1])
    assert [selected for _, _, selected in ranked] == [True] * 400 + [False] * (
        len(ranked) - 400
    )
    assert (
        270
        < sum(
            text == "heavy" and importance["selected"] for _, text, importance in actual
        )
        < 330
    )
    for _, text, importance in actual[:100] + [
        row for row in actual if row[1] not in ("light", "heavy")
    ]:
        hashes = get_ngram_hashes(text, 20)
        assert (importance["n_grams"], importance["log_weight"]) == (
            len(hashes),
            pytest.approx(log_ratios[hashes].sum()),
        )

    repartitioned = collect_output(
        resample(documents(spark, rows, 5), log_ratios, k=400), "importance"
    )
    assert sorted(repartitioned, key=lambda row: row[2]["rank"]) == sorted(
        actual, key=lambda row: row[2]["rank"]
    )


def test_weights_and_ranks_match_unhashed_models(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
        return [*tokens, *pairwise(tokens)]

    def compute_gumbel_noise(doc_id: int, text: str) -> float:
        state = 42
        text_hash = xxhash.xxh64_intdigest(text, 42)
        for packed in (
            struct.pack("<i", 5),
            struct.pack("<q", doc_id),
            struct.pack("<Q", text_hash),
        ):
            state = xxhash.xxh64_intdigest(packed, state)
        return -math.log(-math.log(((state >> 12) + 0.5) / 2**52))

    # Use enough buckets that these few n-grams have no hash collisions.
    rng, n_buckets = random.Random(3), 2**20
    words = ["Good", "text.", "é", "$$$", "junk"]
    rows = [(n, " ".join(rng.choices(words[: 3 + n % 3], k=n % 9))) for n in range(200)]
    target_counts, raw_counts = (
        Counter(ngram for _, text in corpus for ngram in extract_ngrams(text))
        for corpus in (rows[::3], rows)
    )
    raw_probs = {
        ngram: (count + 1) / (raw_counts.total() + n_buckets)
        for ngram, count in raw_counts.items()
    }
    target_probs = {
        ngram: (target_counts[ngram] + n_buckets * raw_probs[ngram])
        / (target_counts.total() + n_buckets)
        for ngram in raw_probs
    }
    log_weights = [
        sum(
            math.log(target_probs[ngram] / raw_probs[ngram])
            for ngram in extract_ngrams(text)
        )
        for _, text in rows
    ]
    ranked_ids = sorted(
        range(len(rows)), key=lambda n: -log_weights[n] - compute_gumbel_noise(*rows[n])
    )

    docs = documents(spark, rows)
    sampled_df = resample(
        docs, fit_log_ratios(documents(spark, rows[::3]), docs, bits=20), k=50, seed=5
    )
    for n, _, importance in collect_output(sampled_df, "importance"):
        assert importance["log_weight"] == pytest.approx(log_weights[n])
        assert (importance["rank"], importance["selected"]) == (
            ranked_ids.index(n),
            n in ranked_ids[:50],
        )
