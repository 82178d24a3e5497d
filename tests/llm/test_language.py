import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_output
from zonelevy.llm.language import (
    best_spans,
    identify_languages,
    keep_identified,
    train_language_model,
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta"],
    "bb": ["sch", "ung", "er", "ein", "ter"],
    "cc": ["да", "но", "ви", "ст", "ко"],
}


def make_synthetic_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        for _ in range(n_words)
    )


ROWS = [
    (seed, make_synthetic_text(lang, 50, seed), lang)
    for seed, lang in enumerate(["aa", "aa", "bb", "cc"] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(
            spark, [*ROWS, (None, "123", "digits"), (1, None, "aa"), (2, "ka", None)]
        )
    )


@pytest.mark.parametrize("most_cost", [2, 9, 60])
def test_best_spans_finds_minimum_cost_path(most_cost):
    rng = np.random.default_rng(most_cost)
    penalty = 25
    offsets = np.cumsum([0, 0, 1, 700, 0, 3, 1500, 256, 0])
    costs = rng.integers(0, most_cost, (offsets[-1], 4), np.int32)
    starts, states = best_spans(costs, offsets, penalty)
    path = np.repeat(states, np.diff(starts, append=len(costs)))
    for start, end in zip(offsets, offsets[1:]):
        min_costs = np.zeros(4)
        for row in costs[start:end]:
            min_costs = np.minimum(min_costs, min_costs.min() + penalty) + row
        doc_path = path[start:end]
        assert (
            costs[np.arange(start, end), doc_path].sum()
            + penalty * np.count_nonzero(np.diff(doc_path))
            == min_costs.min()
        )


def test_mixed_language_texts_are_split_into_spans(spark, model):
    first = make_synthetic_text("aa", 30, 101)
    second = make_synthetic_text("bb", 10, 102).upper()
    third = make_synthetic_text("cc", 1, 103)
    rows = [
        (1, f"«{first}». {second}, {third}"),
        (2, f"{first} schung {first}"),
        (3, "ελληνικά 1"),
        (4, "12 - 3 ि"),
    ]
    actual = collect_output(
        identify_languages(documents(spark, rows + EDGE_CASE_ROWS, 1), model),
        "language",
    )
    assert model.languages == ("aa", "bb", "cc")
    assert len(actual) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= language["score"] <= 1 for _, _, language in actual
    )

    texts = {row[0]: row[1] for row in actual}
    results = {row[0]: row[2] for row in actual}
    spans = [
        (texts[1][span["start"] : span["end"]], span["lang"])
        for span in results[1]["spans"]
    ]
    assert spans == [(first, "aa"), (second, "bb"), (third, "cc")]
    assert results[1]["score"] == pytest.approx(
        len(first.replace(" ", "")) / sum(map(str.isalpha, texts[1]))
    )
    assert results[2] == {
        "lang": "aa",
        "score": 1,
        "spans": [{"start": 0, "end": len(texts[2]), "lang": "aa"}],
    }
    assert results[3] == {
        "lang": "aa",
        "score": 0,
        "spans": [{"start": 0, "end": 8, "lang": "und"}],
    }
    assert {
        (results[doc_id]["lang"], results[doc_id]["score"])
        for doc_id in (4, 9001, 9002, 9003)
    } == {("und", 0)}


def test_predictions_match_reference_model(spark, model):
    def hash_ngrams(word: str) -> list[int]:
        ngrams = (
            f" {word} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(word) + 3 - n)
        )
        codes = (
            sum(ord(char) * 0x110001**power for power, char in enumerate(ngram[::-1]))
            for ngram in ngrams
        )
        return [code * 0x9E3779B97F4A7C15 % 2**64 >> 48 for code in codes]

    latin_counts = {"aa": Counter(), "bb": Counter()}
    for _, text, lang in ROWS:
        latin_counts.get(lang, Counter()).update(
            bucket for word in text.split() for bucket in hash_ngrams(word)
        )

    def compute_costs(word: str) -> list[int]:
        log_probs = [
            sum(
                math.log(0.99 * counts[bucket] / counts.total() + 0.01 / 2**16)
                for bucket in hash_ngrams(word)
            )
            for counts in latin_counts.values()
        ]
        return [
            round(16 * min((max(log_probs) - log_prob) / 4, 6))
            for log_prob in log_probs
        ]

    def predict_language(words: list[str]) -> tuple[str, float]:
        paths, word_costs = [(0, []), (0, [])], list(map(compute_costs, words))
        for row in word_costs:
            transitions = [
                [paths[state], (paths[1 - state][0] + 16 * 12, paths[1 - state][1])]
                for state in (0, 1)
            ]
            best = [
                min(candidates, key=lambda path: path[0]) for candidates in transitions
            ]
            paths = [
                (cost + row[state], [*path, state])
                for state, (cost, path) in enumerate(best)
            ]
        path = min(paths, key=lambda path: path[0])[1]
        letter_counts = [
            sum(len(word) for word, label in zip(words, path) if label == state)
            for state in (0, 1)
        ]
        dominant = letter_counts.index(max(letter_counts))
        margin = (
            sum(
                row[1 - dominant] - row[dominant]
                for row, label in zip(word_costs, path)
                if label == dominant
            )
            / 16
        )
        return list(latin_counts)[dominant], pytest.approx(
            max(letter_counts) / sum(letter_counts) / (1 + math.exp(-margin)), abs=1e-6
        )

    rng = random.Random(7)
    syllable_pools = [
        rng.choice(
            [SYLLABLES["aa"], SYLLABLES["bb"], SYLLABLES["aa"] + SYLLABLES["bb"]]
        )
        for _ in range(300)
    ]
    spans = [
        " ".join("".join(rng.choices(pool, k=2)) for _ in range(rng.randint(1, 6)))
        for pool in syllable_pools
    ]
    docs = documents(
        spark, [(n, " ".join(spans[3 * n : 3 * n + 1 + n % 3])) for n in range(100)]
    )
    for _, text, actual in collect_output(identify_languages(docs, model), "language"):
        assert (actual["lang"], actual["score"]) == predict_language(text.split())


def test_model_scales_to_many_languages(spark):
    def make_text(seed: int) -> str:
        return " ".join(
            "".join(random.Random(f"{seed} {n}").choices("abcdefghijklmnop", k=7))
            for n in range(5)
        )

    docs = documents(
        spark, [(seed, make_text(seed), f"lang {seed}") for seed in range(600)]
    )
    model = train_language_model(docs)
    assert model.lifts.nbytes < 2**20
    actual = collect_output(identify_languages(docs, model), "language")
    assert {doc_id: language["lang"] for doc_id, _, language in actual} == {
        seed: f"lang {seed}" for seed in range(600)
    }


def test_filter_keeps_requested_languages(spark, model):
    rows = [
        (1, make_synthetic_text("aa", 9)),
        (2, make_synthetic_text("bb", 9)),
        (3, "ελληνικά"),
        (4, None),
    ]
    docs = documents(spark, rows).selectExpr("*", "7 AS language")
    assert sorted(
        keep_identified(docs, model).select("doc_id", "language").collect()
    ) == [(1, 7), (2, 7)]
    assert keep_identified(docs, model, languages=("bb",)).select(
        "doc_id"
    ).collect() == [(2,)]


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words", None), (2, None, None)], 2)
    empty_model = train_language_model(docs)
    assert [
        row[2]["lang"]
        for row in collect_output(identify_languages(docs, empty_model), "language")
    ] == ["und", "und"]
    assert keep_identified(docs, empty_model).count() == 2
