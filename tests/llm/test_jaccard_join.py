import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    collect_output,
    last_if_null,
    random_text,
)
from zonelevy.llm import jaccard_join
from zonelevy.llm.jaccard_join import drop_near_duplicates, find_near_duplicates


def apply_random_edits(
    text: str, seed: int, n_edits: int, vocabulary: int = 10**6
) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(vocabulary)}"
    return " ".join(words)


def shingles(text: str | None, length: int) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


LONG_TEXT_WORDS = random_text(7, 400).split()
NEAR_DUPLICATE_TEXTS = [
    *(
        apply_random_edits(random_text(seed % 4, 90), seed, seed % 5, vocabulary=2)
        for seed in range(160)
    ),
    *(" ".join(LONG_TEXT_WORDS[start : start + 60]) for start in range(0, 300, 5)),
    " ".join(LONG_TEXT_WORDS[-14:]),
    " ".join(LONG_TEXT_WORDS[-12:]).upper(),
    *(
        "Two words",
        "two\nWORDS",
        "two words more",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ),
    apply_random_edits(random_text(9004, 120_000), 1, 500),
]
# A small vocabulary has no rare shingles, so each posting list spans many components.
SMALL_VOCABULARY_TEXTS = [random_text(seed, 10, vocabulary=22) for seed in range(500)]


@pytest.mark.parametrize(
    ("texts", "length", "percent"),
    [(NEAR_DUPLICATE_TEXTS, 5, 80), (SMALL_VOCABULARY_TEXTS, 1, 75)],
    ids=["families", "dense"],
)
def test_components_match_brute_force(spark, monkeypatch, texts, length, percent):
    monkeypatch.setattr(jaccard_join, "MOST_BROADCAST_IDS", 300)
    rows = [(1000 - i, text, "en") for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    result_df = find_near_duplicates(
        documents(spark, rows), length, percent, n_fragments=3, block_bytes=200_000
    )
    actual = collect_output(result_df, "group")
    assert len(actual) == len(rows)

    shingle_sets = [shingles(text, length) for _, text, _ in actual]

    def is_similar(a: int, b: int) -> bool:
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        return n_shared and 100 * n_shared >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        )

    labels = brute_force_components(len(shingle_sets), is_similar)
    assert 10 < len(set(labels)) < len(labels) - 10
    for (_, _, group), shingle_set, label in zip(actual, shingle_sets, labels):
        members = [
            row for row, other_label in zip(actual, labels) if other_label == label
        ]
        min_id = min((doc_id for doc_id, _, _ in members), key=last_if_null)
        assert (group["n_shingles"], group["component_id"]) == (
            len(shingle_set),
            min_id,
        )
        assert len({row[:2] for row in members if row[2]["is_first"]}) == 1


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    links_among = jaccard_join._links_among

    def count_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return links_among(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links_among", count_pairs)
    rows = [
        (doc_id, apply_random_edits(random_text(1, 200), doc_id, 2), "en")
        for doc_id in range(1, 1500)
    ] + EDGE_CASE_ROWS
    docs = documents(spark, rows).selectExpr("*", "7 AS group")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    ids = sorted(
        (row.doc_id for row in deduped_df.where("group = 7").collect()),
        key=last_if_null,
    )
    assert ids == [-5, 1, 9001, 9002, 9003, 9004, 9005, 9006, 9006, None, None]
    assert sum(pair_counts) < 20 * len(rows)


def test_templated_texts_are_compared_in_blocks_without_duplicate_pairs(
    spark, monkeypatch
):
    candidate_pairs = []
    links_among = jaccard_join._links_among

    def record_pairs(pairs_df, *args):
        candidate_pairs.extend(frozenset(row[:2]) for row in pairs_df.collect())
        return links_among(pairs_df, *args)

    def make_templated_text(seed: int) -> str:
        rng = random.Random(seed)
        words = random_text(1, 200).split()
        words[5::10] = (f"slot{slot}-{rng.randrange(3)}" for slot in range(20))
        return " ".join(words)

    monkeypatch.setattr(jaccard_join, "_links_among", record_pairs)
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 100)
    texts = [make_templated_text(seed) for seed in range(800)]
    actual = sorted(
        collect_output(
            find_near_duplicates(documents(spark, list(enumerate(texts)))), "group"
        )
    )
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 100 * len(texts)

    bit_index = {}
    bitsets = [
        sum(
            1 << bit_index.setdefault(shingle, len(bit_index))
            for shingle in shingles(text, 5)
        )
        for text in texts
    ]

    def is_similar(a: int, b: int) -> bool:
        return (
            100 * (bitsets[a] & bitsets[b]).bit_count()
            >= 80 * (bitsets[a] | bitsets[b]).bit_count()
        )

    labels = brute_force_components(len(bitsets), is_similar)
    assert len(set(labels)) < len(labels)
    assert [group["component_id"] for _, _, group in actual] == list(
        map(labels.index, labels)
    )


def test_deduplication_shuffles_retained_texts_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = (
        drop_near_duplicates(documents(session, [(1, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]
