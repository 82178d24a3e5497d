import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_output, random_text
from tests.support import make_df
from zonelevy.llm import decontamination
from zonelevy.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_skipped_items,
    mark_contamination,
    find_seed_hits,
)

ITEMS = [
    (item_id, random_text(item_id, length))
    for item_id, length in enumerate([40, 25, 13, 12, 9, 8, 7])
]
ITEMS += [(20, random_text(20, 11)), (21, random_text(21, 4)), (22, random_text(22, 3))]
EDGE_CASE_ITEMS = [
    (7, None),
    (8, ""),
    (9, ITEMS[0][1]),
    (None, random_text(10, 20)),
    (11, "ha " * 300),
]


def brute_force_overlap_words(text: str | None) -> set[int]:
    """Return the word positions covered by benchmark overlaps, checking every alignment with every item."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    overlap_positions = set()
    for _, item in ITEMS + EDGE_CASE_ITEMS:
        item = (item or "").split()
        min_matches = min(len(item) - (len(item) >= 8), 11)
        positions_by_word = {}
        for item_pos, word in enumerate(item if len(item) >= 4 else []):
            positions_by_word.setdefault(word, []).append(item_pos)
        alignments = {}
        for doc_pos, word in enumerate(words):
            for item_pos in positions_by_word.get(word, ()):
                alignments.setdefault(doc_pos - item_pos, []).append(doc_pos)
        for matches in alignments.values():
            for first, last in zip(matches, matches[min_matches - 1 :]):
                overlap_positions.update(
                    range(first, last + 1) if last - first < 13 else ()
                )
    return overlap_positions


@pytest.mark.parametrize(
    "most_surroundings", [32, 0], ids=["few seeds hot", "all seeds hot"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, most_surroundings):
    monkeypatch.setattr(decontamination, "MOST_SURROUNDINGS", most_surroundings)
    rng, rows = random.Random(3), []
    for i in range(600):
        words = rng.choice([*ITEMS, EDGE_CASE_ITEMS[3]])[1].split()[
            rng.choice([0, 0, 3]) :
        ]
        for _ in range(rng.randrange(len(words) // 3 + 1)):
            words[rng.randrange(len(words))] = "other"
        passage = rng.choice([" ", ",\n"]).join(words).upper()
        rows.append(
            (
                i,
                f"{random_text(1000 + i, i % 3)} {passage} {random_text(2000 + i, i % 4)}",
                "en",
            )
        )
    rows += [
        (700, "Ha, " * 100, "en"),
        (None, ITEMS[1][1], None),
        (701, f"{random_text(9, 50_000)} {ITEMS[0][1]}", "en"),
    ]
    benchmark_df = make_df(spark, "item_id long, text string", ITEMS + EDGE_CASE_ITEMS)

    actual = collect_output(
        mark_contamination(
            documents(spark, rows + rows[:5] + EDGE_CASE_ROWS), benchmark_df
        ),
        "leak",
    )
    assert len(actual) == len(rows) + 5 + len(EDGE_CASE_ROWS)
    assert 200 < sum(leak is not None for _, _, leak in actual) < 500
    for _, text, leak in actual:
        positions = brute_force_overlap_words(text)
        assert (leak and (leak["n_words"], leak["first_word"])) == (
            (len(positions), min(positions)) if positions else None
        )
    assert [leak["item_id"] for doc_id, _, leak in actual if doc_id == 701] == [0]


def test_detects_short_items_and_reports_items_below_min_length(spark, caplog):
    question = "Who painted the blue harbour mural first?"
    benchmark_df = make_df(
        spark, "item_id long, text string", [(1, question), (2, "Yes, sir."), (3, "?")]
    )
    docs = documents(
        spark,
        [
            (1, f"Quiz: {question.upper()} Think."),
            (2, "Who painted the blue harbour? Yes, sir."),
        ],
    )
    assert drop_contaminated(docs, benchmark_df).select("doc_id").collect() == [(2,)]
    assert "1 benchmark items have fewer than 4 words" in caplog.text
    assert find_skipped_items(benchmark_df).collect() == [(2, "Yes, sir.", 2)]


@pytest.mark.parametrize("n_shared, most_hits", [(8, 1), (12, 100)])
def test_seed_hits_per_document_are_bounded_for_templated_text(
    spark, n_shared, most_hits
):
    def make_templated_rows(ids: range) -> list[tuple]:
        return [
            (
                n,
                f"{random_text(n, 6)} {random_text(0, n_shared)} {random_text(n + 10_000, 6)}",
            )
            for n in ids
        ]

    benchmark_df = make_df(
        spark, "item_id long, text string", make_templated_rows(range(1, 1001))
    )
    assert (
        find_seed_hits(
            documents(spark, make_templated_rows(range(2000, 3000))), benchmark_df
        ).count()
        <= most_hits * 1000
    )


def test_empty_benchmark_keeps_all_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS).selectExpr("*", "7 AS leak")
    clean_df = drop_contaminated(docs, make_df(spark, "item_id long, text string", []))
    assert clean_df.columns == docs.columns
    assert clean_df.where("leak = 7").count() == len(EDGE_CASE_ROWS)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("#######",))
    assert OverlapRule(masks=("####",)).lead == 9
