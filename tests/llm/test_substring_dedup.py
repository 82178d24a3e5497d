import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_output,
    last_if_null,
    random_text,
)
from zonelevy.llm import packets
from zonelevy.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)

PASSAGE = random_text(1, 60)
ROWS = [
    *(
        (doc_id, random_text(doc_id, doc_id % 50, vocabulary=3), "en")
        for doc_id in range(100, 250)
    ),
    *(
        (
            doc_id,
            f"{random_text(doc_id, 9)}\n{PASSAGE}  {random_text(-doc_id - 1000, 3)}",
            "en",
        )
        for doc_id in range(300, 400)
    ),
    (500, f"{random_text(500, 20)} {random_text(500, 20)}", "en"),
    (501, PASSAGE.upper(), "en"),
    (9900, random_text(9004, 120_000)[-3000:], "en"),
    *EDGE_CASE_ROWS,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


@pytest.mark.parametrize(
    ("counters_per_word", "most_addresses"), [(4, 3), (0.001, packets.MOST_ADDRESSES)]
)
def test_dedup_matches_brute_force_across_sketch_and_routing_settings(
    spark, monkeypatch, counters_per_word, most_addresses
):
    monkeypatch.setattr(packets, "MOST_ADDRESSES", most_addresses)
    window, first_doc_by_ngram = 7, {}
    for doc_id, text, _ in sorted(ROWS, key=lambda row: last_if_null(row[0])):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + window]), last_if_null(doc_id)
            )

    docs = documents(spark, ROWS)
    result = find_repeated_passages(
        docs, window, True, block_bytes=100_000, counters_per_word=counters_per_word
    )
    output_rows = collect_output(result, "unique")
    assert len(output_rows) == len(ROWS)
    for doc_id, text, actual in output_rows:
        words, starts = split_words(text), range(len(split_words(text)) - window + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + window])]
            < last_if_null(doc_id)
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        expected_text = text and " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        assert actual == {
            "n_words": len(words),
            "n_removed": len(removed_indices),
            "text": expected_text,
        }


def test_dedup_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, " a b c\n"),
        (2, "x\ta  b\nc y\n\nz a b c"),
        (3, "a b c"),
        (4, None),
        (5, " "),
        (6, "a b\td"),
    ]
    docs = documents(spark, rows).selectExpr("*", "7 AS unique")
    result = remove_repeated_passages(docs, window=3)
    assert result.columns == docs.columns
    assert sorted(result.select("doc_id", "text", "unique").collect()) == [
        (1, " a b c\n", 7),
        (2, "x\ty\n\nz ", 7),
        (4, None, 7),
        (5, " ", 7),
        (6, "a b\td", 7),
    ]


def test_all_three_passes_share_one_text_shuffle(spark):
    result = find_repeated_passages(documents(spark, ROWS[:50]))
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("ReusedExchange") == 2
