from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, documents, random_text
from tests.support import make_arrow_table
from zonelevy.session import materialize

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = random_text(100, 60)
    question = random_text(101, 20)
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, [(0, question)]),
        tmp_path / "benchmark.parquet",
    )
    texts = {
        1: f"{random_text(1, 200)} {passage}",
        2: f"{random_text(1, 200)} {passage} again",
        3: f"{random_text(3, 50)}\n{passage}\n{random_text(4, 50)}",
        4: f"{random_text(5, 50)} {question}",
        5: "1234 5678",
        6: passage,
        7: f" {random_text(7, 50)}\n\n",
    }
    rows = [(doc_id, text, "en") for doc_id, text in texts.items()] + EDGE_CASE_ROWS
    docs, dropped_ids = (
        documents(spark, rows).selectExpr("*", "length(text) AS n_chars"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        dropped_ids[name] = Counter(
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
    assert dropped_ids == {
        "language_id": Counter([5, 9001, 9002, 9003, None]),
        "near_duplicates": Counter([2, 9006, None]),
        "substring_dedup": Counter([6]),
        "decontamination": Counter([4]),
    }
    remaining = {row.doc_id: row for row in docs.collect()}
    assert (remaining[1].text, remaining[3].text, remaining[7].text) == (
        texts[1],
        f"{random_text(3, 50)}\n{random_text(4, 50)}",
        texts[7],
    )
    assert all(row.n_chars == len(row.text) for row in remaining.values())
    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert len(token_rows) == docs.count() and all(
        len(row.ids) == 4 * row.n_tokens > 0 for row in token_rows
    )
    (decoded,) = (row.decoded for row in token_rows if row.doc_id == 7)
    assert decoded.replace("</w>", "").split() == list("".join(texts[7].split()))


def test_decontamination_detects_answer_after_dedup_removes_question(spark, tmp_path):
    question = random_text(101, 13)
    answer = random_text(102, 10)
    leaks = {1: question, 2: f"{question} {answer}", 3: question, 4: "clean"}
    rows = [
        (n, f"{random_text(n, 40)} {leak} {random_text(10 + n, 40)}", "en")
        for n, leak in leaks.items()
    ]
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, [(0, f"{question} {answer}")]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    deduped_df = materialize(
        corpus_pipeline.deduplicate_passages(
            spark, documents(spark, rows), str(tmp_path)
        )
    )
    assert deduped_df.where(f"contains(text, '{question}')").select(
        "doc_id"
    ).collect() == [(1,)]
    # Deduplication removed all benchmark text from document 3, so it is no longer contaminated.
    assert sorted(
        corpus_pipeline.decontaminate(spark, deduped_df, str(tmp_path))
        .select("doc_id")
        .collect()
    ) == [(3,), (4,)]


@pytest.mark.parametrize(
    "name", ["near_duplicates", "substring_dedup", "decontamination", "bpe_encoding"]
)
def test_later_stages_keep_null_empty_and_very_long_texts(spark, tmp_path, name):
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, [(0, random_text(101, 20))]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, EDGE_CASE_ROWS),
        tmp_path / "documents.parquet",
    )
    rows = sorted(
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, EDGE_CASE_ROWS[:5]), str(tmp_path)
        ).collect()
    )
    if name == "bpe_encoding":
        assert [row.n_tokens > 0 for row in rows] == [False, False, False, True, True]
    else:
        assert [row[:3] for row in rows] == EDGE_CASE_ROWS[:5]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("benchmark", BENCHMARK_SCHEMA),
    ):
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "ids", "n_tokens", "decoded"],
        0,
    )
