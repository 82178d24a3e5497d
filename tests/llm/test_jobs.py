import hashlib
import json
import shutil
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import DOCUMENTS_SCHEMA, random_text
from tests.llm.test_secret_scan import pattern_spans
from tests.support import make_arrow_table, assert_same_rows, sample_data_dir
from zonelevy.llm import definitions, jobs
from zonelevy.llm.bpe import read_tokenizer

TABLES = ("documents", "benchmark", "labels", "embeddings", "conversations")
JOBS = (
    jobs.benchmark_leaks,
    jobs.language_spans,
    jobs.embedding_duplicates,
    jobs.bpe_round_trip,
    jobs.token_files,
    jobs.importance_sample,
    jobs.repeated_passages,
    jobs.near_duplicates,
    jobs.toxicity_scores,
    jobs.balanced_shards,
    jobs.conversation_repairs,
    jobs.whitened_embeddings,
    jobs.secret_spans,
)


def sample(scale: str, name: str) -> pa.Table:
    return pq.read_table(sample_data_dir(scale) / f"{name}.parquet")


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Write the smallest sample dataset, adding null and empty texts and near-duplicate embeddings."""
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {name: sample("sf0.001", name) for name in TABLES}
    noise = np.random.default_rng(0).normal(size=(150, 64)) * 0.033
    near_duplicates = (
        np.array(tables["embeddings"]["embedding"].to_pylist())[np.arange(150) % 30]
        + noise
    )
    extra_rows = {
        "embeddings": [
            {"vec_id": 1000 + n, "embedding": vector}
            for n, vector in enumerate([*near_duplicates.tolist(), None])
        ],
        "documents": [{"doc_id": 1000}, {"doc_id": 1001, "text": ""}],
    }
    for name, table in tables.items():
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.embedding_duplicates, definitions.EMBEDDING_DUPLICATES_SQL),
        (jobs.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
        (jobs.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
    ],
    ids=["embeddings", "passages", "documents"],
)
def test_deduplication_jobs_match_reference_sql(spark, inputs, job, sql):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{inputs}/{name}.parquet").create_view(name)
    assert_same_rows(job(spark, inputs).toArrow(), connection.sql(sql).to_arrow_table())


def test_token_reports_match_reference_tokenizer(spark, inputs):
    tokenizer = Tokenizer.from_str(json.dumps(read_tokenizer(jobs.TOKENIZER)))
    offset = 0
    expected_digests = []
    expected_index = []
    for row in (
        pq.read_table(f"{inputs}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_digests.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_index.append(
            (
                row["doc_id"],
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 1], "<u4")),
            )
        )
        offset += len(ids) + 1
    assert sorted(jobs.bpe_round_trip(spark, inputs).collect()) == expected_digests
    assert sorted(jobs.token_files(spark, inputs).collect()) == expected_index


def test_language_model_is_accurate_on_held_out_documents(spark):
    predictions = (
        jobs.language_spans(spark, str(sample_data_dir("sf0.01")))
        .drop("spans")
        .toPandas()
    )
    held_out = predictions[predictions.held_out].merge(
        sample("sf0.01", "documents").to_pandas()
    )
    assert set(held_out.doc_id) == {
        doc_id for doc_id in predictions.doc_id if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_toxicity_model_is_accurate_on_held_out_documents(spark):
    predictions = jobs.toxicity_scores(spark, str(sample_data_dir("sf0.1"))).toPandas()
    held_out = predictions[predictions.held_out].merge(
        sample("sf0.1", "labels").to_pandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


@pytest.mark.parametrize(
    ("job", "table", "column", "n_folds", "fold", "wrong"),
    [
        (jobs.language_spans, "documents", "lang", 3, 1, "xx"),
        (jobs.toxicity_scores, "labels", "toxic", 5, 0, 1),
    ],
    ids=["languages", "toxicity"],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, inputs, tmp_path, job, table, column, n_folds, fold, wrong
):
    modified_dir = shutil.copytree(inputs, tmp_path / "altered")
    rows = pq.read_table(f"{inputs}/{table}.parquet")
    held_out = [
        zlib.crc32(b"%d" % doc_id) % n_folds == fold
        for doc_id in rows["doc_id"].to_pylist()
    ]
    relabeled = [
        row | {column: wrong} if is_held_out else row
        for row, is_held_out in zip(rows.to_pylist(), held_out)
    ]
    pq.write_table(
        pa.Table.from_pylist(relabeled, rows.schema), modified_dir / f"{table}.parquet"
    )
    assert any(held_out) and sorted(job(spark, str(modified_dir)).collect()) == sorted(
        job(spark, inputs).collect()
    )


def test_leaks_and_shards_match_hand_computed_results(spark, tmp_path):
    item = random_text(1, 20)
    texts = [
        f"Before {item} after",
        item.replace(item.split()[9], "other"),
        "é",
        "é",
        None,
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, list(enumerate(texts))),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id long, text string", [(0, item)]),
        tmp_path / "benchmark.parquet",
    )
    expected_leaks = [
        (0, True, 20),
        (1, True, 20),
        (2, False, 0),
        (3, False, 0),
        (4, False, 0),
    ]
    assert (
        sorted(jobs.benchmark_leaks(spark, str(tmp_path)).collect()) == expected_leaks
    )

    encoded_texts = [(text or "").encode() for text in texts]
    assignments = [(0, 0), (1, 0), (2, 0), (2, 1), (3, 0)]
    expected_shards = [
        (n, len(text) + 16, zlib.crc32(text), "bytes", *assignments[n], None)
        for n, text in enumerate(encoded_texts)
    ]
    assert (
        sorted(jobs.balanced_shards(spark, str(tmp_path)).collect()) == expected_shards
    )


def test_non_integer_doc_ids_fail_fast(spark, inputs, tmp_path):
    data_dir = shutil.copytree(inputs, tmp_path / "named")
    pq.write_table(
        make_arrow_table("doc_id string, text string", [("a/b", "text")]),
        data_dir / "documents.parquet",
    )
    for name in (
        "benchmark_leaks",
        "token_files",
        "importance_sample",
        "repeated_passages",
        "near_duplicates",
    ):
        with pytest.raises(TypeError, match="doc_id must be an integer, not string"):
            getattr(jobs, name)(spark, str(data_dir))


def test_importance_sample_prefers_held_out_high_quality_documents(spark, tmp_path):
    labels = sample("sf0.1", "labels").to_pandas()
    labels[::2].to_parquet(tmp_path / "labels.parquet", index=False)
    shutil.copy(sample_data_dir("sf0.1") / "documents.parquet", tmp_path)
    result = jobs.importance_sample(spark, str(tmp_path), most_examples=1500).toPandas()
    held_out = result.merge(labels[1::2])
    assert result.selected.mean() == pytest.approx(labels.quality[::2].mean(), abs=1e-3)
    assert held_out.selected[held_out.quality == 1].mean() > 0.9
    assert held_out.selected[held_out.quality == 0].mean() < 0.4


def test_shards_are_balanced_by_bytes(spark):
    result = jobs.balanced_shards(spark, str(sample_data_dir("sf0.1"))).toPandas()
    loads = result.groupby("shard")["size"].sum()
    assert len(loads) == 40 and loads.max() - loads.min() < 100
    assert loads.sum() == sum(
        len(text.encode()) + 16
        for text in sample("sf0.1", "documents")["text"].to_pylist()
    )


def test_secret_spans_match_reference_regexes_on_sample_data(spark):
    expected = []
    for row in sample("sf0.01", "documents").sort_by("doc_id").to_pylist():
        spans = pattern_spans(row["text"], whole_matches=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(serialized for *_, serialized in expected)
    assert (
        sorted(jobs.secret_spans(spark, str(sample_data_dir("sf0.01"))).collect())
        == expected
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    for name in TABLES:
        pq.write_table(sample("sf0.001", name)[:0], tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []
