"""Jobs that run each corpus operator on a directory of tables and return a per-row report.

The directory contains ``documents`` (doc_id, text, lang, ...), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each stored as
``<name>.parquet``. A job reads only the tables it needs.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, expr, get, lit

from zonelevy.llm.bpe import decode_tokens, encode_texts, read_tokenizer
from zonelevy.llm.conversations import audit_edits, find_edits
from zonelevy.llm.decontamination import OverlapRule, mark_contamination
from zonelevy.llm.embedding_dedup import find_similar_vectors
from zonelevy.llm.frames import require_integer_ids, join_sampled_labels
from zonelevy.llm.importance import fit_log_ratios, resample
from zonelevy.llm.jaccard_join import find_near_duplicates
from zonelevy.llm.language import identify_languages, train_language_model
from zonelevy.llm.secret_scan import PATTERNS, RANDOM, find_secrets, fit_cutoffs
from zonelevy.llm.sharding import assign_shards
from zonelevy.llm.substring_dedup import find_repeated_passages
from zonelevy.llm.token_files import read_token_files, write_token_files
from zonelevy.llm.toxicity import score_toxicity, train_toxicity_model
from zonelevy.llm.whitening import VectorBlocks, is_finite, with_whitened
from zonelevy.session import materialize, new_scratch_path

TOKENIZER = "word_bpe_49k.json"
# Storage overhead per document, excluding its text.
RECORD_BYTES = 16
# Defaults, applied unless the cluster overrides them. Spark sizes batches by row count, and text rows are large.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.orc.columnarReaderBatchSize": "512",
}


def configure_for_text(spark: SparkSession) -> None:
    """Limit batch sizes for large text rows. This does not affect results."""
    for key, value in TEXT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))


def read_table(spark: SparkSession, inputs: str, name: str) -> DataFrame:
    """Configure the session for text and read a Parquet table from the ``inputs`` directory."""
    configure_for_text(spark)
    return spark.read.parquet(f"{inputs}/{name}.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def benchmark_leaks(
    spark: SparkSession, inputs: str, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each document's benchmark contamination flag and number of overlapping words."""
    flagged = mark_contamination(
        read_table(spark, inputs, "documents"),
        read_table(spark, inputs, "benchmark"),
        rule,
    )
    n_leaked_expr = "coalesce(leak.n_words, 0) AS n_leaked_words"
    return flagged.selectExpr(
        "doc_id", "leak IS NOT NULL AS contaminated", n_leaked_expr
    )


def language_spans(spark: SparkSession, inputs: str) -> DataFrame:
    """Predict each document's language and spans. One third of the documents are ``held_out`` for evaluation."""
    docs = read_table(spark, inputs, "documents")
    held_out = _in_fold(3, 1)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "language.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def embedding_duplicates(
    spark: SparkSession, inputs: str, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and keep flag."""
    return find_similar_vectors(
        read_table(spark, inputs, "embeddings"), threshold
    ).select("vec_id", "group.*")


def bpe_round_trip(
    spark: SparkSession, inputs: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    config = read_tokenizer(tokenizer)
    decoded = decode_tokens(
        encode_texts(read_table(spark, inputs, "documents"), config), config
    )
    digest_exprs = (
        "sha2(tokens.ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return decoded.selectExpr("doc_id", "tokens.n_tokens", *digest_exprs)


def _checksums(ids: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(row.values.to_numpy().astype(np.dtype("<u4"))) for row in ids],
        pa.int64(),
    )


def token_files(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    tokenizer: str = TOKENIZER,
) -> DataFrame:
    """Write the corpus as token files with end-of-document id 1, then read them back and summarize each document."""
    output = output or new_scratch_path(spark)
    write_token_files(
        read_table(spark, inputs, "documents"),
        output,
        read_tokenizer(tokenizer),
        end_id=1,
    )
    checksum = arrow_udf(_checksums, "long")("ids").alias("ids_crc32")
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", checksum
    )


def importance_sample(
    spark: SparkSession,
    inputs: str,
    share: float | None = None,
    most_examples: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Return each document's importance weight and whether importance resampling selected it.

    The target distribution is fitted on up to ``most_examples`` documents with ``quality`` 1. The sampling fraction
    ``share`` defaults to the fraction of labelled documents with ``quality`` 1, or to 1 if there are no labels.
    """
    docs = read_table(spark, inputs, "documents")
    labels = read_table(spark, inputs, "labels")
    require_integer_ids(docs)
    target = join_sampled_labels(
        docs, labels.where("quality = 1").select("doc_id"), most_examples
    )
    if share is None:
        share = labels.selectExpr("coalesce(avg(int(quality = 1)), 1D)").first()[0]
    sampled = resample(
        docs, fit_log_ratios(target, docs), round(share * docs.count()), seed
    )
    return sampled.select("doc_id", "importance.*")


def repeated_passages(spark: SparkSession, inputs: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining text."""
    docs = read_table(spark, inputs, "documents").select("doc_id", "text")
    report_exprs = (
        "unique.n_words",
        "unique.n_removed",
        "sha2(coalesce(unique.text, ''), 256) AS kept_sha256",
    )
    return find_repeated_passages(docs, single_spaces=True).selectExpr(
        "doc_id", *report_exprs
    )


def near_duplicates(spark: SparkSession, inputs: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate component id."""
    grouped = find_near_duplicates(read_table(spark, inputs, "documents"))
    return grouped.select("doc_id", "group.n_shingles", "group.component_id")


def toxicity_scores(spark: SparkSession, inputs: str) -> DataFrame:
    """Predict each document's toxicity probability. One fifth of the labels are ``held_out`` for evaluation."""
    docs = read_table(spark, inputs, "documents")
    held_out = _in_fold(5, 0)
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, inputs, "labels").where(~held_out)
        ),
    )
    return scored.select(
        "doc_id",
        held_out,
        "toxicity.score",
        expr("int(toxicity.score >= 0.5) AS predicted"),
    )


def balanced_shards(spark: SparkSession, inputs: str, n_shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    Null text is treated as empty. Size-based balancing does not define where a row moves when a shard is added, so
    ``grown_shard`` is null.
    """
    text = "coalesce(text, '')"
    stat_exprs = (
        f"bigint(octet_length({text})) + {RECORD_BYTES} AS size",
        f"crc32({text}) AS text_crc32",
    )
    docs = read_table(spark, inputs, "documents").selectExpr(
        "doc_id", *stat_exprs, f"xxhash64({text}) AS text_hash"
    )
    sharded = assign_shards(docs, n_shards, col("size"), col("text_hash"))
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "place.*",
        "int(NULL) AS grown_shard",
    )


def conversation_repairs(spark: SparkSession, inputs: str) -> DataFrame:
    """Return each conversation's defects, its minimum-cost repair edits and a digest of the repaired conversation."""
    return audit_edits(find_edits(read_table(spark, inputs, "conversations")))


def _identity_error(projected: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the covariance matrix of ``whitened`` and the identity."""
    pairs = [(i, j) for i in range(n_components) for j in range(i + 1)]
    error_exprs = (
        f"abs(covar_pop(whitened[{i}], whitened[{j}]) - {int(i == j)})"
        for i, j in pairs
    )
    return max(projected.selectExpr(*error_exprs).first()) if pairs else 0.0


def whitened_embeddings(
    spark: SparkSession, inputs: str, n_components: int = 4, levels: int = 256
) -> DataFrame:
    """Return the whitened value and explained variance ratio for each finite vector and leading component.

    Values are first floor-quantized to ``levels`` steps per unit, and the fit uses the ``n`` distinct quantized
    vectors. ``deviation`` is the exact squared distance from their mean, scaled by ``n`` squared, or null on 64-bit
    overflow. ``identity_error`` is measured on the output. Vectors with a mismatched dimension are dropped.
    """
    finite = read_table(spark, inputs, "embeddings").where(is_finite(col("embedding")))
    quantized = materialize(
        finite.selectExpr(
            "vec_id", f"transform(embedding, c -> floor({levels} * double(c))) AS x"
        )
    )
    blocks = VectorBlocks(quantized, "x")
    model = blocks.fit(n_components)
    projected = blocks.project(model)

    sums = ", ".join(f"try_cast({total}D AS bigint)" for total in model.sums)
    centered = f"zip_with(x, array({sums}), (entry, total) -> try_subtract(try_multiply({model.n}L, entry), total))"
    deviation = f"aggregate({centered}, 0L, (total, part) -> try_add(total, try_multiply(part, part))) AS deviation"
    whitened = with_whitened(
        quantized.selectExpr("*", deviation), projected, "x", "parts"
    )
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(parts) AS (place, whitened)"
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        expr(f"{model.n}L AS n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(_identity_error(projected, len(model.variances))).alias("identity_error"),
    )


def secret_spans(
    spark: SparkSession, inputs: str, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of those spans, and all spans including random strings.

    A pattern's span covers the full match, so an assignment's span starts at the credential name.
    """
    docs = read_table(spark, inputs, "documents")

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = (
        f"bigint(size(filter(secrets.spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind, *_ in PATTERNS
    )
    pattern_spans = format_spans(
        f"filter(secrets.spans, span -> span.kind <> '{RANDOM}')"
    )
    span_exprs = (
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans('secrets.spans')} AS spans",
    )
    scanned = find_secrets(
        docs, fit_cutoffs(docs, false_discovery_rate), whole_matches=True
    )
    return scanned.selectExpr("doc_id", *counts, *span_exprs)
