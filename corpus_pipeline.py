"""From raw documents to token ids: identify languages, deduplicate, decontaminate and tokenize.

Every stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns, regardless of name. Texts of any length are processed without truncation, and
empty input yields empty output. Handling of duplicate rows and null ids follows each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from zonelevy.llm.bpe import encode_texts, read_tokenizer
from zonelevy.llm.decontamination import drop_contaminated
from zonelevy.llm.jaccard_join import drop_near_duplicates
from zonelevy.llm.jobs import TOKENIZER, read_table, configure_for_text
from zonelevy.llm.language import keep_identified, train_language_model
from zonelevy.llm.substring_dedup import remove_repeated_passages
from zonelevy.session import materialize
from zonelevy.sources.store import Store


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not mainly in a language from the ``lang`` column.

    A null ``lang`` only excludes a row from training. If every ``lang`` is null, no rows are filtered out.
    """
    configure_for_text(spark)
    return keep_identified(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Texts with no words are never grouped."""
    configure_for_text(spark)
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and recompute ``n_chars``.

    Documents that become empty are dropped. Those whose text was already null or empty are kept.
    """
    configure_for_text(spark)
    deduped_df = remove_repeated_passages(docs)
    dtypes = dict(docs.dtypes)
    if "n_chars" not in dtypes:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", coalesce(length("text").cast(dtypes["n_chars"]), "n_chars")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table, including overlaps partly removed by an earlier stage.

    Original texts are read from the ``documents`` table, if it exists. Null and empty texts never match and are kept.
    """
    original_df = (
        read_table(spark, sf_dir, "documents")
        if Store(spark, sf_dir).holds_path("documents.parquet")
        else None
    )
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), uncut=original_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, packed ``ids``, ``n_tokens`` and ``decoded`` text per row, treating null text as empty."""
    configure_for_text(spark)
    return encode_texts(docs, read_tokenizer(TOKENIZER), round_trip=True).select(
        "doc_id", "tokens.*"
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
