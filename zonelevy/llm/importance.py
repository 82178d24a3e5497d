"""Select text similar to a target corpus using importance resampling (Xie et al., "DSIR", 2023).

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two generative models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, log

from zonelevy.llm.frames import (
    join_results,
    deterministic_uniform,
    with_row_number,
    require_integer_ids,
    row_key,
    make_text_udf,
    aggregate_counts,
    valid_text,
)
from zonelevy.llm.ragged import Ragged
from zonelevy.llm.words import (
    GAP,
    WORD,
    Words,
    alphanumeric,
    hash_to_buckets,
    hash_windows,
)
from zonelevy.operators.relational import aggregate
from zonelevy.session import materialize

_PUNCTUATION = WORD + 1


def _token_kind(character: str) -> int:
    """Classify a character. Punctuation runs count as tokens because they often indicate low-quality text."""
    return alphanumeric(character) or (GAP if character.isspace() else _PUNCTUATION)


def hashed_grams(texts: pa.Array, bits: int) -> Iterator[Ragged]:
    """Yield the unigram hash buckets for each text, followed by the bigram hash buckets."""
    tokens = Words.of_kinds(texts, _token_kind).hashes()
    yield tokens.holding(hash_to_buckets(tokens.values, bits))
    bigrams, is_complete = hash_windows(tokens, range(2))
    yield tokens.holding(hash_to_buckets(bigrams, bits)).where(is_complete)


def fit_log_ratios(target: DataFrame, raw: DataFrame, bits: int = 14) -> np.ndarray:
    """Compute the target-to-raw log probability ratio for each hash bucket, using the ``text`` of all rows.

    The target model is smoothed towards the raw model with a prior weight of one n-gram per bucket, so a small target
    gives ratios near 1 and an empty target gives exactly 1. Null and empty texts are ignored. Rows are not
    deduplicated.
    """

    def count_ngrams(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for ngrams in hashed_grams(batch["text"], bits):
            counts += np.bincount(ngrams.values, minlength=len(counts))

    target_counts, raw_counts = (
        aggregate_counts(df.select(valid_text()), count_ngrams, 2**bits)
        for df in (target, raw)
    )
    raw_model = (raw_counts + 1) / (raw_counts.sum() + 2**bits)
    target_model = (target_counts + 2**bits * raw_model) / (
        target_counts.sum() + 2**bits
    )
    return np.log(target_model / raw_model)


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    seed: int = 0,
    output: str = "importance",
) -> DataFrame:
    """Add an ``output`` struct with ``n_grams``, ``log_weight``, ``priority``, ``rank`` and ``selected``.

    Priority is the log weight plus Gumbel noise. The top ``k`` documents (ranks 0 to ``k - 1``) are selected, or all
    documents if there are fewer. The noise depends only on the seed, ID and text, so sampling is reproducible and ties
    in weight are broken randomly.

    Null and empty texts have log weight 0, and long texts are not truncated. Rows with the same ID and text count as
    one document and share a rank. Empty input produces empty output.
    """
    require_integer_ids(docs)
    bits = len(log_ratios).bit_length() - 1

    def score_texts(texts: pa.Array) -> dict:
        ngrams_by_order = list(hashed_grams(texts, bits))
        return {
            "n_grams": sum(ngrams.lengths for ngrams in ngrams_by_order),
            "log_weight": sum(
                ngrams.holding(log_ratios[ngrams.values]).sums()
                for ngrams in ngrams_by_order
            ),
        }

    weights = docs.select(
        row_key(),
        make_text_udf(score_texts, "n_grams long, log_weight double")(
            valid_text()
        ).alias("w"),
    )
    deduplicated = aggregate(
        weights, ["key"], "min(w.n_grams) AS n_grams", "min(w.log_weight) AS log_weight"
    )
    gumbel_noise = -log(-log(deterministic_uniform("key", seed=seed)))
    perturbed = materialize(
        deduplicated.withColumn("priority", col("log_weight") + gumbel_noise)
    )
    ranked = with_row_number(perturbed, [], [desc("priority"), "key"], "rank")
    return join_results(
        docs, row_key(), ranked.withColumn("selected", col("rank") < k), output
    )
