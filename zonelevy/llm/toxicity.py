"""Score texts for toxicity after deobfuscation.

There is no built-in word list. Words and prefixes that are far more frequent in toxic than in non-toxic examples are
selected as features (``cues``), and a logistic regression is fitted on their densities in each text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, xxhash64

from zonelevy.llm.deobfuscation import (
    CharacterModel,
    restore_texts,
    make_text_restorer,
    train_character_model,
)
from zonelevy.llm.frames import (
    map_texts,
    make_text_udf,
    aggregate_counts,
    valid_text,
    join_sampled_labels,
)
from zonelevy.llm.jaccard_join import find_near_duplicates
from zonelevy.llm.memo import cache_per_worker
from zonelevy.llm.ragged import Ragged, offsets_from_lengths, concat_ranges
from zonelevy.llm.words import Words, hash_to_buckets, hash_spans
from zonelevy.session import materialize

_HASH_BITS = 22
# A word's features are the full word and its prefixes of these byte lengths, which its inflected forms share.
_STEM_LENGTHS = range(4, 9)
# Feature selection thresholds: minimum toxic to non-toxic frequency ratio, and minimum log-likelihood ratio.
_LEAST_RATIO, _LEAST_EVIDENCE = 5.0, 8.0
# Smoothing term added to the word count when computing densities, so that one word does not dominate a short text.
_DILUTION = 50
_RIDGE, _STEPS = 0.2, 500


@dataclass(frozen=True)
class ToxicityModel:
    """The character model for deobfuscation, the selected feature buckets in ascending order, and their weights."""

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float


def _word_features(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the word ids of each text and the feature buckets of each distinct word."""
    words = Words.between_spaces(texts)
    vocabulary, word_ids = words.spellings().distinct()
    terminated = vocabulary.padded(ord(" "), 0, 1)
    n_features = 1 + (vocabulary.lengths - _STEM_LENGTHS[0] + 1).clip(
        0, len(_STEM_LENGTHS)
    )
    lengths = concat_ranges(_STEM_LENGTHS[0], n_features)
    bounds = offsets_from_lengths(n_features)
    lengths[bounds[1:] - 1] = terminated.lengths
    hashes = hash_spans(
        terminated.values, np.repeat(terminated.bounds[:-1], n_features), lengths
    )
    return words.per_text(word_ids), Ragged(hash_to_buckets(hashes, _HASH_BITS), bounds)


def _with_duplicate_groups(examples: DataFrame) -> DataFrame:
    """Add each example's near-duplicate ``group`` and ``copies``, the number of group members with the same label."""
    with_ids = examples.withColumn("doc_id", xxhash64("text", "toxic"))
    members = materialize(
        find_near_duplicates(with_ids).selectExpr(
            "doc_id", "toxic", "group.component_id AS group"
        )
    )
    sizes = members.groupBy("group", "toxic").agg(count("*").alias("copies"))
    return with_ids.join(
        broadcast(members.join(broadcast(sizes), ["group", "toxic"])),
        ["doc_id", "toxic"],
    )


def _select_toxic_features(examples: DataFrame) -> np.ndarray:
    """Return the feature buckets that indicate toxicity. Each word counts once per near-duplicate group and label."""

    def count_features(batch: pa.RecordBatch, table: np.ndarray) -> None:
        texts, features = _word_features(batch["text"])
        rows, word_ids = np.divmod(
            np.unique(texts.owners * len(features) + texts.values),
            max(len(features), 1),
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        for counts, ids in zip(table, (word_ids[~is_toxic], word_ids[is_toxic])):
            np.add.at(
                counts,
                features.values,
                np.repeat(np.bincount(ids, minlength=len(features)), features.lengths),
            )

    singletons = examples.where("copies = 1").select("toxic", "text")
    group_words = (
        examples.where("copies > 1")
        .selectExpr("group", "toxic", "explode(split(text, ' ')) AS text")
        .distinct()
    )
    counts = aggregate_counts(
        singletons.union(group_words.drop("group")), count_features, 2, 2**_HASH_BITS
    )
    prior = (counts[1].sum() + 1) / (counts.sum() + 2)
    candidates = np.flatnonzero(
        counts[1] * (1 - prior) > _LEAST_RATIO * prior * counts[0]
    )
    clean = counts[0, candidates] + 0.5
    toxic = counts[1, candidates]
    llr = toxic * np.log(toxic / (toxic + clean) / prior) + clean * np.log(
        clean / (toxic + clean) / (1 - prior)
    )
    return candidates[llr >= _LEAST_EVIDENCE]


def _feature_densities(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the indices of the selected features in each text and the square roots of their counts per 100 words."""
    words, features = _word_features(texts)
    is_selected = np.zeros(2**_HASH_BITS, bool)
    is_selected[buckets] = True
    hits = (
        features.where(is_selected[features.values])
        .take(words.values)
        .joined(words.bounds)
    )
    n_features = max(len(buckets), 1)
    pairs, counts = np.unique(
        hits.owners * n_features + np.searchsorted(buckets, hits.values),
        return_counts=True,
    )
    rows, feature_idx = np.divmod(pairs, n_features)
    densities = np.sqrt(100 * counts / (words.lengths[rows] + _DILUTION))
    return (
        Ragged(feature_idx, np.searchsorted(rows, np.arange(len(texts) + 1))),
        densities,
    )


def _predict_probabilities(
    features: Ragged, densities: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    return (
        1
        + np.tanh(
            (features.holding(weights[features.values] * densities).sums() + bias) / 2
        )
    ) / 2


def _fit_logistic_regression(
    features: Ragged,
    densities: np.ndarray,
    is_toxic: np.ndarray,
    group_sizes: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimizing the logistic loss with RMSProp.

    A ridge penalty spreads weight across co-occurring features, so each still contributes when it appears alone. The
    minority class is upweighted by the square root of the class imbalance. Near-duplicates count as one example in total.
    """
    imbalance = (np.sum(~is_toxic / group_sizes) + 1) / (
        np.sum(is_toxic / group_sizes) + 1
    )
    sample_weights = np.where(is_toxic, np.sqrt(imbalance), 1) / group_sizes
    params = np.zeros(n_features + 1)
    mean_sq_grad = np.zeros(n_features + 1)
    rows = features.owners
    for step in range(_STEPS):
        errors = sample_weights * (
            _predict_probabilities(features, densities, params[:-1], params[-1])
            - is_toxic
        )
        # One non-toxic pseudo-example with no features keeps such texts non-toxic when there is no training signal.
        pseudo_error = (1 + np.tanh(params[-1] / 2)) / 2
        grad = (
            np.bincount(features.values, errors[rows] * densities, n_features)
            + _RIDGE * params[:-1]
        )
        grad = np.append(grad, errors.sum() + pseudo_error)
        mean_sq_grad += (grad**2 - mean_sq_grad) / min(step + 1, 10)
        params -= 0.1 * (1 - step / _STEPS) * grad / (np.sqrt(mean_sq_grad) + 1e-9)
        params[:-1] = params[:-1].clip(0)
    return params[:-1], float(params[-1])


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Train the character model on all documents and the classifier on a sample of at most ``max_examples`` labels.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are skipped. Examples that are exact or
    near-duplicates after deobfuscation count once per label. Only the feature densities of this bounded sample are
    collected to the driver for fitting. Without toxic examples, every text scores below 0.5.
    """
    char_model = train_character_model(docs)
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    restored = restore_texts(
        join_sampled_labels(docs, valid_labels, max_examples), char_model, "text"
    )
    examples = _with_duplicate_groups(
        materialize(restored.select("text", "toxic").distinct())
    )
    buckets = _select_toxic_features(examples)

    def featurize(batch: pa.RecordBatch) -> dict:
        features, densities = _feature_densities(batch["text"], buckets)
        packed = {
            "cues": features.to_binary(),
            "densities": features.holding(densities).to_binary(),
        }
        return {"toxic": batch["toxic"], "copies": batch["copies"], **packed}

    train_data = map_texts(
        examples, featurize, "toxic boolean, copies long, cues binary, densities binary"
    ).toArrow()
    train_data = train_data.sort_by(
        [(name, "ascending") for name in train_data.column_names]
    )
    features = Ragged.of_bytes(train_data["cues"].combine_chunks(), np.int64)
    densities = Ragged.of_bytes(
        train_data["densities"].combine_chunks(), np.float64
    ).values
    is_toxic = train_data["toxic"].to_numpy()
    group_sizes = train_data["copies"].to_numpy()
    return ToxicityModel(
        char_model,
        buckets,
        *_fit_logistic_regression(
            features, densities, is_toxic, group_sizes, len(buckets)
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "toxicity"
) -> DataFrame:
    """Add ``output.score`` (toxicity of the deobfuscated text, 0 to 1) and ``output.n_cues`` (features matched).

    Null and empty texts score the same as any text with no matching features. Long texts are not truncated, each row
    is scored independently, and empty input gives empty output.
    """
    restore = cache_per_worker(
        docs.sparkSession, lambda: make_text_restorer(model.characters)
    )

    def score(texts: pa.Array) -> dict:
        features, densities = _feature_densities(restore(texts), model.cues)
        return {
            "score": _predict_probabilities(
                features, densities, model.weights, model.bias
            ),
            "n_cues": features.lengths,
        }

    return docs.withColumn(
        output, make_text_udf(score, "score double, n_cues int")(valid_text())
    )
