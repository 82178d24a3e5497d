"""Span-level and document-level language identification for mixed-language text.

Each word's candidates are restricted to the languages that use its script, then scored on hashed character n-grams.
Viterbi decoding finds the label sequence that maximizes the total score, with a penalty for each language switch.
Inference runs within each partition and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from zonelevy.llm.frames import (
    BATCH_BYTES,
    deterministic_uniform,
    map_texts,
    make_text_udf,
    unique_column_name,
    valid_text,
)
from zonelevy.llm.ragged import Ragged, concat_ranges
from zonelevy.llm.scripts import OTHER_SCRIPT, script_of
from zonelevy.llm.words import Words, hash_to_buckets, map_code_points
from zonelevy.operators.relational import aggregate, skew_join
from zonelevy.session import materialize

UNDETERMINED = "und"
# Broadcast the per-language document counts up to this many languages, so that sampling does not shuffle the texts.
MAX_BROADCAST_LANGUAGES = 100_000
_ORDER, _BITS = 4, 16
# A language uses a script if at least this fraction of its characters belong to that script.
_MIN_SCRIPT_SHARE = 0.02
# Fraction of a language's probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01
# Cost units per nat. Costs are integers so that tie and convergence checks are exact.
_COST_SCALE = 16
# Cap on a single word's cost for a candidate language, in nats, since the word may be a name or a loanword.
_MAX_WORD_COST = 6
_CHUNK_WORDS = 256
_RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram weights and script usage per language, with languages ordered by descending frequency.

    Weights are stored sparsely: ``seen_in`` lists the languages observed for each n-gram bucket, and ``lifts`` holds
    the corresponding log-probability ratios relative to an unseen n-gram.
    """

    languages: tuple[str, ...]
    seen_in: Ragged
    lifts: np.ndarray
    uses_script: np.ndarray

    def scores(self, padded: Ragged) -> np.ndarray:
        """Return the sum of n-gram log-probability ratios for each word and language."""
        buckets_by_order = list(_ngram_buckets(padded))
        is_used = np.zeros(len(self.seen_in), bool)
        for buckets in buckets_by_order:
            is_used[buckets] = True
        used = np.flatnonzero(is_used)
        bucket_to_row = np.cumsum(is_used) - 1
        entries = self.seen_in.take(used)
        weights = np.zeros((len(used), len(self.languages)), np.float32)
        weights[entries.owners, entries.values] = self.lifts[
            concat_ranges(self.seen_in.bounds[used], entries.lengths)
        ]
        return padded.holding(
            sum(weights.take(bucket_to_row[buckets], 0) for buckets in buckets_by_order)
        ).sums()


def _ngram_buckets(padded: Ragged) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram ending at each character, or ``2**_BITS`` if none does."""
    hashes = np.zeros(len(padded.values), np.uint64)
    positions = padded.positions
    for order in range(_ORDER):
        hashes = np.roll(hashes, 1) * np.uint64(0x110001) + padded.values
        yield np.where(positions >= order, hash_to_buckets(hashes, _BITS), 2**_BITS)


def _scripts(words: Ragged) -> np.ndarray:
    return map_code_points(words.values[words.bounds[:-1]], script_of)[0]


def _count_cells(batch: pa.RecordBatch) -> dict:
    """Count each language's n-grams by bucket and characters by script. Script cells follow the n-gram cells."""
    langs = batch["lang"].dictionary_encode()
    cells = []
    counts = []
    for lang_id in range(len(langs.dictionary)):
        texts = batch["text"].filter(pc.equal(langs.indices, lang_id))
        words, occurrences = Words.of_kinds(texts, script_of).spellings().distinct()
        occurrences = np.bincount(occurrences)
        padded = words.padded(ord(" "), 1, 1)
        histogram = np.zeros(2**_BITS + OTHER_SCRIPT + 1, np.int64)
        for buckets in _ngram_buckets(padded):
            np.add.at(
                histogram,
                buckets,
                np.repeat(occurrences, padded.lengths) * (buckets < 2**_BITS),
            )
        np.add.at(histogram[2**_BITS :], _scripts(words), occurrences * words.lengths)
        cells.append(np.flatnonzero(histogram))
        counts.append(histogram[cells[-1]])
    first_rows = np.repeat(
        np.unique(langs.indices, return_index=True)[1], list(map(len, cells))
    )
    cell_counts = {"cell": np.concatenate(cells), "n": np.concatenate(counts)}
    return cell_counts | {
        name: batch[name].take(first_rows) for name in ("lang", "size")
    }


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 10_000,
    max_documents: int = 2_000_000,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, sampling about ``documents_per_language`` rows per language.

    Any number of languages is supported; if their quotas exceed ``max_documents``, that budget is split evenly. Rows
    labelled ``und`` or with a null in either column are skipped, as are languages whose texts contain no letters.
    """
    labelled = docs.select("doc_id", "text", "lang").where(
        col("text").isNotNull() & (col("lang") != UNDETERMINED)
    )
    sizes = materialize(aggregate(labelled, ["lang"], "count(*) AS size"))
    n_languages = sizes.count()
    joined = skew_join(
        labelled,
        broadcast(sizes) if n_languages <= MAX_BROADCAST_LANGUAGES else sizes,
        "lang",
    )
    quota = min(documents_per_language, max_documents / max(n_languages, 1))
    sample = joined.where(
        deterministic_uniform("doc_id", "text") * col("size") < quota
    ).select(valid_text(), "lang", "size")

    partial_counts = map_texts(
        sample, _count_cells, "lang string, size long, cell int, n long"
    )
    totals = aggregate(partial_counts, ["lang", "size", "cell"], "sum(n) AS n")
    lang_stats = aggregate(
        totals, ["lang", "size"], "collect_list(struct(cell, n)) AS counts"
    ).toArrow()
    lang_stats = lang_stats.sort_by([("size", "descending"), ("lang", "ascending")])
    entries = lang_stats["counts"].combine_chunks()
    lang_ids, (cells, counts) = entries.value_parent_indices().to_numpy(), map(
        np.asarray, entries.flatten().flatten()
    )

    script_counts = np.zeros((OTHER_SCRIPT + 1, len(lang_stats)))
    is_script = cells >= 2**_BITS
    script_counts[cells[is_script] - 2**_BITS, lang_ids[is_script]] = counts[is_script]
    ngram_idx = np.argsort(cells, kind="stable")[: np.count_nonzero(~is_script)]
    ngram_probs = (
        counts[ngram_idx]
        / np.bincount(lang_ids[ngram_idx], counts[ngram_idx])[lang_ids[ngram_idx]]
    )
    return LanguageModel(
        tuple(lang_stats["lang"].to_pylist()),
        Ragged(
            lang_ids[ngram_idx].astype(np.int32),
            np.searchsorted(cells[ngram_idx], np.arange(2**_BITS + 2)),
        ),
        np.log1p((1 - _SMOOTHING) * ngram_probs * 2**_BITS / _SMOOTHING).astype(
            np.float32
        ),
        script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def _word_costs(words: Ragged, model: LanguageModel, barred: int) -> np.ndarray:
    """Return each word's cost per language, relative to its best language. The last column is for unknown scripts."""
    # Scale down the scores because each character appears in several highly correlated n-grams.
    scores = model.scores(words.padded(ord(" "), 1, 1)) / _ORDER
    is_candidate = model.uses_script[_scripts(words)]
    best_scores = scores.max(axis=1, where=is_candidate, initial=-np.inf, keepdims=True)
    costs = np.where(
        is_candidate,
        (_COST_SCALE * np.minimum(best_scores - scores, _MAX_WORD_COST)).round(),
        barred,
    )
    return np.column_stack([costs, barred * is_candidate.any(axis=1)]).astype(np.int32)


def _viterbi_forward(costs: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Run the Viterbi forward pass, returning each state's path cost relative to the best state at each word.

    Chunks of words run in parallel from speculative initial costs and are recomputed until those costs stop changing.
    Paths converge within a few words, so few reruns are needed (Maleki, Musuvathi and Mytkowicz, 2014).
    """
    n_words, n_states = costs.shape
    padding = -n_words % _CHUNK_WORDS
    costs = (
        np.pad(costs, ((0, padding), (0, 0)))
        .reshape(-1, _CHUNK_WORDS, n_states)
        .transpose(1, 2, 0)
        .copy()
    )
    penalties = np.pad(penalties, (0, padding)).reshape(-1, _CHUNK_WORDS).T
    path_costs = np.empty_like(costs)
    initial_costs = np.zeros(costs.shape[1:], costs.dtype)
    stale_chunks = np.arange(costs.shape[2])
    while len(stale_chunks):
        prev_costs = initial_costs[:, stale_chunks]
        chunk_costs = costs.take(stale_chunks, axis=2)
        for total, penalty in zip(chunk_costs, penalties.take(stale_chunks, axis=1)):
            total += np.minimum(prev_costs, penalty)
            total -= total.min(axis=0)
            prev_costs = total
        path_costs[:, :, stale_chunks] = chunk_costs
        stale_chunks = (
            np.flatnonzero((initial_costs[:, 1:] != path_costs[-1, :, :-1]).any(axis=0))
            + 1
        )
        initial_costs[:, 1:] = path_costs[-1, :, :-1]
    return path_costs.transpose(1, 2, 0).reshape(n_states, -1)[:, :n_words]


def best_spans(
    costs: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the state of every span on each text's minimum-cost path, in order.

    ``costs`` has one row per word and one column per state. Text ``i`` covers words ``bounds[i]:bounds[i + 1]``.
    Ties are broken by staying in the same state, then by the lowest state index.
    """
    non_empty = np.flatnonzero(np.diff(bounds))
    first = bounds[non_empty]
    last = bounds[non_empty + 1] - 1
    penalties = np.full(len(costs), penalty, costs.dtype)
    penalties[first] = 0
    path_costs = _viterbi_forward(costs, penalties)
    is_span_start = np.roll(path_costs > penalty, 1, axis=1)
    is_span_start[:, first] = True
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(costs), dtype=np.int32), axis=1
    )

    states = np.full(len(costs), -1)
    while len(last):
        state = path_costs[:, last].argmin(axis=0)
        start = backpointers[state, last]
        states[start] = state
        first, last = first[start > first], start[start > first] - 1
    starts = np.flatnonzero(states >= 0)
    return starts, states[starts]


def _identify(texts: pa.Array, model: LanguageModel, penalty: int) -> dict:
    words = Words.of_kinds(texts, script_of)
    n_languages = len(model.languages)
    vocab, inverse = words.spellings().distinct()
    costs = _word_costs(
        vocab, model, barred=2 * penalty + _COST_SCALE * _MAX_WORD_COST + 1
    ).take(inverse, axis=0)
    letters_per_word = vocab.holding(
        map_code_points(vocab.values, str.isalpha)[0] > 0
    ).sums()[inverse]
    starts, states = best_spans(costs, words.bounds, penalty)

    span_bounds = np.append(starts, len(costs))
    spans = Ragged(states, np.searchsorted(starts, words.bounds))
    letters_per_lang = np.zeros((len(texts), n_languages + 1))
    np.add.at(
        letters_per_lang,
        (spans.owners, states),
        Ragged(letters_per_word, span_bounds).sums(),
    )
    n_letters = letters_per_lang.sum(axis=1)
    letters_per_lang[:, n_languages] = 0
    primary_lang = letters_per_lang.argmax(axis=1)
    is_primary = states == primary_lang[spans.owners]
    total_costs = (
        spans.holding(Ragged(costs, span_bounds).sums() * is_primary[:, None]).sums()
        / _COST_SCALE
    )
    likelihoods = np.exp(total_costs.min(axis=1, keepdims=True) - total_costs)
    confidence = likelihoods[np.arange(len(texts)), primary_lang] / likelihoods.sum(
        axis=1
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    text_starts = words.texts.bounds[spans.owners]
    fields = [
        words.starts[starts] - text_starts,
        words.ends[span_bounds[1:] - 1] - text_starts,
        labels.take(states),
    ]
    return {
        "lang": labels.take(np.where(n_letters > 0, primary_lang, n_languages)),
        "score": confidence * letters_per_lang.max(axis=1) / n_letters.clip(1),
        "spans": spans.holding(
            pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        ).to_lists(),
    }


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    output: str = "language",
) -> DataFrame:
    """Add an ``output`` struct column with the ``lang``, ``score`` and ``spans`` predicted from each row's text.

    Each span has ``start`` and exclusive ``end`` character offsets and a ``lang``, which is ``und`` for unknown
    scripts. Each language switch costs ``switch_penalty`` nats. The primary language is the one whose spans contain
    the most letters, with ties going to the more frequent language. The score is that language's fraction of the
    letters multiplied by its probability over those spans.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Texts
    entirely in unknown scripts get the most frequent language with score 0. Long texts are not truncated and need
    O(words * languages) memory. Rows are classified independently, and empty input produces empty output.
    """

    def label_spans(texts: pa.Array) -> dict:
        return _identify(texts, model, round(_COST_SCALE * switch_penalty))

    # Memory usage is O(words * languages), so use smaller batches when there are many languages.
    max_batch_bytes = BATCH_BYTES * 8 // max(len(model.languages), 8)
    return docs.withColumn(
        output,
        make_text_udf(label_spans, _RESULT_SCHEMA, max_batch_bytes)(valid_text()),
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Filter to documents whose primary language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all languages in the model. The default threshold accepts an even mix of two known
    languages. If the model has no languages, all documents are returned.
    """
    if not model.languages:
        return docs
    tmp_col = unique_column_name(docs, "language")
    is_accepted = col(tmp_col)["lang"].isin(*(languages or model.languages)) & (
        col(tmp_col)["score"] >= min_score
    )
    return (
        identify_languages(docs, model, output=tmp_col).where(is_accepted).drop(tmp_col)
    )
