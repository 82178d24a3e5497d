"""Detect credentials in text using known patterns and randomness tests on long tokens.

Each long token is scored by the tests in ``randomness``. Its margin gives a p-value for the null hypothesis that it is
non-random. A corpus has billions of such tokens, so any fixed cutoff would produce many false positives. Cutoffs are
instead fitted with the Benjamini-Hochberg procedure over all distinct tokens, which controls the false discovery rate.
Each length band has its own cutoff, so the many short words neither mask the few long keys nor get flagged with them.

Texts are scanned within their partitions. Only a hash and a score per distinct long token are shuffled.
"""

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from zonelevy.llm.frames import map_texts, make_text_udf, valid_text
from zonelevy.llm.ragged import Ragged, concat_ranges
from zonelevy.llm.randomness import IN_ANY_ALPHABET, randomness_margins
from zonelevy.llm.words import Words, hash_spans


class Pattern(NamedTuple):
    """A detection rule. The last capture group is the secret and must be at least ``shortest`` characters long."""

    kind: str
    regex: str
    shortest: int = 1


# Credential assignments, cloud access key ids and long hexadecimal strings.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Pattern("access", r"(AKIA[A-Z0-9]{12,})"),
    Pattern("hex", r"([0-9a-f]{32,})"),
)
RANDOM = "random"
KINDS = (*(pattern.kind for pattern in PATTERNS), RANDOM)

# Shorter tokens are statistically indistinguishable from words.
MIN_TOKEN_LENGTH = 16
# Each length band is sqrt(2) times as wide as the previous one. The last band is unbounded.
N_BANDS = 12
# Margins are rounded down to discrete steps. Margins beyond the last step are significant at any corpus size.
_STEPS_PER_DEVIATION, _N_STEPS = 16, 160

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int>>"


def _find_long_tokens(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return byte offsets and lengths of long tokens and, as keys may have a prefix, their long alphanumeric parts."""
    runs = Words(texts, IN_ANY_ALPHABET.view(np.uint8)[texts.values])
    is_long = runs.ends - runs.starts >= MIN_TOKEN_LENGTH
    starts = runs.starts[is_long]
    lengths = (runs.ends - runs.starts)[is_long]
    tokens = Ragged.of_spans(texts.values, starts, lengths)
    parts = Words(tokens, _IS_ALPHANUMERIC.view(np.uint8)[tokens.values])
    token_idx = parts.per_text(parts.starts).owners
    part_lengths = parts.ends - parts.starts
    is_long_part = (part_lengths >= MIN_TOKEN_LENGTH) & (
        part_lengths < lengths[token_idx]
    )
    part_starts = parts.starts + (starts - tokens.bounds[:-1])[token_idx]
    return np.append(starts, part_starts[is_long_part]), np.append(
        lengths, part_lengths[is_long_part]
    )


def _score_tokens(
    texts: Ragged, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's length band and its randomness margin, quantized to steps."""
    bands = np.minimum(2 * np.log2(lengths / MIN_TOKEN_LENGTH), N_BANDS - 1)
    steps = np.minimum(
        _STEPS_PER_DEVIATION
        * randomness_margins(Ragged.of_spans(texts.values, starts, lengths)),
        _N_STEPS - 1,
    )
    return bands.astype(np.int32), steps.astype(np.int32)


def fit_cutoffs(docs: DataFrame, false_discovery_rate: float = 0.01) -> np.ndarray:
    """Fit the minimum margin at which a token is flagged in each length band, using the ``text`` of all documents.

    Tokens are deduplicated, so duplicate documents do not affect the result. Null and empty texts have no tokens. An
    empty band gets the same cutoff as a band with one token.
    """
    if not 0 < false_discovery_rate < 0.5:
        raise ValueError("The false discovery rate must lie between 0 and 0.5.")

    def score_batch(batch: pa.RecordBatch) -> dict:
        texts = Ragged.of_bytes(batch["text"])
        token_spans = _find_long_tokens(texts)
        bands, steps = _score_tokens(texts, *token_spans)
        return {
            "token": hash_spans(texts.values, *token_spans).view(np.int64),
            "band": bands,
            "step": steps,
        }

    token_scores = map_texts(
        docs.select(valid_text()), score_batch, "token long, band int, step int"
    )
    counts = np.zeros((N_BANDS, _N_STEPS))
    for band, step, count in (
        token_scores.distinct().groupBy("band", "step").count().collect()
    ):
        counts[band, step] = count

    cutoffs = np.arange(_N_STEPS) / _STEPS_PER_DEVIATION
    p_values = np.array([math.erfc(cutoff / math.sqrt(2)) / 2 for cutoff in cutoffs])
    n_findings = counts[:, ::-1].cumsum(axis=1)[:, ::-1].clip(1)
    return np.where(
        p_values <= false_discovery_rate * n_findings / n_findings[:, :1],
        cutoffs,
        np.inf,
    ).min(axis=1)


def _find_secret_byte_spans(
    column: pa.Array, texts: Ragged, cutoffs: np.ndarray, whole_matches: bool = False
) -> np.ndarray:
    """Return the start and end byte offsets and the kind of every secret in a batch, sorted by start, then kind."""
    pattern_spans = [
        (*match.span(0 if whole_matches else match.lastindex), kind)
        for kind, pattern in enumerate(PATTERNS)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern.regex)
        ).to_numpy()
        for match in re.compile(pattern.regex.encode()).finditer(
            texts.values.data, *texts.bounds[row : row + 2]
        )
        if len(match[match.lastindex]) >= pattern.shortest
    ]
    starts, lengths = _find_long_tokens(texts)
    bands, steps = _score_tokens(texts, starts, lengths)
    token_spans = np.column_stack(
        [starts, starts + lengths, np.full(len(starts), KINDS.index(RANDOM))]
    )
    is_random = steps >= _STEPS_PER_DEVIATION * cutoffs[bands]
    spans = np.vstack(
        [np.array(pattern_spans, np.int64).reshape(-1, 3), token_spans[is_random]]
    )

    # Drop random tokens that are fully contained in another secret's span.
    starts, ends, kinds = spans = spans[
        np.lexsort((spans[:, 2], -spans[:, 1], spans[:, 0]))
    ].T
    spans = spans[
        :,
        (kinds != KINDS.index(RANDOM))
        | (ends > np.maximum.accumulate(np.append(0, ends))[:-1]),
    ]
    return spans[:, np.lexsort((spans[2], spans[0]))]


def find_secrets(
    docs: DataFrame,
    cutoffs: np.ndarray,
    output: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``output.spans`` with each secret's ``kind`` and its ``start`` and exclusive ``end`` character offsets.

    Patterns are matched independently from left to right, so spans of different kinds may overlap. Spans with the same
    start follow ``KINDS`` order. Null and empty texts have no spans, long texts are not truncated, duplicate rows get
    identical results, and empty input gives empty output. Only ``text`` is read; other columns can have any name or type.

    An assignment's span covers only its value. With ``whole_matches``, it starts at the credential name instead.
    """

    def scan_for_secrets(column: pa.Array) -> dict:
        texts = Ragged.of_bytes(column)
        starts, ends, kinds = _find_secret_byte_spans(
            column, texts, cutoffs, whole_matches
        )
        spans = Ragged(kinds, np.searchsorted(starts, texts.bounds))
        continuation_offsets = np.flatnonzero(texts.values & 0xC0 == 0x80)
        byte_offsets = np.array([texts.bounds[spans.owners], starts, ends])
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        fields = [pa.array(KINDS).take(kinds), starts - text_starts, ends - text_starts]
        return {
            "spans": spans.holding(
                pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
            ).to_lists()
        }

    return docs.withColumn(
        output, make_text_udf(scan_for_secrets, _SPANS_SCHEMA)(valid_text())
    )


def redact_secrets(docs: DataFrame, cutoffs: np.ndarray) -> DataFrame:
    """Replace every character flagged by ``find_secrets`` with ``*``. All other data, including nulls, is unchanged."""

    def mask_secrets(column: pa.Array) -> dict:
        texts = Ragged.of_bytes(column)
        starts, ends, _ = _find_secret_byte_spans(column, texts, cutoffs)
        redacted = texts.values.copy()
        redacted[concat_ranges(starts, ends - starts)] = ord("*")
        return {"text": texts.holding(redacted).to_strings()}

    redacted = make_text_udf(mask_secrets, "text string")(valid_text())["text"]
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))
