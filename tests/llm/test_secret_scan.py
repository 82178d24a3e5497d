"""All keys, passwords and tokens in this file are synthetic test data, mostly from a seeded random generator."""

import math
import random
import re
import sysconfig
from collections import Counter
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path
from statistics import NormalDist, fmean, pstdev

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_output
from zonelevy.llm.jobs import secret_spans
from zonelevy.llm.ragged import Ragged
from zonelevy.llm.randomness import (
    ENCODINGS,
    infer_encodings,
    randomness_margins,
    run_randomness_tests,
)
from zonelevy.llm.secret_scan import N_BANDS, find_secrets, fit_cutoffs, redact_secrets

ALPHABETS = {encoding.name: "".join(encoding.classes) for encoding in ENCODINGS}
WORDS = "get set user name index buffer default factory service request handler max value json http utf8 v2 id".split()


def random_secret(seed: int, encoding: str, length: int) -> str:
    return "".join(
        random.Random(f"{seed} {encoding} {length}").choices(
            ALPHABETS[encoding], k=length
        )
    )


def random_identifier(seed: int) -> str:
    """Generate a source code identifier using a randomly chosen naming convention."""
    rng = random.Random(seed)
    words = rng.sample(WORDS, rng.randint(4, 9))
    styles = [
        "".join(map(str.title, words)),
        "".join(words),
        "".join(words).upper(),
        *(s.join(words) for s in "_-/"),
    ]
    return rng.choice(styles) + rng.choice(["", "", "2024", "01"])


def to_ragged_bytes(*texts: str) -> Ragged:
    return Ragged.of_bytes(pa.array(texts))


def pattern_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    rules = [
        (
            "assign",
            r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
            2,
            8,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    spans = (
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, rows, cutoffs=None) -> list[tuple]:
    docs = documents(spark, rows)
    results = collect_output(
        find_secrets(docs, fit_cutoffs(docs) if cutoffs is None else cutoffs), "secrets"
    )
    return [
        (text, [tuple(span.values()) for span in secrets["spans"]])
        for _, text, secrets in results
    ]


def test_infers_smallest_matching_encoding():
    examples = [
        "0123",
        "beef7",
        "BEEF7",
        "XYZ27",
        "xyz09",
        "XYZ09",
        "xYz09",
        "x+Y/9",
        "x-Y_9",
        "x+Y_9",
        "é",
    ]
    expected = [
        "hex",
        "hex",
        "HEX",
        "BASE32",
        "base36",
        "BASE36",
        "base62",
        "base64",
        "base64url",
        None,
        None,
    ]
    assert [
        [*ALPHABETS, None][index]
        for index in infer_encodings(to_ragged_bytes(*examples))
    ] == expected


def test_randomness_scores_match_reference_statistics():
    def to_z_score(chi_squared: float, dof: int) -> float:
        return ((chi_squared / dof) ** (1 / 3) - 1 + 2 / (9 * dof)) / math.sqrt(
            2 / (9 * dof)
        )

    def chi_squared(counts: Counter, expected: dict) -> float:
        return sum((counts[cell] - mean) ** 2 / mean for cell, mean in expected.items())

    # 5/8 of hex characters are digits, so this enumerates all length-5 class sequences in their expected proportions.
    transitions = [
        sum(a != b for a, b in pairwise(classes))
        for classes in product([True] * 5 + [False] * 3, repeat=5)
    ]
    examples = [random_secret(seed, "hex", 5) for seed in range(30)]
    for token, scores in zip(
        examples,
        run_randomness_tests(
            to_ragged_bytes(*examples), np.zeros(len(examples), np.int64)
        ),
    ):
        classes, values = list(map(str.isdigit, token)), [
            int(digit, 16) - 7.5 for digit in token
        ]
        # Two of the six hexadecimal letters are vowels.
        vowel_residuals = [
            (letter in "ae") - 1 / 3 for letter in filter(str.isalpha, token)
        ]
        assert list(scores) == pytest.approx(
            [
                to_z_score(
                    chi_squared(
                        Counter(token), dict.fromkeys(ALPHABETS["hex"], 5 / 16)
                    ),
                    15,
                ),
                to_z_score(
                    chi_squared(Counter(classes), {True: 25 / 8, False: 15 / 8}), 1
                ),
                (fmean(transitions) - sum(a != b for a, b in pairwise(classes)))
                / np.std(transitions),
                to_z_score(
                    (sum(a * b for a, b in pairwise(values)) / pstdev(range(16)) ** 2)
                    ** 2
                    / 4,
                    1,
                ),
                (
                    sum(vowel_residuals) / math.sqrt(len(vowel_residuals) * 2 / 9)
                    if vowel_residuals
                    else 0
                ),
            ]
        )


@pytest.mark.parametrize("number", range(len(ENCODINGS)), ids=list(ALPHABETS))
def test_random_token_scores_have_zero_mean_and_unit_variance(number):
    tokens = to_ragged_bytes(
        *(random_secret(seed, ENCODINGS[number].name, 80) for seed in range(2000))
    )
    scores = run_randomness_tests(tokens, np.full(len(tokens), number))
    assert (
        np.abs(scores.mean(axis=0)).max() < 0.15
        and np.abs(scores.std(axis=0) - 1).max() < 0.15
    )


@pytest.fixture(scope="module")
def real_names() -> list[str]:
    """Return long Python stdlib identifiers in several naming conventions. None were used to calibrate drift."""
    sources = (
        path
        for path in Path(sysconfig.get_path("stdlib")).rglob("*.py")
        if "site-packages" not in path.parts
    )
    definition_pattern = re.compile(
        r"^ *(?:def |class )?([A-Za-z_]\w{15,})(?: =|[(:])", re.MULTILINE | re.ASCII
    )
    names = {
        name
        for path in sources
        for name in definition_pattern.findall(path.read_text("latin-1"))
    }
    for words in [
        re.findall("[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+", name) for name in names
    ]:
        names |= {
            "".join(map(str.title, words)),
            "".join(words).lower(),
            "".join(words).upper(),
            "/".join(words),
        }
    return sorted(name for name in names if len(name) >= 16)


@pytest.mark.parametrize(
    "lengths", [range(16, 23), range(23, 32), range(32, 1000)], ids=str
)
def test_p_values_are_valid_for_real_identifiers(real_names, lengths):
    margins = randomness_margins(
        to_ragged_bytes(*(name for name in real_names if len(name) in lengths))
    )
    assert len(margins) > 100
    for threshold in (1, 2, 3):
        assert (margins >= threshold).mean() <= NormalDist().cdf(-threshold)


def test_pattern_findings_match_reference_regexes(spark):
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "PassWord",
        "secret",
        "ſecret",
        "toKen",
        "=",
        ": ",
        " ",
        "'",
        '"',
        "é😀",
    ]
    fragments += [
        "AKIA",
        "QWERTY123456",
        "0123456789abcdef",
        "deadbeef" * 2,
        "short",
        "a.b=c",
        "\n",
    ]
    rng = random.Random(2)
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(400)]
    rows += [
        (400, "token=secret: longenough1"),
        (401, "é" * 3_000_000 + " passwd = " + "ab" * 16),
    ]
    actual = run_secret_scan(spark, rows + EDGE_CASE_ROWS, np.full(N_BANDS, 2.0))
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    assert all(
        [span for span in spans if span[0] != "random"] == pattern_spans(text)
        for text, spans in actual
    )
    assert (
        min(
            Counter(
                span[0] for text, _ in actual for span in pattern_spans(text)
            ).values()
        )
        > 20
    )


def test_findings_match_per_band_benjamini_hochberg_with_low_false_discovery_rate(
    spark,
):
    keys = {
        random_secret(seed, name, length)
        for seed in range(12)
        for name in ALPHABETS
        for length in (20, 30, 44, 80)
    }
    tokens = sorted(keys | {random_identifier(seed) for seed in range(20_000)})
    spans_by_token = dict(
        run_secret_scan(spark, list(enumerate(tokens + tokens[:1] * 5000)))
    )

    candidates = {
        part
        for token in tokens
        for part in (token, *re.findall("[A-Za-z0-9]+", token))
        if len(part) >= 16
    }
    bands, discoveries = {}, set()
    for token, margin in zip(
        candidates, randomness_margins(to_ragged_bytes(*candidates))
    ):
        p_value = NormalDist().cdf(-int(16 * margin) / 16)
        bands.setdefault(int(2 * math.log2(len(token) / 16)), []).append(
            (p_value, token)
        )
    for ranked in map(sorted, bands.values()):
        passing_ranks = [
            rank
            for rank, (p_value, _) in enumerate(ranked, 1)
            if p_value <= 0.01 * rank / len(ranked)
        ]
        discoveries.update(
            token for _, token in ranked[: max(passing_ranks, default=0)]
        )
    for token, spans in spans_by_token.items():
        parts = {token, *re.findall("[A-Za-z0-9]+", token)}
        assert bool(spans) == bool(parts & discoveries or pattern_spans(token))

    reported = {token for token, spans in spans_by_token.items() if spans}
    assert len(reported - keys) <= 0.01 * len(reported)
    assert fmean(token in reported for token in keys if len(token) >= 44) > 0.85


def test_detects_and_redacts_embedded_secrets(spark):
    base62_key = random_secret(1, "base62", 40)
    base64_key = random_secret(2, "base64", 60)
    hex_key = random_secret(3, "hex", 64)
    non_secrets = "abcdefghijklmnopqrstuvwxyz0123456789 550e8400-e29b-41d4-a716-446655440000 20240115103000123456789"
    texts = [
        f"«é» /hooks/for/the_team/{base62_key}/now {base64_key}==",
        f"digest {hex_key}",
        non_secrets,
        "A" * 50,
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    cutoffs = fit_cutoffs(docs)
    expected_spans = [
        [("random", 24, 64), ("random", 69, 129)],
        [("hex", 7, 71)],
        [],
        [],
        [],
    ]
    assert dict(run_secret_scan(spark, list(enumerate(texts)), cutoffs)) == dict(
        zip(texts, expected_spans)
    )

    redacted_df = redact_secrets(docs, cutoffs)
    assert redacted_df.dtypes == docs.dtypes
    expected_texts = [
        f"«é» /hooks/for/the_team/{'*' * 40}/now {'*' * 60}==",
        f"digest {'*' * 64}",
        *texts[2:],
    ]
    assert sorted(redacted_df.select("doc_id", "text").collect()) == list(
        enumerate(expected_texts)
    )


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    cases = {
        f'é😀 Token = "{"ab" * 16}"': (1, 0, 1, "assign:3:44,hex:12:44"),
        f"my_API_KEY':AKIA{'Q' * 12}": (1, 1, 0, "assign:3:28,access:12:28"),
        f"{'0' * 31}apikey=12345678": (1, 0, 1, "hex:0:32,assign:31:46"),
        "password = 1234567": (0, 0, 0, ""),
        "token=secret: longenough": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(enumerate(cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(secret_spans(spark, str(tmp_path)).collect()) == [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
