"""Statistical tests for whether tokens were drawn uniformly at random from their encoding's alphabet.

Each test returns a z-score. Random tokens of any length and encoding score about 0 with a standard deviation of about
1, and less random tokens score higher. Words, names, paths and numbers repeat characters, favour one character class
and rarely switch class. Pronounceable tokens have many vowels. Sequential values are autocorrelated.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

from zonelevy.llm.ragged import Ragged


class Encoding(NamedTuple):
    """An alphabet split into character classes. Non-random tokens of length ``n`` score about ``drift * sqrt(n)``."""

    name: str
    classes: tuple[str, ...]
    drift: float


# Common key encodings, smallest alphabet first. Except for hexadecimal, each drift is the largest value that did not
# underestimate p-values in any length band, calibrated on 40,000 names from public Python packages in five naming styles
# and on synthetic names with numbers. Most non-random tokens drift further, so these values favour fewer detections.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef"), 0.7),
    Encoding("HEX", (digits, "ABCDEF"), 0.7),
    Encoding("BASE32", ("234567", ascii_uppercase), 0.8),
    Encoding("base36", (digits, ascii_lowercase), 0.7),
    Encoding("BASE36", (digits, ascii_uppercase), 0.7),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase), 0.75),
    Encoding("base64", (digits + "+/", ascii_uppercase, ascii_lowercase), 0.75),
    Encoding("base64url", (digits + "-_", ascii_uppercase, ascii_lowercase), 0.75),
)
TESTS = ("symbols", "classes", "runs", "serial", "vowels")
# Down-weight the serial test: non-random tokens are barely more autocorrelated than random ones, so it mostly adds noise.
_WEIGHTS = np.array([1, 1, 1, 0.5, 1])


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build per-encoding lookup tables: byte values (-1 outside the alphabet), byte classes and class probabilities."""
    values = np.full((len(ENCODINGS), 256), -1)
    classes = np.zeros((len(ENCODINGS), 256), np.int64)
    class_probs = np.zeros((len(ENCODINGS), 3))
    for index, encoding in enumerate(ENCODINGS):
        alphabet = list("".join(encoding.classes).encode())
        sizes = [len(chars) for chars in encoding.classes]
        values[index, alphabet], classes[index, alphabet] = range(
            len(alphabet)
        ), np.repeat(range(len(sizes)), sizes)
        class_probs[index, : len(sizes)] = np.divide(sizes, len(alphabet))
    return values, classes, class_probs


_VALUES, _CLASSES, _SHARES = _tables()
IN_ANY_ALPHABET = (_VALUES >= 0).any(axis=0)
_IS_LETTER, _IS_VOWEL = (
    np.isin(range(256), list(chars.encode())) for chars in (ascii_letters, "aeiouAEIOU")
)
_VOWEL_SHARES = (_VALUES[:, _IS_VOWEL] >= 0).sum(axis=1) / (
    _VALUES[:, _IS_LETTER] >= 0
).sum(axis=1)


def infer_encodings(tokens: Ragged) -> np.ndarray:
    """Return the index of the first encoding that covers each token's bytes, or -1. Tokens must be non-empty."""
    byte_masks = np.packbits(_VALUES >= 0, axis=0, bitorder="little")[0]
    token_masks = np.bitwise_and.reduceat(byte_masks[tokens.values], tokens.bounds[:-1])
    return np.where(
        token_masks > 0,
        np.bitwise_count((token_masks & -token_masks) - 1).astype(np.int64),
        -1,
    )


def _standard_score(chi_squared: np.ndarray, dof: np.ndarray | int) -> np.ndarray:
    """Convert a chi-squared statistic to a z-score with about the same tail probability (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return (np.cbrt(chi_squared / dof) - 1 + variance) / np.sqrt(variance)


def run_randomness_tests(tokens: Ragged, encodings: np.ndarray) -> np.ndarray:
    """Return one row of z-scores per token, in ``TESTS`` order. Tokens must be at least three bytes long."""
    n = tokens.lengths
    token_idx = tokens.owners
    probs = _SHARES[encodings]
    radix = (_VALUES >= 0).sum(axis=1)[encodings]
    values = _VALUES[encodings[token_idx], tokens.values]
    classes = _CLASSES[encodings[token_idx], tokens.values]

    # Chi-squared uniformity tests over symbols and over classes, which have enough observations even in short tokens.
    symbols, counts = np.unique(token_idx * 64 + values, return_counts=True)
    symbol_chi2 = np.bincount(symbols // 64, counts**2, len(n)) * radix / n - n
    observed = np.bincount(token_idx * 3 + classes, minlength=3 * len(n)).reshape(-1, 3)
    expected = n[:, None] * probs
    class_chi2 = ((observed - expected) ** 2 / np.where(probs > 0, expected, 1)).sum(
        axis=1
    )

    # Runs test on character classes. Adjacent class changes share a character, which increases the variance.
    has_previous = tokens.positions > 0
    p_pair = (probs**2).sum(axis=1)
    p_triple = (probs**3).sum(axis=1)
    n_changes = tokens.holding((classes != np.roll(classes, 1)) & has_previous).sums()
    variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (p_triple - p_pair**2)
    runs_z = ((n - 1) * (1 - p_pair) - n_changes) / np.sqrt(variance)

    # Lag-1 serial correlation, using the alphabet's mean and variance.
    centred = values - ((radix - 1) / 2)[token_idx]
    serial = tokens.holding(centred * np.roll(centred, 1) * has_previous).sums() / (
        (radix**2 - 1) / 12 * np.sqrt(n - 1)
    )

    # Vowel frequency test: the signed square root of the chi-squared statistic for vowels versus consonants.
    n_vowels, n_letters = (
        tokens.holding(mask[tokens.values]).sums() for mask in (_IS_VOWEL, _IS_LETTER)
    )
    p_vowel = _VOWEL_SHARES[encodings]
    vowels_z = (n_vowels - n_letters * p_vowel) / np.sqrt(
        n_letters.clip(1) * p_vowel * (1 - p_vowel)
    )

    n_classes = (probs > 0).sum(axis=1)
    uniformity_z = _standard_score(symbol_chi2, radix - 1), _standard_score(
        class_chi2, n_classes - 1
    )
    return np.column_stack(
        [*uniformity_z, runs_z, _standard_score(serial**2, 1), vowels_z]
    )


def randomness_margins(tokens: Ragged, z_threshold: float = 4.0) -> np.ndarray:
    """Return how many standard deviations each token scores below a non-random token of the same length and encoding.

    Scores are combined with Stouffer's weighted method. The margin is 0 if any single test reaches ``z_threshold`` in
    either direction, or if the token matches no encoding.
    """
    encodings = infer_encodings(tokens)
    margins = np.zeros(len(tokens))
    valid_idx = np.flatnonzero(encodings >= 0)
    z_scores = run_randomness_tests(tokens.take(valid_idx), encodings[valid_idx])
    # Clip low scores: being more uniform than expected by chance is not evidence of randomness.
    combined_z = z_scores.clip(-1) @ _WEIGHTS / np.linalg.norm(_WEIGHTS)
    drift = np.array([encoding.drift for encoding in ENCODINGS])[encodings[valid_idx]]
    raw_margins = drift * np.sqrt(tokens.lengths[valid_idx]) - combined_z
    margins[valid_idx] = raw_margins.clip(0) * (np.abs(z_scores) < z_threshold).all(
        axis=1
    )
    return margins
