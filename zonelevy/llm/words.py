"""Tokenize a batch of texts into words, and hash words and sliding windows of words."""

import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from zonelevy.llm.ragged import Ragged, offsets_from_lengths, concat_ranges

# Character classes. A word is a run of one class other than GAP, except that each SOLO character is its own word.
GAP, WORD, SOLO = 0, 1, 255
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += _HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map unsigned 64-bit hashes to ``2 ** bits`` buckets."""
    return ((hashes * _HASH_MULTIPLIER) >> (64 - bits)).view(np.int64)


def hash_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each non-empty span of an array to 64 bits, in 8-byte chunks. Different seeds give independent hashes."""
    data = np.append(values.view(np.uint8), np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts = starts * values.itemsize
    lengths = lengths * values.itemsize

    def hash_chunks(
        positions: np.ndarray, remaining: np.ndarray, span_offsets: np.ndarray
    ) -> np.ndarray:
        chunk_bytes = uint64_view[positions] << (
            64 - 8 * np.minimum(remaining, 8)
        ).view(np.uint64)
        return mix64(chunk_bytes ^ mix64(span_offsets + (seed << 40)))

    hashes = hash_chunks(starts, lengths, np.zeros(1, np.int64)) + lengths.view(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    hashes[long_spans] += Ragged(
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets, offsets),
        offsets_from_lengths(n_extra_chunks),
    ).sums()
    return mix64(hashes)


def hash_windows(
    hashes: Ragged, offsets: Iterable[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the window at ascending ``offsets`` from each word, and return a mask of windows that fit in their row."""
    offsets = list(offsets)
    word_hashes = np.append(hashes.values, np.zeros(offsets[-1], np.uint64))
    windows = np.zeros(len(hashes.values), np.uint64)
    for offset in offsets:
        windows *= _HASH_MULTIPLIER
        windows += word_hashes[offset : offset + len(windows)]
    is_complete = np.ones(len(windows), bool)
    n_incomplete = np.minimum(hashes.lengths, offsets[-1])
    is_complete[concat_ranges(hashes.bounds[1:] - n_incomplete, n_incomplete)] = False
    return mix64(windows), is_complete


def map_code_points(
    code_points: np.ndarray, *funcs: Callable[[str], int]
) -> list[np.ndarray]:
    """Map the code points through each function, calling it once per distinct character."""
    present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    present[code_points] = True
    characters = [chr(code_point) for code_point in np.flatnonzero(present)]
    results = []
    for func in funcs:
        mapped = [int(func(character)) for character in characters]
        lookup_table = np.zeros(
            len(present), np.min_scalar_type(max(mapped, default=0))
        )
        lookup_table[present] = mapped
        results.append(lookup_table[code_points])
    return results


def is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def alphanumeric(character: str) -> int:
    """Classify a character for alphanumeric tokenization. Ideographs and kana, written without spaces, are SOLO."""
    if not (is_letter_or_mark(character) or character.isalnum()):
        return GAP
    return (
        SOLO
        if unicodedata.name(character, "").startswith(("CJK", "HIRAGANA", "KATAKANA"))
        else WORD
    )


class Words:
    """Word start and end offsets for a batch of texts. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: Ragged, char_classes: np.ndarray):
        self.texts = texts
        self._inside = char_classes != GAP
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
            char_classes[1:] == SOLO
        )
        is_boundary[texts.bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.ends = np.flatnonzero(is_boundary[1:] & self._inside) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    @staticmethod
    def between_spaces(texts: pa.Array, fold_ascii: bool = False) -> "Words":
        """Split UTF-8 bytes on ASCII whitespace, optionally lowercasing A to Z."""
        rows = Ragged.of_bytes(texts)
        data = rows.values
        if fold_ascii:
            rows = rows.holding(data + (data - ord("A") < 26).view(np.uint8) * 32)
        return Words(rows, ((data != ord(" ")) & (data - ord("\t") > 4)).view(np.uint8))

    @staticmethod
    def of_kinds(texts: pa.Array, classify: Callable[[str], int]) -> "Words":
        """Split texts into lowercased runs of code points of the same character class."""
        rows = Ragged.of_characters(texts)
        lowercased, char_classes = map_code_points(
            rows.values, lambda character: ord(character.lower()[0]), classify
        )
        return Words(rows.holding(lowercased.astype(np.uint32)), char_classes)

    def per_text(self, values: np.ndarray) -> Ragged:
        """Group per-word values into one row per text."""
        return Ragged(values, self.bounds)

    def spellings(self) -> Ragged:
        """Return one row of bytes or code points per word."""
        return Ragged(
            self.texts.values[self._inside],
            offsets_from_lengths(self.ends - self.starts),
        )

    def hashes(self, seed: int = 0) -> Ragged:
        """Return the word hashes of each text."""
        return self.per_text(
            hash_spans(self.texts.values, self.starts, self.ends - self.starts, seed)
        )
