"""Cache ``tokenizers`` output per word, regardless of case and surrounding punctuation.

A space-delimited segment is *plain* if it contains only Latin, Greek or Cyrillic letters and ASCII punctuation.
CLIP-style tokenizers normalize such segments character by character and split them only at letter/punctuation
boundaries, so each piece can be encoded and cached independently. Other segments are passed to the tokenizer unsplit.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from zonelevy.llm.memo import remembering
from zonelevy.llm.ragged import Ragged, offsets_from_lengths
from zonelevy.llm.words import Words

_CLIP_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLIP_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_WORD},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LETTER, _PUNCTUATION, _OTHER = 1, 2, 3
# NFC never composes a letter below this code point with the preceding character.
_END_OF_CYRILLIC = 0x500
# Large enough to amortize call overhead, and small enough for the tokenizer's working set to fit in the CPU cache.
_WORDS_PER_CALL = 128


def has_plain_words(config: dict) -> bool:
    """Return whether a tokenizer config uses exactly the CLIP rules and no added token can occur in a plain segment."""
    return (
        config.get("normalizer")
        == {"type": "Sequence", "normalizers": _CLIP_NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _CLIP_SPLITTERS}
        and all("<" in token["content"] for token in config["added_tokens"])
    )


class _Alphabet:
    """Character class and normalization lookup tables for plain segments, derived from the tokenizer's rules."""

    def __init__(self, tokenizer: Tokenizer):
        self._kinds = np.full(_END_OF_CYRILLIC + 1, _OTHER, np.uint8)
        self._normal = np.arange(_END_OF_CYRILLIC + 1, dtype=np.uint32)
        # Exclude ' and <, which can start a contraction or an added token.
        self._kinds[[ord(char) for char in string.punctuation if char not in "'<"]] = (
            _PUNCTUATION
        )
        for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
            normalized = tokenizer.normalizer.normalize_str(letter)
            if len(normalized) == 1 and ord(normalized) < _END_OF_CYRILLIC:
                self._kinds[ord(letter)], self._normal[ord(letter)] = _LETTER, ord(
                    normalized
                )

    def split(self, segments: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the pieces of UTF-8 segments and per-segment offsets. Only plain segments are normalized and split."""
        segments = Ragged.of_characters(segments.to_strings())
        char_classes = self._kinds.take(segments.values, mode="clip")
        is_plain = np.repeat(
            segments.where(char_classes == _OTHER).lengths == 0, segments.lengths
        )
        normalized = np.where(
            is_plain, self._normal.take(segments.values, mode="clip"), segments.values
        )
        pieces = Words(
            segments.holding(normalized), np.where(is_plain, char_classes, _OTHER)
        )
        return Ragged.of_bytes(pieces.spellings().to_strings()), pieces.bounds

    def are_words(self, pieces: Ragged) -> np.ndarray:
        """Return a boolean mask of the pieces that contain only letters."""
        pieces = Ragged.of_characters(pieces.to_strings())
        return (
            pieces.where(
                self._kinds.take(pieces.values, mode="clip") != _LETTER
            ).lengths
            == 0
        )


def plain_word_encoder(
    tokenizer: Tokenizer, fallback: Callable[[Ragged], Ragged]
) -> Callable[[pa.Array], Ragged]:
    """Build a function that encodes a batch of texts as token ids.

    Words from plain segments are already normalized and split, so they go directly to the tokenizer's model. All other
    pieces are encoded by ``fallback``, which maps rows of UTF-8 bytes to token ids.
    """
    alphabet = _Alphabet(tokenizer)
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = Sequence(
        [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
    )

    def encode_words(words: Ragged) -> Ragged:
        texts = words.to_strings().to_numpy(zero_copy_only=False)
        ids = []
        lengths = np.zeros(len(words), np.int64)
        for start in range(0, len(texts), _WORDS_PER_CALL):
            encoding = word_tokenizer.encode(
                " ".join(texts[start : start + _WORDS_PER_CALL]),
                add_special_tokens=False,
            )
            ids += encoding.ids
            np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
        return Ragged(np.array(ids, np.int32), offsets_from_lengths(lengths))

    @remembering
    def encode_pieces(pieces: Ragged) -> Ragged:
        is_word = alphabet.are_words(pieces)
        word_idx = np.flatnonzero(is_word)
        other_idx = np.flatnonzero(~is_word)
        ids = encode_words(pieces.take(word_idx)).followed_by(
            fallback(pieces.take(other_idx))
        )
        return ids.take(np.argsort(np.append(word_idx, other_idx), kind="stable"))

    def encode(texts: pa.Array) -> Ragged:
        segments = Words.between_spaces(texts)
        distinct_segments, inverse = segments.spellings().distinct()
        pieces, bounds = alphabet.split(distinct_segments)
        return (
            encode_pieces(pieces).joined(bounds).take(inverse).joined(segments.bounds)
        )

    return encode
