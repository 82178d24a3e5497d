"""Byte-pair encoding and decoding with a compiled automaton, using JSON files from the ``tokenizers`` library.

The merges are compiled once and shipped with the tasks, so no shuffle is needed. The library is used only for
normalization and pre-tokenization, so that its Unicode tables still apply; its merge implementation is never used.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from zonelevy.llm.automaton import TokenAutomaton
from zonelevy.llm.frames import make_text_udf, valid_text
from zonelevy.llm.memo import cache_per_worker, remembering
from zonelevy.llm.ragged import Ragged, offsets_from_lengths
from zonelevy.llm.words import Words, map_code_points

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Byte-level vocabularies map these bytes to their Latin-1 characters, and the rest to code points from U+0100 in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def read_tokenizer(name: str) -> dict:
    """Load a tokenizer's JSON config. ``name`` is an existing path or is resolved against ``TOKENIZER_DIR``."""
    path = (
        Path(name)
        if Path(name).exists()
        else Path(os.environ.get("TOKENIZER_DIR", ""), name)
    )
    return json.loads(path.read_text("utf-8")) | {"truncation": None, "padding": None}


class PreTokenizer:
    """A tokenizer without its model: extracts special tokens, then normalizes the rest and splits it into words."""

    def __init__(self, tokenizer: dict):
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._rules = Tokenizer.from_str(json.dumps(tokenizer | empty_model))
        self.special = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # If whitespace is only a delimiter, each whitespace-delimited span can be encoded independently and cached.
        with_spaces = self.split([" a \t\n\v\f\r! 1 "])[0]
        without_spaces = self.split(["a", "!", "1"])[0]
        self.ignores_spaces = with_spaces == without_spaces and not re.search(
            r"\s", "".join(self.special)
        )

    def split(self, texts: list[str]) -> tuple[list[str], list[int], np.ndarray]:
        """Return the flattened words of all texts, the indices of special tokens, and each text's word offsets."""
        normalizer = self._rules.normalizer
        splitter = self._rules.pre_tokenizer
        words, special_indices, offsets = [], [], [0]
        for text in texts:
            for i, piece in enumerate(self._special_pattern.split(text)):
                if i % 2:
                    special_indices.append(len(words))
                    words.append(piece)
                elif piece:
                    piece = (
                        normalizer.normalize_str(piece)
                        if normalizer is not None
                        else piece
                    )
                    words += (
                        [piece]
                        if splitter is None
                        else [word for word, _ in splitter.pre_tokenize_str(piece)]
                    )
            offsets.append(len(words))
        return words, special_indices, np.array(offsets)

    def text_encoder(self, encode_pieces):
        """Wrap an encoder for rows of UTF-8 bytes in a function that maps a batch of texts to token ids."""
        cached_encode = remembering(encode_pieces)
        ignores_spaces = self.ignores_spaces

        def encode(texts: pa.Array) -> Ragged:
            if not ignores_spaces:
                return encode_pieces(Ragged.of_bytes(texts))
            spans = Words.between_spaces(texts)
            return cached_encode(spans.spellings()).joined(spans.bounds)

        return encode


class BpeEncoder:
    """Compiles a tokenizer's merges into an automaton. Raises ``ValueError`` for unsupported options."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if tokenizer["normalizer"] else []),
        )
        unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            flag
            for flag in flags
            if any(token[flag] for token in tokenizer["added_tokens"])
        ]
        if model.get("type") != "BPE" or unsupported:
            raise ValueError(
                f"Only plain BPE can be compiled, not {model.get('type')} with {unsupported}."
            )
        self.splitter = PreTokenizer(tokenizer)
        self._suffix = model.get("end_of_word_suffix") or ""

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        symbols = [
            token
            for token in model["vocab"]
            if len(token.removesuffix(self._suffix)) == 1
        ]
        self._symbols = {symbol: index for index, symbol in enumerate(symbols)}
        token_indices, merges = dict(self._symbols), []
        for left, right in pairs:
            if (
                left not in token_indices
                or right not in token_indices
                or left + right in token_indices
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} must make a new token from earlier ones."
                )
            merges.append((token_indices[left], token_indices[right]))
            token_indices[left + right] = len(token_indices)
        self._automaton = TokenAutomaton(len(symbols), merges)
        self._ids = np.array(
            [model["vocab"][token] for token in token_indices], np.uint32
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode pre-tokenized words as token ids, dropping out-of-vocabulary characters."""
        characters = Ragged.of_characters(words)
        inner_symbols, final_symbols = map_code_points(
            characters.values,
            lambda character: self._symbols.get(character, -1) + 1,
            lambda character: self._symbols.get(character + self._suffix, -1) + 1,
        )
        symbols = inner_symbols.astype(np.int64)
        word_ends = characters.bounds[1:][characters.lengths > 0] - 1
        symbols[word_ends] = final_symbols[word_ends]
        tokens = self._automaton.encode(
            characters.holding(symbols - 1).where(symbols > 0)
        )
        return tokens.holding(self._ids[tokens.values])

    def encode(self, pieces: Ragged) -> Ragged:
        """Encode rows of UTF-8 bytes as token ids."""
        words, special_idx, offsets = self.splitter.split(
            pieces.to_strings().to_numpy(zero_copy_only=False).tolist()
        )
        distinct = pa.array(words, pa.string()).dictionary_encode()
        ids = self._encode_words(distinct.dictionary)
        rows = distinct.indices.to_numpy().copy()
        special_ids = np.array(
            [self.splitter.special[words[i]] for i in special_idx], np.uint32
        )
        rows[special_idx] = len(ids) + np.arange(len(special_idx))
        return (
            ids.followed_by(
                Ragged(special_ids, offsets_from_lengths(np.ones_like(special_ids)))
            )
            .take(rows)
            .joined(offsets)
        )


class BpeDecoder:
    """Decodes token ids to space-separated tokens, or to the underlying bytes for a byte-level tokenizer."""

    def __init__(self, tokenizer: dict):
        kind = (tokenizer["decoder"] or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {kind} is not supported.")
        tokens = {
            token_id: token for token, token_id in tokenizer["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in tokenizer["added_tokens"]}
        remapped = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_map = {chr(b): b for b in _PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(remapped)
        }

        def token_to_bytes(token: str) -> bytes:
            return (
                bytes(map(byte_map.get, token))
                if kind and set(token) <= byte_map.keys()
                else token.encode()
            )

        self._separator = b"" if kind else b" "
        self._labels = pa.array(
            [token_to_bytes(tokens.get(i, "")) for i in range(max(tokens) + 1)],
            pa.binary(),
        )
        self._known = np.array([i in tokens for i in range(len(self._labels) + 1)])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to bytes, skipping unknown ids."""
        known_ids = ids.where(self._known.take(ids.values, mode="clip"))
        return pc.binary_join(
            known_ids.holding(self._labels.take(known_ids.values)).to_lists(),
            self._separator,
        )


def encode_texts(
    docs: DataFrame, tokenizer: dict, output: str = "tokens", round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, adding ``output.ids`` (packed little-endian uint32) and ``output.n_tokens``.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding. Null text is treated
    as empty and yields no tokens. Texts and words of any length are encoded in full. Rows are encoded independently,
    so document ids, duplicates and other columns have no effect. Empty input yields empty output. If ``round_trip``
    is set, the ids are also decoded back to text as ``output.decoded``.
    """
    encoder = BpeEncoder(tokenizer)
    decoder = round_trip and BpeDecoder(tokenizer)
    schema = "ids binary, n_tokens long" + (", decoded string" if round_trip else "")
    encode = cache_per_worker(
        docs.sparkSession, lambda: encoder.splitter.text_encoder(encoder.encode)
    )

    def encode_batch(texts: pa.Array) -> dict:
        ids = encode(texts)
        return {
            "ids": ids.to_binary(),
            "n_tokens": ids.lengths,
            "decoded": round_trip and decoder.decode(ids),
        }

    return docs.withColumn(output, make_text_udf(encode_batch, schema)(valid_text()))


def decode_tokens(
    df: DataFrame, tokenizer: dict, ids_col: str = "tokens.ids", output: str = "decoded"
) -> DataFrame:
    """Decode the packed token ids in ``ids_col`` into the text column ``output``, including special tokens.

    Null or empty ids yield an empty string, unknown ids are skipped, and invalid UTF-8 becomes replacement characters.
    """
    decoder = BpeDecoder(tokenizer)

    def decode_batch(packed_ids: pa.Array) -> dict:
        return {"emitted": decoder.decode(Ragged.of_bytes(packed_ids, np.uint32))}

    decoded_bytes = make_text_udf(decode_batch, "emitted binary")(ids_col)["emitted"]
    return df.withColumn(output, make_valid_utf8(decoded_bytes.cast("string")))
