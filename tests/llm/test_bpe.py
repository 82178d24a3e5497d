import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_output
from tests.support import make_df
from zonelevy.llm.automaton import LONG_WORD_THRESHOLD, NONE, TokenAutomaton
from zonelevy.llm.bpe import (
    BpeDecoder,
    BpeEncoder,
    decode_tokens,
    encode_texts,
    read_tokenizer,
)
from zonelevy.llm.ragged import Ragged
from zonelevy.llm.token_files import library_encoder


def apply_merges_in_order(
    word: list[int], merges: list[tuple[int, int]], n_symbols: int
) -> list[int]:
    for token, pair in enumerate(merges, n_symbols):
        merged = []
        for symbol in word:
            merged.append(symbol)
            if tuple(merged[-2:]) == pair:
                merged[-2:] = [token]
        word = merged
    return word


@pytest.mark.parametrize("seed", range(30))
def test_automaton_accepts_and_produces_only_canonical_tokenizations(seed):
    rng, merges = random.Random(seed), []
    for n_tokens in range(3, 28):
        merges.append(
            (
                rng.randrange(1 + rng.randrange(n_tokens)),
                rng.randrange(1 + rng.randrange(n_tokens)),
            )
        )
    automaton = TokenAutomaton(3, merges)
    token_symbols = [[0], [1], [2]]
    for left, right in merges:
        token_symbols.append(token_symbols[left] + token_symbols[right])

    words = [rng.choices(range(3), [4, 2, 1], k=rng.randrange(14)) for _ in range(100)]
    words[50:50] = [
        rng.choices(range(3), [4, 2, 1], k=LONG_WORD_THRESHOLD + extra)
        for extra in (0, 1, 500)
    ] + [[0] * 999]
    actual = automaton.encode(Ragged.of_lists(words, np.int64)).to_lists().to_pylist()
    assert actual == [apply_merges_in_order(word, merges, 3) for word in words]
    for tokens in (rng.choices(range(len(token_symbols)), k=2) for _ in range(100)):
        state = np.zeros(1, np.int64)
        for token in tokens:
            state = state if state == NONE else automaton.step(state, np.array([token]))
        assert (state != NONE) == (
            apply_merges_in_order(
                token_symbols[tokens[0]] + token_symbols[tokens[1]], merges, 3
            )
            == tokens
        )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request):
    tokenizer_config = read_tokenizer(request.param)
    encoder = BpeEncoder(tokenizer_config)
    hf_tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    hf_encode_batch = library_encoder(json.dumps(tokenizer_config))
    return (
        hf_tokenizer,
        hf_encode_batch,
        encoder.splitter.text_encoder(encoder.encode),
        BpeDecoder(tokenizer_config),
    )


TEXT_FRAGMENTS = st.text() | st.sampled_from(
    [" ", "\n", "'s", "'LL", "<|endoftext|>", "<|", "́", "aaaaa", "The", "\x85"]
)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), max_size=4))
def test_encoding_and_decoding_match_hf_tokenizer(codecs, texts):
    hf_tokenizer, hf_encode_batch, encode, decoder = codecs
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids = encode(pa.array(texts, pa.string()))
    assert (
        ids.to_lists().to_pylist()
        == expected
        == hf_encode_batch(pa.array(texts, pa.string())).to_lists().to_pylist()
    )
    assert decoder.decode(ids).cast("string").to_pylist() == hf_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshrdlu", "=-"])
def test_long_word_encoding_matches_hf_tokenizer(codecs, letters):
    hf_tokenizer, _, encode, _ = codecs
    word = "".join(random.Random(1).choices(letters, k=100_001))
    assert (
        encode(pa.array([word])).values.tolist()
        == hf_tokenizer.encode(word, add_special_tokens=False).ids
    )


def test_encodes_edge_case_rows_without_truncation(spark):
    tokenizer_config = read_tokenizer("word_bpe_49k.json")
    hf_tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    actual = collect_output(
        encode_texts(documents(spark, EDGE_CASE_ROWS), tokenizer_config), "tokens"
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    for _, text, tokens in actual:
        ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert tokens == {"ids": np.array(ids, "<u4").tobytes(), "n_tokens": len(ids)}


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer_config = read_tokenizer("byte_bpe_50k.json")
    lead_byte_id = tokenizer_config["model"]["vocab"]["Ã"]
    ids_df = make_df(
        spark,
        "ids binary",
        [(None,), (np.array([64, 10**6, lead_byte_id, 65], "<u4").tobytes(),)],
    )
    assert [
        row.decoded for row in decode_tokens(ids_df, tokenizer_config, "ids").collect()
    ] == ["", "a�b"]


def test_rejects_options_that_change_merge_behavior():
    tokenizer_config = read_tokenizer("word_bpe_49k.json")
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeEncoder(tokenizer_config)
