import json
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from zonelevy.llm.bpe import read_tokenizer
from zonelevy.llm.token_files import (
    library_encoder,
    read_token_files,
    write_token_files,
)

ROWS = [
    (2 * seed, random_text(seed, 20, 500), "en") for seed in range(3000)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "corpus"
    tokenizer_config = read_tokenizer("word_bpe_49k.json")
    write_token_files(
        documents(spark, ROWS),
        str(output_dir),
        tokenizer_config,
        1,
        stripe_bytes=2**14,
        rows_per_index_entry=1000,
    )
    return output_dir


def count_scanned_rows(df) -> int:
    """Run the query and return the number of rows output by its scan, before Spark applies its own filter."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_token_ids_round_trip_in_order_with_offsets(spark, folder):
    tokenizer = Tokenizer.from_str(json.dumps(read_tokenizer("word_bpe_49k.json")))
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    expected = Counter(
        (doc_id, (*tokenizer.encode(text or "").ids, 1)) for doc_id, text, _ in ROWS
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        row[0] for row in ROWS if row[0] is not None
    )
    assert [row.start for row in actual] == [0] + [
        row.start + len(row.ids) for row in actual[:-1]
    ]
    assert all(row.n_tokens == len(row.ids) for row in actual)


def test_orc_files_are_globally_sorted_with_stripes_and_row_indexes(folder):
    files = [orc.ORCFile(path) for path in sorted(folder.glob("tokens/*.orc"))]
    ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].drop_null().to_pylist()
    ]
    assert ids == sorted(ids)
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }


def test_statistics_and_bloom_filters_prune_point_lookups(spark, folder):
    tokens_df = spark.read.orc(str(folder / "tokens"))
    assert 0 < count_scanned_rows(tokens_df.where("doc_id = 2500")) <= 1000
    # This missing odd ID is within the min/max range of the even IDs, so only a Bloom filter can rule it out.
    assert count_scanned_rows(tokens_df.where("doc_id = 2501")) == 0
    lookup_df = read_token_files(spark, str(folder)).where("doc_id = 2500")
    assert (
        "EqualTo(doc_id,2500)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )


def test_each_word_is_encoded_once_regardless_of_case_and_punctuation(monkeypatch):
    encode_calls = []
    original_encode = Tokenizer.encode

    def spy_encode(tokenizer, text, **kwargs):
        encode_calls.append(text)
        return original_encode(tokenizer, text, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode", spy_encode)
    encode_texts = library_encoder(json.dumps(read_tokenizer("word_bpe_49k.json")))
    words = ["".join(letters) for letters in product("aeénrsж", repeat=4)]
    for convert_case, punctuation in product(
        (str.lower, str.title, str.upper), ("", ",", ".")
    ):
        encode_texts(
            pa.array([" ".join(convert_case(word) + punctuation for word in words)])
        )
    assert Counter(" ".join(encode_calls).split()) == Counter([*words, ",", "."])
    assert len(encode_calls) < len(words) / 50


@pytest.mark.parametrize(
    "change",
    ["none", "case is kept", "marks stay attached", "a word is an added token"],
)
def test_encoder_matches_reference_tokenizer_across_casing_and_adjacent_characters(
    change,
):
    tokenizer_config = read_tokenizer("word_bpe_49k.json")
    added_tokens = tokenizer_config["added_tokens"]
    tokenizer_config |= {
        "none": {},
        "case is kept": {"normalizer": None},
        "marks stay attached": {"pre_tokenizer": {"type": "WhitespaceSplit"}},
        "a word is an added token": {
            "added_tokens": [
                *added_tokens,
                added_tokens[0] | {"id": 49408, "content": "Lot."},
            ]
        },
    }[change]
    fragments = [
        "",
        "Lot",
        "s",
        "'S",
        ".",
        "?",
        "7",
        " ",
        "É",
        "\u0301",
        "\u212a",
        "\xa0",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(triple) for triple in product(fragments, repeat=3)]
    templates = ("{0}", "Zone{0}", "{0}Zone,", "a{0}Z.", "({0}{0})", "={0}s")
    texts += [
        template.format(chr(code_point))
        for code_point in range(0x600)
        for template in templates
    ]
    tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    encode_texts = library_encoder(json.dumps(tokenizer_config))
    for batch in ([], [None, "", " "], texts, texts[::-1]):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert (
            encode_texts(pa.array(batch, pa.string())).to_lists().to_pylist()
            == expected
        )


def test_existing_corpus_is_not_overwritten(spark, folder):
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            documents(spark, []), str(folder), read_tokenizer("word_bpe_49k.json"), 1
        )
