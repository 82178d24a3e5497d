import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from zonelevy.llm.memo import remembering
from zonelevy.llm.ragged import Ragged
from zonelevy.llm.words import Words, alphanumeric, hash_windows

TEXTS = st.lists(
    st.none() | st.text("aAbé\U0001f600\x00\x1c  \t\n\v", max_size=40), max_size=6
)


def words_per_text(words: Words) -> list[list[str]]:
    return words.per_text(words.spellings().to_strings()).to_lists().to_pylist()


@given(TEXTS)
def test_tokenizes_on_ascii_whitespace(texts):
    words = Words.between_spaces(
        pa.array(["skipped", *texts], pa.string())[1:], fold_ascii=True
    )
    assert words_per_text(words) == [
        re.findall(r"[^\x20\x09-\x0d]+", (text or "").replace("A", "a"))
        for text in texts
    ]


@given(TEXTS)
def test_window_hashes_match_iff_words_match(texts):
    words = Words.between_spaces(pa.array(texts, pa.string()))
    hashes, is_complete = hash_windows(words.hashes(), [0, 2])
    windows = [
        (row[i], row[i + 2])
        for row in words_per_text(words)
        for i in range(len(row) - 2)
    ]
    assert len(windows) == is_complete.sum()
    assert (
        len(set(windows))
        == len(set(hashes[is_complete]))
        == len(set(zip(windows, hashes[is_complete])))
    )


def test_alphanumeric_words_ignore_case_and_punctuation():
    words = Words.of_kinds(pa.array(["Über-all, 42nd!", None, "漢字ab"]), alphanumeric)
    assert words_per_text(words) == [["über", "all", "42nd"], [], ["漢", "字", "ab"]]


def test_memoized_results_are_correct_when_cache_is_full():
    cache_misses = []

    def reverse(words: Ragged) -> Ragged:
        strings = words.to_strings().to_pylist()
        cache_misses.extend(strings)
        return Ragged.of_bytes(pa.array([word[::-1] for word in strings], pa.string()))

    cached_reverse = remembering(reverse, most_bytes=4)
    for batch in (["ab", "cd", "ab"], ["cd", "efg"], ["efg", "ab"], []):
        results = cached_reverse(Ragged.of_bytes(pa.array(batch, pa.string())))
        assert results.to_strings().to_pylist() == [word[::-1] for word in batch]
    assert cache_misses == ["", "ab", "cd", "efg", "efg"]


def test_ragged_sums_are_zero_for_empty_rows():
    assert Ragged(
        np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])
    ).sums().tolist() == [0, 3, 0, 4, 0]
