"""Tests for the batch helpers that bound per-task resource usage."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelstar.llm.batches import (
    StringFunctionCache,
    split_batches,
    split_words,
    strings_from_utf8,
    utf8_bytes,
)
from tests.llm.corpus import split_on_whitespace

TEXTS = st.lists(st.text("ab é😀\n\x1c\N{NO-BREAK SPACE}", max_size=8))


def test_oversized_text_is_kept_intact_in_its_own_batch():
    batch = pa.record_batch({"text": ["ab", "", "é", "a long one", "c", "d"]})
    assert [
        chunk["text"].to_pylist() for chunk in split_batches([batch], max_bytes=4)
    ] == [
        ["ab", "", "é"],
        ["a long one"],
        ["c", "d"],
    ]


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_and_utf8_round_trip_on_sliced_array(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    words, row_indices = split_words(sliced)
    assert list(zip(row_indices, words.to_pylist())) == [
        (n, word) for n, text in enumerate(texts) for word in split_on_whitespace(text)
    ]
    assert strings_from_utf8(*utf8_bytes(sliced)).to_pylist() == texts


def test_cache_computes_each_string_once_until_full():
    computed = []

    def compute_lengths(strings):
        computed.extend(strings.to_pylist())
        return pc.utf8_length(strings)

    cache = StringFunctionCache(compute_lengths, max_bytes=100)
    for strings in (["a", "bb", "a"], ["bb", "c" * 200], ["bb", "a"]):
        assert np.array_equal(cache(pa.array(strings)), list(map(len, strings)))
    assert computed == ["a", "bb", "c" * 200, "bb", "a"]
