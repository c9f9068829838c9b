"""Test word and shingle hashing against pure-Python tokenisation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import hash_shingles, slices, hash_words
from tests.llm.support import split_words

TEXTS = st.lists(
    st.text("aAbZz[@`{é\x00\x08\x0e\xa0 \t\r\n", max_size=40), min_size=2, max_size=6
)


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(texts, pa.binary())[1:])
    assert counts.tolist() == [len(split_words(text)) for text in texts[1:]]
    assert_one_to_one(
        [word for text in texts[1:] for word in split_words(text)], hashes
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingles_do_not_cross_document_boundaries(texts):
    word_lists = [split_words(text) for text in texts]
    shingles = [
        tuple(words[start : start + 3])
        for words in word_lists
        if words
        for start in range(max(1, len(words) - 2))
    ]
    assert_one_to_one(
        shingles, np.concatenate(hash_shingles(pa.array(texts, pa.large_binary()), 3))
    )


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array([b"ab", b"cd", b"e" * 9, b"", b"f"])
    assert list(slices(texts, 4)) == [slice(0, 2), slice(2, 3), slice(3, 5)]
