"""Test word tokenization and hashing against Python's built-in splitting and equality."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from punctual.llm.arrays import chunk_slices, lookup_sorted
from punctual.llm.words import Words
from tests.llm.samples import words_of

TEXTS = st.lists(st.none() | st.text("ab\0é \t\n\r\x0b\x1c ", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.spelled(np.arange(len(expected))).to_pylist() == expected


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_hashes_match_iff_shingles_are_equal(texts):
    hashes, _ = Words.of(pa.array(texts, pa.string())).shingles(2)
    shingles = [
        tuple(words[i : i + 2])
        for words in filter(None, map(words_of, texts))
        for i in range(max(1, len(words) - 1))
    ]
    assert (
        len(set(zip(hashes, shingles, strict=True)))
        == len(set(hashes))
        == len(set(shingles))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes)) == 100


def test_chunk_slices_align_with_row_boundaries():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in chunk_slices(np.array([3, 0, 7, 50, 1, 1]), 10)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 6)]


def test_lookup_sorted_returns_matching_indices():
    hashes = np.array([5, -7, 1029, 9])
    assert np.array_equal(lookup_sorted(np.array([-7, 5]), hashes), [[0, 1], [1, 0]])
    assert np.array_equal(lookup_sorted(hashes[:0], hashes), [[], []])
