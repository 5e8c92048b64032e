"""Tests for byte-pair encoding: parity with tiktoken and lossless round trips."""

import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from punctual.llm.arrays import to_list_array
from punctual.llm.bpe import Vocabulary, merge_bytes
from punctual.llm.perfect_hash import PerfectHash
from punctual.llm.pretokens import SPLIT_PATTERN, MergeCache, split
from tests.compare import assert_rows
from tests.llm.samples import generate_prose, table, with_clashing_columns


@pytest.fixture(scope="module")
def vocabulary(rank_file) -> Vocabulary:
    return Vocabulary.read(rank_file)


@pytest.mark.parametrize("count", [1, 2, 3, 5000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(count):
    keys = pa.array([b"key %d" % i for i in range(count)])
    perfect_hash = PerfectHash.of(keys, np.arange(count))
    assert len(perfect_hash.keys) == count
    assert perfect_hash.get(keys).tolist() == list(range(count))
    assert perfect_hash.get(pa.array([b"", b"key", b"key 0\0"])).tolist() == [
        -1,
        -1,
        -1,
    ]


def test_merges_lowest_rank_first_with_leftmost_tie_break():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert merge_bytes(ranks, b"aaaab") == (3, 0, 2)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("ab1 .'stre\n\t  \x1c\x85é語😀", max_size=30), max_size=4))
def test_token_ids_match_tiktoken_for_random_text(vocabulary, encoding, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from([*"' \n1.stmdrlé", "'re", "'ve", "'ll"])), max_size=4
    )
)
def test_batch_split_matches_per_text_regex_split(fragments):
    texts = list(map("".join, fragments))
    pretokens, offsets = split(pa.array(texts, pa.string()))
    actual = to_list_array(pretokens.cast(pa.string()), offsets).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_merge_cache_eviction_does_not_change_token_ids(
    rank_file, encoding, monkeypatch
):
    monkeypatch.setattr(MergeCache, "SLOTS", 7)
    vocabulary = Vocabulary.read(rank_file)
    text = f"{generate_prose(30, 1)} qz qzz {'z' * 23} {'z' * 24}"
    for _ in range(3):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            encoding.encode_ordinary(text)
        ]


def test_token_ids_match_tiktoken_for_every_code_point(vocabulary, encoding):
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    texts = [f"a{chr(code_point)}'s" for code_point in code_points]
    token_ids = vocabulary.encode(pa.array(texts)).to_pylist()
    mismatches = [
        text
        for text, actual in zip(texts, token_ids, strict=True)
        if actual != encoding.encode(text)
    ]
    assert mismatches == []


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, encoding):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\0",
        "ab" * 5000,
        " " * 3000,
        generate_prose(400_000, 1),
        "x",
        "x",
    ]
    docs_df = with_clashing_columns(table(spark, [(None, text) for text in texts]))
    encoded_df = docs_df.select(tokenizer.encode().alias("ids"))
    expected = [
        (encoding.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert_rows(encoded_df.select("ids", tokenizer.decode("ids")), expected)
    assert docs_df.limit(0).select(tokenizer.encode()).collect() == []


def test_decode_handles_null_empty_and_invalid_ids(spark, tokenizer):
    ids_df = table(
        spark, [(None,), ([],), ([None],), ([-1],), ([10**9],)], "ids array<int>"
    )
    assert_rows(
        ids_df.select(tokenizer.decode("ids")),
        [(b"",), (b"",), (None,), (None,), (None,)],
    )
