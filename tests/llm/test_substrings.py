"""Test substring deduplication against a reference that indexes every window in a dict."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from punctual.llm.substrings import Passages, remove_repeated_passages
from punctual.llm.words import Words
from tests.compare import assert_rows
from tests.llm.samples import generate_prose, table, with_clashing_columns, words_of


def reference_substring_dedup(rows, window_size: int) -> list[tuple]:
    def iter_ngrams(doc_id, text):
        words = words_of(text)
        text_hash = int.from_bytes(
            xxhash.xxh64_digest((text or "").encode(), 42), signed=True
        )
        for start in range(len(words) - window_size + 1):
            sort_key = (math.inf if doc_id is None else doc_id, start, text_hash)
            yield " ".join(words[start : start + window_size]), sort_key

    first_occurrence = {}
    for row in rows:
        for ngram, sort_key in iter_ngrams(*row):
            first_occurrence[ngram] = min(
                sort_key, first_occurrence.get(ngram, sort_key)
            )
    results = []
    for doc_id, text in rows:
        starts = [
            sort_key[1]
            for ngram, sort_key in iter_ngrams(doc_id, text)
            if sort_key > first_occurrence[ngram]
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        kept_words = [
            word
            for index, word in enumerate(words_of(text))
            if index not in removed_indices
        ]
        results.append(
            (
                doc_id,
                " ".join(kept_words),
                len(kept_words) + len(removed_indices),
                len(removed_indices),
            )
        )
    return results


def test_keeps_first_occurrence(spark):
    docs_df = table(
        spark, [(2, "x a b\tc y"), (1, "a  b c"), (3, "z z z z z"), (4, "A b c")]
    )
    expected = [
        (1, "a b c", 3, 0),
        (2, "x y", 5, 3),
        (3, "z", 5, 4),
        (4, "A b c", 3, 0),
    ]
    assert_rows(remove_repeated_passages(docs_df, window=3), expected)


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, "abcdefgh"), (6, "abcé"), (12, "ab")]
)
def test_small_vocabulary_matches_reference(spark, window, alphabet):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randrange(90))))
        for n in range(-20, 40)
    ]
    result_df = remove_repeated_passages(table(spark, rows), window, bucket_bytes=500)
    assert_rows(result_df, reference_substring_dedup(rows, window))


def test_deduplicates_high_frequency_passage(spark):
    passage = generate_prose(30, 0)
    rows = [
        (n, f"{generate_prose(n % 7, n)} {passage} {generate_prose(n % 5, -n)}")
        for n in range(1, 2500)
    ]
    result_df = remove_repeated_passages(table(spark, rows), bucket_bytes=20_000)
    assert_rows(result_df, reference_substring_dedup(rows, 20))


def test_handles_edge_case_rows(spark):
    text = generate_prose(40, 1)
    long_text = generate_prose(150_000, 2)
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (3, f"x {text}"),
        (None, None),
    ]
    rows += [
        (4, f"{long_text} {text}"),
        (5, long_text[-900:]),
        (6, generate_prose(30, 3)),
        (6, f"{generate_prose(30, 3)} x"),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    assert_rows(remove_repeated_passages(docs_df), reference_substring_dedup(rows, 20))
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        Words, "hash_runs", lambda _, starts, __: np.zeros(len(starts), np.uint64)
    )
    words = Words.of(pa.array(["a b", "c d", "a c", "c d"]))
    ids = np.arange(4)
    is_duplicate = Passages(words, ids, ids, 0 * ids).are_repeats(
        words.windows(2)[0], 2
    )
    assert is_duplicate.tolist() == [False, False, False, True]
