"""Test per-section token counts against a token-by-token tiktoken reference."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from punctual.llm.token_counts import (
    OverlapRule,
    count_tokens,
    page_sections,
    with_joined_fields,
)
from tests.compare import assert_rows
from tests.llm.samples import generate_prose, table, with_clashing_columns

SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id long, text string, parts array<struct<start: int, end: int>>"
)
COUNT_COLUMNS = ["n_tokens", "n_crossing", "n_outside", "section_tokens"]


def reference_token_counts(encoding, text, sections, rule) -> tuple:
    byte_to_char = [index for index, char in enumerate(text) for _ in char.encode()]
    tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
    counts = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in pairwise(accumulate(map(len, tokens), initial=0)):
        overlaps = [
            set(byte_to_char[start:end]) & set(range(*section)) for section in sections
        ]
        matched_sections = [index for index, overlap in enumerate(overlaps) if overlap]
        n_crossing = n_crossing + (len(matched_sections) > 1)
        n_outside = n_outside + (not matched_sections)
        if rule is OverlapRule.FIRST:
            matched_sections = sorted(
                matched_sections, key=lambda index: min(overlaps[index])
            )[:1]
        elif rule is OverlapRule.MAJORITY:
            matched_sections = sorted(
                matched_sections, key=lambda index: -len(overlaps[index])
            )[:1]
        for index in matched_sections:
            counts[index] += len(overlaps[index]) / sum(
                len(overlaps[i]) for i in matched_sections
            )
    return len(tokens), n_crossing, n_outside, pytest.approx(counts)


@pytest.mark.parametrize("rule", OverlapRule)
def test_random_sections_match_reference(spark, tokenizer, encoding, rule):
    rng = random.Random(0)
    texts = [
        f"{generate_prose(8, seed)} 語😀🜚 {generate_prose(8, -seed)}"
        for seed in range(40)
    ]
    sections = [[sorted(rng.choices(range(130), k=2)) for _ in range(4)] for _ in texts]
    rows = [(n, text, list(map(tuple, sections[n]))) for n, text in enumerate(texts)]
    counts_df = count_tokens(
        table(spark, rows, SECTIONED_DOCUMENT_SCHEMA), tokenizer, F.col("parts"), rule
    )
    actual = [
        tuple(row)
        for row in counts_df.orderBy("doc_id").select(COUNT_COLUMNS).collect()
    ]
    assert actual == [
        reference_token_counts(encoding, text, parts, rule) for _, text, parts in rows
    ]


def test_handles_edge_case_rows(spark, tokenizer):
    rows = [
        (None, None, [(0, 5)]),
        (1, "", []),
        (2, "one two", None),
        (2, "one two", None),
        (3, "one two", [None, (None, 3), (0, None), (5, 2), (-4, 3)]),
    ]
    docs_df = with_clashing_columns(table(spark, rows, SECTIONED_DOCUMENT_SCHEMA))
    counts_df = count_tokens(docs_df, tokenizer, F.col("parts"))
    no_section_counts = (2, 0, 2, [])
    expected = [
        (0, 0, 0, [0]),
        (0, 0, 0, []),
        no_section_counts,
        no_section_counts,
        (2, 0, 1, [0, 0, 0, 0, 1]),
    ]
    assert_rows(counts_df.select(COUNT_COLUMNS), expected)
    assert count_tokens(docs_df.limit(0), tokenizer, F.col("parts")).collect() == []


def test_header_body_and_footer_cover_entire_page(spark, tokenizer):
    texts = [
        None,
        "one",
        "one\ntwo",
        "one\nand two\nthree",
        "one\n" + "and two\n" * 200_000,
    ]
    counts_df = count_tokens(table(spark, enumerate(texts)), tokenizer, page_sections())
    expected = [[0, 0, 0], [1, 0, 0], [2, 0, 1], [2, 3, 1], [2, 600_000, 0]]
    assert_rows(counts_df.select("doc_id", "section_tokens"), enumerate(expected))


def test_fields_are_concatenated_before_tokenization(spark, tokenizer):
    docs_df = table(
        spark, [("the", "big dog"), (None, "dog")], "title string, body string"
    )
    concatenated_df = with_joined_fields(docs_df, ["title", "body"], " ")
    counts_df = count_tokens(concatenated_df, tokenizer, F.col("sections")).select(
        "text", "section_tokens"
    )
    assert_rows(counts_df, [("the big dog", [1, 2]), (" dog", [0, 1])])
