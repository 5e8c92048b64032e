"""Tests for plain and obfuscated PII. All addresses and numbers here are synthetic."""

import random
import re

import pytest

from punctual.llm.pii import detect_pii, redact
from tests.compare import assert_rows
from tests.llm.samples import generate_prose, table, with_clashing_columns

OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane dot doe at mail dot example dot org"),
    ("email", "jane(AT)example.com"),
    ("email", "jane AT example.com"),
    ("email", "nobody.invented at gmail.com"),
    ("card", "4l11 1111 1II1 1111"),
    ("phone", "two zero two, five five five, zero one four three"),
    ("email", "jane @ example.com"),
    ("email", "jаne＠ex​ample．cоm"),
    ("email", "oﬃce@example.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "١٩٢.٠.٢.١٧"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four 111 1111 1111 111 one"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+49 drei null fünf fünf fünf null eins zwei"),
]
NON_PII_TEXTS = [
    "We met at noon. Look at example.com or at the dot com bubble.",
    "No one knows; one or two of the three left at five.",
    "Привет, как дела? Version 1.2.3 costs 4 111 111 111 euros.",
    generate_prose(3000, 1),
]


def collect_spans(spark, texts) -> list[list[tuple]]:
    rows = sorted(
        table(spark, enumerate(texts)).select("doc_id", detect_pii()).collect()
    )
    return [list(map(tuple, spans)) for _, spans in rows]


def plain_spans(text: str) -> list[tuple]:
    def reversed_digits(match: str) -> list[int]:
        return [int(character) for character in reversed(match) if character.isdigit()]

    def luhn_checksum(match: str) -> int:
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(reversed_digits(match))
            )
            % 10
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(reversed_digits(m)) <= 19 and not luhn_checksum(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(reversed_digits(m)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span(), False)
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_plain_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@@...+- _(😀0",
        "a",
        "b.c",
        "25",
        "1.2.",
        "0256",
        "4111111111111111",
        "+1 202 555",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3000)]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert [
        [span for span in spans if not span[3]] for spans in collect_spans(spark, texts)
    ] == expected


def test_obfuscated_spans_map_to_original_offsets(spark):
    prefix = "😀 ﬁ​ so: "
    actual = collect_spans(
        spark, [f"{prefix}{text}; bye" for _, text in OBFUSCATED_PII]
    )
    for (pii_type, text), spans in zip(OBFUSCATED_PII, actual, strict=True):
        assert (pii_type, len(prefix), len(prefix) + len(text), True) in spans, text


def test_no_false_positives_on_non_pii_text(spark):
    assert not any(collect_spans(spark, [*NON_PII_TEXTS, None, ""]))


@pytest.mark.parametrize(
    "filler", ["a", "1", "1.", "one ", "a at ", "a dot ", "+1 ", "о"]
)
def test_detects_pii_at_end_of_long_text(spark, filler):
    text = filler * 100_000 + "; jane (at) example.com"
    assert ("email", len(text) - 21, len(text), True) in collect_spans(spark, [text])[0]


def test_redaction_masks_pii_and_is_idempotent(spark):
    expected_by_input = {
        None: None,
        "": "",
        "Write to jаne@example.com, or +1 202 555 0143.": "Write to <EMAIL>, or <PHONE>.",
        "192.0.2.17 4111111111111111": "<IP> <CARD>",
    }
    docs_df = with_clashing_columns(
        table(spark, 2 * [(None, text) for text in expected_by_input])
    )
    expected_df = with_clashing_columns(
        table(spark, 2 * [(None, text) for text in expected_by_input.values()])
    )
    assert_rows(redact(docs_df), expected_df)
    assert_rows(redact(expected_df), expected_df)
    assert redact(docs_df.limit(0)).collect() == []
