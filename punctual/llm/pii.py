"""PII detection and redaction for e-mail addresses, IP addresses, card numbers and phone numbers.

Each text is scanned in its original form and again after deobfuscation. Spans from the second pass
are mapped back to character offsets in the original. No shuffle is needed, and every pattern runs
in time linear in the text length.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.arrays import apply_in_chunks
from punctual.llm.disguises import AlignedText, disguise_signs, deobfuscate
from punctual.llm.rows import sanitise_text

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """The location of a PII match, in code points, with an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool


class Detector(NamedTuple):
    """Finds the leftmost non-overlapping matches of a pattern and drops the invalid ones."""

    pattern: regex.Pattern
    is_valid: Callable[[str], bool]

    def find(self, text: str) -> list[tuple[int, int]]:
        return [
            match.span()
            for match in self.pattern.finditer(text)
            if self.is_valid(match[0])
        ]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# If a match fails at the start of a run it also fails mid-run, so (*SKIP) skips the whole run.
DETECTORS = {
    "email": Detector(
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": Detector(regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": Detector(regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": Detector(regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
_NATIONAL_NUMBER = Detector(DETECTORS["card"].pattern, _is_phone)


def _spans(text: str, may_be_obfuscated: bool) -> list[Span]:
    matches = {
        (kind, *span): False
        for kind in DETECTORS
        for span in DETECTORS[kind].find(text)
    }
    if may_be_obfuscated and (aligned := deobfuscate(text)).text != text:
        matches = dict.fromkeys(_find_aligned_spans(text, aligned), True) | matches
    spans = [Span(*match, is_obfuscated) for match, is_obfuscated in matches.items()]
    return sorted(spans, key=lambda span: (list(DETECTORS).index(span.kind), span))


def _find_aligned_spans(
    source: str, aligned: AlignedText
) -> Iterator[tuple[str, int, int]]:
    is_matched = np.zeros(len(aligned.text), bool)
    for kind, detector in DETECTORS.items():
        for start, end in detector.find(aligned.text):
            is_matched[start:end] = True
            yield kind, *aligned.source_span(start, end)
    # Phone numbers written in digits require a leading plus sign, but spelled-out ones don't.
    for span in _NATIONAL_NUMBER.find(aligned.text):
        start, end = aligned.source_span(*span)
        if not is_matched[slice(*span)].any() and re.search(
            "[A-Za-z]{3}", source[start:end]
        ):
            yield "phone", start, end


def _scan_for_pii(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans of each text that contains PII.

    Arrow regexes prefilter the batch, so most texts never reach the Python regexes.
    """
    may_have_pii, may_be_obfuscated = (
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        for pattern in ("[0-9@]", disguise_signs())
    )
    for row in np.flatnonzero(may_have_pii | may_be_obfuscated).tolist():
        text = texts[row].as_py()
        if spans := _spans(text, may_be_obfuscated[row]):
            yield row, text, spans


def _span_lists(texts: pa.Array) -> pa.ListArray:
    spans_by_row = {row: spans for row, _, spans in _scan_for_pii(texts)}
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], pa.list_(_ARROW_SPAN)
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _mask_texts(texts: pa.Array) -> pa.Array:
    """Return the masked form of each text that contains PII, and null for the others."""
    masked = dict.fromkeys(range(len(texts)))
    rows = list(masked)
    # Repeat until stable: adjacent numbers can match as one invalid number until the first is masked.
    while changed := {
        rows[row]: _mask_spans(text, spans) for row, text, spans in _scan_for_pii(texts)
    }:
        masked |= changed
        rows, texts = list(changed), pa.array(changed.values(), pa.string())
    return pa.array(masked.values(), pa.string())


def detect_pii(text: str | Column = "text") -> Column:
    """Return all PII `Span`s in a text, sorted by kind (in `DETECTORS` order) and then by start.

    A null text has no spans. A span is `disguised` if it is found only after deobfuscation. Spans
    may overlap: a match in the original text is kept even if deobfuscation reveals a longer one.
    """
    return apply_in_chunks(_span_lists, _SPANS_TYPE, sanitise_text(text))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII match in `text` with a placeholder for its kind, such as <EMAIL>.

    Overlapping spans merge into one placeholder. All rows and other columns are preserved, and
    texts that are null or contain no PII are unchanged. Redaction is idempotent.
    """
    masked = apply_in_chunks(_mask_texts, "string", sanitise_text())
    return docs.withColumn("text", F.coalesce(masked, "text"))
