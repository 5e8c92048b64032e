"""Per-field and per-section token counts that sum to the document's total.

Encoding sections separately yields different tokens at their boundaries than a model would see. So
each document is encoded once, and its tokens' character spans are joined to the section intervals.
The join runs in the same task as the encoding, so tokens are never shuffled.
"""

from collections.abc import Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.text import quoted
from punctual.llm.arrays import (
    lengths_to_offsets,
    lengths_of,
    to_list_array,
    is_run_start,
    group_indices,
    apply_in_chunks,
    concat_ranges,
    to_struct_array,
)
from punctual.llm.bpe import Tokenizer, Vocabulary
from punctual.llm.rows import sanitise_text

_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long, section_tokens array<double>"
)
_SECTIONS_TYPE = "array<struct<name: string, start: int, end: int>>"


class OverlapRule(StrEnum):
    """How to attribute a token that overlaps multiple sections. Ties go to the one listed first."""

    FIRST = "first"
    """Assign the token to the section that contains its earliest character."""
    MAJORITY = "majority"
    """Assign the token to the section with the largest character overlap."""
    PROPORTIONAL = "proportional"
    """Split the token across the sections in proportion to their character overlap."""


def _build_sections(parts: Column, separator_length: int) -> Column:
    """Build sections for consecutive (name, size) parts, `separator_length` characters apart."""

    def append_section(sections: Column, part: Column) -> Column:
        start = F.coalesce(
            F.try_element_at(sections, F.lit(-1))["end"] + separator_length, F.lit(0)
        )
        end = start + part["size"]
        return F.array_append(
            sections,
            F.struct(
                part["name"].alias("name"), start.alias("start"), end.alias("end")
            ),
        )

    return F.aggregate(parts, F.array().cast(_SECTIONS_TYPE), append_section)


def with_joined_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Set `text` to the fields joined by `separator`, and `sections` to each field's offsets.

    Null fields are treated as empty strings.
    """
    values = [sanitise_text(F.col(quoted(field)).cast("string")) for field in fields]
    parts = [
        F.struct(F.lit(field).alias("name"), F.length(value).alias("size"))
        for field, value in zip(fields, values, strict=True)
    ]
    sections = _build_sections(F.array(*parts), len(separator))
    return df.withColumns(
        {"text": F.concat_ws(separator, *values), "sections": sections}
    )


def page_sections(text: str | Column = "text") -> Column:
    """Return a text's `head` (first line), `body` and `foot` (last line, if multi-line) sections.

    The three cover the whole text. Titles, navigation and licence lines tend to be at either end.
    """
    text = sanitise_text(text)
    length = F.length(text)
    head_end = F.least(F.length(F.substring_index(text, "\n", 1)) + 1, length)
    foot_start = F.greatest(
        length - F.length(F.substring_index(text, "\n", -1)), head_end
    )
    bounds = {
        "head": (F.lit(0), head_end),
        "body": (head_end, foot_start),
        "foot": (foot_start, length),
    }
    return F.array(
        *[
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
            for name, (start, end) in bounds.items()
        ]
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column,
    rule: OverlapRule = OverlapRule.MAJORITY,
) -> DataFrame:
    """Count the tokens in each row's `text` and attribute them to its `sections`.

    Sections are structs with a `start` and an exclusive `end` in code points. They may be unsorted,
    overlap or leave gaps. They are clipped to the text, and a section with a null bound is empty.
    A null text is treated as empty, and a null array has no sections. All rows are preserved, and
    these columns are added or replaced:

    - `n_tokens`: the total token count, equal to `n_outside` plus the section counts.
    - `n_crossing`: the number of tokens that overlap multiple sections, attributed by `rule`.
    - `n_outside`: the number of tokens that overlap no section.
    - `section_tokens`: the token count of each section, in input order.
    """
    rule = OverlapRule(rule)

    def attribute_chunk(texts: pa.Array, intervals: pa.ListArray) -> pa.StructArray:
        return _attribute_tokens(tokenizer.vocabulary.value, texts, intervals, rule)

    counts = apply_in_chunks(attribute_chunk, _COUNTS_SCHEMA, sanitise_text(), sections)
    output_columns = ["n_tokens", "n_crossing", "n_outside", "section_tokens"]
    return docs.withColumns({name: counts[name] for name in output_columns})


def _section_offsets(
    texts: pa.Array, sections: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sections' start and end offsets within the concatenated texts."""
    lengths = pc.utf8_length(texts).to_numpy()
    text_indices = group_indices(lengths_of(sections))
    flat_sections = pc.list_flatten(sections)
    starts = (
        pc.struct_field(flat_sections, "start")
        .fill_null(2**31 - 1)
        .to_numpy()
        .clip(0, lengths[text_indices])
    )
    ends = (
        pc.struct_field(flat_sections, "end")
        .fill_null(0)
        .to_numpy()
        .clip(starts, lengths[text_indices])
    )
    offsets = lengths_to_offsets(lengths)[text_indices]
    return offsets + starts, offsets + ends


def _attribute_tokens(
    vocabulary: Vocabulary, texts: pa.Array, sections: pa.ListArray, rule: OverlapRule
) -> pa.StructArray:
    token_ids = vocabulary.encode(texts)
    token_starts, token_ends = vocabulary.character_spans(token_ids.flatten())
    starts, ends = _section_offsets(texts, sections)

    # Interval join: tokens are sorted by offset, so each section overlaps a contiguous range.
    first_tokens = np.searchsorted(token_ends, starts, "right")
    tokens_per_section = np.where(
        ends > starts, np.searchsorted(token_starts, ends) - first_tokens, 0
    )
    token_indices = concat_ranges(first_tokens, tokens_per_section)
    section_indices = group_indices(tokens_per_section)
    sections_per_token = np.bincount(token_indices, minlength=len(token_starts))
    is_crossing = sections_per_token[token_indices] > 1
    counts = np.bincount(section_indices[~is_crossing], minlength=len(starts)).astype(
        float
    )

    token_indices = token_indices[is_crossing]
    section_indices = section_indices[is_crossing]
    overlap_starts = np.maximum(token_starts[token_indices], starts[section_indices])
    overlap_lengths = (
        np.minimum(token_ends[token_indices], ends[section_indices]) - overlap_starts
    )
    np.add.at(
        counts,
        section_indices,
        _attribution_weights(token_indices, overlap_starts, overlap_lengths, rule),
    )

    def count_tokens_where(condition: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(condition), token_ids.offsets.to_numpy())
        )

    return to_struct_array(
        n_tokens=lengths_of(token_ids),
        n_crossing=count_tokens_where(sections_per_token > 1),
        n_outside=count_tokens_where(sections_per_token == 0),
        section_tokens=to_list_array(counts, lengths_to_offsets(lengths_of(sections))),
    )


def _attribution_weights(
    token_indices: np.ndarray,
    overlap_starts: np.ndarray,
    overlap_lengths: np.ndarray,
    rule: OverlapRule,
) -> np.ndarray:
    """Return the weight of each (token, section) overlap. Overlaps must be in section order."""
    if rule is OverlapRule.PROPORTIONAL:
        return (
            overlap_lengths / np.bincount(token_indices, overlap_lengths)[token_indices]
        )
    order = np.lexsort(
        (
            overlap_starts if rule is OverlapRule.FIRST else -overlap_lengths,
            token_indices,
        )
    )
    weights = np.zeros(len(token_indices))
    weights[order[is_run_start(token_indices[order])]] = 1
    return weights
