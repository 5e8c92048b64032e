"""Text quality statistics for any language with space-delimited words.

Counts are log-transformed and proportions use the arcsine square root transform. This stabilises
their variance, so that a normal distribution models a class of documents well.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from punctual.llm.arrays import (
    is_run_start,
    group_indices,
    apply_in_chunks,
    matrix_to_lists,
)
from punctual.llm.rows import sanitise_text
from punctual.llm.words import Words, value_counts_by_group

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
)

_CHARACTER_CLASSES = (
    _SYMBOL,
    _LOWER,
    _UPPER,
    _DIGIT,
    _PUNCTUATION,
    _SPACE,
    _LINE_END,
) = range(7)
# Punctuation used in ordinary prose. All other punctuation counts as symbols.
_PROSE_PUNCTUATION = ".,;:?'\"-()¿«»‘’“”„–—…。，、"
_SHORT_WORD_BYTES = 3
# Added to every proportion's denominator, so one unusual word can't make a short text an outlier.
_SMOOTHING = 20


@cache
def _character_classes() -> np.ndarray:
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )
    major_categories = categories.astype("S1")
    classes = np.full(len(categories), _SYMBOL, np.uint8)
    classes[(major_categories == b"L") | (major_categories == b"M")] = _LOWER
    classes[categories == b"Lu"] = _UPPER
    classes[major_categories == b"N"] = _DIGIT
    classes[major_categories == b"Z"] = classes[0x09:0x0E] = _SPACE
    classes[list(map(ord, _PROSE_PUNCTUATION))] = _PUNCTUATION
    classes[ord("\n")] = _LINE_END
    return classes


def _character_counts(texts: list[str]) -> np.ndarray:
    """Return character counts with one row per character class and one column per text."""
    classes = _character_classes()
    encoded_texts = (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts
    )
    return np.array(
        [
            np.bincount(classes.take(code_points), minlength=len(_CHARACTER_CLASSES))
            for code_points in encoded_texts
        ]
    ).T


def _share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(count / (total + _SMOOTHING)))


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `STATISTICS` per text."""
    words = Words.of(texts)
    word_counts = words.counts
    text_indices = group_indices(words.counts)
    symbols, lower, upper, digits, punctuation, _, line_ends = _character_counts(
        texts.to_pylist()
    )
    visible_chars = symbols + lower + upper + digits + punctuation

    def count_words_where(condition: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[condition], minlength=len(texts))

    _, frequencies, bounds = value_counts_by_group(words.hashes, words.bounds)
    max_frequency = np.ones(len(texts), np.int64)
    np.maximum.at(max_frequency, group_indices(np.diff(bounds)), frequencies)
    trigrams, trigram_bounds = words.shingles(3)
    repeated_trigrams = np.diff(
        trigram_bounds - value_counts_by_group(trigrams, trigram_bounds)[2]
    )
    values = {
        "words": np.log1p(word_counts),
        "word_length": np.log1p(visible_chars / np.maximum(word_counts, 1)),
        "words_per_line": np.log1p(word_counts / (line_ends + 1)),
        "upper_case_share": _share(upper, upper + lower),
        "digit_share": _share(digits, visible_chars),
        "punctuation_share": _share(punctuation, visible_chars),
        "symbol_share": _share(symbols, visible_chars),
        "short_word_share": _share(
            count_words_where(words.ends - words.starts <= _SHORT_WORD_BYTES),
            word_counts,
        ),
        "top_word_share": _share(max_frequency - 1, word_counts),
        "repeated_word_share": _share(word_counts - np.diff(bounds), word_counts),
        "doubled_word_share": _share(
            count_words_where(~is_run_start(words.hashes, text_indices)), word_counts
        ),
        "repeated_trigram_share": _share(repeated_trigrams, np.diff(trigram_bounds)),
    }
    return np.column_stack([values[name] for name in STATISTICS])


def text_statistics(text: str | Column = "text") -> Column:
    """Return the full text's `STATISTICS` as an array column. All are 0 for null or blank text."""
    return apply_in_chunks(
        lambda texts: matrix_to_lists(compute_statistics(texts)),
        "array<double>",
        sanitise_text(text),
    )
