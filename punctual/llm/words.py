"""Vectorised tokenisation and hashing of text batches, without a Python object per word.

A word is a run of characters other than the space and the ASCII controls from tab to carriage
return.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from punctual.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    is_run_start,
    group_indices,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_INVERSE = np.uint64(pow(int(_GOLDEN), -1, 2**64))
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIXERS[0]
    values ^= values >> 27
    values *= _MIXERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = block_view[offsets] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        return mix64(blocks + remaining_bytes.astype(np.uint64) * _GOLDEN)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], extra_blocks) + 8 * concat_ranges(
        1, extra_blocks
    )
    block_hashes = hash_blocks(
        offsets, np.repeat(ends[long_spans], extra_blocks) - offsets
    )
    hashes[long_spans] += np.add.reduceat(
        block_hashes, lengths_to_offsets(extra_blocks)[:-1]
    )
    return hashes


def value_counts_by_group(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's sorted distinct values, their counts, and the new group offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    run_starts = np.flatnonzero(is_run_start(values, group_indices(np.diff(offsets))))
    return (
        values[run_starts],
        np.diff(run_starts, append=len(values)),
        np.searchsorted(run_starts, offsets),
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word i is `data[starts[i]:ends[i]]`. Text t contains the words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, text_offsets = flatten_bytes(texts)
        in_word = _is_word_byte(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        return to_binary_array(self.data, offsets).take(2 * word_indices + 1)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hash prefix sums, and the inverse powers that shift a sum back to power 0."""
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(len(self.starts), _GOLDEN).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(len(self.starts), _GOLDEN_INVERSE).cumprod()

    def hash_runs(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash each word n-gram in constant time, regardless of its length."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every `length`-word window in a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), group_indices(counts)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `length`-word shingles and their per-text offsets.

        A shorter text with at least one word yields a single shingle.
        """
        lengths = np.minimum(self.counts, length)
        counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        start_indices = concat_ranges(self.bounds[:-1], counts)
        return self.hash_runs(
            start_indices, np.repeat(lengths, counts)
        ), lengths_to_offsets(counts)
