"""Min-max hash signatures of texts (Ji et al., 2013), split into LSH bands.

Under a random permutation, two sets share their minimum with probability equal to their Jaccard
similarity, and the same holds for the maximum. Using both halves the permutations needed for a
given signature length. The two matches are negatively correlated, which lowers the variance.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from punctual.llm.arrays import (
    to_list_array,
    apply_in_chunks,
    matrix_to_lists,
    to_struct_array,
)
from punctual.llm.rows import sanitise_text
from punctual.llm.words import Words, mix64, value_counts_by_group


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return one signature row per set: all minima, then all maxima. Empty sets get zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    values = (shingles >> 32).astype(np.uint32)
    starts = offsets[non_empty]
    coefficients = (
        mix64(np.arange(1, num_permutations + 1)).view(np.uint32).reshape(-1, 2)
    )
    extremes = np.zeros((2, num_permutations, len(offsets) - 1), np.uint32)
    for i, (factor, shift) in enumerate(coefficients):
        permuted = values * (factor | 1) + shift
        extremes[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        extremes[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return extremes.reshape(2 * num_permutations, -1).T


@dataclass(frozen=True)
class Similarity:
    """The similarity threshold and LSH parameters for near-duplicate detection.

    Each text is ASCII-lowercased and reduced to its distinct shingles of `shingle_words` words. A
    shorter text is a single shingle. Texts are near duplicates if their Jaccard similarity is at
    least `percent` percent. The band count is chosen so that a pair exactly at this threshold
    shares no band with probability at most `miss_chance`.
    """

    percent: int = 80
    shingle_words: int = 5
    band_values: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_values
        return (
            ceil(log(self.miss_chance) / log(band_miss_prob)) if band_miss_prob else 1
        )

    def shingle_set(self, text: str | Column = "text") -> Column:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""

        def hash_shingles(texts: pa.Array) -> pa.ListArray:
            shingles, offsets = self._sets(texts)
            return to_list_array(shingles.view(np.int64), offsets)

        return apply_in_chunks(hash_shingles, "array<long>", sanitise_text(text))

    def sketch(self, text: str | Column = "text") -> Column:
        """Return a struct of the shingle set's `size`, 128-bit `fingerprint` and hashed `bands`."""
        return_type = (
            "size long, fingerprint struct<high: long, low: long>, bands array<long>"
        )
        return apply_in_chunks(self._sketches, return_type, sanitise_text(text))

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, offsets = value_counts_by_group(
            *Words.of(pc.ascii_lower(texts)).shingles(self.shingle_words)
        )
        return shingles, offsets

    def _sketches(self, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = self._sets(texts)
        signature_length = self.bands * self.band_values
        values = signatures(shingles, offsets, ceil(signature_length / 2))[
            :, :signature_length
        ]
        band_hashes = mix64(np.arange(self.bands))
        for i in range(self.band_values):
            band_hashes = mix64(band_hashes + values[:, i :: self.band_values])

        def sum_per_set(hashes: np.ndarray) -> np.ndarray:
            return np.diff(np.append(np.uint64(0), hashes.cumsum())[offsets]).view(
                np.int64
            )

        return to_struct_array(
            size=np.diff(offsets),
            fingerprint=to_struct_array(
                high=sum_per_set(shingles), low=sum_per_set(mix64(shingles))
            ),
            bands=matrix_to_lists(band_hashes.view(np.int64)),
        )
