"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui et al., 2009)."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punctual.llm.arrays import flatten_bytes
from punctual.llm.words import hash_spans, mix64


def _hash_keys(keys: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(keys)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _compute_slots(hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
    """Map hashes to slots. A displacement is a rehash seed or, if negative, encodes the slot."""
    displacement = displacements[hashes % len(displacements)]
    rehashed = mix64(hashes + displacement.astype(np.uint64)) % len(displacements)
    return np.where(displacement < 0, ~displacement, rehashed.astype(np.int64))


@dataclass(frozen=True)
class PerfectHash:
    """A hash table that stores n distinct keys in exactly n slots, with one probe per lookup."""

    displacements: np.ndarray
    keys: pa.Array
    values: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array, values: np.ndarray) -> Self:
        hashes, num_keys = _hash_keys(keys), len(keys)
        if len(np.unique(hashes)) < num_keys:
            raise ValueError("the keys' hashes must differ")
        buckets = (hashes % num_keys).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=num_keys)
        displacements = np.zeros(num_keys, np.int64)
        occupied = np.zeros(num_keys, bool)
        # Place the largest buckets first. Equal-sized buckets try seeds together until none collide.
        for size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes[buckets] == size)
            while len(pending):
                displacements[buckets[pending]] += 1
                slots = _compute_slots(hashes[pending], displacements)
                collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
                needs_retry = np.isin(buckets[pending], buckets[pending[collisions]])
                occupied[slots[~needs_retry]] = True
                pending = pending[needs_retry]
        displacements[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
        order = np.argsort(_compute_slots(hashes, displacements))
        return cls(displacements, keys.take(order), values[order])

    def get(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or -1 if the key isn't in the table."""
        slots = _compute_slots(_hash_keys(keys), self.displacements)
        found = pc.equal(self.keys.take(slots), keys).to_numpy(zero_copy_only=False)
        return np.where(found, self.values[slots], -1)
