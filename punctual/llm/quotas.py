"""Per-source word quotas for a data mix, and allocation of each source's blocks to shards."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import gcd

import numpy as np


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], fraction: float, max_epochs: float
) -> list[float]:
    """Allocate `fraction` of the total size by weight, capping each source at `max_epochs` epochs.

    Any excess over a source's cap is redistributed to the others by weight. If every source with a
    positive weight reaches its cap, the targets sum to less than the requested total.
    """
    caps = [Fraction(max_epochs) * size for size in sizes]
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    words_left = Fraction(fraction) * sum(sizes)
    weight_left = sum(active_weights.values())
    targets = [0.0] * len(sizes)
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        target = min(caps[source], words_left * active_weights[source] / weight_left)
        targets[source] = float(target)
        words_left = words_left - target
        weight_left = weight_left - active_weights[source]
    return targets


def shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block offsets (blocks in earlier shards) and counts for this shard.

    Each node of a binary tree over the shards fills its left half to capacity by sampling without
    replacement from the blocks at that node. The sample depends only on the seed and the node, so
    each shard can traverse its path from the root independently. Together the shards exhaust every
    quota exactly, as a global shuffle of all blocks would.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    counts = quotas
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        capacity = total * middle // num_shards - total * low // num_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, capacity)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def block_permutations(quotas: np.ndarray, seed: int) -> Iterator[tuple[int, int]]:
    """Yield each source's step and shift for the block permutation (step * i + shift) % quota."""
    rng = np.random.default_rng(seed)
    for quota in np.maximum(quotas, 1).tolist():
        step, shift = rng.integers(quota, size=2).tolist()
        while gcd(step, quota) != 1:
            step += 1
        yield step, shift
