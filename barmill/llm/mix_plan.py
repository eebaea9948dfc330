"""Planning for data mixtures: per-source quotas, per-shard sample counts and index permutations.

These functions operate on per-source and per-shard counts, or on one task's range of slots, never
on the corpus itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from barmill.llm.tasks import splitmix64

_FEISTEL_ROUNDS = 6


def allocate_source_quotas(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_epochs: int
) -> np.ndarray:
    """Allocate ``budget`` times the total size by weight, up to ``max_epochs`` epochs per source.

    The excess from capped sources is redistributed to the others by weight. If every source is
    capped, the total falls short of the budget.
    """
    caps = max_epochs * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weights = np.where(is_capped, 0.0, weights)
        remaining_budget = budget * sizes.sum() - caps[is_capped].sum()
        targets = np.where(
            is_capped,
            caps,
            remaining_budget * uncapped_weights / (uncapped_weights.sum() or 1.0),
        )
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def sample_shard_counts(
    quotas: np.ndarray, n_shards: int, seed: int
) -> Iterator[np.ndarray]:
    """For each shard, yield a multinomial sample of the number of blocks from each source.

    Probabilities are proportional to the remaining quotas, and draws that exceed a quota are
    resampled. Shard sizes therefore differ by at most one block, and every quota is met exactly.
    """
    rng = np.random.default_rng(seed)
    remaining = quotas.copy()
    for remaining_shards in range(n_shards, 0, -1):
        shard_size = remaining.sum() // remaining_shards
        counts = np.zeros_like(remaining)
        while shortfall := shard_size - counts.sum():
            sampled = np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
            counts += sampled
            remaining -= sampled
        yield counts


def permute(indices: np.ndarray, size: int, *key: int) -> np.ndarray:
    """Map ``indices`` through a pseudorandom permutation of ``range(size)`` seeded by ``key``.

    Uses a Feistel network over the next power of four, with cycle walking for results outside the
    range. No lookup table is needed, so any task can map any index. Indices of ``size`` or more are
    returned unchanged.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    half_mask = (1 << half_bits) - 1
    round_keys = np.random.SeedSequence(key).generate_state(_FEISTEL_ROUNDS, np.uint64)
    result = indices.astype(np.uint64)
    pending = np.flatnonzero(result < size)
    while pending.size:
        left = result[pending] >> half_bits
        right = result[pending] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & half_mask)
        result[pending] = (left << half_bits) | right
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)
