"""Split exact block quotas across shards using a tree of multivariate hypergeometric draws.

The result has the same distribution as shuffling all blocks globally and splitting them into equal shards. Each
node's draw is seeded by its position in the tree, so tasks can compute their own shards without coordination.
"""

import math
from collections.abc import Iterator

import numpy as np

# NumPy's exact hypergeometric sampling requires a population smaller than this.
MAX_BLOCKS = 10**9


def shard_quotas(
    quotas: np.ndarray, n_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in `shard_range` with its starting slot and slot count in each source's quota.

    Together, the shards cover each quota without gaps or overlaps, and their sizes differ by at most one slot.
    """
    total = int(quotas.sum())

    def split_range(
        low: int, high: int, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        if high <= shard_range.start or low >= shard_range.stop:
            return
        if high - low == 1:
            yield low, starts, counts
            return
        middle = (low + high) // 2
        left_size = total * middle // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        yield from split_range(low, middle, starts, left_counts)
        yield from split_range(middle, high, starts + left_counts, counts - left_counts)

    return (
        split_range(0, n_shards, np.zeros_like(quotas), quotas) if total else iter(())
    )


def strides(quotas: np.ndarray, seed: int) -> np.ndarray:
    """Return a random stride coprime to each quota, so that `slot * stride % quota` permutes its slots."""
    result = np.random.default_rng(seed).integers(1, quotas + 2)
    for index, quota in enumerate(quotas):
        while quota and math.gcd(result[index], quota) > 1:
            result[index] += 1
    return result
