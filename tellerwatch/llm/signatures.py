"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite: Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd

from tellerwatch.llm.words import Words, lengths_to_offsets, segment_sums

HASH_TYPE = np.dtype("<u2")

_MIN_PARITY_BITS = 1_024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at `threshold` shares no band with probability (1 - threshold^rows)^bands, 2e-5 by default.
    Signatures are compared `batch` hashes at a time, with `miss_probability` split across the per-batch tests.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    rows: int = 5
    batch: int = 40
    miss_probability: float = 1e-5
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.miss_probability < 1):
            raise ValueError(
                "threshold must lie in (0, 1] and miss_probability in [0, 1)"
            )
        if min(self.shingle_words, self.bands, self.rows, self.batch) < 1:
            raise ValueError("shingle_words, bands, rows and batch must be positive")

    @property
    def length(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.rows

    def sign(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and signature (the low 16 bits of each minimum hash)."""
        shingles, offsets = Words.of(texts).shingle_hashes(self.shingle_words)
        for start, stop in itertools.pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[starts] = True

        hashes = (shingles >> 32).astype(np.uint32)
        permuted = np.empty_like(hashes)
        signatures = np.zeros((len(texts), self.length), HASH_TYPE)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.length, dtype=np.uint32
            )
            | 1
        )
        min_hashes = [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
            for factor in multipliers
        ]
        signatures[has_words] = np.transpose(min_hashes)
        return segment_sums(is_first_occurrence, offsets), signatures

    def numbered_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each text's full shingle set as small integer ids. Unlike hashes, these ids cannot collide."""
        tokenized = [text.lower().split() for text in texts]
        padding = [b""] * (self.shingle_words - 1)
        word_ids, _ = pd.factorize(
            np.array(
                [w for words in tokenized for w in itertools.chain(words, padding)],
                object,
            )
        )
        shingle_ids = word_ids
        for offset in range(1, self.shingle_words):
            shingle_ids, _ = pd.factorize(
                shingle_ids[:-1] * len(word_ids) + word_ids[offset:]
            )
        starts = lengths_to_offsets([len(words) + len(padding) for words in tokenized])
        counts = (max(len(words) - len(padding), bool(words)) for words in tokenized)
        return [
            pd.unique(shingle_ids[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def parities(self, texts: Sequence[bytes]) -> list[bytes]:
        """Build a parity bitmap per text, with two to four bits per distinct shingle. Each shingle flips one bit."""
        shingles, offsets = Words.of(texts).shingle_hashes(self.shingle_words)
        bitmaps = []
        for start, stop in itertools.pairwise(offsets):
            distinct = pd.unique(shingles[start:stop])
            width = max(_MIN_PARITY_BITS, 2 << len(distinct).bit_length())
            bitmaps.append(
                np.packbits(
                    np.bincount((distinct % width).astype(int), minlength=width) & 1
                ).tobytes()
            )
        return bitmaps

    def may_reach_threshold(self, left: bytes, right: bytes, total_size: int) -> bool:
        """Return False only if two bitmaps from `parities` prove that the pair is below the threshold.

        This is the bitmap filter of Sandes et al. (2020): each differing bit implies an unshared shingle. It
        rejects most pairs slightly below the threshold, which no signature of practical length can distinguish
        from pairs just above it.
        """
        if len(left) != len(right):
            left, right = sorted((left, right), key=len)
            right = np.bitwise_xor.reduce(
                np.frombuffer(right, np.uint8).reshape(-1, len(left))
            ).tobytes()
        hamming_distance = (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()
        return self.reaches_threshold(
            total_size - hamming_distance, total_size + hamming_distance
        )

    def reaches_threshold(self, numerator, denominator):
        """Return whether numerator / denominator is at least the threshold, using exact arithmetic."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that a pair meets the threshold, given its match count and a uniform prior.

        This upper tail of Beta(matches + 1, mismatches + 1) equals a lower tail of a binomial distribution.
        """
        trials = n_compared + 1
        hit_weight = self._ratio.numerator
        miss_weight = self._ratio.denominator - hit_weight
        tail_sum = sum(
            math.comb(trials, k) * hit_weight**k * miss_weight ** (trials - k)
            for k in range(n_matches + 1)
        )
        return tail_sum / self._ratio.denominator**trials

    @cached_property
    def least_matches(self) -> list[tuple[int, int]]:
        """The end offset of each batch and the minimum cumulative match count needed there to avoid pruning."""
        ends = [*range(self.batch, self.length, self.batch), self.length]
        min_posterior = self.miss_probability / len(ends)
        return [
            (
                end,
                next(
                    (m for m in range(end) if self.posterior(m, end) >= min_posterior),
                    end,
                ),
            )
            for end in ends
        ]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs (left[i], right[i]) of `signatures` that pass every batch's pruning test."""
        matches, start = np.zeros(len(left), np.int64), 0
        for end, min_matches in self.least_matches:
            if not len(left):
                break
            matches += (
                signatures[left, start:end] == signatures[right, start:end]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = end
        return left, right

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first matching band for each signature pair, assuming the pair shares at least one."""
        return (
            (left == right)
            .reshape(-1, self.bands, self.rows)
            .all(axis=2)
            .argmax(axis=1)
        )
