"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

Follows Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each vector is rotated by three
rounds of random sign flips and a fast Hadamard transform, then hashed to the nearest signed axis.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from tellerwatch.llm.words import mix_uint64

SKETCH_BITS = 256

_ROTATION_STEPS = 3
_MIN_PADDED_WIDTH = 64
_TRIAL_PAIRS = 2_000


def padded_width(dimension: int) -> int:
    """Return the power-of-two width for zero-padding, with a minimum because narrow rotations are not random enough."""
    return max(_MIN_PADDED_WIDTH, 1 << (dimension - 1).bit_length())


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in width * log(width) additions."""
    width = len(columns)
    result = np.ascontiguousarray(columns / math.sqrt(width))
    for level in range(width.bit_length() - 1):
        halves = result.reshape(2**level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result


def _rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for signs in rng.choice(np.float32([-1, 1]), (_ROTATION_STEPS, len(columns), 1)):
        columns = hadamard(columns * signs)
    return columns


def max_hamming_distance(cosine: float, false_negative_rate: float) -> int:
    """Return the Hamming distance that sketches at similarity `cosine` exceed with probability <= `false_negative_rate`.

    Each bit differs with probability equal to the angle between the vectors divided by pi.
    """
    flip_probability = math.acos(cosine) / math.pi
    tail_probability = 0.0
    for distance in range(SKETCH_BITS, 1, -1):
        tail_probability += (
            math.comb(SKETCH_BITS, distance)
            * flip_probability**distance
            * (1 - flip_probability) ** (SKETCH_BITS - distance)
        )
        if tail_probability > false_negative_rate:
            return distance
    return 1


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with `tables` hash tables of 2^`bits` buckets. Each vector maps to its top `probes` buckets per table."""

    width: int
    bits: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def reaching(
        cls, recall: float, cosine: float, width: int, bits: int, probes: int, seed: int
    ) -> Self:
        """Create an LSH with enough tables for a pair at similarity `cosine` to collide with probability `recall`.

        The per-table collision probability is estimated on random pairs, as after a random rotation only the angle matters.
        """
        vectors, orthogonal = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, width)
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        orthogonal -= vectors * np.sum(vectors * orthogonal, axis=1, keepdims=True)
        neighbours = cosine * vectors + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
        single_table_lsh = cls(width, bits, 1, probes, seed)
        collisions = (
            single_table_lsh.buckets(vectors)[:, 0, :, None]
            == single_table_lsh.buckets(neighbours)[:, 0, None, :]
        ).any(axis=(1, 2))
        collision_probability = (collisions.sum() + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            single_table_lsh,
            tables=max(
                1, math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. All vectors must have the same dimension."""
        padded = self._padded(vectors)
        keys_per_table = [
            self._probe(padded, table_index, vectors.shape[1])
            for table_index in range(self.tables)
        ]
        return np.stack(keys_per_table, axis=1).view(np.int64)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return `SKETCH_BITS` sign bits per vector, packed into bytes, using rotations independent of the hash tables."""
        padded = self._padded(vectors)
        rng = np.random.default_rng([self.seed, self.tables])
        rotated = np.vstack(
            [_rotate(padded, rng) for _ in range(0, SKETCH_BITS, self.width)]
        )
        return np.packbits(rotated[:SKETCH_BITS].T < 0, axis=1)

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ).T
        return padded

    def _probe(
        self, padded: np.ndarray, table_index: int, dimension: int
    ) -> np.ndarray:
        """Concatenate cross-polytope hashes up to `bits` bits, keeping the lowest-cost vertex combinations."""
        n_vectors = padded.shape[1]
        rng = np.random.default_rng([self.seed, table_index])
        keys = mix_uint64(
            np.full((n_vectors, 1), table_index << 32 | dimension, np.uint64)
        )
        costs = np.zeros((n_vectors, 1), np.float32)
        for remaining_bits in range(self.bits, 0, -self.width.bit_length()):
            rotated = _rotate(padded, rng)[: 2 ** (remaining_bits - 1)].T
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, : self.probes]
            values = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (values < 0)).astype(np.uint64)
            gaps = np.abs(values[:, :1]) - np.abs(values)
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(n_vectors, -1)
            keys = mix_uint64(keys[:, :, None] + vertices[:, None, :]).reshape(
                n_vectors, -1
            )
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            costs = np.take_along_axis(costs, best_indices, axis=1)
            keys = np.take_along_axis(keys, best_indices, axis=1)
        return keys
