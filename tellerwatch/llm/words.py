"""Vectorized tokenization and hashing for batches of texts, without creating a Python object per word.

Values for all texts are stored in one flat array; text i occupies `bounds[i]:bounds[i + 1]`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

# Lookup tables marking which byte values can be part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges with the given `starts`, `lengths` and `step` into one array."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - step * bounds[:-1], lengths) + np.arange(
        0, step * bounds[-1], step
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    return np.where(
        np.diff(bounds) > 0, np.add.reduceat(np.append(values, 0), bounds[:-1]), 0
    )


@dataclass(frozen=True)
class Words:
    """Byte offsets of the words in `data`, which holds the concatenated texts with A-Z lower-cased."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], alphabet: bytes = NOT_SPACE) -> Self:
        """Tokenize UTF-8 texts into maximal runs of the bytes marked in `alphabet`."""
        data = b" ".join([*texts, b" " * 8]).lower()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        edges = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(alphabet), bool), prepend=False)
        )
        starts, ends = edges.reshape(-1, 2).T.copy()
        return cls(
            data, text_starts[:-1], starts, ends, np.searchsorted(starts, text_starts)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        ends = (
            self.ends
            if max_bytes is None
            else np.minimum(self.ends, self.starts + max_bytes)
        )
        block_counts = (ends - self.starts + 7) >> 3
        block_starts = concat_ranges(self.starts, block_counts, 8)
        remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        prefix_sums = np.cumsum(mix_uint64(blocks + remaining_bytes * _GOLDEN))[
            np.cumsum(block_counts) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `width`-word shingle hashes and their per-text bounds. A shorter, non-empty text is one shingle."""
        word_counts = np.diff(self.bounds)
        padded_offsets = lengths_to_offsets(word_counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = self.hashes()
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for offset in range(width):
            rolling_hashes *= _GOLDEN
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        return mix_uint64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)

    def code_point_offsets(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets relative to the start of the containing text."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self.text_starts[
            np.searchsorted(self.text_starts, byte_offsets, "right") - 1
        ]
        continuation_counts = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - continuation_counts
