"""Pre-tokenize texts into the words that byte-level BPE encodes separately."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex

from tellerwatch.llm.words import lengths_to_offsets

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Contraction suffixes and character classes in SPLIT_PATTERN. All other characters form a fourth class.
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CHARACTER_CLASSES = (r"\s", r"\p{L}", r"\p{N}")
_WHITE_SPACE = 0
_CODE_POINT_DTYPE = np.dtype("<u4")


class Splitter:
    """Regex pre-tokenizer for UTF-8 texts. An invalid byte is treated as one character of the "other" class.

    Match boundaries for `SPLIT_PATTERN` depend only on neighbouring characters, so it uses a vectorized path
    that avoids creating a Python object per match. Any other pattern falls back to the regex engine.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        code_points = np.arange(0x110000, dtype=_CODE_POINT_DTYPE)
        characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._class_of = np.full(len(code_points), len(_CHARACTER_CLASSES), np.uint8)
        for class_id, class_pattern in enumerate(_CHARACTER_CLASSES):
            for match in regex.finditer(f"{class_pattern}+", characters):
                self._class_of[match.start() : match.end()] = class_id
        self._bytes_of = np.digitize(code_points, [0, 0x80, 0x800, 0x10000]).astype(
            np.uint8
        )
        # surrogateescape maps each invalid byte to one of these surrogates.
        self._bytes_of[0xDC80:0xDD00] = 1

    def __call__(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Split each text into a list of words, as bytes."""
        decoded = [text.decode("utf-8", "surrogateescape") for text in texts]
        if self._pattern.pattern != SPLIT_PATTERN:
            match_iters = map(self._pattern.finditer, decoded)
            word_lists = [
                [match[0].encode("utf-8", "surrogateescape") for match in matches]
                for matches in match_iters
            ]
            return pa.array(word_lists, pa.list_(pa.binary()))
        code_points = np.frombuffer(
            "".join(decoded).encode("utf-32-le", "surrogatepass"), _CODE_POINT_DTYPE
        )
        text_bounds = lengths_to_offsets([len(text) for text in decoded])
        word_bounds = self._word_bounds(code_points, text_bounds)
        offsets = lengths_to_offsets(self._bytes_of.take(code_points))[
            word_bounds
        ].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(texts))]
        words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(word_bounds, text_bounds), words
        )

    def _word_bounds(
        self, code_points: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        classes = self._class_of.take(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[text_bounds] = True
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word, and attach it to that word if it is a space.
        is_whitespace = classes == _WHITE_SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        is_word_start[last_whitespace] = True
        is_word_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTION_SUFFIXES:
            positions = apostrophes + 1
            for letter in suffix:
                positions = positions[~is_text_start[positions]]
                positions = positions[code_points[positions] == letter] + 1
            is_word_start[positions - len(suffix)], is_word_start[positions] = (
                False,
                True,
            )
        return np.flatnonzero(is_word_start)
