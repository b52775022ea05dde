"""Byte-level BPE encoding and decoding, implemented in SQL and run by an in-process DuckDB in each task.

Each task splits its texts into words and encodes each distinct word once. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm.batches import append_columns, chunk_ranges
from tellerwatch.llm.columns import utf8
from tellerwatch.llm.splitting import SPLIT_PATTERN, Splitter
from tellerwatch.llm.words import lengths_to_offsets

# One merge per iteration is quadratic in word length, so longer words use an equivalent heap-based algorithm.
MAX_SQL_WORD_LENGTH = 512

_CHUNK_BYTES = 2**21
_IDS_PER_QUERY = 2**19
_MAX_CACHE_BYTES = 2**23
_TOKEN_ID_DTYPE = np.dtype("<i4")

# Each row holds a token, its byte range [`start`, `stop`) and the next token. Each iteration replaces the right
# token of a word's lowest-rank pair with the merged token and drops the left one. A word with no pair in the
# merge table has reached its fixpoint: its rows are marked `settled` and leave the recursion.
_ENCODE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM single_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN start = best.middle THEN best.first ELSE start END,
        stop,
        CASE WHEN start = best.middle THEN best.merged ELSE token END,
        CASE WHEN stop = best.first THEN best.merged ELSE following END,
        best.merged IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, min(merged) AS merged, arg_min(start, priority) AS first, arg_min(stop, priority) AS middle
        FROM (
            SELECT word, start, stop, merged, (merged::BIGINT << 32) + start AS priority
            FROM tokens JOIN merges USING (token, following)
            WHERE NOT settled
        )
        GROUP BY word
    ) best USING (word)
    WHERE NOT settled AND start IS DISTINCT FROM best.first
)
SELECT start, token FROM tokens WHERE settled
"""

_DECODE_SQL = """
SELECT text, unhex(string_agg(spelling, '' ORDER BY place)) AS bytes, count(*) AS known
FROM placed JOIN spellings USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a `.tiktoken` file with one base64 token and its rank per line. Only the driver needs access to it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_table(self) -> pa.Table:
        """Return every token pair whose concatenation is also a token, with the id of that merged token."""
        ranks = self.ranks
        merges = [
            (ranks[token[:split_index]], ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        return pa.table(
            list(np.array(merges, _TOKEN_ID_DTYPE).reshape(-1, 3).T),
            ["token", "following", "merged"],
        )


class _Codec:
    """Per-task BPE encoder and decoder with a DuckDB connection and a cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary, merges: pa.Table):
        self._ranks = vocabulary.ranks
        self._split = Splitter(vocabulary.pattern)
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], _TOKEN_ID_DTYPE
        )
        self._forget()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocabulary_columns = {
            "token": pa.array(self._ranks.values(), pa.int32()),
            "spelling": list(map(bytes.hex, self._ranks)),
        }
        self._database.from_arrow(pa.table(vocabulary_columns)).create("spellings")
        self._database.from_arrow(merges).create("merges")

    def close(self) -> None:
        self._database.close()

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words_per_text = self._split(texts.to_pylist())
        words = words_per_text.values.dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words_per_text.offsets), ids_per_word.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        if self._known_words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table on the smaller side.
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._known_words, words)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._known_words) + np.arange(
            len(miss_indices)
        )
        self._known_words = pa.concat_arrays(
            [self._known_words, words.take(miss_indices)]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.take(miss_indices).to_pylist())]
        )
        return self._known_ids.take(cache_indices)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        return pa.concat_arrays(
            [
                self._spell(token_ids[row_slice])
                for row_slice in chunk_ranges(token_ids, _IDS_PER_QUERY)
            ]
        )

    def _spell(self, token_ids: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        tokens = token_ids.flatten()
        token_columns = {
            "text": np.repeat(
                np.arange(len(token_ids), dtype=_TOKEN_ID_DTYPE), lengths
            ),
            "token": tokens,
        }
        self._database.register(
            "placed",
            pa.table(
                {
                    **token_columns,
                    "place": np.arange(len(tokens), dtype=_TOKEN_ID_DTYPE),
                }
            ),
        )
        decoded = [None if length else b"" for length in lengths]
        for text_index, text_bytes, match_count in self._database.execute(
            _DECODE_SQL
        ).fetchall():
            decoded[text_index] = (
                text_bytes if match_count == lengths[text_index] else None
            )
        return pa.array(decoded, pa.binary())

    def _encode_words(self, words: Sequence[bytes]) -> pa.ListArray:
        """Encode each word, skipping BPE merges for words that are already a single token."""
        sql_indices, ids_by_index = [], {}
        for index, word in enumerate(words):
            if word in self._ranks:
                ids_by_index[index] = [self._ranks[word]]
            elif len(word) > MAX_SQL_WORD_LENGTH:
                ids_by_index[index] = _merge_pairs_with_heap(word, self._ranks)
            else:
                sql_indices.append(index)
        sql_encodings = self._contract([words[index] for index in sql_indices])
        encodings = pa.concat_arrays(
            [sql_encodings, pa.array(ids_by_index.values(), sql_encodings.type)]
        )
        return encodings.take(np.argsort([*sql_indices, *ids_by_index]))

    def _contract(self, words: Sequence[bytes]) -> pa.ListArray:
        lengths = np.array([len(word) for word in words], np.int64)
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        word_indices = np.repeat(np.arange(len(words), dtype=_TOKEN_ID_DTYPE), lengths)
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.diff(word_indices, append=-1) != 0] = -1
        token_columns = {
            "word": word_indices,
            "start": np.arange(len(tokens), dtype=_TOKEN_ID_DTYPE),
            "token": tokens,
            "following": next_tokens,
        }
        self._database.register("single_bytes", pa.table(token_columns))
        merged_tokens = self._database.execute(_ENCODE_SQL).fetchnumpy()
        order = np.argsort(merged_tokens["start"])
        offsets = np.searchsorted(
            merged_tokens["start"][order], lengths_to_offsets(lengths)
        )
        return pa.ListArray.from_arrays(offsets, merged_tokens["token"][order])


def _merge_pairs_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word in O(n log n) steps by merging the leftmost lowest-rank pair until no merge applies."""
    token_stops = list(range(1, len(word) + 1))
    previous_starts = list(range(-1, len(word)))
    merge_heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := token_stops[start]) < len(word):
            if (rank := ranks.get(word[start : token_stops[middle]])) is not None:
                heapq.heappush(merge_heap, (rank, start, middle, token_stops[middle]))

    for start in range(len(word)):
        push_candidate(start)
    while merge_heap:
        _, start, middle, stop = heapq.heappop(merge_heap)
        if token_stops[start] == middle and token_stops[middle] == stop:
            token_stops[start], token_stops[middle], previous_starts[stop] = (
                stop,
                None,
                start,
            )
            push_candidate(previous_starts[start])
            push_candidate(start)
    return [
        ranks[word[start:stop]]
        for start, stop in enumerate(token_stops)
        if stop is not None
    ]


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    and_decode: bool = False,
) -> DataFrame:
    """Add `token_ids`, the tiktoken-compatible encoding of the full text without special tokens.

    With `and_decode`, the same pass also adds `decoded`, as `decode` would. Null or empty text gives an empty array.
    Rows are encoded independently, including duplicates. Existing columns with the output names are replaced.
    """
    merges = vocabulary.merge_table()

    def encode_partition(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        with closing(_Codec(vocabulary, merges)) as codec:
            for token_ids in map(codec.encode, chunks):
                yield (
                    [token_ids, codec.decode(token_ids)] if and_decode else [token_ids]
                )

    output_ddl = (
        "token_ids array<int>, decoded binary" if and_decode else "token_ids array<int>"
    )
    return append_columns(
        docs_df, utf8(text_column), output_ddl, encode_partition, _CHUNK_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into the binary column `decoded`, replacing any existing column with that name.

    A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    merges = vocabulary.merge_table().schema.empty_table()

    def decode_partition(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        with closing(_Codec(vocabulary, merges)) as codec:
            yield from ([codec.decode(token_ids)] for token_ids in chunks)

    return append_columns(df, F.col(ids_column), "decoded binary", decode_partition)
