"""Count the n-grams in a corpus and sum their values per text, using lookup tables of any size.

Broadcasting fails once a model exceeds executor memory, and joining on every occurrence shuffles many times the
corpus size. Instead, texts are hash-partitioned into blocks. Each block emits one lookup request per distinct key,
Spark joins the requests with the model, and the results are co-partitioned with the block's texts.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.frames import union_all
from tellerwatch.llm.batches import chunk_ranges
from tellerwatch.llm.words import segment_sums

# Maps texts to a flat array of 64-bit keys and each text's offsets into that array.
KeyExtractor = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]

_CHUNK_BYTES = 2**21
_LOOKUP_TOTALS_SCHEMA = "struct<keys: long, found: long, total: double>"


def _count_keys(
    keyers: Sequence[KeyExtractor], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_counts = [(np.empty(0, np.int64), np.empty(0))] * len(keyers)
    block_id = 0
    for batch in batches:
        for chunk in map(batch.__getitem__, chunk_ranges(batch["text"], _CHUNK_BYTES)):
            texts = chunk["text"].to_pylist()
            is_training = np.asarray(chunk["learn"])
            block_id = chunk["block"][0].as_py()
            for kind, (extract_keys, (unique_keys, counts)) in enumerate(
                zip(keyers, key_counts)
            ):
                keys, offsets = extract_keys(texts)
                codes, unique_keys = pd.factorize(
                    np.concatenate([unique_keys, keys]), size_hint=len(unique_keys) + 1
                )
                key_counts[kind] = unique_keys, np.bincount(
                    codes,
                    np.concatenate([counts, np.repeat(is_training, np.diff(offsets))]),
                )
    for kind, (keys, counts) in enumerate(key_counts):
        id_columns = {
            "block": np.full(len(keys), block_id, np.int32),
            "kind": np.full(len(keys), kind, np.int32),
        }
        yield from pa.table(
            {**id_columns, "key": keys, "count": counts.astype(np.int64)}
        ).to_batches(2**16)


def _sum_lookup_values(
    extract_keys: KeyExtractor, lookup: pd.Series, texts: Sequence[bytes]
) -> pa.StructArray:
    keys, offsets = extract_keys(texts)
    indices = lookup.index.get_indexer(keys)
    match_counts = segment_sums(indices >= 0, offsets)
    totals = segment_sums(np.append(lookup.to_numpy(), 0.0)[indices], offsets)
    return pa.StructArray.from_arrays(
        [np.diff(offsets), match_counts, totals], ["keys", "found", "total"]
    )


def _aggregate_block_lookups(
    keyers: Sequence[KeyExtractor], names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load a block's lookup rows, which must come first, then stream its texts and sum the values for each."""
    lookup_chunks, lookups = [], None
    for batch in batches:
        first_text_index = batch["text"].null_count
        if lookups is None:
            lookup_chunks.append(
                batch.slice(0, first_text_index)
                .select(["kind", "key", "value"])
                .to_pandas()
            )
            if first_text_index == len(batch):
                continue
            lookup_table = (
                pd.concat(lookup_chunks).astype({"key": np.int64}).set_index("key")
            )
            lookups = [
                lookup_table["value"][lookup_table["kind"] == kind]
                for kind in range(len(keyers))
            ]
            del lookup_table, lookup_chunks
        text_rows = batch.slice(first_text_index)
        for chunk in map(text_rows.__getitem__, chunk_ranges(text_rows["text"])):
            texts = chunk["text"].to_pylist()
            sums = [
                _sum_lookup_values(extract_keys, lookup, texts)
                for extract_keys, lookup in zip(keyers, lookups)
            ]
            yield pa.record_batch([chunk["row"], *sums], names)


@dataclass(frozen=True)
class BlockedTexts:
    """Rows with a binary `text`, a training flag `learn`, a pass-through struct `row`, and a `block` id."""

    rows: DataFrame
    n_blocks: int

    @classmethod
    def deal(cls, df: DataFrame, block_bytes: int) -> Self:
        """Hash rows into blocks of about `block_bytes`, which limits the number of keys a task holds in memory."""
        total_bytes = df.agg(F.sum(F.length("text") + 1)).first()[0] or 0
        n_blocks = max(
            math.ceil(total_bytes / block_bytes),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        block_id = F.pmod(
            F.xxhash64(F.col("row").cast("string"), "text"), F.lit(n_blocks)
        ).cast("int")
        return cls(df.withColumn("block", block_id), n_blocks)

    def requests(self, keyers: Sequence[KeyExtractor]) -> DataFrame:
        """Return one row per `block`, `kind` (index into `keyers`) and `key`, with its `count` in the training texts."""
        partitioned_df = self.rows.drop("row").repartitionById(self.n_blocks, "block")
        return partitioned_df.mapInArrow(
            partial(_count_keys, keyers), "block int, kind int, key long, count long"
        )

    def sums(self, keyers: Sequence[KeyExtractor], lookup_df: DataFrame) -> DataFrame:
        """Return each `row` with `sum_<kind>` structs: key count (`keys`), match count (`found`) and value sum (`total`).

        `lookup_df` provides a `value` for some or all of the rows returned by `requests`.
        """
        sum_fields = StructType.fromDDL(
            ", ".join(
                f"sum_{kind} {_LOOKUP_TOTALS_SCHEMA}" for kind in range(len(keyers))
            )
        )
        schema = StructType([self.rows.schema["row"], *sum_fields])
        combined_df = union_all(
            lookup_df.select("block", "kind", "key", "value"), self.rows.drop("learn")
        )
        partitioned_df = combined_df.repartitionById(
            self.n_blocks, "block"
        ).sortWithinPartitions(F.col("text").isNotNull())
        return partitioned_df.drop("block").mapInArrow(
            partial(_aggregate_block_lookups, keyers, schema.names), schema
        )
