"""Document fingerprints as bottom-k sketches, using only built-in Spark functions.

A sketch is the sorted array of the k smallest distinct hashes of a text's shingles; see Broder, "On the Resemblance
and Containment of Documents" (1997). A sketch with fewer than k hashes holds the whole set and gives exact results.
Estimates from full sketches have a standard error of about 1 / sqrt(k).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import top_per_key
from tellerwatch.functions import ColumnOrName, as_column
from tellerwatch.llm.columns import WORD_PATTERN, null_to_empty

_HASH_BITS = 60
_HEX_DIGITS = _HASH_BITS // 4


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`; inside a lambda Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), func)[0]


def _hashes_or_empty(sketch: ColumnOrName) -> Column:
    return F.coalesce(as_column(sketch), F.array().cast("array<long>"))


def to_text(sketch: ColumnOrName) -> Column:
    """Serialize a sketch as a string of fixed-width hexadecimal hashes."""
    return F.array_join(
        F.transform(
            _hashes_or_empty(sketch),
            lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0"),
        ),
        "",
    )


def from_text(fingerprint: ColumnOrName) -> Column:
    """Deserialize a sketch produced by `to_text`."""
    hex_hashes = F.regexp_extract_all(
        null_to_empty(fingerprint), F.lit(f".{{{_HEX_DIGITS}}}"), F.lit(0)
    )
    return F.transform(
        hex_hashes, lambda hex_hash: F.conv(hex_hash, 16, 10).cast("long")
    )


@dataclass(frozen=True)
class BottomK:
    """Bottom-k sketches of `size` hashes over shingles of `shingle_words` words. Null sketches are treated as empty."""

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError("size must be at least 2 and shingle_words at least 1")

    def sketch(self, text: ColumnOrName) -> Column:
        """Compute the sketch of a text without truncating it, ignoring differences in case and whitespace.

        A text shorter than a shingle counts as one shingle. A null text or one without words has an empty sketch.
        """

        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            )

            def hash_at(start: Column) -> Column:
                shingle = (
                    F.get(words, start + offset) for offset in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*shingle), 64 - _HASH_BITS)

            return F.when(F.size(words) > 0, F.transform(starts, hash_at))

        words = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(WORD_PATTERN), F.lit(0)
        )
        return self._smallest(_hashes_or_empty(_evaluate_once(words, hash_shingles)))

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.size)

    def merge(self, *sketches: ColumnOrName) -> Column:
        """Merge sketches into the sketch of their union. Chunks of a text must overlap by `shingle_words - 1` words."""
        return self._smallest(F.concat(*map(_hashes_or_empty, sketches)))

    def _horizon(self, sketch: ColumnOrName) -> Column:
        """Return the cutoff up to which the sketch contains every hash in its set."""
        return F.coalesce(F.get(as_column(sketch), self.size - 1), F.lit(2**_HASH_BITS))

    def _seen_by_both(
        self, hashes: Column, left: ColumnOrName, right: ColumnOrName
    ) -> Column:
        cutoff = F.least(self._horizon(left), self._horizon(right))
        return _evaluate_once(
            cutoff, lambda limit: F.size(F.filter(hashes, lambda value: value <= limit))
        )

    def distinct_count(self, sketch: ColumnOrName) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        estimate = (self.size - 1) * float(2**_HASH_BITS) / self._horizon(sketch)
        return F.when(
            F.size(_hashes_or_empty(sketch)) < self.size,
            F.size(_hashes_or_empty(sketch)),
        ).otherwise(estimate)

    def resemblance(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
        intersection_size = F.size(
            F.array_intersect(_hashes_or_empty(left), _hashes_or_empty(right))
        )
        union_size = self._seen_by_both(
            F.array_union(_hashes_or_empty(left), _hashes_or_empty(right)), left, right
        )
        return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))

    def containment(self, query: ColumnOrName, reference: ColumnOrName) -> Column:
        """Estimate the fraction of shingles in `query` that also occur in `reference`. Returns 1 if `query` is empty.

        The result is null if `query` is so much smaller that all its hashes exceed the cutoff of `reference`.
        """
        intersection_size = F.size(
            F.array_intersect(_hashes_or_empty(query), _hashes_or_empty(reference))
        )
        estimate = F.try_divide(
            intersection_size,
            self._seen_by_both(_hashes_or_empty(query), query, reference),
        )
        return F.when(F.size(_hashes_or_empty(query)) == 0, 1.0).otherwise(estimate)

    def fingerprint(
        self, docs: DataFrame, text_column: str = "text", name: str = "sketch"
    ) -> DataFrame:
        """Add or replace the column `name` with each row's sketch. Identical texts produce identical sketches."""
        return docs.withColumn(name, self.sketch(text_column))

    def merge_parts(
        self, parts: DataFrame, keys: Sequence[str], name: str = "sketch"
    ) -> DataFrame:
        """Group by `keys`, including null keys, and merge the sketches in the column `name`.

        Each task emits only its local smallest hashes per key, so a key can have any number of parts.
        """
        hashes = parts.select(
            F.struct(*keys).alias("key"), F.explode_outer(name).alias("hash")
        ).distinct()
        bottom_k = top_per_key(hashes, ["key"], [F.asc_nulls_last("hash")], self.size)
        merged = bottom_k.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("hashes")
        )
        return merged.select("key.*", F.col("hashes").alias(name))
