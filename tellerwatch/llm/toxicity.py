"""Detect toxic spans and score documents with a linear-chain conditional random field.

The tagger is fitted on a bounded sample and then applied to every word of every document in one pass
without a shuffle. Scores depend only on the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.frames import first_per_key, union_all
from tellerwatch.functions import alias_columns
from tellerwatch.llm import weak_tags
from tellerwatch.llm.batches import append_columns, chunk_ranges
from tellerwatch.llm.columns import unique_column_name, utf8
from tellerwatch.llm.span_tagger import (
    SpanTagger,
    Tokens,
    calibrate,
    find_words,
    fit_tagger,
)
from tellerwatch.llm.words import Words

_SPANS_SCHEMA = "array<struct<start: long, end: long, probability: double>>"
_TRAINING_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the training sample: document count and total text bytes. Texts are never truncated."""

    documents: int = 4_000
    text_bytes: int = 8 * 2**20


def _sample(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> pa.Table:
    """Sample documents for each label deterministically, in hashed id order, up to `limits`."""
    hashed_df = labels.withColumn("draw", F.xxhash64("id"))
    per_label_dfs = (
        hashed_df.filter(F.col("toxic") == label) for label in (False, True)
    )
    sampled_labels_df = union_all(
        *(df.orderBy("draw").limit(limits.documents) for df in per_label_dfs)
    )
    eligible_df = docs.join(F.broadcast(sampled_labels_df), "id").filter(
        F.length("text") <= limits.text_bytes
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    deduplicated_df = first_per_key(eligible_df, ["id"], ["text"]).withColumn(
        "so_far", cumulative_bytes
    )
    return (
        deduplicated_df.filter(F.col("so_far") <= limits.text_bytes)
        .toArrow()
        .sort_by("draw")
    )


def _tags_from_spans(words: Words, spans: Sequence[list[dict]]) -> np.ndarray:
    starts = words.code_point_offsets(words.starts)
    ends = words.code_point_offsets(words.ends)
    tags = np.zeros(len(starts), bool)
    for text_index, text_spans in enumerate(spans):
        word_slice = slice(words.bounds[text_index], words.bounds[text_index + 1])
        for span in text_spans:
            tags[word_slice] |= (starts[word_slice] < span["end"]) & (
                ends[word_slice] > span["start"]
            )
    return tags


def fit(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    spans_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SpanTagger:
    """Fit a tagger on the documents that `labels` marks as `toxic` (1) or not (0), sampled up to `limits`.

    If `labels` has a `spans_column` (an array of `start` and `end` code point offsets), words overlapping those
    spans are tagged as toxic. Otherwise `weak_tags` infers the word tags from the document labels.

    Labels with a null id or value are ignored. An id with multiple labels is toxic if any of them is, and an id with
    multiple texts uses the first in byte order. Without labels, the tagger flags nothing as toxic.
    """
    spans = (
        F.col(spans_column)
        if spans_column
        else F.lit(None).cast("array<struct<start: long, end: long>>")
    )
    valid_spans = F.filter(spans, lambda span: span["start"] <= span["end"])
    labels = (
        labels.filter(F.col(id_column).isNotNull() & F.col("toxic").isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(
            *alias_columns(
                toxic=F.bool_or(F.col("toxic").cast("boolean")),
                spans=F.flatten(F.collect_set(valid_spans)),
            )
        )
    )
    sample = _sample(
        docs.select(*alias_columns(id=F.col(id_column), text=utf8(text_column))),
        labels,
        limits,
    )
    unique_indices = weak_tags.deduplicated_indices(
        sample["text"].to_pylist(), sample["toxic"].to_pylist()
    )
    sample = sample.take(pa.array(unique_indices, pa.int64()))

    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    chunks = list(chunk_ranges(texts, _TRAINING_BATCH_BYTES))
    batches = [Tokens.of(find_words(texts[chunk].to_pylist())) for chunk in chunks]
    if spans_column:
        labelled_spans = sample["spans"].to_pylist()
        tags = [
            _tags_from_spans(
                find_words(texts[chunk].to_pylist()), labelled_spans[chunk]
            )
            for chunk in chunks
        ]
    else:
        tags = weak_tags.tags_from_labels(
            batches, [is_toxic[chunk] for chunk in chunks]
        )

    # Both labels are sampled up to the same limits, so reweight to restore the original class distribution.
    label_counts = np.array(
        labels.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).first()
    )
    sample_counts = np.bincount(is_toxic, minlength=2)
    class_weights = (
        label_counts
        / max(label_counts.sum(), 1)
        * len(sample)
        / np.maximum(sample_counts, 1)
    )
    return calibrate(
        fit_tagger(batches, tags),
        batches,
        is_toxic,
        class_weights[is_toxic.astype(int)],
    )


def _extract_toxic_spans(
    words: Words, marginals: np.ndarray, has_prev: np.ndarray
) -> pa.ListArray:
    """Return the spans of consecutive words with a marginal of at least 0.5, each with its mean marginal."""
    is_toxic = marginals >= 0.5
    extends_span = is_toxic & np.roll(is_toxic, 1) & has_prev
    first_idx = np.flatnonzero(is_toxic & ~extends_span)
    last_idx = np.flatnonzero(is_toxic & ~np.roll(extends_span, -1))
    means = np.add.reduceat(marginals * is_toxic, first_idx) / (
        last_idx - first_idx + 1
    )
    offsets = words.code_point_offsets(
        np.stack([words.starts[first_idx], words.ends[last_idx]])
    )
    spans = pa.StructArray.from_arrays(
        [*offsets, means.round(9)], ["start", "end", "probability"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_idx, words.bounds), spans)


def _with_toxicity_columns(
    docs: DataFrame,
    tagger: SpanTagger,
    text_column: str,
    score_column: str,
    spans_column: str,
) -> DataFrame:
    def tag_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for texts in batches:
            words = find_words(texts.to_pylist())
            tokens = Tokens.of(words)
            marginals = tagger.marginals(tokens)
            yield [
                pa.array(tagger.scores(marginals, tokens.bounds)),
                _extract_toxic_spans(words, marginals, tokens.continues()),
            ]

    return append_columns(
        docs,
        utf8(text_column),
        f"{score_column} double, {spans_column} {_SPANS_SCHEMA}",
        tag_batches,
    )


def score(docs: DataFrame, tagger: SpanTagger, text_column: str = "text") -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `spans`, the toxic code point ranges.

    Each row is scored independently on its full text, so duplicate rows get identical results. A null or empty
    text gets no spans and the zero-evidence baseline score. Existing columns with these names are overwritten.
    """
    return _with_toxicity_columns(docs, tagger, text_column, "score", "spans")


def drop_toxic(
    docs: DataFrame,
    tagger: SpanTagger,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep only the rows with a toxicity score strictly below `threshold`, leaving all columns unchanged."""
    score_column = unique_column_name(docs, "score")
    spans_column = unique_column_name(docs, "spans")
    return (
        _with_toxicity_columns(docs, tagger, text_column, score_column, spans_column)
        .filter(F.col(score_column) < threshold)
        .drop(score_column, spans_column)
    )
