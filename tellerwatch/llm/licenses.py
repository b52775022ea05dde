"""Detect license text in documents using diagonal voting.

Each word n-gram is hashed and joined to an index of template n-grams. Each hit votes for a diagonal: its document
position minus its template position. An exact copy puts all votes on one diagonal, and each inserted or deleted
word shifts later votes to an adjacent one, so neighboring diagonals are merged around their peak. The span is
then verified by aligning its words with the template's. Only hits are shuffled, never the document text.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.frames import join_null_safe, create_local_df
from tellerwatch.functions import with_pushdown_barrier, alias_columns
from tellerwatch.llm.columns import null_to_empty, word_count
from tellerwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from tellerwatch.operators.skew import broadcast_if_small

# A sequence of characters other than ASCII punctuation, whitespace and control characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_DOCUMENT_KEYS = ["text_hash", "id"]
_TEMPLATE_SCHEMA = "template int, label string, text string, min_score double"
_MATCHES_SCHEMA = (
    "array<struct<start: long, end: long, template: int, label: string, score: double>>"
)


def _tokenize(text: str) -> Column:
    # Replace the Kelvin sign, the only character outside A-Z that lowercases to a plain ASCII letter.
    lowered = F.lower(
        F.replace(
            null_to_empty(text),
            F.lit("\N{KELVIN SIGN}"),
            F.lit("\N{REPLACEMENT CHARACTER}"),
        )
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), F.lit(0))


def _explode_ngrams(
    df: DataFrame, width: int, position_column: str, ngram_column: str
) -> DataFrame:
    """Explode `words` into one row per word, with its position and a struct of the n-gram starting there."""
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(width)
    )
    return df.select(
        "*", F.posexplode(F.arrays_zip(*shifted)).alias(position_column, ngram_column)
    ).drop("words")


def _ngram_hash(ngram_column: str, width: int) -> Column:
    return F.xxhash64(
        F.lit(width),
        *(F.col(ngram_column)[f"word_{offset}"] for offset in range(width)),
    )


def _match_template_ngrams(
    docs: DataFrame, templates: DataFrame, gram_words: int
) -> DataFrame:
    """Return one row per template n-gram occurrence in a document. A template under `gram_words` is one n-gram."""
    words_by_width = dict(templates.groupBy("width").sum("length").collect()) or {
        gram_words: 0
    }
    template_hash = F.coalesce(
        *(
            F.when(F.col("width") == width, _ngram_hash("wanted", width))
            for width in words_by_width
        )
    )
    index = _explode_ngrams(templates, gram_words, "offset", "wanted").filter(
        "offset + width <= length"
    )
    index = index.withColumn("hash", template_hash)

    ngrams = _explode_ngrams(
        docs.select(*_DOCUMENT_KEYS, with_pushdown_barrier(words=_tokenize("text"))),
        gram_words,
        "place",
        "found",
    )
    hashed = ngrams.withColumn(
        "hash",
        F.explode(F.array(*(_ngram_hash("found", width) for width in words_by_width))),
    )
    hits = hashed.join(broadcast_if_small(index, sum(words_by_width.values())), "hash")
    pairs = (
        (F.col(f"wanted.word_{offset}"), F.col(f"found.word_{offset}"))
        for offset in range(gram_words)
    )
    return hits.filter(
        reduce(
            operator.and_,
            (expected.isNull() | (expected == actual) for expected, actual in pairs),
        )
    )


def _find_peak_diagonals(hits: DataFrame, max_drift: int) -> DataFrame:
    """Return diagonals whose vote count is a local maximum, merging their neighbors' `votes` into their own."""
    by_diagonal = hits.groupBy(
        *_DOCUMENT_KEYS,
        "template",
        "label",
        "length",
        "width",
        "min_score",
        F.expr("place - offset").alias("diagonal"),
    )
    diagonals = by_diagonal.agg(
        F.collect_set(F.struct("place", "offset")).alias("votes")
    )
    drift_window = (
        Window.partitionBy(*_DOCUMENT_KEYS, "template")
        .orderBy("diagonal")
        .rangeBetween(-max_drift, max_drift)
    )
    sort_key = F.struct(
        *alias_columns(
            shortfall=-F.size("votes"), diagonal=F.col("diagonal"), votes=F.col("votes")
        )
    )
    tolerance = F.col("length") / F.col("min_score") - F.col("length")
    neighbors = F.filter(
        "nearby",
        lambda neighbor: F.abs(neighbor["diagonal"] - F.col("diagonal")) <= tolerance,
    )
    with_neighbors = diagonals.withColumn(
        "nearby", F.collect_list(sort_key).over(drift_window)
    ).withColumn("nearby", neighbors)
    peaks = with_neighbors.filter(
        F.array_min("nearby")["diagonal"] == F.col("diagonal")
    )
    return peaks.withColumn("votes", F.sort_array(F.flatten(F.col("nearby")["votes"])))


def _verified_spans(peaks: DataFrame) -> DataFrame:
    """Chain votes with increasing document and template positions, and keep spans that score at least `min_score`."""

    def build_state(vote: Column, n_matched: Column) -> Column:
        return F.struct(
            *alias_columns(
                place=vote["place"], offset=vote["offset"], matched=n_matched
            )
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        n_new_words = F.least(
            vote["place"] - acc["place"], vote["offset"] - acc["offset"], F.col("width")
        )
        return F.when(
            n_new_words > 0, build_state(vote, acc["matched"] + n_new_words)
        ).otherwise(acc)

    first_vote = F.col("votes")[0]
    chained = peaks.select(
        "*",
        with_pushdown_barrier(
            chain=F.aggregate(
                "votes", build_state(first_vote, F.col("width")), extend_chain
            )
        ),
    )
    start = first_vote["place"].cast("long")
    end = (F.col("chain.place") + F.col("width")).cast("long")
    score = F.col("chain.matched") / F.greatest(F.col("length"), end - start)
    spans = chained.withColumns({"start": start, "end": end, "score": score})
    return spans.filter("score >= min_score")


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_words`, license `matches`, sorted distinct `labels` and best `score` (0 if no match).

    Each match has zero-based `start` and `end` word offsets, the `template` index, its `label` and a `score`: the
    number of aligned words divided by the template or span length, whichever is greater. Matching ignores case and
    punctuation. Diagonals within `max_drift` words of a peak are merged, except for exact phrases, so that all their
    occurrences are found even if they overlap. If neighboring diagonals tie, the earlier one is the peak.

    Texts are scanned in full regardless of length. Null or empty text has no words, and a template without words
    never matches. Duplicate rows and rows with null ids are preserved. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if (
        gram_words < 1
        or max_drift < 0
        or not all(0 < template.min_score <= 1 for template in templates)
    ):
        raise ValueError(
            "gram_words must be positive, max_drift not negative, and each min_score in (0, 1]"
        )
    template_rows = [(idx, *template) for idx, template in enumerate(templates)]
    templates_df = create_local_df(
        docs.sparkSession, template_rows, StructType.fromDDL(_TEMPLATE_SCHEMA)
    )
    templates_df = (
        templates_df.withColumn("words", _tokenize("text"))
        .drop("text")
        .withColumn("length", F.size("words"))
    )
    templates_df = templates_df.filter("length > 0").withColumn(
        "width", F.least("length", F.lit(gram_words))
    )

    docs = docs.select(
        *alias_columns(
            id=F.col(id_column),
            text=F.col(text_column),
            text_hash=F.xxhash64(text_column),
        )
    )
    spans = _verified_spans(
        _find_peak_diagonals(
            _match_template_ngrams(docs, templates_df, gram_words), max_drift
        )
    )
    sorted_matches = F.sort_array(
        F.collect_set(F.struct("start", "end", "template", "label", "score"))
    )
    doc_matches = spans.groupBy(*_DOCUMENT_KEYS).agg(sorted_matches.alias("matches"))

    rows = join_null_safe(
        docs.select(*_DOCUMENT_KEYS, word_count("text", WORD_PATTERN).alias("n_words")),
        doc_matches,
        _DOCUMENT_KEYS,
        "left",
    )
    matches = F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))
    summary = {
        "matches": matches,
        "labels": F.sort_array(F.array_distinct(matches["label"])),
        "score": F.coalesce(F.array_max(matches["score"]), F.lit(0.0)),
    }
    return rows.select(
        F.col("id").alias(id_column), "n_words", *alias_columns(**summary)
    )
