"""Test that bottom-k sketches are exact for small sets, accurate for large sets, and merge losslessly."""

import re
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tellerwatch.llm.fingerprints import BottomK, from_text, to_text
from tests.llm.corpus import (
    documents,
    create_df,
    make_clean_text,
    add_conflicting_columns,
    words,
)
from tests.support import get_query_plan, rows_of

METHOD = BottomK()


def compare_sketches(spark, pairs):
    sketches_df = create_df(spark, "a string, b string", pairs).select(
        *(METHOD.sketch(name).alias(name) for name in "ab")
    )
    return sketches_df.select(
        METHOD.resemblance("a", "b"),
        METHOD.containment("a", "b"),
        METHOD.distinct_count("a"),
    )


def test_estimates_are_exact_for_small_and_edge_case_texts(spark):
    cases = {
        (make_clean_text(24, 1), make_clean_text(44, 1)): (0.5, 1.0, 20.0),
        (make_clean_text(44, 1), make_clean_text(24, 1)): (0.5, 0.5, 40.0),
        ("Two  WORDS", "two\nwords"): (1.0, 1.0, 1.0),
        ("two words", "two word s"): (0.0, 0.0, 1.0),
        ("again " * 100_000, "again " * 5): (1.0, 1.0, 1.0),
        (None, " "): (1.0, 1.0, 0.0),
        ("", "words"): (0.0, 1.0, 0.0),
        ("words", None): (0.0, 0.0, 1.0),
        ("lost in it", make_clean_text(200_000, 2)): (0.0, None, 1.0),
    }
    assert rows_of(compare_sketches(spark, list(cases))) == list(cases.values())


def test_estimates_for_large_texts_are_unbiased_and_within_tolerance(spark):
    token_lists = [words(3_004, seed) for seed in range(60)]
    estimates = rows_of(
        compare_sketches(
            spark,
            [
                (" ".join(tokens[:2_004]), " ".join(tokens[500:]))
                for tokens in token_lists
            ],
        )
    )
    for values, expected in zip(
        zip(*estimates, strict=True), (0.5, 0.75, 2_000), strict=True
    ):
        assert fmean(values) == pytest.approx(expected, rel=0.04)
        assert values == pytest.approx([expected] * len(values), rel=0.35)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    tokens = words(2_000, 3)
    chunks = [
        ("book", " ".join(tokens[start : start + 104]))
        for start in range(0, len(tokens), 100)
    ]
    df = create_df(
        spark,
        "hash string, text string",
        [*chunks, *chunks[:3], (None, " ".join(tokens)), ("blank", None)],
    )
    sketches_df = METHOD.fingerprint(
        add_conflicting_columns(df, "sketch", "key", "place")
    )
    (full_sketch,) = sketches_df.where("hash IS NULL").select("sketch").first()
    assert len(full_sketch) == METHOD.size
    assert dict(rows_of(METHOD.merge_parts(sketches_df, ["hash"]))) == {
        "book": full_sketch,
        None: full_sketch,
        "blank": [],
    }
    partial_sketches = (
        METHOD.sketch(F.lit(" ".join(chunk)))
        for chunk in (tokens[:1_004], tokens[1_000:], [])
    )
    assert rows_of(spark.range(1).select(METHOD.merge(*partial_sketches))) == [
        (full_sketch,)
    ]


def test_fingerprints_round_trip_as_text_and_avoid_udfs_and_shuffles(spark, sample_dir):
    sketches_df = METHOD.fingerprint(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Exchange", get_query_plan(sketches_df)
    )
    assert sketches_df.select(
        F.bool_and(from_text(to_text("sketch")) == F.col("sketch"))
    ).first()[0]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(
            METHOD.merge_parts(METHOD.fingerprint(documents(spark, [])), ["source"])
        )
        == []
    )
