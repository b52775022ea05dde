"""The tagger detects toxic spans in unseen documents. All insults in these tests are synthetic."""

import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tellerwatch.llm import crf, queries, toxicity
from tests.llm.corpus import (
    make_toxic_text,
    documents,
    create_df,
    make_clean_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_records, rows_of

TEXTS = [
    make_toxic_text(60, doc_id) if doc_id % 5 == 0 else make_clean_text(60, doc_id)
    for doc_id in range(300)
]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(TEXTS))]


@pytest.fixture(scope="module")
def tagger(spark):
    near_duplicates = [
        f"{make_toxic_text(200, 'copied')} innocent {i}" for i in range(100)
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (0, 1), (10**6, 1)]
    labels_df = create_df(
        spark,
        "labels",
        LABELS + edge_case_labels + [(len(TEXTS) + i, 1) for i in range(101)],
    )
    docs_df = documents(spark, [*TEXTS, *near_duplicates, None])
    return toxicity.fit(
        add_conflicting_columns(docs_df, "toxic", "draw", "id"),
        add_conflicting_columns(labels_df, "text", "spans"),
    )


@given(
    st.lists(st.tuples(st.floats(-9, 9), st.booleans()), min_size=1, max_size=7),
    st.floats(-5, 5),
)
def test_forward_backward_matches_brute_force_enumeration(positions, coupling):
    emissions, continues = map(np.array, zip(*positions, strict=True))
    continues[0] = False
    tag_sequences = np.array(list(itertools.product((0, 1), repeat=len(positions))))
    pair_counts = (tag_sequences * np.roll(tag_sequences, 1, axis=1)) @ continues
    weights = np.exp(tag_sequences @ emissions + coupling * pair_counts)
    marginals, expected_pairs = crf.marginals(emissions, coupling, continues)
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert expected_pairs == pytest.approx(weights @ pair_counts / weights.sum())


def test_spans_use_code_point_offsets(spark, tagger):
    text = "Ré 😀 kalomi, GROBNIK dümmling! nesuta snarfle"
    _, row = collect_records(
        toxicity.score(documents(spark, ["réré", text]).coalesce(1), tagger)
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "GROBNIK dümmling",
        "snarfle",
    ]


def test_scores_and_filters_edge_case_texts_without_truncation(spark, tagger):
    long_text = make_clean_text(200_000, "long")
    clean = [None, "", "?!", long_text, "innocent innocent innocent"]
    toxic = [f"{long_text} {make_toxic_text(9, 1)}", *[make_toxic_text(30, 2)] * 2]
    docs_df = add_conflicting_columns(
        documents(spark, clean + toxic), "score", "spans", "_score"
    )
    scores = [
        row["score"]
        for row in collect_records(toxicity.score(docs_df, tagger).orderBy("doc_id"))
    ]
    assert scores[0] == scores[1] == scores[2] and scores[-1] == scores[-2]
    assert 0 <= max(scores[: len(clean)]) < 0.5 < min(scores[len(clean) :]) <= 1
    assert (
        rows_of(toxicity.drop_toxic(docs_df, tagger)) == rows_of(docs_df)[: len(clean)]
    )
    assert rows_of(toxicity.drop_toxic(docs_df, tagger, threshold=scores[0])) == []


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    texts, labels = [], []
    for doc_id in range(300):
        prefix = make_clean_text(10, doc_id)
        phrase = ("soggy turnip", "soggy", "turnip")[doc_id % 3]
        texts.append(f"{prefix} {phrase} {make_clean_text(10, -doc_id)}")
        spans = (
            [{"start": len(prefix) + 1, "end": len(prefix) + 13}]
            if doc_id % 3 == 0
            else None
        )
        labels.append((doc_id, int(bool(spans)), spans))
    labels_df = create_df(
        spark,
        "doc_id long, toxic int, marks array<struct<start: long, end: long>>",
        labels,
    )
    model = toxicity.fit(documents(spark, texts), labels_df, spans_column="marks")
    unseen_df = documents(spark, ["you soggy turnip you", "a soggy day to eat turnip"])
    toxic_row, clean_row = collect_records(toxicity.score(unseen_df, model))
    assert [(span["start"], span["end"]) for span in toxic_row["spans"]] == [(4, 16)]
    assert clean_row["spans"] == [] and clean_row["score"] < 0.5 < toxic_row["score"]


def test_handles_empty_labels_and_empty_input(spark):
    untrained_model = toxicity.fit(
        documents(spark, TEXTS), create_df(spark, "labels", [])
    )
    assert toxicity.drop_toxic(documents(spark, TEXTS), untrained_model).count() == len(
        TEXTS
    )
    empty_df = documents(spark, [])
    assert (
        rows_of(
            toxicity.score(
                empty_df, toxicity.fit(empty_df, create_df(spark, "labels", LABELS))
            )
        )
        == []
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs = [(doc_id, text, None) for doc_id, text in enumerate(TEXTS)]
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in LABELS
    ]
    data_dirs = [
        write_corpus(tmp_path_factory.mktemp("data"), documents=docs, labels=labels)
        for labels in (LABELS, flipped_labels)
    ]
    baseline_rows, flipped_rows = (
        rows_of(queries.toxicity_scores(spark, data_dir)) for data_dir in data_dirs
    )
    assert baseline_rows == flipped_rows
    assert [
        (doc_id, predicted) for doc_id, _, _, predicted, _ in baseline_rows
    ] == LABELS


def test_held_out_precision_and_recall_on_larger_sample(spark, sample_dir):
    data_dir = f"{sample_dir}/../sf0.1"
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    metric_exprs = (
        "sum(toxic * predicted) / sum(predicted)",
        "sum(toxic * predicted) / sum(toxic)",
    )
    precision, recall = (
        predictions_df.filter("held_out").selectExpr(*metric_exprs).first()
    )
    assert precision >= 0.95 and recall >= 0.9
