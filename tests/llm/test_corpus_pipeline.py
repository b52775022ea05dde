"""End-to-end tests that the corpus pipeline's output reflects every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tellerwatch.storage.workspace import materialize
from tests.llm.corpus import (
    make_toxic_text,
    create_df,
    make_clean_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_records

CLEAN_DOCS = [
    (doc_id, make_clean_text(80, doc_id), "ab"[doc_id % 2]) for doc_id in range(200)
]
TOXIC_DOCS = [(doc_id, make_toxic_text(80, doc_id), "a") for doc_id in range(200, 260)]
DUPLICATE_DOCS = [
    (300 + doc_id, text + " more" * (doc_id % 2), "a")
    for doc_id, text, _ in CLEAN_DOCS[:40]
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [(doc_id, 0) for doc_id, _, _ in CLEAN_DOCS] + [
        (doc_id, 1) for doc_id, _, _ in TOXIC_DOCS[:40]
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS,
        labels=labels,
    )


def run_all_stages(spark, docs_df, data_dir):
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
    return collect_records(docs_df)


def test_mixes_and_encodes_only_clean_deduplicated_docs(spark, folder):
    rows = collect_records(corpus_pipeline.run(spark, folder))
    assert {(row["doc_id"], row["text"], row["source"]) for row in rows} == set(
        CLEAN_DOCS
    )
    assert Counter(row["source"] for row in rows) == {"a": 200, "b": 100}
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in rows
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, folder):
    edge_cases = [
        (1, None, None),
        (2, "", None),
        (None, "no id", None),
        *[(3, "repeated row", None)] * 2,
    ]
    rows = [
        *edge_cases,
        (4, make_clean_text(100_000, 1), "z"),
        (5, make_clean_text(9, 2), "a"),
        (None, make_toxic_text(20, 3), None),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, "documents", rows),
        "score",
        "size",
        "document",
        "decoded",
        "n_tokens",
        "place",
    )
    result = run_all_stages(spark, docs_df, folder)
    assert Counter(row["doc_id"] for row in result) == {
        1: 2,
        2: 2,
        None: 2,
        3: 2,
        4: 1,
        5: 2,
    }
    assert all(
        row["round_trip"] and row["decoded"] == row["score"] == "extra"
        for row in result
    )
    assert all(row["n_tokens"] == 0 for row in result if not row["text"])


def test_all_stages_handle_empty_input(spark, folder):
    assert run_all_stages(spark, create_df(spark, "documents", []), folder) == []
