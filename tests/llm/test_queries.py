"""Every named query returns one row per input row, even on empty or all-null tables."""

import pytest

from tellerwatch.llm import queries
from tests.llm.corpus import write_corpus
from tests.support import get_query_plan, rows_of

ALL_NULL_TABLES = {
    "documents": [(None,) * 3],
    "labels": [(None,) * 2],
    "pages": [(None,) * 3],
    "embeddings": [(None,) * 2],
}


@pytest.mark.parametrize("n_rows", [0, 2])
@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.page_main_texts,
        queries.url_verdicts,
        queries.token_round_trips,
        queries.language_model_scores,
        queries.text_near_duplicates,
        queries.source_mix,
        queries.toxicity_scores,
        queries.license_mentions,
    ],
)
def test_preserves_row_count_on_empty_and_all_null_tables(
    spark, tmp_path, query, n_rows
):
    result_df = query(
        spark,
        write_corpus(
            tmp_path, **{name: rows * n_rows for name, rows in ALL_NULL_TABLES.items()}
        ),
    )
    assert len(rows_of(result_df)) == n_rows
    assert not any(
        node in get_query_plan(result_df)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
