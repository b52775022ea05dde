"""Test that source mixing meets its targets, splits quotas exactly, and is deterministic."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tellerwatch.llm import queries, shard_tree
from tellerwatch.llm.mixing import Recipe, assign_shards, mix
from tests.llm.corpus import (
    documents,
    create_df,
    make_clean_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, rows_of

SMALL_SHARD_RECIPE = replace(queries.RECIPE, block_documents=4, shard_words=4_000)


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["hot"] * 5 + ["Zoo", "mid", "mid", "émigré", None]
    return create_df(
        spark,
        "documents",
        [(n, make_clean_text(1 + n % 23, n), sources[n % 10]) for n in range(1_500)],
    )


def test_redistributes_shortfall_from_capped_sources():
    recipe = Recipe({"a": 3, "b": 1, "c": 2, "d": 1}, share=1.5, max_epochs=2)
    sizes = {"a": 10, "b": 500, "c": 200, "d": 280, "unlisted": 10}
    assert recipe.targets(sizes) == {
        "a": 20,
        "b": 540,
        "c": 400,
        "d": 540,
        "unlisted": 0,
    }


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=5).filter(any),
    st.integers(1, 9),
    st.integers(0, 9),
)
def test_independently_computed_shards_sample_each_block_once(quotas, n_shards, seed):
    quotas, sampled_blocks, shard_sizes = np.array(quotas), [], []
    for shard in range(n_shards):
        ((_, offsets, counts),) = shard_tree.shard_quotas(
            quotas, n_shards, range(shard, shard + 1), seed
        )
        shard_sizes.append(counts.sum())
        for source, stride in enumerate(shard_tree.strides(quotas, seed)):
            sampled_blocks += [
                (source, (offsets[source] + slot) * stride % quotas[source])
                for slot in range(counts[source])
            ]
    assert sorted(sampled_blocks) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_shard_quotas_have_hypergeometric_mean_and_variance():
    counts = [
        next(shard_tree.shard_quotas(np.array([300, 700]), 5, range(3, 4), seed))[2][0]
        for seed in range(2_000)
    ]
    assert np.mean(counts) == pytest.approx(60, rel=0.01)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_each_source_is_within_half_a_document_of_target(spark, sample_dir):
    rows = collect_records(queries.source_mix(spark, sample_dir))
    texts = dict(
        rows_of(
            queries.read_corpus_table(spark, sample_dir, "documents").select(
                "doc_id", "text"
            )
        )
    )
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(text.split()) for doc_id, text in texts.items()
    }
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    targets = dict(sorted((row["source"], row["target"]) for row in rows))
    targets_per_weight = set()
    for i, (source, target) in enumerate(targets.items()):
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            source_rows[0]["source_size"]
            == sum(row["size"] for row in source_rows)
            >= target / 2
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        if target < 2 * source_rows[0]["source_size"]:
            targets_per_weight.add(round(target / (3, 1, 2)[i % 3], 6))
    assert len(targets_per_weight) == 1
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )


def test_mix_matches_assignments_with_balanced_shuffled_shards(corpus, either_join):
    assigned_df = assign_shards(corpus, SMALL_SHARD_RECIPE).select(
        F.explode("shards"), "doc_id", "source"
    )
    mixed_rows = rows_of(
        mix(corpus, SMALL_SHARD_RECIPE).select(
            F.spark_partition_id(), "doc_id", "source"
        )
    )
    assert_same_rows(mixed_rows, assigned_df)
    shard_sizes = Counter(shard for shard, _, _ in mixed_rows)
    assert len(shard_sizes) == 7 and max(shard_sizes.values()) < 1.3 * min(
        shard_sizes.values()
    )
    assert len({source for _, _, source in mixed_rows[:40]}) == 5


def test_mix_depends_on_seed_but_not_input_order_or_partitioning(corpus):
    baseline = rows_of(mix(corpus, SMALL_SHARD_RECIPE))
    assert baseline == rows_of(
        mix(corpus.orderBy(F.desc("text")).repartition(5), SMALL_SHARD_RECIPE)
    )
    assert baseline != rows_of(mix(corpus, replace(SMALL_SHARD_RECIPE, seed=2)))


def test_mixes_source_spanning_multiple_block_runs(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    assert (
        mix(docs_df, Recipe({"web": 1}, share=0.75, block_documents=1)).count()
        == 15_000
    )


def test_mixes_edge_case_rows(spark):
    rows = [(None, "same row", None)] * 100 + [
        (1, None, "blank"),
        (2, " ", "blank"),
        (3, "w " * 200_000, "long"),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, "documents", rows),
        "size",
        "block",
        "number",
        "document",
        "shard",
    )
    recipe = Recipe({None: 300, "blank": 5, "long": 199_900}, max_epochs=2)
    mixed_df = mix(docs_df, recipe)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:4] for row in rows_of(mixed_df)) == {
        (*rows[0], "extra"): 150,
        (*rows[-1], "extra"): 1,
    }
    sizes_df = (
        assign_shards(docs_df, recipe)
        .select("doc_id", "size", "source_size", "target")
        .distinct()
    )
    assert_same_rows(
        sizes_df,
        [
            (None, 2, 200, 300.0),
            (1, 0, 0, 0.0),
            (2, 0, 0, 0.0),
            (3, 200_000, 200_000, 199_900.0),
        ],
    )


@pytest.mark.parametrize("operator", [assign_shards, mix])
def test_empty_input_returns_no_rows(spark, operator):
    assert rows_of(operator(documents(spark, []), queries.RECIPE)) == []
