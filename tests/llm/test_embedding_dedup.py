"""Test that near-duplicate embedding pairs are found and counted once, with no false positives."""

import math

import numpy as np
import pytest

from tellerwatch.llm import queries
from tellerwatch.llm.cross_polytope import hadamard, max_hamming_distance
from tellerwatch.llm.embedding_dedup import CosineSearch, near_duplicate_groups
from tests.llm.corpus import (
    create_df,
    run_reference_sql,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of


def make_vector_pairs(cosine, count, seed, dimension=64):
    bases = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((count, dimension, 2))
    ).Q
    return bases[:, :, 0], bases @ [cosine, math.sqrt(1 - cosine**2)]


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert hadamard(np.eye(16)) == pytest.approx(matrix / 4)


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**9])
def test_lsh_table_sizing_maintains_recall_across_scales(n_vectors):
    (hasher,) = CosineSearch().hashers({64: n_vectors}).values()
    left, right = map(hasher.buckets, make_vector_pairs(0.9, 1_000, seed=3))
    assert (left[..., None] == right[:, :, None, :]).any(axis=(1, 2, 3)).mean() >= 0.99
    assert (left[1:, :, :, None] == right[:-1, :, None, :]).any(
        axis=(2, 3)
    ).mean() < 1_000 / n_vectors + 1e-4


@pytest.mark.parametrize("dimension", [2, 64, 300])
def test_sketch_filter_keeps_threshold_pairs_and_drops_dissimilar_pairs(dimension):
    def compute_pass_rate(cosine, miss_probability):
        left, right = map(
            hasher.sketches,
            make_vector_pairs(cosine, 5_000, seed=6, dimension=dimension),
        )
        return (
            np.bitwise_count(left ^ right).sum(axis=1)
            <= max_hamming_distance(0.9, miss_probability)
        ).mean()

    (hasher,) = CosineSearch().hashers({dimension: 1_000}).values()
    assert compute_pass_rate(0.9, miss_probability=0.01) >= 0.98
    assert compute_pass_rate(0.9, CosineSearch().sketch_miss) == 1
    assert compute_pass_rate(0.3, CosineSearch().sketch_miss) < 0.001


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    vectors = np.vstack(
        [
            *make_vector_pairs(0.900001, 1_000, seed=1),
            *make_vector_pairs(0.899999, 1_000, seed=2),
        ]
    )
    actual = sorted(
        rows_of(
            near_duplicate_groups(
                create_df(spark, "embeddings", enumerate(vectors.tolist()))
            )
        )
    )
    link_counts = np.array([n_links for _, n_links, _, _ in actual])
    assert (
        link_counts[:2_000].mean() >= 0.99
        and link_counts.max() == 1
        and not link_counts[2_000:].any()
    )


def test_counts_each_pair_once_in_skewed_buckets(spark, tmp_path, either_join):
    rng = np.random.default_rng(4)
    noise_scales = np.repeat([0.05, 0.2, 0.33], [200, 40, 110])[:, None]
    cluster = rng.standard_normal(64) + noise_scales * rng.standard_normal((350, 64))
    arc = [
        [math.cos(step * 0.4), math.sin(step * 0.4), *[0.0] * 62] for step in range(12)
    ]
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:20], *[cluster[:1]] * 60, arc, rng.normal(size=(99, 64))]
        )
    )
    data_dir = write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
    search = CosineSearch(recall=1 - 1e-7, tile_rows=32)
    groups_df = near_duplicate_groups(
        queries.read_corpus_table(spark, data_dir, "embeddings"), search
    )
    assert_same_rows(
        groups_df, run_reference_sql(queries.embedding_near_duplicates, data_dir)
    )


def test_counts_dense_cluster_without_materializing_pairs(spark):
    rng = np.random.default_rng(5)
    cluster = rng.standard_normal(8) + 0.001 * rng.standard_normal((50_000, 8))
    groups_df = near_duplicate_groups(
        create_df(spark, "embeddings", enumerate(cluster.tolist()))
    )
    assert rows_of(groups_df.groupBy("n_links", "component_id").count()) == [
        (49_999, 0, 50_000)
    ]


def test_sample_data_matches_reference_sql(spark, sample_dir):
    query = queries.embedding_near_duplicates
    assert_same_rows(query(spark, sample_dir), run_reference_sql(query, sample_dir))


def test_assigns_groups_to_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    parallel_rows = [
        (10, [3.0, 4.0]),
        (10, [3.0, 4.0]),
        (11, [3e300, 4e300]),
        (None, [3e-300, 4e-300]),
    ]
    unmatched_rows = [(12, [3.0, 4.0, 0.0]), (13, [-3.0, -4.0]), (None, [1.0] * 300)]
    df = add_conflicting_columns(
        create_df(
            spark,
            "embeddings",
            [*enumerate(invalid_vectors), *parallel_rows, *unmatched_rows],
        ),
        "vector",
        "id",
        "kept",
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 12, 13, None)
    ]
    duplicates = [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (11, 3, 10, False),
        (None, 3, 10, False),
    ]
    assert_same_rows(near_duplicate_groups(df), singletons + duplicates)


def test_cosine_threshold_is_inclusive(spark):
    df = create_df(
        spark, "embeddings", [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0])]
    )
    assert_same_rows(
        near_duplicate_groups(df, CosineSearch(threshold=0.5)),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(near_duplicate_groups(create_df(spark, "embeddings", []))) == []
