"""Test that MinHash near-duplicate groups match a brute-force pairwise comparison."""

import math
import random

import numpy as np
import pytest

from tellerwatch.llm import groups, minhash, queries
from tellerwatch.llm.signatures import MinHash
from tests.llm.corpus import (
    documents,
    create_df,
    make_clean_text,
    run_reference_sql,
    add_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of

LONG_TEXT = make_clean_text(150_000, "long")
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \n", "web"),
    (4, "Two words", "web"),
    (5, "two\tWORDS", None),
    (5, "two\tWORDS", None),
    (5, "another text under the same id", "web"),
    (None, "two words", "web"),
    (None, "nobody else says this", "web"),
    (None, "nobody else says this", "book"),
    (6, LONG_TEXT, "web"),
    (7, LONG_TEXT + " and a tail", "web"),
    (8, LONG_TEXT[: len(LONG_TEXT) // 2], "web"),
]


def apply_random_edits(base_tokens, n_edits, seed):
    rng = random.Random(seed)
    tokens = list(base_tokens)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return " ".join(tokens)


def test_sample_data_matches_reference_sql(spark, sample_dir):
    query = queries.text_near_duplicates
    assert_same_rows(query(spark, sample_dir), run_reference_sql(query, sample_dir))


def test_finds_all_duplicates_with_skewed_buckets_chains_and_threshold_ties(
    spark, tmp_path, monkeypatch, either_join
):
    monkeypatch.setattr(minhash, "SIGNATURES_PER_SIDE", 16)
    monkeypatch.setattr(minhash, "SHINGLES_PER_BLOCK", 1_000)
    monkeypatch.setattr(groups, "LINKS_PER_TASK", 20)
    borderline = [
        apply_random_edits(words(100, "base"), 1 + i % 4, i) for i in range(150)
    ]
    chain = [
        " ".join(words(400, "chain")[start : start + 104])
        for start in range(0, 290, 10)
    ]
    shared_passage = [
        f"{make_clean_text(60, 'passage')} {make_clean_text(5 + i, i)}"
        for i in range(40)
    ]
    at_threshold = [make_clean_text(40, "tie"), make_clean_text(31, "tie")]
    below_threshold = [make_clean_text(41, "no"), make_clean_text(31, "no")]
    texts = [*borderline, *chain, *shared_passage, *[make_clean_text(30, "copy")] * 100]
    texts = at_threshold + below_threshold + random.Random(1).sample(texts, len(texts))
    data_dir = write_corpus(
        tmp_path, documents=[(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )
    actual = rows_of(queries.text_near_duplicates(spark, data_dir))
    assert_same_rows(actual, run_reference_sql(queries.text_near_duplicates, data_dir))
    assert sorted(actual)[:4] == [
        (0, 36, 0, True),
        (1, 27, 0, False),
        (2, 37, 2, True),
        (3, 27, 3, True),
    ]


def test_assigns_groups_to_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        create_df(spark, "documents", EDGE_CASE_ROWS), "id", "digest", "node", "kept"
    )
    shingle_counts = [
        len(set(zip(*(text.split()[offset:] for offset in range(5)))))
        for _, text, _ in EDGE_CASE_ROWS[-3:]
    ]
    blank_rows = [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]
    short_rows = [(4, 1, 4, True), (5, 1, 4, False), (5, 1, 4, False), (5, 2, 5, True)]
    null_id_rows = [(None, 1, 4, False), (None, 1, None, True), (None, 1, None, True)]
    long_rows = [
        (6, shingle_counts[0], 6, True),
        (7, shingle_counts[1], 6, False),
        (8, shingle_counts[2], 8, True),
    ]
    assert_same_rows(
        minhash.near_duplicate_groups(docs_df),
        blank_rows + short_rows + null_id_rows + long_rows,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = add_conflicting_columns(
        create_df(spark, "documents", EDGE_CASE_ROWS),
        "_key",
        "_is_first",
        "place",
        "root",
    )
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 6, 9, 10, 12)],
    )


@pytest.mark.parametrize(
    "operator", [minhash.near_duplicate_groups, minhash.drop_near_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert rows_of(operator(documents(spark, []))) == []


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**25 * (1 - grid) ** 15
    assert MinHash().posterior(25, 40) == pytest.approx(
        density[grid >= 0.75].sum() / density.sum(), rel=1e-6
    )


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.75, 0.97, 1.0), (0.45, 0.0, 0.001)]
)
def test_pruning_keeps_threshold_pairs_and_drops_dissimilar_pairs(
    similarity, least, most
):
    hasher = MinHash(miss_probability=0.01)
    pair_indices = np.arange(5_000)
    mismatches = (
        np.random.default_rng(2).random((len(pair_indices), hasher.length))
        >= similarity
    )
    candidates, _ = hasher.survivors(
        np.vstack([mismatches, np.zeros(hasher.length)]),
        pair_indices,
        np.full(len(pair_indices), -1),
    )
    assert least <= len(candidates) / len(pair_indices) <= most


def test_parity_filter_keeps_threshold_pairs_and_drops_pairs_slightly_below():
    def passes_filter(size, similarity):
        texts = [
            " ".join(map(str, range(length + 4))).encode()
            for length in (size, math.ceil(size * similarity))
        ]
        return hasher.may_reach_threshold(
            *hasher.parities(texts), size + math.ceil(size * similarity)
        )

    hasher, sizes = MinHash(), range(40, 5_000, 40)
    assert all(passes_filter(size, 0.75) for size in sizes)
    assert not any(passes_filter(size, 0.65) for size in sizes)


def test_signature_matches_have_binomial_mean_and_variance():
    texts = [
        make_clean_text(length, seed).encode()
        for seed in range(300)
        for length in (84, 64)
    ]
    _, signatures = MinHash().sign(texts)
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(200 * 0.75, abs=1.5)
    assert match_counts.var() == pytest.approx(200 * 0.75 * 0.25, rel=0.25)
