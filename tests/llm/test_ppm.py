"""Distributed PPM scores match a reference implementation that evaluates contexts byte by byte."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tellerwatch.llm import ppm, queries
from tests.llm.corpus import (
    documents,
    create_df,
    make_clean_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records, rows_of

END = 255


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.words = Counter()
        for text in texts:
            self.words.update(self.tokens(text))
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def tokens(self, text):
        return [*(text or "").encode().lower().split(), None]

    def steps(self, text):
        symbols = (*[None] * self.order, *b" ".join(self.tokens(text)[:-1]), END)
        return [
            (symbols[i - self.order : i], symbols[i])
            for i in range(self.order, len(symbols))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (self.followers[context[start:]] for start in range(self.order + 1))
        ):
            total = sum(
                count for other, count in counts.items() if other not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    def scores(self, text):
        tokens = self.tokens(text)
        total = self.words.total()
        ngram_counts = Counter(self.steps(text))
        base_score = sum(
            math.log10(
                (self.words[token] + 0.1) / (total + 0.1 * (len(self.words) + 1))
            )
            for token in tokens
        )
        score = sum(
            count * math.log10(self.probability(*ngram))
            for ngram, count in ngram_counts.items()
        )
        known_count = sum(token in self.words for token in tokens)
        return (
            len(tokens),
            known_count,
            total,
            base_score,
            score,
            -score * math.log2(10) / ngram_counts.total(),
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([make_clean_text(50, 1), "abracadabra"], order=2)
    for context in (tuple(b"ab"), tuple(b"zb"), tuple(b"zz"), (None, None)):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 3, ppm.MAX_ORDER])
def test_edge_cases_match_reference_across_multiple_blocks(spark, order):
    train_texts = [
        None,
        "",
        "ÉCOLE école",
        "a\x00b \t\n c",
        "twice",
        "twice",
        make_clean_text(40_000, 1),
    ]
    held_out_texts = [
        None,
        "unheard of: 漢字 😀",
        "twice\ntwice",
        make_clean_text(300, 2),
    ]
    rows = [(None, text, True) for text in train_texts] + [
        (7, text, flag) for text in held_out_texts for flag in (False, None)
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string, use boolean", rows),
        "score",
        "block",
        "learn",
        "row",
    )
    scores_df = ppm.score_documents(
        docs_df, F.col("use"), order, ["doc_id", "block"], block_bytes=10_000
    )
    model = ReferenceModel(train_texts, order)
    assert_same_rows(
        scores_df, [(doc_id, "extra", *model.scores(text)) for doc_id, text, _ in rows]
    )


def test_held_out_documents_are_scored_but_excluded_from_training(spark, tmp_path):
    texts = [f"{make_clean_text(40, doc_id)} only{doc_id}" for doc_id in range(80)]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    model = ReferenceModel(
        [
            text
            for text, is_held_out in zip(texts, held_out, strict=True)
            if not is_held_out
        ],
        order=4,
    )
    data_dir = write_corpus(
        tmp_path, documents=[(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    expected = [
        (doc_id, held_out[doc_id], *model.scores(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(queries.language_model_scores(spark, data_dir), expected)


def test_unseen_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    docs_df = documents(
        spark,
        [
            make_clean_text(500, "new"),
            make_clean_text(500, "new")[::-1],
            make_clean_text(20_000, 1),
        ],
    )
    original_row, reversed_row, _ = collect_records(
        ppm.score_documents(docs_df, F.col("doc_id") == 2).orderBy("doc_id")
    )
    assert original_row["bits_per_byte"] < 2 < 4 < reversed_row["bits_per_byte"]


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = collect_records(
        ppm.score_documents(documents(spark, ["some text"]), F.lit(False))
    )
    assert (row["bits_per_byte"], row["base_score"], row["train_tokens"]) == (
        pytest.approx(8),
        0,
        0,
    )
    assert rows_of(ppm.score_documents(documents(spark, []))) == []
