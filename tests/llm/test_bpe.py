"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import random

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerwatch.llm import bpe, queries
from tellerwatch.llm.splitting import SPLIT_PATTERN, Splitter
from tests.llm.corpus import (
    documents,
    create_df,
    make_clean_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def split():
    return Splitter(SPLIT_PATTERN)


def build_tiktoken_encoder(vocabulary):
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def assert_round_trip(spark, texts, vocabulary):
    encode = build_tiktoken_encoder(vocabulary)
    encoded_df = bpe.encode(
        add_conflicting_columns(documents(spark, texts), "token_ids", "decoded"),
        vocabulary,
        and_decode=True,
    )
    actual = sorted(rows_of(encoded_df.select("doc_id", "token_ids", "decoded")))
    assert actual == [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_round_trips_edge_case_texts(spark, vocabulary):
    rng = random.Random(1)
    alphabet = [
        *"aab  \n\t\r'sdl09.,-=é漢😀\x00\x1c\x85\xa0\u2028\u0301",
        "<|endoftext|>",
        " the",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)
    ]
    limit = bpe.MAX_SQL_WORD_LENGTH
    long_words = [
        unit * count
        for unit in ("a", "ab", " ", "=")
        for count in (7, limit // 2, limit + 1, 20_000)
    ]
    unspaced = "".join(rng.choices("etaoinshr", k=20_000))
    assert_round_trip(
        spark,
        [
            None,
            "",
            "",
            make_clean_text(300_000, 1),
            unspaced,
            *long_words,
            *random_texts,
        ],
        vocabulary,
    )


@pytest.mark.parametrize("text", [None, "the cat"])
def test_round_trips_when_task_has_no_merges(spark, vocabulary, text):
    assert_round_trip(spark, [text], vocabulary)


def test_merges_leftmost_lowest_rank_pair_with_random_ranks(spark):
    rng = random.Random(2)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)})
    ranked_tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        tokens, len(tokens)
    )
    texts = [
        "".join(rng.choices("ab", k=length)) for length in [*range(60), 600, 700] * 3
    ]
    assert_round_trip(
        spark,
        texts,
        bpe.Vocabulary({token: rank for rank, token in enumerate(ranked_tokens)}),
    )


# Synthetic fragments covering every character class, whole and partial contraction suffixes, and invalid UTF-8.
FRAGMENTS = [
    *map(str.encode, "'''  \n\t\x1c\x85\xa0　stmdrevlS7²٣.é漢😀́"),
    b"'re",
    b"'ll",
    b"\xc3",
    b"\xa9",
]


@settings(max_examples=1_000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map(b"".join), max_size=4
    )
)
def test_splitter_matches_regex_findall(split, texts):
    matches = (
        regex.findall(SPLIT_PATTERN, text.decode("utf-8", "surrogateescape"))
        for text in texts
    )
    assert split(texts).to_pylist() == [
        [word.encode("utf-8", "surrogateescape") for word in words] for words in matches
    ]


def test_supports_custom_split_pattern(spark, vocabulary):
    single_digit_vocabulary = bpe.Vocabulary(
        vocabulary.ranks, r"\p{N}|( ?)\p{L}+|[^\p{L}\p{N}]"
    )
    assert_round_trip(spark, ["It's 2025,  café\n", "", None], single_digit_vocabulary)


def test_decode_handles_valid_null_and_unknown_ids(spark, vocabulary):
    partial_utf8_id = vocabulary.ranks[b"\xc3"]
    cases = [
        (None, b""),
        ([], b""),
        ([31373, 995], b"hello world"),
        ([partial_utf8_id], b"\xc3"),
    ]
    cases += [([31373, None], None), ([31373, 10**6], None), ([-1], None)]
    token_ids_df = create_df(
        spark, "token_ids array<int>", [(ids,) for ids, _ in cases]
    )
    assert_same_rows(bpe.decode(token_ids_df, vocabulary), cases)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        rows_of(bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary))
        == []
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_sample_data_matches_tiktoken(spark, sample_dir, vocabulary):
    encode = build_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in rows_of(
        queries.read_corpus_table(spark, sample_dir, "documents").select(
            "doc_id", "text"
        )
    ):
        ids = encode(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_round_trips(spark, sample_dir), expected)
