"""The vectorised word tokeniser matches Python's built-in `bytes.split`."""

import itertools

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tellerwatch.llm.batches import chunk_ranges
from tellerwatch.llm.words import Words

TEXTS = st.lists(st.text("aAbé\x00\x1c\xa0 \t\n😀", max_size=40), max_size=6)


def assert_one_to_one(values, hashes):
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    token_lists = [text.encode().lower().split() for text in texts]
    words = Words.of([text.encode() for text in texts])
    assert words.bounds.tolist() == [0, *itertools.accumulate(map(len, token_lists))]
    assert_one_to_one(
        [token for tokens in token_lists for token in tokens], words.hashes().tolist()
    )


@given(TEXTS)
def test_shingles_do_not_cross_document_boundaries(texts):
    token_lists = [text.encode().lower().split() for text in texts]
    shingles = [
        [tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))]
        for tokens in token_lists
    ]
    hashes, bounds = Words.of([text.encode() for text in texts]).shingle_hashes(3)
    assert bounds.tolist() == [0, *itertools.accumulate(map(len, shingles))]
    assert_one_to_one(
        [shingle for doc_shingles in shingles for shingle in doc_shingles],
        hashes.tolist(),
    )


@given(st.lists(st.none() | st.binary(max_size=30)))
def test_chunks_cover_all_rows_and_have_bounded_size(values):
    chunks = [
        values[row_slice]
        for row_slice in chunk_ranges(pa.array(values, pa.binary()), 10)
    ]
    assert [value for chunk in chunks for value in chunk] == values
    assert all(sum(len(value or b"") for value in chunk[1:]) < 10 for chunk in chunks)
