"""Tests that compare batch tokenization with regex reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from payatlas.llm.arrays import counts_to_run_ids
from payatlas.llm.batches import pieces
from payatlas.llm.words import WHITESPACE_NORMALISER, split_words
from tests.llm.support import tokenize_words, tokenize_on_whitespace

TEXTS_STRATEGY = st.lists(
    st.text("aaAZz09 \n\x0b,`{\x00\x1f\x7féÉ日😀", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokens_and_character_offsets_match_reference(texts):
    words = split_words([text.encode() for text in texts])
    expected = [word for text in texts for word in tokenize_words(text)]
    assert [word.decode() for word in words.strings().to_pylist()] == expected
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]

    text_ids = counts_to_run_ids(words.counts)
    starts, ends = (
        words.characters_before(offsets, text_ids)
        for offsets in (words.starts, words.ends)
    )
    substrings = [
        texts[text_id][start:end] for text_id, start, end in zip(text_ids, starts, ends)
    ]
    assert [word.lower() for word in substrings] == [word.lower() for word in expected]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    texts = [*texts, "a" * 16 + "b" * 8, "a" * 8 + "b" * 8 + "a" * 8, "a\x00 a\x00\x00"]
    hashes = (
        split_words([text.encode() for text in texts], WHITESPACE_NORMALISER)
        .hashes()
        .tolist()
    )
    expected = [word for text in texts for word in tokenize_on_whitespace(text)]
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_batch_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array([b"", b"x" * 500, b"y" * 30, b"y" * 30, b"z" * 900, b""])
    slices = list(pieces(texts, 50))
    assert np.concatenate(
        [np.arange(6)[row_slice] for row_slice in slices]
    ).tolist() == list(range(6))
    assert all(
        sum(map(len, texts[row_slice].to_pylist()[1:])) < 50 for row_slice in slices
    )
