"""Test that sequence packing round-trips exactly and its subset-sum solver matches brute force."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payatlas.llm.packing import (
    Piece,
    solve_subset_sum,
    fill_sequences,
    pack_documents,
    unpack_pieces,
)
from payatlas.llm.tokens import WordEncoder, load_tokenizer_config
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import group_rows_by

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x1c",
    "'s",
    "the",
    "é",
    "7",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(load_tokenizer_config()["definition"])


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(**load_tokenizer_config())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=14).map(
        "".join
    )
)
def test_encoder_matches_tokenizer(tokenizer, encoder, text):
    (ids,) = encoder.encode([text])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_matches_tokenizer_on_latin_characters(tokenizer, encoder):
    text = " ".join(f"a{c}b {c}{c} 1{c}! {c}" for c in map(chr, range(0x300)))
    (ids,) = encoder.encode([text])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer_config(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_minimises_slack(length_counts, capacity):
    selected = solve_subset_sum(length_counts.items(), capacity)
    choices = itertools.product(*(range(count + 1) for count in length_counts.values()))
    sums = (
        sum(length * n for length, n in zip(length_counts, choice))
        for choice in choices
    )
    assert sum(selected) == max(total for total in sums if total <= capacity)
    assert Counter(selected) <= Counter(length_counts)


def get_packed_lengths(sizes, capacity, slack):
    pieces = [
        Piece(doc_id, size, 0, np.zeros(size)) for doc_id, size in enumerate(sizes)
    ]
    sequences = fill_sequences(pieces, capacity, slack, pool_tokens=1_000)
    return [sorted(len(piece.ids) for piece in sequence) for sequence in sequences]


def test_packs_more_tightly_than_first_fit():
    assert get_packed_lengths([5, 4, 3, 3, 3, 2], 10, slack=10) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_splits_document_only_when_slack_exceeds_limit():
    assert get_packed_lengths([6, 6, 6], 10, slack=4) == [[6], [6], [6]]
    assert get_packed_lengths([6, 6, 6], 10, slack=3) == [[4, 6], [2, 6]]


def test_pack_unpack_round_trip(spark, tokenizer):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, rng.randrange(70)) for _ in range(400)),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids", "pieces", "sequence_id"
    )
    packed_df = pack_documents(docs_df, capacity=100, pad_id=7, pool_tokens=5_000)
    assert "Exchange" not in get_executed_plan(packed_df)

    pieces = unpack_pieces(packed_df).orderBy("start").collect()
    pieces_by_doc = group_rows_by(pieces, "doc_id")
    for doc_id, text in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        ids = []
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens) == (len(ids), len(expected))
            ids += np.frombuffer(piece.ids, "<u4").tolist()
        assert ids == expected

    sequences = packed_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 99 for sequence in sequences) <= 2
    for sequence in sequences:
        end_offsets = np.cumsum([piece.length for piece in sequence.pieces]).tolist()
        assert [piece.offset for piece in sequence.pieces] + [sequence.n_tokens] == [
            0,
            *end_offsets,
        ]
        padding = (
            0
            if sequence.n_tokens in (1, 2, 4, 8, 16, 32, 64)
            else 100 - sequence.n_tokens
        )
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
            == [7] * padding
        )
        assert sequence.n_tokens <= 100


def test_packing_keeps_duplicates_and_is_order_independent(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (2, "g h")]
    forward, backward = (
        pack_documents(documents(spark, input_rows).coalesce(1), 8).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward
    assert sum(sequence.n_tokens for sequence in forward) == 15


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []
