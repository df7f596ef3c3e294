"""Test the automaton scan against brute-force n-gram matching. Benchmark items are synthetic."""

import random
from collections import Counter

import pytest

from payatlas.literals import create_literal_df
from payatlas.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_words,
    random_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(window, len(item_words))
        ngrams = [
            item_words[pos : pos + size]
            for pos in range(len(item_words) - size + 1)
            if size
        ]
        for pos in range(len(words)):
            if words[pos : pos + size] in ngrams:
                hit_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(map(str, matched_ids - {None})))


@pytest.mark.parametrize("automaton_text_bytes", [2**21, 200])
def test_scan_matches_brute_force(spark, automaton_text_bytes):
    rng = random.Random(1)
    items = [
        (i, random_text(rng, rng.randrange(2, 12), vocabulary=5)) for i in range(14)
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (None, "w5 w5"),
        (21, None),
        (22, "?!"),
        (23, "ONE"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(40), vocabulary=6) for _ in range(150)),
    ]
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (None, texts[10]),
        (999, random_text(rng, 90_000, 9)),
    ]
    scanned_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        window=4,
        automaton_text_bytes=automaton_text_bytes,
    )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in scanned_df.collect()
    ]
    assert Counter(actual) == Counter(
        (i, *brute_force_contamination(text, items, 4)) for i, text in rows
    )


def test_match_offsets_refer_to_original_text(spark):
    items = [("q1", "What is the café's name?", "Le Petit Zinc")]
    questions_df = create_literal_df(
        spark, items, "item_id string, question string, answer string"
    )
    text = "😀 Été: WHAT  is\nthe café's name?! Voilà — le petit-zinc."
    docs_df = documents(spark, [(1, text)])
    (row,) = find_contamination(docs_df, questions_df, ["question", "answer"]).collect()
    assert [text[match.start : match.end] for match in row.matches] == [
        "WHAT  is\nthe café's name",
        "le petit-zinc",
    ]
    assert (row.n_hit, row.item_ids) == (9, ["q1"])


def test_matches_respect_document_and_word_boundaries(spark):
    rows = [
        (1, "red green"),
        (2, "blue"),
        (3, "bored green blues"),
        (4, "a red, GREEN blue"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "matches", "row", "_scan"
    ).coalesce(1)
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "red green blue")]))
    assert clean_df.collect() == docs_df.where("doc_id < 4").collect()


def test_handles_empty_inputs_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "some words")]), "n_hit", "matches", "_scan"
    )
    (row,) = find_contamination(docs_df, benchmark(spark, [])).collect()
    assert (row.n_words, row.n_hit, row.matches, row["_scan"]) == (2, 0, [], "mine")
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
