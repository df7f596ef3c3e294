"""Test diagonal voting against brute-force search. Text surrounding the licenses is synthetic."""

import random
from collections import Counter
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from payatlas.llm.license_templates import NOTICES, PHRASES
from payatlas.llm.licenses import lcs_length, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_words,
    random_text,
    with_conflicting_columns,
)


def find_phrase_positions(text):
    words = tokenize_words(text)
    phrases = [tokenize_words(phrase) for _, phrase in PHRASES]
    return frozenset(
        (template_id, pos)
        for template_id, phrase in enumerate(phrases)
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    )


def get_notice_findings(row):
    return [finding for finding in row.findings if finding.template >= len(PHRASES)]


def test_finds_all_phrase_occurrences(spark, as_if_large):
    rng = random.Random(1)
    fragments = "CC|by|-NC|MIT|license,|GNU General\nPublic|apache|version 2.0|é".split(
        "|"
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc",
        "by",
        f"{random_text(rng, 80_000)} mit license",
        "cc by " * 500,
    ]
    rows = [
        *enumerate(texts),
        (None, "cc by"),
        (999, "MIT License"),
        (999, "MIT License"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "findings", "row", "_row", "_spans"
    )
    scanned_rows = scan_licenses(docs_df).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple(sorted((f.template, f.first_word) for f in row.findings)),
        )
        for row in scanned_rows
    ]
    expected = [
        (i, len(tokenize_words(text)), tuple(sorted(find_phrase_positions(text))))
        for i, text in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert {(row["_row"], row["_spans"], row.row) for row in scanned_rows} == {
        ("mine",) * 3
    }


def test_distinguishes_similar_notices_and_returns_exact_spans(spark):
    docs_df = documents(
        spark, enumerate(f"Été 😀.\n{text}\nThe end" for _, text in NOTICES)
    )
    for row in scan_licenses(docs_df).collect():
        (finding,) = get_notice_findings(row)
        label, notice_text = NOTICES[row.doc_id]
        assert (finding.label, finding.score) == (label, 1)
        assert row.text[finding.start : finding.end] == notice_text.rstrip(".")


def test_merging_diagonals_tolerates_insertions(spark):
    words = dict(NOTICES)["mit"].split()
    for pos in range(len(words) - 8, 0, -9):
        words.insert(pos, "hereunder")
    docs_df = documents(spark, [(1, " ".join(words * 2))])
    findings = get_notice_findings(scan_licenses(docs_df).first())
    assert [(finding.label, 0.9 < finding.score < 1) for finding in findings] == [
        ("mit", True)
    ] * 2
    assert get_notice_findings(scan_licenses(docs_df, max_drift=0).first()) == []


def test_partial_notice_with_enough_votes_fails_verification(spark):
    docs_df = documents(spark, [(1, " ".join(dict(NOTICES)["mit"].split()[:22]))])
    assert scan_licenses(docs_df).first().findings == []
    assert [
        f.label for f in scan_licenses(docs_df, min_score=0.5).first().findings
    ] == ["mit"]


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
def test_lcs_length_matches_recursive_reference(left, right):
    @cache
    def reference_lcs(i, j):
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + reference_lcs(i + 1, j + 1)
        return max(reference_lcs(i + 1, j), reference_lcs(i, j + 1))

    assert lcs_length(left, right) == reference_lcs(0, 0)
