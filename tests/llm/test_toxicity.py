"""Tests for the toxicity model trained on document labels. Texts and toxic words are synthetic."""

import math
import random

import pytest

from payatlas.literals import create_literal_df
from payatlas.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

TOXIC_WORDS = ("blorg", "snarfle", "snarfling", "grümpet")


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def generate_document(rng, toxic):
    """Return a random text and a list of its toxic sentences (one if ``toxic``, else none)."""
    sentences = [
        f"é {random_text(rng, rng.randrange(3, 12), 300)}"
        for _ in range(rng.randrange(1, 15))
    ]
    toxic_index = rng.randrange(len(sentences))
    if toxic:
        sentences[toxic_index] = f"{rng.choice(TOXIC_WORDS)} {sentences[toxic_index]}"
    return ". ".join(sentences) + ".", [sentences[toxic_index]] * toxic


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [(i, generate_document(rng, i % 5 == 0)[0]) for i in range(600)]
    label_rows = [(i, int(i % 5 == 0)) for i in range(600)]
    edge_case_rows = [rows[0], (600, None), (601, ""), (None, "blorg")]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (600, 1), (601, 0), (777, 1)]
    return documents(spark, rows + edge_case_rows), labels(
        spark, label_rows + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    docs_df, labels_df = training
    return train_toxicity(
        with_conflicting_columns(docs_df, "toxic", "draw"),
        with_conflicting_columns(labels_df, "text"),
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    rng = random.Random(2)
    examples = [generate_document(rng, i % 2) for i in range(200)]
    docs_df = documents(spark, enumerate(text for text, _ in examples))
    for row in score_toxicity(docs_df, model).collect():
        assert (row.score >= 0.5) == row.doc_id % 2
        assert [row.text[span.start : span.end] for span in row.offending] == examples[
            row.doc_id
        ][1]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["w1 w2", "w3 blorg", "w4"]
    docs_df = documents(spark, enumerate([*sentences, "! ".join(sentences)]))
    *sentence_scores, doc_score = (
        row.score for row in score_toxicity(docs_df, model).orderBy("doc_id").collect()
    )
    assert 1 - doc_score == pytest.approx(
        math.prod(1 - score for score in sentence_scores), rel=1e-9
    )


def test_detects_toxic_word_at_end_of_long_unpunctuated_text(spark, model):
    long_text = random_text(random.Random(3), 50_000, 300)
    docs_df = with_conflicting_columns(
        documents(spark, [(1, long_text), (2, f"{long_text} BLORG")]), "score", "row"
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.where("doc_id = 1").collect()


def test_long_benign_text_is_not_toxic(spark, model):
    assert (
        score_toxicity(documents(spark, [(1, "Fine. " * 500_000)]), model).first().score
        < 0.001
    )


def test_scoring_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "One"), (None, "w1")]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "_result")
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score < 0.1 and row["_result"] == "mine" for row in scored_rows)
    assert {row.doc_id for row in scored_rows if row.score == 0} == {0, 1, 2, 3}
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_training_sample_respects_example_and_byte_limits(training, monkeypatch):
    monkeypatch.setattr(
        "payatlas.llm.toxicity.fit_noisy_or", lambda texts, *_: texts.to_pylist()
    )
    assert len(train_toxicity(*training, max_examples=40)) == 40
    assert 2_500 < sum(map(len, train_toxicity(*training, max_bytes=3_000))) <= 3_000


@pytest.mark.parametrize("known", [[], [(1, 1)]])
def test_drops_nothing_when_training_labels_lack_a_class(spark, known):
    docs_df = documents(spark, [(1, "blorg")])
    assert (
        drop_toxic(docs_df, train_toxicity(docs_df, labels(spark, known))).count() == 1
    )
