"""Test the pipeline end to end on a corpus with known cases. Texts and toxic term are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from payatlas.workspace import checkpoint_as_table
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

CLEAN = range(200)
TOXIC = range(200, 240)
COPIES = range(300, 303)
LEAKS = range(400, 402)
WORDLESS_DOC_IDS = range(500, 503)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(rng, 14)
    boilerplate = random_text(rng, 60)
    texts = {i: f"{random_text(rng, 90)}. {boilerplate * (i % 2)}" for i in CLEAN}
    texts |= {
        i: f"{random_text(rng, 50)}. You blorg! {random_text(rng, 30)}" for i in TOXIC
    }
    texts |= dict(
        zip(COPIES, [texts[0], texts[0].upper(), apply_random_edits(rng, texts[1], 2)])
    )
    texts |= {
        i: f"{random_text(rng, 40)} {benchmark_text} {random_text(rng, 40)}"
        for i in LEAKS
    }
    texts |= dict(zip(WORDLESS_DOC_IDS, [None, "", None]))
    tables = {
        "documents": [
            {"doc_id": i, "text": texts[i], "score": "mine"} for i in [*texts, 5]
        ],
        "labels": [{"doc_id": i, "toxic": int(i in TOXIC)} for i in range(0, 240, 2)],
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_stages_drop_expected_documents_and_pack_the_rest(
    spark, corpus_dir, monkeypatch, tmp_path
):
    checkpoints = []

    def capture_checkpoint(df):
        checkpoints.append(checkpoint_as_table(df))
        return checkpoints[-1]

    monkeypatch.setattr(corpus_pipeline, "checkpoint_as_table", capture_checkpoint)
    corpus_pipeline.main([corpus_dir, str(tmp_path / "pieces")])
    pieces_df = spark.read.parquet(str(tmp_path / "pieces"))

    extra_ids_by_stage = [[5, *COPIES, *LEAKS], [*LEAKS], []]
    for docs_df, extra_ids in zip(checkpoints[:-1], extra_ids_by_stage, strict=True):
        assert docs_df.columns == ["doc_id", "text", "score"]
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            [*CLEAN, *WORDLESS_DOC_IDS, *extra_ids]
        )
    totals = pieces_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sorted(row.doc_id for row in totals) == [*CLEAN, *WORDLESS_DOC_IDS]
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in totals)


def test_stages_handle_empty_input(spark, corpus_dir):
    docs_df = with_conflicting_columns(documents(spark, []), "row")
    for _, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_as_table(stage(spark, docs_df, corpus_dir))
        assert docs_df.count() == 0
