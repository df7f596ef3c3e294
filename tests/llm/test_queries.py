"""Test the predefined corpus queries on the sample tables."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from payatlas.llm import queries, queries_sql
from payatlas.llm.inputs import read_training_labels
from payatlas.llm.license_templates import BASE_PHRASES
from payatlas.sources.tables import table_path
from tests.llm.support import tokenize_words
from tests.support import assert_tables_equal


@pytest.fixture(scope="module")
def texts(medium_dir):
    table = pq.read_table(table_path(medium_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    "name", ["jaccard_components", "benchmark_contamination", "nearest_embeddings"]
)
def test_result_matches_sql(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(table_path(small_dir, table)).create_view(table)
        expected = connection.sql(
            getattr(queries_sql, f"{name.upper()}_SQL")
        ).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, small_dir).toArrow(), expected)


def test_sharding_preserves_all_texts_in_eight_balanced_shards(
    spark, medium_dir, texts
):
    shards = queries.byte_balanced_shards(spark, medium_dir).toPandas()
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert dict(zip(shards.doc_id, shards.text_crc32)) == checksums
    sizes = shards.groupby("shard")["size"].sum()
    assert sizes.to_dict() == pytest.approx(
        dict.fromkeys(range(8), sizes.mean()), rel=0.05
    )


def test_packing_wastes_under_one_percent_and_rarely_splits_short_documents(
    spark, medium_dir, texts
):
    pieces = queries.packed_pieces(spark, medium_dir).toPandas()
    assert set(pieces.doc_id) == set(texts)
    assert pieces.length.sum() > 0.99 * 2048 * pieces.sequence_id.nunique()
    short_doc_pieces = pieces[pieces.doc_tokens <= 2048]
    assert (short_doc_pieces.length < short_doc_pieces.doc_tokens).mean() < 0.05


def test_toxicity_model_generalises_without_label_leakage(spark, medium_dir):
    labels = pq.read_table(table_path(medium_dir, "labels")).to_pandas()
    scores = queries.toxicity_scores(spark, medium_dir).toPandas().merge(labels)
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scores.doc_id
    ]
    held_out = scores[scores.held_out]
    assert not set(held_out.doc_id) & set(
        read_training_labels(spark, medium_dir).toPandas().doc_id
    )
    assert (held_out.predicted == held_out.toxic).mean() > 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.5


def test_base_license_labels_match_brute_force(spark, medium_dir, texts):
    phrases = {label: tokenize_words(phrase) for label, phrase in BASE_PHRASES}
    rows = queries.license_labels(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any("cc-by-nc" in row.labels for row in rows)
    for row in rows:
        words = tokenize_words(texts[row.doc_id])
        matches = {
            pos: label
            for label, phrase in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        }
        expected_stats = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row[1:6] == (*expected_stats, ",".join(sorted(set(matches.values()))))


def test_only_spam_hosts_are_blocked_when_no_rule_matches(spark, medium_dir):
    verdicts = queries.url_verdicts(spark, medium_dir).toPandas()
    matched = verdicts[verdicts.rule.notna()]
    unmatched = verdicts[verdicts.rule.isna()]
    assert matched.verdict.tolist() == matched.rule.map(queries.URL_RULES).tolist()
    blocked_hosts = unmatched.host[unmatched.verdict == "block"]
    assert blocked_hosts.str.contains("adult|bets|casino|pills|spam").all()
