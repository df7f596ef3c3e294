"""Test histogram-sort sharding for balance, ordering and contiguous slot numbers."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from payatlas.literals import create_literal_df
from payatlas.llm.sharding import find_splitters, shard_documents, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import group_rows_by, collect_sorted_tuples


def get_shard_sizes(rows):
    rows_by_shard = group_rows_by(rows, "shard")
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_shards_are_balanced_despite_duplicate_text_skew(spark):
    rng = random.Random(1)
    rows = [
        (i, "same text " * 6 if i % 3 == 0 else random_text(rng, 12))
        for i in range(6_000)
    ]
    sharded_df = shard_documents(documents(spark, rows), 5, slice_bytes=20_000)
    plan = get_executed_plan(sharded_df)
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )

    result = sharded_df.collect()
    assert sorted((row.doc_id, row.text) for row in result) == rows
    target_size = sum(len(text) + 1 for _, text in rows) / 5
    assert get_shard_sizes(result) == pytest.approx(
        dict.fromkeys(range(5), target_size), rel=0.01
    )


def test_shards_and_slots_are_ordered_by_custom_sort_key(spark):
    ids = [None, -(2**63) + 1, *range(500), 2**63 - 1]
    sharded_df = shard_documents(
        documents(spark, [(i, "ab") for i in ids]), 3, col("doc_id")
    )
    assert [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()] == ids


def test_splitters_have_exact_counts_and_are_closest_to_targets(spark):
    rng = random.Random(2)
    keys = [
        rng.choice([7, rng.randrange(50), rng.getrandbits(64) - 2**63])
        for _ in range(400)
    ]
    rows = [(key, rng.randrange(1, 99)) for key in keys]
    total_weight = sum(weight for _, weight in rows)
    targets = [(total_weight * i / 9, 0) for i in range(9)]
    weights_df = create_literal_df(spark, rows, "key long, weight long")
    prefix_sums = {total_weight} | {sum(w for k, w in rows if k < key) for key in keys}
    for (target, _), splitter in zip(
        targets, find_splitters(weights_df, targets, total_weight, len(rows))
    ):
        weights_below = [weight for key, weight in rows if key < splitter.key]
        assert (splitter.weight, splitter.rows) == (
            sum(weights_below),
            len(weights_below),
        )
        assert abs(splitter.weight - target) == min(
            abs(weight - target) for weight in prefix_sums
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "One"),
        (None, None),
        (9, "long " * 200_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "shard", "_key", "_slice", "key", "weight"
    )
    sharded_df = shard_documents(docs_df, 8)
    result = sharded_df.collect()
    assert set(get_shard_sizes(result)) <= set(range(8))
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert {(row["_key"], row["_slice"], row["a.b"]) for row in result} == {
        ("mine",) * 3
    }

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ["doc_id", "text", "shard", "slot"]
    assert collect_sorted_tuples(written_df.select(*columns)) == collect_sorted_tuples(
        sharded_df.select(*columns)
    )


def test_handles_empty_input(spark):
    assert shard_documents(documents(spark, []), 8).collect() == []
