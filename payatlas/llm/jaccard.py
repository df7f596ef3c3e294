"""Exact Jaccard similarity self-join on word-shingle sets, using the ``pigeonhole`` filter.

1. Deduplicate identical sets, so exact duplicates add no comparisons.
2. Prune sets whose unshared subsets cover their whole ``points`` budget, since they cannot match
   any other set. This eliminates most sets.
3. Index the remaining sets' subsets and one-deletion neighbours; probe the shortest posting lists.
4. Verify candidates against their words (see ``tiles``) and compute connected components.

Potentially skewed keys are pre-aggregated and joined from a checkpointed table, which lets
adaptive query execution split the join.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from payatlas.llm.batches import flat_map_texts, utf8
from payatlas.llm.candidates import plan_lookups
from payatlas.llm.pigeonhole import PigeonholePartitioning
from payatlas.llm.shingles import build_shingle_sets
from payatlas.llm.tiles import link_nodes
from payatlas.operators.joins import join_evenly, materialize_lookup
from payatlas.workspace import checkpoint_as_table

_ROW_KEYS = ["doc_id", "text_hash"]
_SET_KEYS = ["set_key", "set_check"]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's set contains its distinct
    shingles of ``shingle_words`` words; a shorter text forms a single shingle. Two rows are linked
    if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in
    the connected component, and ``n_links`` is the number of other rows linked directly. Results
    are exact for any threshold, but the filter stops pruning effectively below about 0.6.

    Counting links compares every pair of distinct near-duplicates. With ``count_links=False``,
    ``n_links`` is omitted, the components are unchanged, and large clusters take linear time.

    Null texts and texts without words have no links. Each row is a separate document, so duplicate
    rows link to each other. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input gives empty output. ``docs`` is scanned three times
    and must not change between scans.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        labelled = _assign_components(docs, shingle_words, threshold, count_links)
    result = labelled.selectExpr(
        "doc_id", "n_shingles", "leader.doc_id AS component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each ``jaccard_join`` component, unmodified."""
    with _eager_shuffle_cleanup(docs.sparkSession):
        labelled = _assign_components(docs, shingle_words, threshold, count_links=False)
    is_leader = expr("doc_id <=> leader.doc_id AND text_hash = leader.text_hash")
    duplicate_keys = materialize_lookup(
        labelled.where("n_links > 0")
        .groupBy(*_ROW_KEYS, is_leader.alias("leads"))
        .count()
        .where("NOT leads OR count > 1")
    )
    rows = docs.select(*_row_key_columns(), struct("*").alias("row"))
    unique_rows = join_evenly(rows, duplicate_keys, _ROW_KEYS, "anti")
    deduped_leaders = join_evenly(
        rows, duplicate_keys.where("leads"), _ROW_KEYS, "semi"
    ).dropDuplicates(_ROW_KEYS)
    return unique_rows.union(deduped_leaders).select("row.*")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files without waiting for GC, which is safe as every step is checkpointed."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _row_key_columns() -> list[Column]:
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_hash")]


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row's keys, shingle count, component ``leader`` and ``n_links``.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive and threshold in (0, 1]")
    partitioning = PigeonholePartitioning(Fraction(threshold).limit_denominator(10**6))
    profiles = checkpoint_as_table(
        _profile_documents(docs, shingle_words, partitioning)
    )
    row_identity = struct(isnull("doc_id").alias("nameless"), *_ROW_KEYS)
    distinct_sets = checkpoint_as_table(
        profiles.where("n_shingles > 0")
        .groupBy(*_SET_KEYS, "lowest_band", "home_band", "points")
        .agg(F.min(row_identity).alias("first"), count("*").alias("copies"))
    )
    candidate_sets = _find_candidate_sets(
        distinct_sets, docs, shingle_words, partitioning
    )
    texts = docs.select(*_row_key_columns(), utf8("text").alias("text"))
    nodes = checkpoint_as_table(
        join_evenly(
            texts,
            candidate_sets.select("*", "first.doc_id", "first.text_hash"),
            _ROW_KEYS,
        )
        .dropDuplicates(_SET_KEYS)
        .withColumn("node", monotonically_increasing_id())
    )
    lookups = checkpoint_as_table(plan_lookups(nodes, shingle_words, partitioning))
    link_results = link_nodes(
        nodes, lookups, shingle_words, partitioning.threshold, count_links
    )
    linked_sets = checkpoint_as_table(
        distinct_sets.join(
            _with_component_leaders(nodes, *link_results), _SET_KEYS, "left"
        )
        .selectExpr(
            *_SET_KEYS,
            "coalesce(leader, first) AS leader",
            "copies - 1 + coalesce(links, 0) AS n_links"
        )
        .where("n_links > 0")
    )
    return profiles.join(linked_sets, _SET_KEYS, "left").withColumns(
        {
            "leader": coalesce("leader", row_identity),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def _profile_documents(
    docs: DataFrame, shingle_words: int, partitioning: PigeonholePartitioning
) -> DataFrame:
    def profile_batch(
        texts: list[bytes], doc_ids: pa.Array, text_hashes: pa.Array
    ) -> dict:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        lowest_bands, home_bands = partitioning.bands(shingle_sets.sizes)
        return {
            "doc_id": doc_ids,
            "text_hash": text_hashes,
            "set_key": shingle_sets.keys(),
            "set_check": shingle_sets.checks(),
            "n_shingles": shingle_sets.sizes,
            "points": partitioning.points(shingle_sets.sizes),
            "lowest_band": lowest_bands,
            "home_band": home_bands,
        }

    schema = (
        "doc_id long, text_hash long, set_key long, set_check long, n_shingles long, points long, "
        "lowest_band int, home_band int"
    )
    return flat_map_texts(docs, profile_batch, schema, *_row_key_columns())


def _find_candidate_sets(
    distinct_sets: DataFrame,
    docs: DataFrame,
    shingle_words: int,
    partitioning: PigeonholePartitioning,
) -> DataFrame:
    """Return the sets that have too few unshared subsets to be pruned in at least one band."""

    def compute_signatures(texts: list[bytes]) -> dict:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        signatures = partitioning.signatures(shingle_sets)
        entries = shingle_sets.keys()[signatures.owners] ^ signatures.bands
        non_empty = signatures.n_tokens > 0
        return {"signature": signatures.hashes[non_empty], "entry": entries[non_empty]}

    unshared_counts = (
        flat_map_texts(docs, compute_signatures, "signature long, entry long")
        .groupBy("signature")
        .agg(F.min("entry").alias("entry"), F.max("entry").alias("last"))
        .where("entry = last")
        .groupBy("entry")
        .count()
    )
    max_points = lit(partitioning.most_points(np.arange(32)).tolist())[col("band")]
    return (
        distinct_sets.withColumn("band", explode(sequence("lowest_band", "home_band")))
        .withColumn("entry", expr("set_key ^ band"))
        .join(unshared_counts, "entry", "left")
        .where(coalesce("count", lit(0)) < least("points", max_points))
        .select(*_SET_KEYS, "first", "copies", "points")
        .distinct()
    )


def _with_component_leaders(
    nodes: DataFrame, forests: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the link count and component leader (first row) of each set linked to another set."""
    members = checkpoint_as_table(
        forests.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(nodes, "node")
        .join(components, "node", "left")
        .selectExpr(
            *_SET_KEYS, "first", "links", "coalesce(component, node) AS component"
        )
    )
    leaders = checkpoint_as_table(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return members.join(leaders, "component").select(*_SET_KEYS, "leader", "links")
