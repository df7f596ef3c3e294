"""Candidate generation for the Jaccard join: the inverted index and posting list selection."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, length, lit, struct

from payatlas.llm.arrays import sorted_distinct
from payatlas.llm.batches import flat_map_texts
from payatlas.llm.pigeonhole import PigeonholePartitioning, allocate_probes
from payatlas.llm.shingles import build_shingle_sets
from payatlas.workspace import checkpoint_as_table


def plan_lookups(
    nodes: DataFrame, shingle_words: int, partitioning: PigeonholePartitioning
) -> DataFrame:
    """Return each probing node's posting lists to probe, the lists containing it and an ``anchor``.

    ``nodes`` has the columns ``node``, ``text`` and ``points`` (the probe budget). For any two
    similar nodes, each probes a list that contains the other. Lists are identified by a hash of
    their members, which deduplicates the many lists shared by a pair of near-duplicates. The anchor
    is the minimum node id in the probed lists, which near-duplicates tend to share.
    """
    postings = checkpoint_as_table(_build_postings(nodes, shingle_words, partitioning))
    posting_lists = checkpoint_as_table(
        postings.groupBy("signature")
        .agg(
            expr("count_if(whole) AS n_whole"),
            expr("count_if(NOT whole) AS n_deleted"),
            expr("bit_xor(IF(whole, xxhash64(node), 0)) AS whole_list"),
            expr("bit_xor(IF(whole, 0, xxhash64(node))) AS deleted_list"),
            F.min("node").alias("lowest"),
        )
        .where("n_whole + n_deleted > 1")
    )

    def plan_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, offsets = (
                batch["entries"].values,
                batch["entries"].offsets.to_pylist(),
            )
            fields = {
                f.name: entries.field(f.name).to_numpy(False) for f in entries.type
            }
            rows = []
            for i, row in enumerate(
                batch.select(["node", "bytes", "points"]).to_pylist()
            ):
                node_entries = {
                    name: values[offsets[i] : offsets[i + 1]]
                    for name, values in fields.items()
                }
                if selection := _select_posting_lists(
                    node_entries, row.pop("points"), partitioning
                ):
                    rows.append(row | selection)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    entry = struct("band", "segment", "whole", *posting_lists.columns[1:])
    schema = (
        "node long, bytes long, anchor long, probed array<long>, listed array<long>"
    )
    return (
        postings.join(posting_lists, "signature")
        .repartition("node")
        .groupBy("node")
        .agg(collect_list(entry).alias("entries"))
        .join(nodes.select("node", "points", length("text").alias("bytes")), "node")
        .mapInArrow(plan_probes, schema)
    )


def _build_postings(
    nodes: DataFrame, shingle_words: int, partitioning: PigeonholePartitioning
) -> DataFrame:
    """Build postings for all whole subsets and the one-deletion neighbours that match any of them."""

    def build_entries(deletions: bool) -> DataFrame:
        def compute_signatures(texts: list[bytes], node_ids: pa.Array) -> dict:
            signatures = partitioning.signatures(
                build_shingle_sets(texts, shingle_words), deletions
            )
            return {
                "signature": signatures.hashes,
                "node": node_ids.to_numpy()[signatures.owners],
                "band": signatures.bands,
                "segment": signatures.segments,
            }

        schema = "signature long, node long, band long, segment long"
        return flat_map_texts(nodes, compute_signatures, schema, "node").withColumn(
            "whole", lit(not deletions)
        )

    whole_signatures = checkpoint_as_table(
        build_entries(False).select("signature").distinct()
    )
    return build_entries(False).unionByName(
        build_entries(True).join(whole_signatures, "signature", "semi")
    )


def _select_posting_lists(
    entries: dict, probe_budget: int, partitioning: PigeonholePartitioning
) -> dict | None:
    """Allocate a node's probe budget in each of its bands. Segments with no entry have zero cost."""
    is_whole = entries["whole"]
    n_whole = entries["n_whole"]
    n_deleted = entries["n_deleted"]
    first_costs = np.where(is_whole, n_whole - 1, 0)
    second_costs = np.where(is_whole, n_deleted, n_whole)
    allocation = np.zeros(len(is_whole), np.int64)
    for band in range(entries["band"].min(), entries["band"].max() + 1):
        in_band = entries["band"] == band
        segments, n_segments = entries["segment"][in_band], partitioning.n_segments(
            band
        )
        costs = (
            np.bincount(segments, cost[in_band], n_segments)
            for cost in (first_costs, second_costs)
        )
        allocation[in_band] = allocate_probes(
            *costs, min(probe_budget, partitioning.most_points(band))
        )[segments]

    probe_whole = np.where(is_whole, (allocation > 0) & (n_whole > 1), allocation == 2)
    probe_deleted = is_whole & (allocation == 2) & (n_deleted > 0)
    probed = np.append(
        entries["whole_list"][probe_whole], entries["deleted_list"][probe_deleted]
    )
    if not len(probed):
        return None
    return {
        "anchor": entries["lowest"][probe_whole | probe_deleted].min(),
        "probed": sorted_distinct(probed),
        "listed": sorted_distinct(
            np.where(is_whole, entries["whole_list"], entries["deleted_list"])
        ),
    }
