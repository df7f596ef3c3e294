"""Verify Jaccard join candidates in tiles of bounded size.

Nodes are grouped by anchor, and large groups are hash-partitioned into parts. A tile compares two
parts whose groups contain candidates for each other. Each tile returns a spanning forest and link
counts, so individual pairs are never materialised as rows.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    xxhash64,
)

from payatlas.llm.shingles import compute_exact_overlaps
from payatlas.operators.components import connected_components
from payatlas.workspace import checkpoint_as_table

# Target text size per part. The per-text overhead limits a part to about a thousand short texts.
PART_BYTES = 2**21
_BYTES_PER_TEXT = 2**11

# For groups with up to this many parts, an all-pairs comparison is cheaper than a second pass.
FEW_PARTS = 16

_ALL_PARTS = "sequence(0, other.parts - 1)"
_ADJACENT_PARTS = (
    "filter(sequence(part - 1, part + 1), p -> p >= 0 AND p < other.parts)"
)


def link_nodes(
    nodes: DataFrame,
    lookups_df: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    count_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``links`` count per ``node`` and tile, and the exact connected components.

    Unless ``count_links`` is set, the first pass compares each part of a very large group only with
    adjacent parts. This connects a large cluster of near-duplicates at linear cost, and its members
    need no further comparison with each other. A second pass verifies the remaining candidates.
    """

    def verify_and_checkpoint(meetings: DataFrame, parts: str) -> DataFrame:
        return checkpoint_as_table(
            _verify(nodes, meetings, parts, shingle_words, threshold)
        )

    assignments_df = _assign_tile_groups(lookups_df.withColumn("group", col("anchor")))
    single_pass_condition = (
        f"{count_links} OR greatest(own.parts, other.parts) <= {FEW_PARTS}"
    )
    forests_df = verify_and_checkpoint(
        assignments_df, f"IF({single_pass_condition}, {_ALL_PARTS}, {_ADJACENT_PARTS})"
    )
    components_df = connected_components(
        forests_df.selectExpr("node AS a", "root AS b")
    )
    pending_df = assignments_df.where(
        f"greatest(own.parts, array_max(others.parts)) > {FEW_PARTS}"
    )
    if count_links or pending_df.isEmpty():
        return forests_df, components_df

    regrouped_df = _group_by_component(
        lookups_df.join(pending_df, "node", "semi"), components_df
    )
    remaining_groups = expr("IF(own.group < 0, array_remove(others, own), others)")
    second_pass_df = verify_and_checkpoint(
        _assign_tile_groups(regrouped_df).withColumn("others", remaining_groups),
        _ALL_PARTS,
    )
    edges_df = components_df.union(second_pass_df.select("node", "root")).toDF("a", "b")
    return forests_df.union(second_pass_df), connected_components(edges_df)


def _num_parts() -> Column:
    return ceil(F.sum(col("bytes") + _BYTES_PER_TEXT) / PART_BYTES).alias("parts")


def _group_by_component(lookups_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Assign each large component to its own group, identified by a negative group id."""
    members_df = checkpoint_as_table(
        lookups_df.join(components_df, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    large_components_df = checkpoint_as_table(
        members_df.groupBy("component").agg(_num_parts()).where("parts > 1")
    )
    joined_df = members_df.join(large_components_df, "component", "left")
    group_id = expr("nvl2(parts, -1 - component, anchor) AS group")
    return checkpoint_as_table(joined_df.select(*lookups_df.columns, group_id))


def _assign_tile_groups(lookups_df: DataFrame) -> DataFrame:
    """Return each node's group (``own``), its ``part`` and its candidate groups (``others``)."""
    large_groups_df = checkpoint_as_table(
        lookups_df.groupBy("group").agg(_num_parts()).where("parts > 1")
    )
    list_entries_df = (
        lookups_df.join(large_groups_df, "group", "left")
        .withColumn("parts", coalesce("parts", lit(1)))
        .selectExpr(
            "node",
            "struct(group, parts) AS own",
            "stack(2, true, probed, false, listed) AS (probes, lists)",
        )
        .withColumn("list", explode("lists"))
    )
    groups_by_list_df = checkpoint_as_table(
        list_entries_df.select("list", "probes", "own")
        .distinct()
        .groupBy("list")
        .agg(
            expr("collect_list(own) FILTER (WHERE probes) AS probing"),
            expr("collect_list(own) FILTER (WHERE NOT probes) AS holding"),
        )
        .where("size(probing) > 0 AND size(holding) > 0")
    )
    # True matches are found in both directions, so groups found in only one can be pruned.
    probed_groups = flatten(collect_set(expr("IF(probes, holding, NULL)")))
    probing_groups = flatten(collect_set(expr("IF(probes, NULL, probing)")))
    return checkpoint_as_table(
        list_entries_df.join(groups_by_list_df, "list")
        .groupBy("node", "own")
        .agg(array_intersect(probed_groups, probing_groups).alias("others"))
        .withColumn("part", pmod(xxhash64("node"), "own.parts"))
    )


def _verify(
    nodes: DataFrame,
    meetings: DataFrame,
    parts: str,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return each linked node's spanning tree ``root`` and matching row count (``links``) per tile.

    ``meetings`` holds the assignments from ``_assign_tile_groups``. ``parts`` is a SQL expression
    that selects which parts of each candidate group to compare against.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        node_ids, block_ids, low_block, high_block, duplicate_counts = (
            column.to_numpy() for column in tile.columns[:-1]
        )
        left = np.flatnonzero(block_ids == low_block)
        right = np.flatnonzero(block_ids == high_block)
        intersection, union = compute_exact_overlaps(
            tile["text"].to_pylist(), shingle_words, left, right
        )
        rows, columns = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        a, b = left[rows], right[columns]
        if low_block[0] == high_block[0]:
            a, b = a[a < b], b[a < b]
        a, b = np.append(a, b), np.append(b, a)
        link_counts = np.bincount(a, duplicate_counts[b], len(node_ids)).astype(
            np.int64
        )
        forest = pa.table(
            {
                "node": node_ids,
                "root": node_ids[_find_component_roots(len(node_ids), a, b)],
                "links": link_counts,
            }
        )
        return forest.filter(link_counts > 0)

    return (
        meetings.join(nodes.select("node", "copies", "text"), "node")
        .withColumn("other", explode("others"))
        .withColumn("other_part", explode(expr(parts)))
        .withColumn("block", xxhash64("own.group", "part"))
        .withColumn("other", xxhash64("other.group", "other_part"))
        .selectExpr(
            "node",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "copies",
            "text",
        )
        .groupBy("low", "high")
        .applyInArrow(verify_tile, "node long, root long, links long")
    )


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component. Edges must be given in both directions."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, roots[a], roots[b])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
