"""Audit replicas of a web archive with Merkle trees.

Leaves are the SHA-256 digests of the records. Each internal node hashes, in order, the children
that start within one byte-offset range of a file. The ranges are fixed, so all replicas have the
same tree shape. The audit compares the roots and descends only into nodes whose digests differ.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    unhex,
)

from payatlas.llm.warc import RECORD_START, get_header_field
from payatlas.operators.joins import join_evenly
from payatlas.workspace import checkpoint_as_table, checkpoint_with_metrics

_NODE = ["file", "node"]


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per replica and file, as checkpointed levels ordered from leaves to roots.

    Every level has ``replica``, ``file``, ``node`` and ``digest`` columns. For a leaf, ``node`` is
    the record's byte offset.
    """

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    @property
    def roots(self) -> DataFrame:
        """The root digest of each file, for use as its fixity value."""
        return self.levels[-1].select(
            "replica", "file", lower(F.hex("digest")).alias("root")
        )


def build_forest(
    replicas: Mapping[str, DataFrame], range_bytes: int = 2**16, fan_out: int = 32
) -> MerkleForest:
    """Build Merkle trees from each replica's ``read_warc`` output without shuffling payloads."""
    if not replicas or range_bytes < 1 or fan_out < 2:
        raise ValueError(
            "A forest needs a replica, a positive range and a fan-out of two or more"
        )
    hashed_dfs = [
        records.select(
            lit(name).alias("replica"),
            *("file", "file_size", "split", "position"),
            length("record").cast("long").alias("length"),
            get_header_field(col("record"), "WARC-Record-ID").alias("record_id"),
            sha2("record", 256).alias("sha256"),
        )
        for name, records in replicas.items()
    ]
    leaves, metrics = checkpoint_with_metrics(
        _build_leaves(checkpoint_as_table(reduce(DataFrame.union, hashed_dfs))),
        checkpoint_as_table,
        last=coalesce(F.max("node"), lit(0)),
    )
    levels = [leaves, _build_parent_level(leaves, range_bytes)]
    max_node = metrics["last"] // range_bytes
    while max_node:
        levels.append(_build_parent_level(levels[-1], fan_out))
        max_node //= fan_out
    widths = [range_bytes] + [fan_out] * len(levels)
    linked_levels = [
        df.withColumn("parent", expr(f"node DIV {w}")) for df, w in zip(levels, widths)
    ]
    return MerkleForest(tuple(replicas), linked_levels)


def audit_replicas(forest: MerkleForest) -> DataFrame:
    """Return one row per discrepancy between replicas, or no rows if all are intact.

    The columns are ``replica``, ``file``, ``offset``, ``length``, ``record_id``, ``finding`` and
    ``intact_replica``, which names a replica with the correct bytes. The expected record at each
    offset is decided by strict majority. Relative to it, a record is ``altered``, ``missing`` or
    ``unexpected``, or ``moved`` if its bytes are intact but earlier corruption shifted its offset.
    Without a majority, as when two replicas disagree, every version is ``disputed``. A missing or
    empty file lacks all its records, and identical records are distinguished by offset.
    """
    children = forest.levels[-1]
    for level in reversed(forest.levels[:-1]):
        mismatched_parents = _find_mismatched_nodes(
            children, len(forest.replicas)
        ).toDF("file", "parent")
        children = join_evenly(level, mismatched_parents, ["file", "parent"], "semi")
    return _classify_discrepancies(
        checkpoint_as_table(_departures(children, forest.replicas))
    )


def _build_leaves(hashed_records: DataFrame) -> DataFrame:
    """Build leaf nodes, deriving byte offsets from cumulative lengths within and across splits."""
    split_keys = ["replica", "file", "split"]
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("replica", "file").orderBy("split")
    )
    split_offsets = (
        hashed_records.groupBy(*split_keys)
        .agg(F.sum("length").alias("bytes"))
        .select(*split_keys, (cumulative_bytes - col("bytes")).alias("origin"))
    )
    marker_len = len(RECORD_START)
    # The reader also prepends a marker to a file's first row, and drops a trailing marker at EOF.
    end = col("origin") + F.sum("length").over(
        Window.partitionBy(*split_keys).orderBy("position")
    )
    return (
        hashed_records.join(split_offsets, split_keys)
        .withColumn("end", end - marker_len)
        .withColumn("node", expr("greatest(end - length, 0)"))
        .withColumn(
            "length",
            expr(f"IF(file_size - end <= {marker_len}, file_size, end) - node"),
        )
        .where("length > 0")
        .withColumn(
            "digest", expr("unhex(sha2(concat_ws(' ', 'leaf', length, sha256), 256))")
        )
        .select("replica", *_NODE, "length", "record_id", "digest")
    )


def _build_parent_level(children: DataFrame, width: int) -> DataFrame:
    entry = concat(unhex(lpad(F.hex("node"), 16, "0")), "digest")
    sorted_entries = sort_array(collect_list(entry))
    content = aggregate(sorted_entries, lit(b"node"), lambda acc, x: concat(acc, x))
    parents = children.groupBy("replica", "file", expr(f"node DIV {width} AS parent"))
    digests = parents.agg(unhex(sha2(content, 256)).alias("digest"))
    return checkpoint_as_table(digests.withColumnRenamed("parent", "node"))


def _find_mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    digest_counts = nodes.groupBy(*_NODE, "digest").count()
    return digest_counts.where(col("count") < n_replicas).select(*_NODE).distinct()


def _departures(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return the actual and expected record per offset and replica, if mismatched or disputed."""
    n_replicas = len(replicas)
    majority_sql = f"filter(held, a -> 2 * size(filter(held, b -> a.digest = b.digest)) > {n_replicas})"
    return (
        leaves.groupBy(*_NODE)
        .agg(
            expr(
                "sort_array(collect_list(struct(replica, length, record_id, digest))) AS held"
            )
        )
        .withColumn("wanted", expr(f"get({majority_sql}, 0)"))
        .withColumn(
            "disputed", expr(f"wanted IS NULL AND 2 * size(held) >= {n_replicas}")
        )
        .withColumn("replica", explode(lit(list(replicas))))
        .withColumn("found", expr("get(filter(held, a -> a.replica = replica), 0)"))
        .where("disputed OR NOT found.digest <=> wanted.digest")
        .drop("held")
    )


def _classify_discrepancies(discrepancies: DataFrame) -> DataFrame:
    """Classify each discrepancy. A record expected at one offset but found at another is moved."""
    file_keys = ["replica", "file"]
    moved_digests = checkpoint_as_table(
        discrepancies.select(*file_keys, "found.digest").intersect(
            discrepancies.select(*file_keys, "wanted.digest")
        )
    )
    for side in ("found", "wanted"):
        moved_flags = moved_digests.withColumn(f"{side}_moved", lit(True))
        keyed_df = discrepancies.withColumn("digest", col(f"{side}.digest"))
        discrepancies = keyed_df.join(moved_flags, [*file_keys, "digest"], "left")
    findings_sql = """array_compact(CASE
        WHEN disputed THEN array('disputed')
        WHEN is_new AND is_lost THEN array('altered')
        ELSE array(
            IF(is_new, 'unexpected', NULL),
            CASE WHEN is_lost THEN 'missing' WHEN wanted_moved THEN 'moved' END)
        END)"""
    return (
        discrepancies.withColumn(
            "is_new", expr("found IS NOT NULL AND found_moved IS NULL")
        )
        .withColumn("is_lost", expr("wanted IS NOT NULL AND wanted_moved IS NULL"))
        .withColumn("finding", explode(expr(findings_sql)))
        .withColumn(
            "record", expr("IF(finding IN ('disputed', 'unexpected'), found, wanted)")
        )
        .selectExpr(
            *file_keys,
            "node AS `offset`",
            "record.length",
            "record.record_id",
            "finding",
            "wanted.replica AS intact_replica",
        )
    )
