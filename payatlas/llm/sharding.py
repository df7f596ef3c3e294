"""Split documents into byte-balanced shards using histogram sort (Kale and Krishnan, 1993).

Each pass counts the exact bytes and rows below a set of probe keys, and the next pass refines only
the key ranges whose splitter is still outside tolerance. These passes scan a two-column table. The
full rows are shuffled only once, after all splitters and their cumulative row counts are known.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    shiftright,
    when,
    xxhash64,
)

from payatlas.llm.columns import unique_column_name
from payatlas.workspace import checkpoint_as_table, checkpoint_with_metrics

# Each shard is sorted in slices, one per task. These limits bound the rows collected per pass.
MAX_SLICES = 2**16
PROBES_PER_PASS = 2**12

_LOWEST_KEY = -(2**63)
_KEY_BITS = 64
_ID_BITS = 24


class Splitter(NamedTuple):
    """A key boundary, with the exact total weight and count of the rows with smaller keys."""

    key: int
    weight: int
    rows: int


def content_key(text_col: str = "text", id_col: str = "doc_id") -> Column:
    """Return a deterministic pseudo-random sort key that keeps identical texts adjacent.

    The low bits come from the id, so a splitter can separate duplicates to keep shards balanced.
    """
    id_mask = 2**_ID_BITS - 1
    return (
        xxhash64(text_col)
        .bitwiseAND(~id_mask)
        .bitwiseOR(xxhash64(id_col).bitwiseAND(id_mask))
    )


def shard_documents(
    docs_df: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.005,
    slice_bytes: int = 2**27,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, the row's zero-based position in its shard by key.

    ``key`` is any integer expression and defaults to ``content_key()``; nulls sort first. ``size``
    is the UTF-8 byte length of ``text`` plus one, so null and empty texts have size one. Each shard
    boundary is within ``tolerance`` (a fraction of the target shard size) of its ideal position, or
    else at the nearest gap between two keys. Rows with the same key, such as duplicates, get
    consecutive slots in the same shard. With fewer keys than shards, some shards are empty. Empty
    input gives empty output. Input columns with these three names are overwritten. ``docs_df`` is
    read twice and must not change between reads.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    key = coalesce(
        (content_key() if key is None else key).cast("long"), lit(_LOWEST_KEY)
    )
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    weights_df, totals = checkpoint_with_metrics(
        docs_df.select(key.alias("key"), size.alias("weight")),
        checkpoint_as_table,
        weight=coalesce(F.sum("weight"), lit(0)),
        rows=count("*"),
    )

    shuffle_partitions = int(
        docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_slices = min(
        max(shuffle_partitions, totals["weight"] / slice_bytes), MAX_SLICES
    )
    slices_per_shard = math.ceil(target_slices / n_shards)
    n_slices = slices_per_shard * n_shards
    slice_weight = totals["weight"] / n_slices
    # Boundaries within a shard only balance the tasks, so they can use a looser tolerance.
    targets = [
        (
            slice_weight * i,
            (
                slice_weight / 4
                if i % slices_per_shard
                else slice_weight * slices_per_shard * tolerance
            ),
        )
        for i in range(n_slices)
    ]
    splitters = find_splitters(weights_df, targets, totals["weight"], totals["rows"])
    slot_offsets = [
        s.rows - splitters[i - i % slices_per_shard].rows
        for i, s in enumerate(splitters)
    ]

    key_col = unique_column_name(docs_df, "key")
    slice_col = unique_column_name(docs_df, "slice")
    start_keys = [splitter.key for splitter in splitters if splitter.key < -_LOWEST_KEY]
    slice_id = col(slice_col)
    row_number = F.row_number().over(
        Window.partitionBy(slice_id).orderBy(key_col, "doc_id", "text")
    )
    return (
        docs_df.withColumn(key_col, key)
        .withColumn(slice_col, _binary_search_floor(start_keys, col(key_col)))
        .repartitionById(n_slices, slice_id)
        .withColumns(
            {
                "size": size,
                "shard": floor(slice_id / slices_per_shard).cast("int"),
                "slot": _long_array_literal(slot_offsets)[slice_id] + row_number - 1,
            }
        )
        .drop(key_col, slice_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` to a new path as Parquet, partitioned by ``shard``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def find_splitters(
    weights_df: DataFrame,
    targets: Sequence[tuple[float, float]],
    total_weight: int,
    total_rows: int,
) -> list[Splitter]:
    """Return the closest splitter found for each ``(cumulative weight, allowed error)`` target.

    ``weights_df`` has the columns ``key`` and ``weight`` and must match the given totals.
    """
    candidates = [
        Splitter(_LOWEST_KEY, 0, 0),
        Splitter(-_LOWEST_KEY, total_weight, total_rows),
    ]
    range_bits = _KEY_BITS
    while True:
        best_splitters, unresolved_ranges = [], set()
        for target, max_error in targets:
            upper_index = max(
                bisect_left(candidates, target, key=lambda probe: probe.weight), 1
            )
            low = candidates[upper_index - 1]
            high = candidates[upper_index]
            best_splitters.append(
                low if target - low.weight <= high.weight - target else high
            )
            if abs(best_splitters[-1].weight - target) > max_error:
                unresolved_ranges.add(low)
        if not unresolved_ranges or not range_bits:
            return best_splitters
        step_bits = max(
            range_bits
            - max((PROBES_PER_PASS // len(unresolved_ranges)).bit_length() - 1, 3),
            0,
        )
        candidates = sorted(
            {
                *candidates,
                *_probe_splitters(weights_df, unresolved_ranges, range_bits, step_bits),
            }
        )
        range_bits = step_bits


def _probe_splitters(
    weights_df: DataFrame, range_starts: set[Splitter], range_bits: int, step_bits: int
) -> set[Splitter]:
    """Return splitters at both edges of each non-empty ``2**step_bits``-wide bucket in the ranges."""
    if range_bits < _KEY_BITS:
        prefixes = ", ".join(
            f"{splitter.key >> range_bits}L" for splitter in range_starts
        )
        weights_df = weights_df.where(f"shiftright(key, {range_bits}) IN ({prefixes})")
    histogram_df = weights_df.groupBy(shiftright("key", step_bits)).agg(
        F.sum("weight"), count("*")
    )

    running_totals = {splitter.key: splitter for splitter in range_starts}
    probes = set()
    for prefix, weight, rows in sorted(histogram_df.collect()):
        bucket_start = prefix << step_bits
        range_key = bucket_start - (bucket_start - _LOWEST_KEY) % 2**range_bits
        previous = running_totals[range_key]
        running_totals[range_key] = Splitter(
            bucket_start + 2**step_bits, previous.weight + weight, previous.rows + rows
        )
        probes |= {previous._replace(key=bucket_start), running_totals[range_key]}
    return probes


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array from a single JSON literal, avoiding one literal per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def _binary_search_floor(sorted_values: Sequence[int], value: Column) -> Column:
    """Return the index of the last element that is at most ``value``, using binary search."""
    elements = _long_array_literal(sorted_values)
    strides = lit(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(get(elements, index + stride) <= value, index + stride).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance)
