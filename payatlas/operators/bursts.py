"""Gap-based sessionization: group closely spaced events into bursts.

Time is divided into slots as wide as the maximum gap. A key's rows within a slot always belong to
the same burst, so they are pre-aggregated before the shuffle, and even a hot key has only one row
per slot to sort.

Most rows are isolated, with no other row of the same key close in time. They are filtered out by
counting one hash per row, so only the remaining candidates are shuffled with their full keys.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    min_by,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from payatlas.operators.joins import join_lookup
from payatlas.operators.rows import union_by_name_with_nulls
from payatlas.operators.sieves import with_bloom_filter_match
from payatlas.operators.summaries import count_by
from payatlas.workspace import checkpoint_as_table

# Rows are counted per key and bucket of this many slots. Affects shuffle volume only, not results.
SLOTS_PER_BUCKET = 256


def find_bursts(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, max_gap: timedelta
) -> DataFrame:
    """Return one row per burst: consecutive rows with equal ``keys`` at most ``max_gap`` apart.

    Each burst has ``first_id`` (the ID of its earliest row, with ties going to the smallest ID),
    its row count ``n``, ``first_at`` and ``last_at``. Rows with a null timestamp are excluded.
    """
    candidates, isolated = _split_burst_candidates(
        df.select(*keys, time_col, id_col), keys, time_col, max_gap
    )
    slots = _aggregate_time_slots(candidates, keys, time_col, id_col, max_gap)
    bursts = slots.groupBy("_hash", *keys, "first_id").agg(
        F.sum("n").alias("n"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    singletons = isolated.where(isnotnull(time_col)).select(
        *keys, id_col, lit(1), time_col, time_col
    )
    return bursts.drop("_hash").union(singletons)


def mark_burst_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    max_gap: timedelta,
    output_col: str,
    candidate_col: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with the ID of the first row in each row's burst.

    The value is null for the first row itself and for rows with a null timestamp. If ``df`` is
    materialized with the flag from ``flag_burst_candidates``, pass that column as ``candidate_col``
    to save two passes. The flag column is dropped from the result.
    """
    candidates, isolated = _split_burst_candidates(
        df, keys, time_col, max_gap, candidate_col
    )
    if candidate_col is None:
        candidates = checkpoint_as_table(candidates)
    duplicate_slots = _aggregate_time_slots(
        candidates, keys, time_col, id_col, max_gap
    ).where("n > 1 OR NOT _opens_run")
    first_ids = duplicate_slots.select(
        *keys, "_slot", col("n").alias("_rows"), col("first_id").alias(output_col)
    )
    slotted = candidates.withColumn("_slot", _slot(time_col, max_gap))
    marked = (
        join_lookup(slotted, first_ids, [*keys, "_slot"], "left", frequency="_rows")
        .withColumn(output_col, nullif(col(output_col), col(id_col)))
        .drop("_slot", "_rows")
    )
    return union_by_name_with_nulls(checkpoint_as_table(marked), isolated)


def flag_burst_candidates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, true for every row in a multi-row burst and for a few false positives.

    Consecutive rows in a burst are at most one slot apart, so they either share a bucket or each
    fall in a boundary slot of their own bucket.
    """
    slot = _slot(time_col, max_gap)
    slot_offset = pmod(slot, lit(SLOTS_PER_BUCKET))
    bucketed = df.withColumn("_stretch", xxhash64(*keys, slot - slot_offset))
    multi_row_buckets = count_by(
        bucketed.where(isnotnull(time_col)), ["_stretch"]
    ).where("n_rows > 1")
    flagged = with_bloom_filter_match(
        bucketed, multi_row_buckets, ["_stretch"], "_shared"
    ).drop("_stretch")
    is_candidate = isnotnull(time_col) & (
        col("_shared") | slot_offset.isin(0, SLOTS_PER_BUCKET - 1)
    )
    return flagged.withColumn(output_col, is_candidate).drop("_shared")


def _split_burst_candidates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    candidate_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into burst candidates and rows that are isolated or have a null timestamp."""
    if candidate_col is None:
        candidate_col = "_close"
        df = flag_burst_candidates(df, keys, time_col, max_gap, candidate_col)
    return df.where(col(candidate_col)).drop(candidate_col), df.where(
        ~col(candidate_col)
    ).drop(candidate_col)


def _aggregate_time_slots(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, max_gap: timedelta
) -> DataFrame:
    """Return row count, time range, ``_opens_run`` and the burst's ``first_id`` per key and slot."""
    # Put the hash first so that sorts resolve almost every comparison on a single integer.
    partition_cols = ["_hash", *keys]
    slots = (
        df.withColumns({"_hash": xxhash64(*keys), "_slot": _slot(time_col, max_gap)})
        .groupBy(*partition_cols, "_slot")
        .agg(
            min_by(id_col, struct(time_col, id_col)).alias("first_id"),
            count("*").alias("n"),
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
        )
    )
    window = Window.partitionBy(*partition_cols).orderBy("_slot")
    continues_burst = col("first_at") <= lag("last_at").over(window) + lit(max_gap)
    burst_first_id = last(when(col("_opens_run"), col("first_id")), ignorenulls=True)
    flagged = slots.withColumn("_opens_run", ~continues_burst.eqNullSafe(True))
    return flagged.withColumn("first_id", burst_first_id.over(window))


def _slot(time_col: str, duration: timedelta) -> Column:
    elapsed = col(time_col) - expr("TIMESTAMP_NTZ '0001-01-01'")
    return call_function("div", elapsed, lit(duration))
