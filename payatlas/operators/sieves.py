"""Bloom filter pre-filtering to avoid shuffling rows that have no match in a large lookup.

The lookup's join keys are hashed into a Bloom filter sized to fit the broadcast limit, regardless
of the key count. There are no false negatives. The false positive rate grows with the number of
keys, which affects performance but not results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from payatlas.operators.joins import Lookup, broadcast_limit, join_evenly
from payatlas.operators.rows import union_by_name_with_nulls
from payatlas.workspace import checkpoint_as_table

# Bytes that one filter row (a 64-bit word and its index) counts toward the broadcast limit.
_WORD_BYTES = 32
_MIN_WORDS = 1024
_BITS_PER_KEY = 3


def with_bloom_filter_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add boolean column ``name``: true for keys in ``lookup``, with possible false positives."""
    # Equal keys only produce the same hash if they have the same type on both sides.
    key_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    n_words = max(broadcast_limit(df.sparkSession) // _WORD_BYTES, _MIN_WORDS)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    mask = _bloom_bit_mask(key_hash)
    bloom_filter = checkpoint_as_table(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return (
        df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(name, col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def bloom_filter_join(
    df: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    how: str = "inner",
    join_fn: Callable[..., DataFrame] = join_evenly,
) -> DataFrame:
    """Join with ``join_fn``, shuffling only rows that may match. Suited to low match rates.

    With a large lookup, a ``left`` or ``anti`` join reads ``df`` again for the filtered-out rows.
    """
    if lookup.is_small:
        return join_fn(df, lookup, keys, how)

    flagged = with_bloom_filter_match(df, lookup.table, keys, "_possible")
    joined = join_fn(flagged.where("_possible").drop("_possible"), lookup, keys, how)
    if how in ("inner", "semi"):
        return joined
    return union_by_name_with_nulls(
        joined, flagged.where("NOT _possible").drop("_possible")
    )


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask, using each of the hash's lowest 6-bit groups as a bit position."""
    mask = lit(0)
    for i in range(_BITS_PER_KEY):
        position = shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )
    return mask
