"""Skew-safe joins between a large table and a derived lookup table of any size.

Spark cannot estimate the size of an aggregate, so by default it shuffles the large table before
discovering that the other side could be broadcast. Measuring that side first avoids the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from payatlas.workspace import checkpoint, checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.payatlas.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

# A key is hot if it has at least this many rows and is among the 10,000 most frequent. Any other
# key is either small enough for one task or accounts for less than 1/10,000 of the rows.
HOT_KEY_ROWS = 100_000
HOT_KEY_COUNT = 10_000

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Lookup:
    """A materialized table, whether it fits the broadcast limit, and its null-free columns."""

    table: DataFrame
    is_small: bool
    null_free: frozenset[str]

    def where(self, condition: Column | str) -> "Lookup":
        """Filter rows, reusing the existing statistics since the table cannot grow."""
        return replace(self, table=self.table.where(condition))

    def select(self, *cols: str) -> "Lookup":
        """Select columns, reusing the existing statistics since the table cannot grow."""
        return replace(self, table=self.table.select(*cols))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for derived tables, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def materialize_lookup(
    df: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
) -> Lookup:
    """Materialize ``df`` and, in the same pass, collect statistics for choosing a join strategy."""
    row_size_terms = [f"{8 * (len(df.columns) + 2)}L"] + [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    non_null_counts = {f"{name}_filled": count(name) for name in df.columns}
    size_bytes = expr(f"coalesce(sum({' + '.join(row_size_terms)}), 0)")
    materialized, metrics = checkpoint_with_metrics(
        df, store, rows=count("*"), size=size_bytes, **non_null_counts
    )
    limit = broadcast_limit(df.sparkSession)
    null_free = (
        name for name in df.columns if metrics[f"{name}_filled"] == metrics["rows"]
    )
    return Lookup(materialized, metrics["size"] <= limit, frozenset(null_free))


def join_evenly(
    rows: DataFrame, lookup: DataFrame | Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality on keys that cannot be skewed, such as record IDs.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The column order of ``rows`` is
    preserved. A small lookup is broadcast; a large one is shuffled.
    """
    lookup = _ensure_lookup(lookup)
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = lookup.table.withColumnsRenamed(aliases)
    # For null-free lookup keys, plain equality gives the same result with half the join key width.
    condition = " AND ".join(
        f"`{key}` {'=' if key in lookup.null_free else '<=>'} `{alias}`"
        for key, alias in aliases.items()
    )
    joined = rows.join(
        broadcast(lookup_df) if lookup.is_small else lookup_df, expr(condition), how
    )
    return joined.drop(*aliases.values())


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Join like ``join_evenly``, but handle skewed keys in ``rows``.

    If the lookup is large, its hot-key rows are broadcast and only the remaining, evenly
    distributed rows are shuffled. Detecting hot keys takes an extra pass over ``rows``. To skip it,
    set ``frequency`` to a lookup column holding the row count per key, or per the subset of key
    columns given in ``per``. The lookup must then contain every hot key.
    """
    lookup = _ensure_lookup(lookup)
    if lookup.is_small:
        return join_evenly(rows, lookup, keys, how)

    skew_cols = per or keys
    source, row_count = (
        (lookup.table, F.max(frequency)) if frequency else (rows, count("*"))
    )
    hot_keys = find_hot_keys(source, skew_cols, row_count)
    if hot_keys.table.isEmpty():
        return join_evenly(rows, lookup, keys, how)

    hot_lookup = join_evenly(lookup.table, hot_keys, skew_cols, "semi")
    hot_joined = join_evenly(
        join_evenly(rows, hot_keys, skew_cols, "semi"), hot_lookup, keys, how
    )
    cold_joined = join_evenly(
        join_evenly(rows, hot_keys, skew_cols, "anti"), lookup, keys, how
    )
    return hot_joined.union(cold_joined)


def find_hot_keys(df: DataFrame, keys: Sequence[str], size: Column) -> Lookup:
    """Return keys with too many rows for one task. The aggregate ``size`` gives a key's row count."""
    key_counts = (
        df.groupBy(*keys).agg(size.alias("_rows")).where(col("_rows") >= HOT_KEY_ROWS)
    )
    return materialize_lookup(
        key_counts.orderBy(desc("_rows")).limit(HOT_KEY_COUNT).drop("_rows")
    )


def _ensure_lookup(lookup: DataFrame | Lookup) -> Lookup:
    return lookup if isinstance(lookup, Lookup) else materialize_lookup(lookup)
