"""Top-k, pagination and row numbering without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from payatlas.operators.joins import join_evenly
from payatlas.workspace import checkpoint

SortOrder = Sequence[Column | str]

# Spark's default window group limit threshold: up to this k, each task keeps only its top k per group.
MAX_TASK_TOP_K = 1000


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their one-based rank in ``place``."""
    if k > MAX_TASK_TOP_K:
        ranked = with_row_number(df, per, order_by, "place")
    else:
        candidates = df if per else df.orderBy(*order_by).limit(k)
        window = Window.partitionBy(*per).orderBy(*order_by)
        ranked = candidates.withColumn("place", row_number().over(window))
    return ranked.where(col("place") <= k)


def page(df: DataFrame, order_by: SortOrder, offset: int, page_size: int) -> DataFrame:
    """Return ``page_size`` sorted rows after ``offset``, with ``place`` as the first column."""
    if offset < 0 or page_size < 0:
        raise ValueError("offset and size must not be negative")
    page_df = top_k(df, order_by, offset + page_size).where(col("place") > offset)
    return page_df.selectExpr("bigint(place) AS place", "* EXCEPT (place)").orderBy(
        "place"
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a one-based row number within each group. ``order_by`` should have no ties.

    Range partitioning spreads a large group across partitions. Rows are numbered within their
    partition, then offset by the group's row count in the preceding partitions.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*keys, *order_by).withColumns(position_cols))
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_size"), F.max(output_col).alias("_last"))
        .select(*keys, "_slice", (running_count - col("_last")).alias("_shift"))
    )
    return (
        join_evenly(sorted_df, offsets, [*keys, "_slice"])
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop("_slice", "_shift")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to each key's last row by ``order_by``. Each task shuffles only one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*df.columns)
