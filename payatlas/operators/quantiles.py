"""Exact quantiles and running totals without loading a whole group into one task.

Spark's ``percentile`` holds all of a group's distinct values in memory, and a window sorts all
of its rows in one task. This module bins the value range into blocks instead. A task processes
either one row per block of a group, or the distinct values of a few blocks. Both scale with the
square root of the largest integer value rather than with the row count: amounts of up to ten
million produce at most 400 blocks of at most 51,000 values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, nvl2

from payatlas.operators.joins import join_evenly, join_lookup
from payatlas.workspace import checkpoint


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight_col: str | None = None,
    min_count: int = 0,
    as_decimal: bool = False,
) -> DataFrame:
    """Compute the non-null count ``n`` and one column per named quantile for each group.

    Quantile ``p`` is interpolated linearly at the zero-based sorted position ``p * (n - 1)`` and
    is null if ``n`` is 0. ``weight_col`` holds the number of records each row represents.
    Groups with ``n`` below ``min_count`` are excluded. Quantiles are doubles, or decimals if
    ``as_decimal`` is set, which preserves precision for integers above 2^53.

    ``df`` is scanned twice: once to count the values per block and locate the blocks containing
    the quantiles, and once to read the values in those blocks.
    """
    binned = _assign_blocks(df, keys, value_col, weight_col)
    blocks = _find_quantile_blocks(binned, keys, quantiles).where(col("n") >= min_count)
    candidates = join_lookup(binned, blocks, [*keys, "_block"], frequency="n", per=keys)
    return _extract_quantiles(candidates, keys, quantiles, as_decimal)


def cube_quantiles(
    counts: DataFrame,
    dimensions: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight_col: str,
) -> DataFrame:
    """Compute ``exact_quantiles`` for every grouping set in the cube of ``dimensions``.

    Input dimensions must be non-null; a null in the output marks a rolled-up dimension.
    ``counts`` has one row per finest-grained cell and value. Only the block counts fan out to all
    grouping sets. Each value is then joined to just the subtotals with a quantile in its block.
    """
    binned = _assign_blocks(counts, dimensions, value_col, weight_col)
    masked_dimensions = {
        f"_{name}": expr(f"IF(getbit(_subset, {bit}) = 1, `{name}`, NULL)")
        for bit, name in enumerate(dimensions)
    }
    subtotal_keys = list(masked_dimensions)
    block_counts = checkpoint(
        binned.groupBy(*dimensions, "_block").agg(F.sum("_count").alias("_count"))
    )
    grouping_mask = explode(lit(list(range(2 ** len(dimensions)))))
    exploded = (
        block_counts.withColumn("_subset", grouping_mask)
        .withColumns(masked_dimensions)
        .drop("_subset")
    )

    blocks = _find_quantile_blocks(exploded, subtotal_keys, quantiles)
    cell_to_subtotal = join_lookup(
        exploded.drop("_count"), blocks, [*subtotal_keys, "_block"]
    )
    candidates = join_evenly(binned, cell_to_subtotal, [*dimensions, "_block"])
    return _extract_quantiles(candidates, subtotal_keys, quantiles).toDF(
        *dimensions, "n", *quantiles
    )


def with_running_totals(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_at_most`` and ``<weight>_total`` to a table with one row per group and value.

    The first is the group's cumulative weight up to and including the row's value; the second is
    the group total. ``counts`` is scanned twice, so it should be materialized first.
    """
    counts = counts.withColumn("_block", _block_id(value_col))
    blocks = counts.groupBy(*keys, "_block").agg(
        *(F.sum(w).alias(w) for w in weight_cols)
    )
    offsets = blocks.select(
        *keys,
        "_block",
        *(
            (F.sum(w).over(_cumulative_window(keys, "_block")) - col(w)).alias(f"_{w}")
            for w in weight_cols
        ),
        *(
            F.sum(w).over(Window.partitionBy(*keys)).alias(f"{w}_total")
            for w in weight_cols
        ),
    )
    block_window = _cumulative_window([*keys, "_block"], value_col)
    return (
        join_evenly(counts, offsets, [*keys, "_block"])
        .withColumns(
            {
                f"{w}_at_most": col(f"_{w}") + F.sum(w).over(block_window)
                for w in weight_cols
            }
        )
        .drop("_block", *(f"_{w}" for w in weight_cols))
    )


def quantile_by_rank(p: float, as_decimal: bool = False) -> Column:
    """Build an aggregate for quantile ``p`` of ``n`` values from ``_value`` and running count ``_end``."""
    value_type, fraction_type = (
        ("decimal(19, 0)", "decimal(12, 12)") if as_decimal else ("double", "double")
    )
    position = _quantile_position_sql(p)
    lower = f"CAST(min(_value) FILTER (WHERE _end > floor{position}) AS {value_type})"
    upper = f"CAST(min(_value) FILTER (WHERE _end > ceil{position}) AS {value_type})"
    return expr(
        f"{lower} + ({upper} - {lower}) * CAST({position} - floor{position} AS {fraction_type})"
    )


def _block_id(value_col: str) -> Column:
    return expr(f"bigint(signum(`{value_col}`) * sqrt(abs(double(`{value_col}`))) / 8)")


def _cumulative_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _quantile_position_sql(p: float) -> str:
    return f"({float(p)}D * (n - 1))"


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None
) -> DataFrame:
    return df.select(
        *keys,
        _block_id(value_col).alias("_block"),
        col(value_col).alias("_value"),
        nvl2(value_col, col(weight_col) if weight_col else lit(1), lit(0)).alias(
            "_count"
        ),
    )


def _find_quantile_blocks(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the blocks needed for the quantiles. ``_skipped`` counts values in pruned lower blocks."""
    running_count = F.sum("_count").over(_cumulative_window(keys, "_block"))
    contains_quantile = " OR ".join(
        f"_end > floor{position} AND _end - _count <= ceil{position}"
        for position in map(_quantile_position_sql, quantiles.values())
    )
    return (
        df.groupBy(*keys, "_block")
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "_end": running_count,
                "n": F.sum("_count").over(Window.partitionBy(*keys)),
            }
        )
        .where(f"n = 0 OR {contains_quantile}")
        .select(*keys, "_block", "n", (col("_end") - running_count).alias("_skipped"))
    )


def _extract_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    as_decimal: bool = False,
) -> DataFrame:
    """Compute the quantiles from the rows of the blocks that contain them."""
    return (
        df.groupBy(*keys, "n", "_skipped", "_value")
        .agg(F.sum("_count").alias("_count"))
        .withColumn(
            "_end",
            col("_skipped") + F.sum("_count").over(_cumulative_window(keys, "_value")),
        )
        .groupBy(*keys, "n")
        .agg(
            *(
                quantile_by_rank(p, as_decimal).alias(name)
                for name, p in quantiles.items()
            )
        )
    )
