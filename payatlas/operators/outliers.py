"""Per-group outlier detection using Tukey's fences on the interquartile range (IQR)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from payatlas.operators.joins import join_lookup
from payatlas.operators.quantiles import exact_quantiles

# Distance from each quartile to its fence, as a multiple of the IQR.
IQR_MULTIPLIER = 1.5
# A group with fewer values than this is never trimmed.
MIN_TRIM_COUNT = 3

QUARTILES = {"q1": 0.25, "q3": 0.75}


def fences_from_quartiles(k: float | Column = IQR_MULTIPLIER) -> dict[str, Column]:
    """Return expressions for the fences ``lo`` and ``hi``, based on columns ``q1`` and ``q3``."""
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * k
    return {"lo": q1 - margin, "hi": q3 + margin}


def iqr_fences(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: float = IQR_MULTIPLIER,
    min_count: int = MIN_TRIM_COUNT,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n``, exact ``q1`` and ``q3``, fences ``lo`` and ``hi``, and ``trims`` per group.

    ``trims`` is true if the group has enough values for its fences to apply.
    """
    quartiles = exact_quantiles(df, group_cols, value_col, QUARTILES, weight)
    return quartiles.withColumns(
        {**fences_from_quartiles(k), "trims": col("n") >= min_count}
    )


def with_fences(
    df: DataFrame, fences: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each row's ``fence_lo`` and ``fence_hi``; both are null where no fences apply."""
    applicable_fences = fences.where("trims").select(
        *group_cols, col("lo").alias("fence_lo"), col("hi").alias("fence_hi")
    )
    return join_lookup(df, applicable_fences, group_cols, "left")


def within_fences(value_col: str) -> Column:
    """Return the inlier predicate for ``with_fences`` output. Nulls pass only if no fences apply."""
    return expr(
        f"fence_lo IS NULL OR (`{value_col}` BETWEEN fence_lo AND fence_hi) IS TRUE"
    )


def iqr_trim(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: float = IQR_MULTIPLIER,
    min_count: int = MIN_TRIM_COUNT,
    weight: str | None = None,
) -> DataFrame:
    """Keep rows within their group's fences (inclusive). Groups below ``min_count`` are not trimmed."""
    fences = iqr_fences(df, group_cols, value_col, k, min_count, weight)
    return (
        with_fences(df, fences, group_cols)
        .where(within_fences(value_col))
        .drop("fence_lo", "fence_hi")
    )
