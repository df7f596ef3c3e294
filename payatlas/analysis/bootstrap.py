"""Bootstrap confidence intervals for medians, with a resampling cost independent of row count.

Resampling with replacement is equivalent to drawing n uniform variates, each selecting a position
in the sorted amounts. The median depends only on the middle one or two order statistics, and the
k-th order statistic of n uniform variates follows Beta(k, n - k + 1). The median positions can
therefore be sampled directly, with exactly the same distribution as materializing the resample.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    sequence,
    xxhash64,
)

from payatlas.operators.joins import join_evenly, join_lookup
from payatlas.operators.quantiles import with_running_totals
from payatlas.operators.summaries import count_by
from payatlas.plans.cleaning import filter_non_null_amounts
from payatlas.schema import AMOUNT_COLUMN
from payatlas.workspace import checkpoint


def bootstrap_median_intervals(
    clean_df: DataFrame,
    group_col: str = "job_category",
    resamples: int = 2000,
    confidence: float = 0.95,
    min_amounts: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Compute each group's exact median and its percentile bootstrap confidence interval."""
    counts = checkpoint(
        count_by(filter_non_null_amounts(clean_df), [group_col, AMOUNT_COLUMN])
    )
    group_sizes = (
        counts.groupBy(group_col)
        .agg(F.sum("n_rows").alias("n"))
        .where(col("n") >= min_amounts)
    )
    position_array = _sample_median_positions(resamples)(
        "n", xxhash64(lit(seed), group_col)
    )
    positions = checkpoint(
        group_sizes.select(
            group_col, "n", posexplode(position_array).alias("draw", "position")
        )
    )

    medians = (
        join_evenly(
            _amounts_at_positions(positions, counts, group_col),
            positions,
            [group_col, "position"],
        )
        .groupBy(group_col, "n", expr("draw DIV 2").alias("resample"))
        .agg(avg(AMOUNT_COLUMN).alias("median"))
    )
    resampled_median = expr("IF(resample > 0, median, NULL)")
    tail_prob = (1 - confidence) / 2
    return medians.groupBy(group_col, "n").agg(
        expr("max(median) FILTER (WHERE resample = 0)").alias("median_usd"),
        percentile(resampled_median, tail_prob).alias("low_usd"),
        percentile(resampled_median, 1 - tail_prob).alias("high_usd"),
    )


def _sample_median_positions(resamples: int) -> Callable[..., Column]:
    """Build a UDF returning median position pairs for the original data, then for each resample."""

    def sample_positions(n: int, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed % 2**64)
        k = (n + 1) // 2
        lower = upper = rng.beta(k, n - k + 1, resamples)
        if n % 2 == 0:
            upper = lower + (1 - lower) * rng.beta(1, n - k, resamples)
        positions = (
            (np.column_stack([lower, upper]) * n).astype(np.int64).clip(max=n - 1)
        )
        return np.concatenate([[(n - 1) // 2, n // 2], positions.ravel()])

    @pandas_udf("array<bigint>")
    def median_positions_udf(sizes: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            [sample_positions(n, seed) for n, seed in zip(sizes, seeds, strict=True)]
        )

    return median_positions_udf


def _amounts_at_positions(
    positions: DataFrame, counts: DataFrame, group_col: str
) -> DataFrame:
    """Return the amount at each ``position`` in a group's sampled range (about 4 sqrt(n) rows)."""
    bounds = positions.groupBy(group_col).agg(
        F.min("position").alias("lo"), F.max("position").alias("hi")
    )
    return (
        join_lookup(
            with_running_totals(counts, [group_col], AMOUNT_COLUMN, ["n_rows"]),
            bounds,
            [group_col],
        )
        .withColumn("first", expr("greatest(lo, n_rows_at_most - n_rows)"))
        .withColumn("last", expr("least(hi, n_rows_at_most - 1)"))
        .where("first <= last")
        .select(
            group_col,
            AMOUNT_COLUMN,
            explode(sequence("first", "last")).alias("position"),
        )
    )
