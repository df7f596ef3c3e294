"""Exact medians, percentiles and percentile ranks of cleaned salaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from payatlas.analysis.growth import explode_current_and_previous_year
from payatlas.functions.numbers import exact_sum, safe_divide
from payatlas.operators.joins import join_evenly, join_lookup
from payatlas.operators.quantiles import (
    cube_quantiles,
    exact_quantiles,
    with_running_totals,
)
from payatlas.operators.rows import union_by_name_with_nulls
from payatlas.operators.summaries import count_by
from payatlas.plans.cleaning import amount_counts, filter_non_null_amounts
from payatlas.schema import AMOUNT_COLUMN
from payatlas.workspace import checkpoint

CUBE_DIMENSIONS = ("work_year", "country", "experience_level", "job_category")
BAND_GROUP_KEYS = ("country", "job_category", "experience_level")
BAND_PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def salary_cube(clean_df: DataFrame) -> DataFrame:
    """Compute count, mean and exact median for all dimension combinations; null means "all".

    Records are pre-aggregated by all dimensions and amount before the cube expands them.
    """
    counts = checkpoint(count_by(clean_df, [*CUBE_DIMENSIONS, AMOUNT_COLUMN]))
    sums = counts.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("n_rows").alias("n_rows"),
        exact_sum(AMOUNT_COLUMN, "n_rows").alias("total"),
    )
    subtotals = sums.cube(*CUBE_DIMENSIONS).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total")
    )
    medians = cube_quantiles(
        counts, CUBE_DIMENSIONS, AMOUNT_COLUMN, {"median_usd": 0.5}, "n_rows"
    )
    combined = union_by_name_with_nulls(subtotals, medians)
    return combined.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("n_rows").alias("n"),
        safe_divide(F.sum("total"), F.max("n")).alias("avg_salary_usd"),
        F.max("median_usd").alias("median_usd"),
    )


def salary_bands(clean_df: DataFrame, min_amounts: int = 5) -> DataFrame:
    """Compute p10 to p90 per country, category and level with at least ``min_amounts`` amounts."""
    return exact_quantiles(
        clean_df,
        BAND_GROUP_KEYS,
        AMOUNT_COLUMN,
        BAND_PERCENTILES,
        min_count=min_amounts,
    )


def salary_percentile_rank(clean_df: DataFrame) -> DataFrame:
    """Compute each record's percentile rank (``cume_dist``) within its country and globally.

    Ranks are computed on distinct amounts and joined back, which avoids sorting the records.
    """
    records = filter_non_null_amounts(clean_df).select(
        "row_id", "country", AMOUNT_COLUMN
    )
    counts = amount_counts(records)
    global_counts = counts.groupBy(AMOUNT_COLUMN).agg(F.sum("n_rows").alias("n_rows"))
    # The counts have at most one row per amount and country, so the join key is not skewed.
    ranks = join_evenly(
        _with_percentile_rank(counts, ["country"], "country_percentile"),
        _with_percentile_rank(global_counts, [], "world_percentile").drop("n_rows"),
        [AMOUNT_COLUMN],
    )
    return join_lookup(
        records, ranks, ["country", AMOUNT_COLUMN], frequency="n_rows"
    ).drop("n_rows")


def distribution_shift(clean_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` between consecutive years for each category."""
    keys = ["job_category", "work_year"]
    counts = checkpoint(
        explode_current_and_previous_year(filter_non_null_amounts(clean_df))
        .groupBy(*keys, AMOUNT_COLUMN)
        .agg(
            count_if("is_own").alias("own"), count_if(~col("is_own")).alias("previous")
        )
    )
    cdf_diff = expr("abs(own_at_most / own_total - previous_at_most / previous_total)")
    return (
        with_running_totals(counts, keys, AMOUNT_COLUMN, ["own", "previous"])
        .where("own_total > 0 AND previous_total > 0")
        .groupBy(
            *keys,
            col("own_total").alias("n"),
            col("previous_total").alias("n_previous"),
        )
        .agg(F.max(cdf_diff).alias("distance"))
    )


def _with_percentile_rank(
    counts: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    totals = with_running_totals(counts, keys, AMOUNT_COLUMN, ["n_rows"])
    return totals.selectExpr(
        *counts.columns, f"n_rows_at_most / n_rows_total AS {output_col}"
    )
