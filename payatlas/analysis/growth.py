"""Year-over-year growth and trend forecasts for cleaned salaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    when,
)

from payatlas.functions.numbers import safe_divide
from payatlas.plans.cleaning import filter_non_null_amounts, filter_positive_amounts
from payatlas.schema import AMOUNT_COLUMN

MARKET_KEYS = ("country", "job_category")


def explode_current_and_previous_year(df: DataFrame) -> DataFrame:
    """Emit each row twice: for its ``work_year`` (``is_own`` true) and the next year (false).

    This lets a single aggregation compare each year with the previous one.
    """
    exploded = df.withColumn("is_own", explode(lit([True, False])))
    return exploded.withColumn(
        "work_year", expr("IF(is_own, work_year, try_add(work_year, 1))")
    )


def year_over_year_growth(clean_df: DataFrame) -> DataFrame:
    """Compute each market's yearly mean, year-over-year growth factor and 3-year rolling mean."""
    yearly_totals = (
        filter_non_null_amounts(clean_df)
        .groupBy(*MARKET_KEYS, "work_year")
        .agg(
            count("*").alias("n"),
            F.sum(col(AMOUNT_COLUMN).cast("double")).alias("total"),
        )
    )
    window = Window.partitionBy(*MARKET_KEYS).orderBy(col("work_year").cast("bigint"))
    previous_year_window = window.rangeBetween(-1, -1)
    rolling_window = window.rangeBetween(-2, 0)
    mean = col("total") / col("n")
    return yearly_totals.select(
        *MARKET_KEYS,
        "work_year",
        "n",
        mean.alias("avg_salary_usd"),
        safe_divide(mean, F.max(mean).over(previous_year_window)).alias(
            "growth_factor"
        ),
        (F.sum("total").over(rolling_window) / F.sum("n").over(rolling_window)).alias(
            "avg_3y_usd"
        ),
    )


def like_for_like_growth(clean_df: DataFrame) -> DataFrame:
    """Compute each year's raw growth and its growth within the same country, title and level.

    The latter is a Laspeyres index: group means are weighted by the previous year's record counts.
    """
    current_amount = expr(f"IF(is_own, double({AMOUNT_COLUMN}), NULL)")
    previous_amount = expr(f"IF(is_own, NULL, double({AMOUNT_COLUMN}))")
    group_stats = (
        explode_current_and_previous_year(filter_positive_amounts(clean_df))
        .groupBy("work_year", "country", "job_title", "experience_level")
        .agg(
            count(current_amount).alias("n"),
            F.sum(current_amount).alias("total"),
            count(previous_amount).alias("previous_n"),
            F.sum(previous_amount).alias("previous_total"),
        )
    )
    mean = safe_divide(F.sum("total"), F.sum("n"))
    previous_mean = safe_divide(F.sum("previous_total"), F.sum("previous_n"))
    in_both_years = expr("n > 0 AND previous_n > 0")
    reweighted_total = F.sum(when(in_both_years, expr("previous_n * total / n")))
    base_total = F.sum(when(in_both_years, col("previous_total")))
    return (
        group_stats.groupBy("work_year")
        .agg(
            safe_divide(mean, previous_mean).alias("raw_factor"),
            count_if(in_both_years).alias("n_cells"),
            safe_divide(reweighted_total, base_total).alias("like_for_like_factor"),
        )
        .where("raw_factor IS NOT NULL")
    )


def salary_trend_forecast(
    clean_df: DataFrame, target_year: int, min_amounts: int = 10, min_years: int = 3
) -> DataFrame:
    """Fit a log-linear least-squares trend per market and forecast salary for ``target_year``."""
    log_amount = ln(AMOUNT_COLUMN)
    year_offset = col("work_year").cast("double") - target_year
    return (
        filter_positive_amounts(clean_df)
        .groupBy(*MARKET_KEYS)
        .agg(
            count("*").alias("n"),
            count_distinct("work_year").alias("n_years"),
            exp(regr_slope(log_amount, year_offset)).alias("yearly_factor"),
            exp(regr_intercept(log_amount, year_offset)).alias("forecast_usd"),
        )
        .where((col("n") >= min_amounts) & (col("n_years") >= min_years))
        .drop("n_years")
    )
