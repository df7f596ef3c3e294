"""Salary analysis queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.analysis import bootstrap, distributions, gaps, growth, previews
from payatlas.plans.cleaning import filter_complete_records, apply_selection
from payatlas.plans.inputs import load_clean_records, read_salaries
from payatlas.schema import AMOUNT_COLUMN
from payatlas.sources.tables import write_table
from payatlas.workspace import new_temp_path


def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write count, mean and median by year, country, level and category, with all subtotals."""
    cube = distributions.salary_cube(load_clean_records(spark, data_dir))
    return write_table(cube, new_temp_path(spark, "analysis"), "cube")


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary bands (10th to 90th percentile) per country, category and level."""
    return distributions.salary_bands(load_clean_records(spark, data_dir))


def salary_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned salary's percentile rank within its country and globally."""
    return distributions.salary_percentile_rank(load_clean_records(spark, data_dir))


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year shift in each category's salary distribution."""
    return distributions.distribution_shift(load_clean_records(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean salary, growth and 3-year rolling mean per country and category."""
    return growth.year_over_year_growth(load_clean_records(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw salary growth with like-for-like growth, which controls for the job mix."""
    return growth.like_for_like_growth(load_clean_records(spark, data_dir))


def salary_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the salary trend of each country and category to 2026."""
    return growth.salary_trend_forecast(load_clean_records(spark, data_dir), 2026)


def experience_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean salary by experience level and compute the senior premium."""
    return gaps.experience_pivot(load_clean_records(spark, data_dir))


def remote_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hybrid and remote pay relative to comparable on-site jobs."""
    return gaps.remote_pay_gap(load_clean_records(spark, data_dir))


def approx_country_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's quartiles and outlier fences in a single scan."""
    return previews.approx_country_fences(
        apply_selection(read_salaries(spark, data_dir))
    )


def approx_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per country and year, then roll them up into medians and title counts."""
    sketches = previews.build_kpi_sketches(load_clean_records(spark, data_dir))
    return previews.rollup_kpi_sketches(
        write_table(sketches, new_temp_path(spark, "analysis"), "sketches")
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that account for at least 0.5% of the records, with estimated counts."""
    return previews.approx_frequent_titles(
        filter_complete_records(read_salaries(spark, data_dir))
    )


def stratified_preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 100 cleaned records per country."""
    sample = previews.stratified_sample(load_clean_records(spark, data_dir))
    return sample.select(
        "row_id", "country", "work_year", "job_title", AMOUNT_COLUMN, "weight"
    )


def bootstrap_median_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's median salary with a 95% bootstrap confidence interval."""
    return bootstrap.bootstrap_median_intervals(load_clean_records(spark, data_dir))
