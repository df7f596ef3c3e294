"""Streaming job entry points, backfilled by replaying the input tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.plans.inputs import read_country_codes, read_salaries
from payatlas.streaming.intake import DistinctSubmissions, OutlierAlerts, SalaryIngest
from payatlas.streaming.revision_totals import RevisionTotals
from payatlas.streaming.sources import replay_table
from payatlas.streaming.summaries import (
    FacetOptions,
    RollingIntake,
    RunningMeans,
    WorldMap,
)
from payatlas.workspace import new_temp_path


def stream_salary_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append complete submissions, enriched with category and country code; quarantine the rest."""
    job = SalaryIngest(
        spark, new_temp_path(spark, "stream"), read_country_codes(spark, data_dir)
    )
    return job.catch_up(replay_table(spark, data_dir, "salaries"))


def stream_distinct_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate submissions with identical answers within each day."""
    job = DistinctSubmissions(spark, new_temp_path(spark, "stream"))
    return job.catch_up(replay_table(spark, data_dir, "salaries"))


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on post-2023 salaries outside their country's outlier bounds computed through 2023."""
    job = OutlierAlerts(spark, new_temp_path(spark, "stream"), last_history_year=2023)
    job.initialise(read_salaries(spark, data_dir))
    return job.catch_up(replay_table(spark, data_dir, "salaries"))


def stream_running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts and salary statistics per country, year and experience level."""
    job = RunningMeans(spark, new_temp_path(spark, "stream"))
    return job.catch_up(replay_table(spark, data_dir, "salaries"))


def stream_facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the filter options with their first-seen and last-seen timestamps."""
    job = FacetOptions(spark, new_temp_path(spark, "stream"))
    return job.catch_up(replay_table(spark, data_dir, "salaries"))


def stream_rolling_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track submission volume and completeness per country and four-week sliding window."""
    job = RollingIntake(spark, new_temp_path(spark, "stream"))
    return job.catch_up(replay_table(spark, data_dir, "salaries"))


def stream_world_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact world map aggregates even as each batch shifts the outlier bounds."""
    job = WorldMap(
        spark, new_temp_path(spark, "stream"), read_country_codes(spark, data_dir)
    )
    return job.catch_up(replay_table(spark, data_dir, "salaries"))


def stream_revision_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain salary aggregates per year and category from a stream of upserts and deletes."""
    job = RevisionTotals(spark, new_temp_path(spark, "stream"))
    job.initialise(read_salaries(spark, data_dir))
    return job.catch_up(replay_table(spark, data_dir, "salary_revisions"))
