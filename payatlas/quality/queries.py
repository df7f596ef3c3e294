"""Entry points that run the data quality audits and repairs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.plans.inputs import read_country_codes, read_salaries
from payatlas.quality import cleaning_audit, profiles, repairs, suspects
from payatlas.schema import AMOUNT_COLUMN
from payatlas.sources.tables import read_table, write_table
from payatlas.workspace import new_temp_path


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that cleaning rejects and return each with its rejection reason."""
    rejected = cleaning_audit.get_rejected_records(read_salaries(spark, data_dir))
    quarantined = write_table(rejected, new_temp_path(spark, "cleaning"), "quarantine")
    return quarantined.select("row_id", "country", AMOUNT_COLUMN, "reason", "fence")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country row counts after each stage, and the mean before and after cleaning."""
    return cleaning_audit.build_cleaning_funnel(read_salaries(spark, data_dir))


def fence_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline salary statistics for a range of IQR multipliers."""
    return cleaning_audit.fence_sensitivity(read_salaries(spark, data_dir))


def trim_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the IQR trim until convergence to reveal the outliers that a single pass misses."""
    return cleaning_audit.trim_until_stable(read_salaries(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw answer column: null, distinct and unknown-code counts, and the mode."""
    return profiles.column_profile(read_salaries(spark, data_dir))


def resolve_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each residence to its ISO alpha-3 code, showing which records the map omits."""
    codes = read_country_codes(spark, data_dir)
    return profiles.resolve_country_codes(read_salaries(spark, data_dir), codes)


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of duplicate submissions, which the reports count multiple times."""
    return suspects.find_duplicate_submissions(read_salaries(spark, data_dir))


def amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exclusion candidates: amounts that account for at least 10% of a country's records."""
    return suspects.find_amount_spikes(read_salaries(spark, data_dir))


def peer_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are outliers within the same country, year, level and title."""
    return suspects.find_peer_group_outliers(read_salaries(spark, data_dir))


def usd_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each USD amount against the local-currency salary and derive the missing ones."""
    rates = read_table(spark, data_dir, "exchange_rates")
    return suspects.usd_conversion_audit(read_salaries(spark, data_dir), rates)


def repair_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate submissions, normalize titles and codes, repair amounts, and log each change."""
    salaries = read_salaries(spark, data_dir)
    codes = read_country_codes(spark, data_dir)
    rates = read_table(spark, data_dir, "exchange_rates")
    return repairs.repair_salary_records(
        salaries, codes, rates, new_temp_path(spark, "repair")
    )
