"""Helpers for loading common job inputs from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.plans.cleaning import clean_salaries
from payatlas.plans.selection import SELECT_ALL, Selection
from payatlas.sources.csv_lines import restore_files
from payatlas.sources.tables import read_table
from payatlas.workspace import new_temp_path

# Selection used by the predefined jobs that need one: core data roles in recent years.
CORE_ROLES_SELECTION = Selection(
    years=(2022, 2023, 2024),
    countries=("US", "GB", "IN", "NA", "DZ", "CD"),
    titles=("Data Scientist", "Data Engineer", "Data Analyst", "ML Engineer"),
    experience=("Entry", "Mid", "Senior"),
)


def read_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw salary records."""
    return read_table(spark, data_dir, "salaries")


def read_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of alpha-2 and alpha-3 country codes."""
    return read_table(spark, data_dir, "country_codes")


def load_clean_records(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Read the raw salaries and return the cleaned records for a selection."""
    return clean_salaries(read_salaries(spark, data_dir), selection)


def restore_delivery_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV lines as files in a new temporary directory and return its path."""
    output_dir = new_temp_path(spark, "deliveries")
    restore_files(read_table(spark, data_dir, "salary_csv_lines"), output_dir)
    return output_dir
