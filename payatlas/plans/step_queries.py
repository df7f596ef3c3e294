"""Queries that run individual dashboard steps on a directory of input tables, for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from payatlas import rules
from payatlas.functions import labels, numbers
from payatlas.operators import facets, outliers, rows, summaries
from payatlas.plans import cleaning, countries, kpis, reports, selection
from payatlas.plans.inputs import (
    CORE_ROLES_SELECTION,
    load_clean_records,
    read_country_codes,
    read_salaries,
)
from payatlas.schema import AMOUNT_COLUMN
from payatlas.sources import csv_files
from payatlas.workspace import new_temp_path


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all cleaned records as CSV and read the files back."""
    clean_df = load_clean_records(spark, data_dir)
    path = new_temp_path(spark, "download")
    csv_files.write_csv(clean_df, path)
    return csv_files.read_export(spark, path, clean_df.schema)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with the residence column renamed to ``country``."""
    return cleaning.rename_residence_to_country(read_salaries(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-null year, salary, country and title."""
    return cleaning.filter_complete_records(read_salaries(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years, countries and titles of the complete records."""
    records = drop_incomplete(spark, data_dir)
    return facets.distinct_facet_values(records, ["work_year", "country", "job_title"])


def experience_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct experience codes of the complete records, with their labels."""
    return selection.build_experience_options(drop_incomplete(spark, data_dir))


def facet_filter_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the core roles selection, ignoring its country filter."""
    records = drop_incomplete(spark, data_dir)
    return facets.facet_filter_except(
        records, CORE_ROLES_SELECTION.choices(), "country"
    )


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR fences per country for the core roles selection."""
    records = cleaning.apply_selection(
        read_salaries(spark, data_dir), CORE_ROLES_SELECTION
    )
    return outliers.iqr_fences(records, ["country"], AMOUNT_COLUMN)


def iqr_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove IQR outliers per country, without yet excluding the known bad entries."""
    records = cleaning.apply_selection(read_salaries(spark, data_dir))
    return outliers.iqr_trim(records, ["country"], AMOUNT_COLUMN)


def union_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records the IQR trim retains, tagged as small group or within the fences."""
    records = cleaning.apply_selection(read_salaries(spark, data_dir))
    records_with_fences = outliers.with_fences(
        records, cleaning.compute_country_fences(records), ["country"]
    )
    pass_conditions = {
        "small_group": "fence_lo IS NULL",
        "within_fences": f"{AMOUNT_COLUMN} BETWEEN fence_lo AND fence_hi",
    }
    subsets = (
        records_with_fences.where(condition).withColumn("passed", lit(reason))
        for reason, condition in pass_conditions.items()
    )
    return rows.union_groups(*subsets).drop("fence_lo", "fence_hi")


def exclude_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records outside the excluded countries."""
    records = drop_incomplete(spark, data_dir)
    return rows.exclude_values(records, "country", rules.EXCLUDED_COUNTRIES)


def exclude_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records without the known bad entries."""
    return rows.exclude_matching(
        drop_incomplete(spark, data_dir), *rules.EXCLUDED_ENTRIES
    )


def classify_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a job category to each complete record."""
    records = cleaning.with_job_category(drop_incomplete(spark, data_dir))
    return records.select("row_id", "job_title", "job_category")


def category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records in the Data Science category."""
    return reports.filter_by_category(
        load_clean_records(spark, data_dir), "Data Science"
    )


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-paid titles in the Data Science category."""
    return reports.top_titles(load_clean_records(spark, data_dir), "Data Science")


def with_iso3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records with their ISO alpha-3 country code, or null if unmatched."""
    codes = read_country_codes(spark, data_dir)
    return countries.with_iso3(drop_incomplete(spark, data_dir), codes)


def known_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records whose country resolves to an ISO alpha-3 code."""
    codes = read_country_codes(spark, data_dir)
    return countries.filter_known_countries(drop_incomplete(spark, data_dir), codes)


def mean_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary by country for the world map, with all filter values selected."""
    return reports.mean_by_country(
        load_clean_records(spark, data_dir), read_country_codes(spark, data_dir)
    )


def kpi_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, minimum and maximum of the cleaned amounts."""
    return kpis.kpi_salary_stats(load_clean_records(spark, data_dir))


def kpi_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct countries, titles and categories in the cleaned records."""
    return kpis.compute_distinct_count_kpis(load_clean_records(spark, data_dir))


def work_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned records per work mode, in descending order of count."""
    return reports.count_by_work_mode(load_clean_records(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the cleaned amounts for the core roles, with about forty bins."""
    return summaries.histogram(
        load_clean_records(spark, data_dir, CORE_ROLES_SELECTION), AMOUNT_COLUMN
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's experience level, company size and work mode to display labels."""
    label_columns = (
        labels.codes_to_labels(col(column), mapping).alias(column)
        for column, mapping in rules.CODE_LABELS.items()
    )
    return read_salaries(spark, data_dir).select("row_id", *label_columns)


def unlabel_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's experience code, mapping any submitted label back to its code."""
    code = labels.labels_to_codes(col("experience_level"), rules.EXPERIENCE_LABELS)
    return read_salaries(spark, data_dir).select(
        "row_id", "experience_level", code.alias("code")
    )


def truncate_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uncleaned mean per country, truncated to whole dollars as on a KPI tile."""
    mean = numbers.truncate_or_zero(numbers.exact_mean(col(AMOUNT_COLUMN)))
    return (
        drop_incomplete(spark, data_dir).groupBy("country").agg(mean.alias("mean_usd"))
    )


def format_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uncleaned mean per title, formatted for display."""
    formatted_mean = numbers.format_amount(numbers.exact_mean(col(AMOUNT_COLUMN)))
    return (
        drop_incomplete(spark, data_dir)
        .groupBy("job_title")
        .agg(formatted_mean.alias("avg_text"))
    )
