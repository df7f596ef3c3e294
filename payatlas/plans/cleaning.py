"""Cleaning pipeline that turns raw submissions into the records used by the reports.

Step order matters. Outlier fences are computed from the selected records, so they differ per
selection. Known invalid entries still contribute to the fences and are dropped only afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from payatlas import rules
from payatlas.functions.text import classify_keywords
from payatlas.operators.facets import facet_filter
from payatlas.operators.outliers import iqr_fences, iqr_trim, with_fences, within_fences
from payatlas.operators.rows import (
    drop_incomplete,
    exclude_matching,
    exclude_values,
    rename_columns,
)
from payatlas.operators.summaries import count_by
from payatlas.plans.selection import SELECT_ALL, Selection
from payatlas.schema import AMOUNT_COLUMN, RESIDENCE_COLUMN
from payatlas.workspace import checkpoint, checkpoint_as_table


def rename_residence_to_country(salaries: DataFrame) -> DataFrame:
    """Rename the residence column to ``country``, the name used by all reports."""
    return rename_columns(salaries, {RESIDENCE_COLUMN: "country"})


def filter_complete_records(salaries: DataFrame) -> DataFrame:
    """Keep records with a non-null year, salary, country and job title."""
    return drop_incomplete(rename_residence_to_country(salaries), rules.REQUIRED_FIELDS)


def apply_selection(
    salaries: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Keep complete records that match the filters. A null experience level never matches."""
    return facet_filter(filter_complete_records(salaries), selection.choices())


def amount_counts(records: DataFrame) -> DataFrame:
    """Checkpoint ``n_rows`` per country and amount as a compact input for outlier trimming."""
    return checkpoint(count_by(records, ["country", AMOUNT_COLUMN]))


def aggregate_record_counts(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Checkpoint ``n_records`` per country, title, amount and ``extra_keys``, with job category."""
    counts = count_by(
        records, ["country", "job_title", AMOUNT_COLUMN, *extra_keys], "n_records"
    )
    return checkpoint_as_table(with_job_category(counts))


def compute_country_fences(records: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute exact quartiles and outlier fences per country."""
    return iqr_fences(records, ["country"], AMOUNT_COLUMN, weight=weight)


def drop_excluded_records(records: DataFrame) -> DataFrame:
    """Drop the countries and individual entries that are known to be invalid."""
    allowed = exclude_values(records, "country", rules.EXCLUDED_COUNTRIES)
    return exclude_matching(allowed, *rules.EXCLUDED_ENTRIES)


def trim_and_exclude(
    records: DataFrame, scope: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Trim outliers per country in a single pass, then drop known invalid records.

    ``scope`` lists additional grouping columns; fences are computed separately for each group.
    """
    return drop_excluded_records(
        iqr_trim(records, [*scope, "country"], AMOUNT_COLUMN, weight=weight)
    )


def with_job_category(df: DataFrame) -> DataFrame:
    """Add ``job_category`` by applying the keyword rules to ``job_title``."""
    title = col("job_title")
    category = classify_keywords(title, rules.CATEGORY_KEYWORDS, rules.DEFAULT_CATEGORY)
    return df.withColumn("job_category", category)


def clean_records(selected: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Trim outliers, apply exclusions and categorise records that have already been selected."""
    return with_job_category(trim_and_exclude(selected, scope))


def clean_with_fences(selected: DataFrame, fences: DataFrame) -> DataFrame:
    """Like ``clean_records``, but with precomputed per-country fences."""
    inliers = with_fences(selected, fences, ["country"]).where(
        within_fences(AMOUNT_COLUMN)
    )
    return with_job_category(
        drop_excluded_records(inliers.drop("fence_lo", "fence_hi"))
    )


def clean_salaries(salaries: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return the cleaned records for a selection, with all input columns plus ``job_category``."""
    return clean_records(apply_selection(salaries, selection))


def filter_non_null_amounts(records: DataFrame) -> DataFrame:
    """Keep records with a non-null USD amount."""
    return records.where(isnotnull(AMOUNT_COLUMN))


def filter_positive_amounts(records: DataFrame) -> DataFrame:
    """Keep records with a positive amount, as required for ratios and logarithms."""
    return records.where(col(AMOUNT_COLUMN) > 0)
