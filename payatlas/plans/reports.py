"""Report tables for the dashboard charts, computed from cleaned records.

``scope`` lists additional grouping columns; a separate report is computed for each group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, desc, desc_nulls_last, expr, isnotnull

from payatlas import rules
from payatlas.functions.labels import codes_to_labels
from payatlas.functions.numbers import format_amount
from payatlas.operators.facets import facet_filter_except
from payatlas.operators.ordering import SortOrder, page, top_k
from payatlas.operators.rows import search_rows
from payatlas.operators.summaries import count_by, histogram, with_share
from payatlas.plans.cleaning import clean_records, filter_complete_records
from payatlas.plans.countries import filter_known_countries
from payatlas.plans.selection import Selection
from payatlas.schema import AMOUNT_COLUMN

MEAN_COLUMN = "avg_salary_usd"
DEFAULT_TOP_K = 10
HISTOGRAM_BINS = 40


def compute_mean_by(
    clean: DataFrame, *keys: Column | str, weight: str | None = None
) -> DataFrame:
    """Compute the mean salary per group, or null if all of a group's amounts are null.

    ``weight`` names a column holding the number of records that each row represents.
    """
    weighted_mean_sql = f"sum(double({AMOUNT_COLUMN}) * `{weight}`) / sum(nvl2({AMOUNT_COLUMN}, `{weight}`, NULL))"
    return clean.groupBy(*keys).agg(
        (expr(weighted_mean_sql) if weight else avg(AMOUNT_COLUMN)).alias(MEAN_COLUMN)
    )


def mean_by_year(clean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the mean salary and its display text for each year in the data, oldest first."""
    means = compute_mean_by(clean, *scope, "work_year")
    return means.withColumn("avg_text", format_amount(col(MEAN_COLUMN))).orderBy(
        *scope, "work_year"
    )


def mean_by_experience(clean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the mean salary per experience code and add its label."""
    return _mean_by_code(clean, "experience_level", rules.EXPERIENCE_LABELS, scope)


def mean_by_company_size(clean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the mean salary per company size code and add its label."""
    return _mean_by_code(clean, "company_size", rules.COMPANY_SIZE_LABELS, scope)


def clean_for_map(
    salaries: DataFrame, selection: Selection, scope: Sequence[str] = ()
) -> DataFrame:
    """Clean the raw records for the world map, applying every filter except country."""
    records = filter_complete_records(salaries)
    return clean_records(
        facet_filter_except(records, selection.choices(), "country"), scope
    )


def mean_by_country(
    clean: DataFrame,
    country_codes: DataFrame,
    scope: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the mean salary per raw country value for the world map.

    Countries without an alpha-3 code are dropped.
    """
    means = filter_known_countries(
        compute_mean_by(clean, *scope, "country", weight=weight), country_codes
    )
    return means.select(*scope, "country", "iso_alpha", MEAN_COLUMN)


def count_by_work_mode(clean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the records per work mode as ``n``, sorted by count descending."""
    counts = count_by(
        clean.where("remote_ratio IS NOT NULL"), [*scope, "remote_ratio"], "n"
    )
    work_mode = codes_to_labels(col("remote_ratio"), rules.WORK_MODE_LABELS).alias(
        "work_mode"
    )
    return counts.select(*scope, work_mode, "n").orderBy(*scope, desc("n"), "work_mode")


def work_mode_shares(clean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each work mode's count and share of the records with a non-null ``remote_ratio``."""
    return with_share(count_by_work_mode(clean, scope), "n", scope)


def salary_histogram(clean: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute a salary histogram with about 40 equal-width bins."""
    return histogram(clean, AMOUNT_COLUMN, HISTOGRAM_BINS, scope)


def top_k_by_mean_salary(
    clean: DataFrame,
    item_column: str,
    k: int = DEFAULT_TOP_K,
    per: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the top ``k`` values of ``item_column`` by mean salary.

    Null means sort last, and ties are broken by ``item_column``.
    """
    means = compute_mean_by(clean, *per, item_column, weight=weight)
    ranked = top_k(means, [desc_nulls_last(MEAN_COLUMN), item_column], k, per)
    return ranked.select(*per, col("place").cast("int"), item_column, MEAN_COLUMN)


def top_categories(
    clean: DataFrame, k: int = DEFAULT_TOP_K, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` job categories by mean salary."""
    return top_k_by_mean_salary(clean, "job_category", k, per=scope)


def filter_by_category(clean: DataFrame, category: str) -> DataFrame:
    """Return the records in the given job category."""
    return clean.where(col("job_category") == category)


def top_titles(
    clean: DataFrame,
    category: str | None = None,
    k: int = DEFAULT_TOP_K,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` job titles by mean salary in one category or, by default, in each."""
    records = clean if category is None else filter_by_category(clean, category)
    return top_k_by_mean_salary(records, "job_title", k, per=[*scope, "job_category"])


def build_category_drilldown(
    clean: DataFrame, category: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build a category's drill-down: its top ``k`` job titles by mean salary, with display text."""
    ranking = top_k_by_mean_salary(filter_by_category(clean, category), "job_title", k)
    return ranking.withColumn("avg_text", format_amount(col(MEAN_COLUMN)))


def get_grid_page(
    clean: DataFrame,
    order_by: SortOrder,
    search: str | None = None,
    offset: int = 0,
    limit: int = 100,
) -> DataFrame:
    """Return one page of the data grid. Pages do not overlap if ``order_by`` has no ties."""
    return page(
        search_rows(clean, search) if search else clean, order_by, offset, limit
    )


def _mean_by_code(
    clean: DataFrame, code_column: str, labels: Mapping[str, str], scope: Sequence[str]
) -> DataFrame:
    # Map codes to labels after grouping so the code SE is not merged with a literal "Senior".
    means = compute_mean_by(clean.where(isnotnull(code_column)), *scope, code_column)
    return means.select(
        *scope,
        code_column,
        codes_to_labels(col(code_column), labels).alias("label"),
        MEAN_COLUMN,
    )
