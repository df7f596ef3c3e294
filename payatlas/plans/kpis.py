"""The dashboard's seven headline KPIs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    explode,
    grouping,
    lit,
    when,
)

from payatlas.functions.numbers import exact_sum, format_amount, truncate_or_zero
from payatlas.literals import create_literal_df
from payatlas.operators.quantiles import exact_quantiles
from payatlas.operators.rows import union_by_name_with_nulls
from payatlas.plans.cleaning import (
    apply_selection,
    aggregate_record_counts,
    trim_and_exclude,
    filter_non_null_amounts,
)
from payatlas.schema import AMOUNT_COLUMN
from payatlas.workspace import checkpoint

AMOUNT_KPIS = ("mean_usd", "median_usd", "min_usd", "max_usd")
DISTINCT_COUNT_KPIS = {
    "n_countries": "country",
    "n_titles": "job_title",
    "n_categories": "job_category",
}
KPI_NAMES = (*AMOUNT_KPIS, *DISTINCT_COUNT_KPIS)


def compute_headline_kpis(
    clean: DataFrame,
    scopes: DataFrame | None = None,
    distinct: Mapping[str, str] = DISTINCT_COUNT_KPIS,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_rows`` and the seven KPIs exactly, truncating toward zero and defaulting to 0.

    Returns a single row, or one per row of ``scopes``, whose columns must also exist in ``clean``.
    The records are scanned once to count the frequency of each amount and of each value in the
    ``distinct`` columns. ``weight`` names a column holding the number of records that each row
    represents.
    """
    scope_columns = [] if scopes is None else scopes.columns
    value_columns = [AMOUNT_COLUMN, *distinct.values()]
    grouped = clean.groupingSets(
        [[*scope_columns, column] for column in value_columns],
        *scope_columns,
        *value_columns
    )
    n_rows = when(grouping(AMOUNT_COLUMN) == 0, F.sum(weight) if weight else count("*"))
    frequencies = checkpoint(grouped.agg(n_rows.alias("n_rows")))
    medians = exact_quantiles(
        filter_non_null_amounts(frequencies),
        scope_columns,
        AMOUNT_COLUMN,
        {"median": 0.5},
        "n_rows",
        as_decimal=True,
    )

    combined_df = union_by_name_with_nulls(frequencies, medians)
    if scopes is not None:
        combined_df = union_by_name_with_nulls(combined_df, scopes)
    total_amount = exact_sum(AMOUNT_COLUMN, "n_rows")
    agg_exprs = {
        "n_rows": F.sum("n_rows"),
        "mean_usd": call_function("div", total_amount, F.max("n")),
        "median_usd": F.max("median"),
        "min_usd": F.min(AMOUNT_COLUMN),
        "max_usd": F.max(AMOUNT_COLUMN),
        **{name: count(column) for name, column in distinct.items()},
    }
    return combined_df.groupBy(*scope_columns).agg(
        *(truncate_or_zero(expr).alias(name) for name, expr in agg_exprs.items())
    )


def headline_kpis(clean: DataFrame, scopes: DataFrame | None = None) -> DataFrame:
    """Return the seven KPIs, followed by the four amount KPIs formatted for display."""
    text_columns = {
        name.replace("_usd", "_text"): format_amount(col(name)) for name in AMOUNT_KPIS
    }
    return compute_headline_kpis(clean, scopes).drop("n_rows").withColumns(text_columns)


def kpi_salary_stats(clean: DataFrame) -> DataFrame:
    """Compute only the mean, median, minimum and maximum salary."""
    return compute_headline_kpis(clean, distinct={}).select(*AMOUNT_KPIS)


def compute_distinct_count_kpis(clean: DataFrame) -> DataFrame:
    """Count the distinct countries, job titles and job categories."""
    return clean.agg(
        *(
            count_distinct(column).alias(name)
            for name, column in DISTINCT_COUNT_KPIS.items()
        )
    )


def compute_year_end_kpis(salaries: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the KPIs as of each year end, using only the records submitted by then.

    Outlier fences are computed separately for each as-of year. The records are scanned once, and
    only their pre-aggregated counts are replicated per year.
    """
    years = sorted(set(years))
    records = apply_selection(salaries).withColumn(
        "submitted_in", F.year("submitted_at")
    )
    as_of_counts = (
        aggregate_record_counts(records, "submitted_in")
        .withColumn("as_of_year", explode(lit(years).cast("array<int>")))
        .where("submitted_in <= as_of_year")
    )
    clean = trim_and_exclude(as_of_counts, ["as_of_year"], "n_records")
    years_df = create_literal_df(
        salaries.sparkSession, [(year,) for year in years], "as_of_year int"
    )
    return compute_headline_kpis(clean, years_df, weight="n_records")
