"""Data profiling of the raw columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, nvl2, struct, when

from payatlas.functions.conditions import first_match
from payatlas.literals import create_literal_df
from payatlas.operators.facets import explode_facets
from payatlas.operators.rows import union_by_name_with_nulls
from payatlas.operators.summaries import count_by, with_share
from payatlas.plans.cleaning import rename_residence_to_country
from payatlas.plans.countries import with_iso3
from payatlas.rules import CODE_LABELS
from payatlas.schema import ANSWER_TYPES


def column_profile(salaries: DataFrame) -> DataFrame:
    """Profile each answer column: null, distinct and unknown-code counts, and the mode."""
    column_names = list(ANSWER_TYPES)
    column = col("facet")
    value = col("facet_value")
    n = col("n")
    frequencies = union_by_name_with_nulls(
        count_by(explode_facets(salaries, column_names), [column, value], "n"),
        create_literal_df(
            salaries.sparkSession,
            [(name, 0) for name in column_names],
            "facet string, n long",
        ),
    )
    is_unknown = first_match(
        (
            value.isNotNull() & ~value.isin([str(code) for code in labels]),
            column == name,
        )
        for name, labels in CODE_LABELS.items()
    )
    frequency_sort_key = when(value.isNotNull(), struct(-n, value))
    return frequencies.groupBy(column.alias("column_name")).agg(
        F.sum(when(value.isNull(), n)).alias("n_null"),
        count(value).alias("n_distinct"),
        min_by(value, frequency_sort_key).alias("top_value"),
        F.max(nvl2(value, n, lit(0))).alias("top_count"),
        F.sum(is_unknown.cast("int") * n).alias("n_unknown"),
    )


def resolve_country_codes(salaries: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return each raw residence value with its ISO alpha-3 code, record count and share."""
    counts = count_by(
        rename_residence_to_country(salaries).where("country IS NOT NULL"), ["country"]
    )
    resolved = with_iso3(with_share(counts, "n_rows"), country_codes)
    return resolved.select("country", "iso_alpha", "n_rows", "share")
