"""ISO alpha-3 country codes, as required by mapping libraries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from payatlas.literals import create_literal_df
from payatlas.schema import TABLE_SCHEMAS


def get_iso_country_codes(spark: SparkSession) -> DataFrame:
    """Return the JVM's ISO 3166-1 codes, for users without their own lookup table."""
    locale = spark._jvm.java.util.Locale
    pairs = [
        (code, locale("", code).getISO3Country()) for code in locale.getISOCountries()
    ]
    return create_literal_df(spark, pairs, TABLE_SCHEMAS["country_codes"])


def with_iso3(
    df: DataFrame, country_codes: DataFrame, column: str = "country"
) -> DataFrame:
    """Add ``iso_alpha``, null for unknown codes. Matching ignores case but not whitespace."""
    return _join_country_codes(df, country_codes, column, "left")


def filter_known_countries(
    df: DataFrame, country_codes: DataFrame, column: str = "country"
) -> DataFrame:
    """Keep rows with a known country code and add its alpha-3 code as ``iso_alpha``."""
    return _join_country_codes(df, country_codes, column, "inner")


def _join_country_codes(
    df: DataFrame, country_codes: DataFrame, column: str, how: str
) -> DataFrame:
    # The planner knows the size of the code table and broadcasts it without a hint.
    codes = country_codes.selectExpr("alpha_2 AS _alpha_2", "alpha_3 AS iso_alpha")
    return df.join(codes, upper(column) == col("_alpha_2"), how).drop("_alpha_2")
