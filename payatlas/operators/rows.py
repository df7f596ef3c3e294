"""Narrow transformations: rename, filter, search and union. None of them causes a shuffle."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from payatlas.functions.conditions import all_not_null, any_of, has_values


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns according to ``mapping``, ignoring those missing from ``df``."""
    return df.withColumnsRenamed(dict(mapping))


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in a required column. Unlike ``dropna``, this allows pushdown."""
    return df.where(all_not_null(required))


def exclude_values(df: DataFrame, column: str, values: Collection[Any]) -> DataFrame:
    """Drop rows where ``column`` is one of ``values``."""
    return df.where(~any_of(has_values({column: value}) for value in values))


def exclude_matching(df: DataFrame, *exclusions: Mapping[str, Any]) -> DataFrame:
    """Drop rows that match every column value in any of the given mappings."""
    return df.where(~any_of(has_values(exclusion) for exclusion in exclusions))


def search_rows(df: DataFrame, term: str) -> DataFrame:
    """Return rows where any column, cast to string, contains ``term`` (case-insensitive)."""
    lower_term = lower(lit(term))
    lower_columns = (lower(column_named(name).cast("string")) for name in df.columns)
    return df.where(any_of(column.contains(lower_term) for column in lower_columns))


def union_groups(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_by_name_with_nulls(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the result combines several aggregates over the same keys without a join.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def column_named(name: str) -> Column:
    """Return a column by its quoted name, since CSV headers may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")
