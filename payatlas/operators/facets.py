"""Faceted filtering: each facet is a column with a list of selected values."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from payatlas.functions.conditions import all_of

FacetSelections = Mapping[str, Collection[Any] | None]


def is_selected(value: Column, selected_values: Collection[Any] | None) -> Column:
    """Check whether ``value`` is selected. ``None`` matches all non-nulls; an empty list, nothing."""
    if selected_values is None:
        return value.isNotNull()
    return value.isin([v for v in selected_values if v is not None])


def matches_facets(selections: FacetSelections, ignore: str | None = None) -> Column:
    """Return a predicate for rows that match every facet except ``ignore``."""
    return all_of(
        is_selected(col(facet), values)
        for facet, values in selections.items()
        if facet != ignore
    )


def facet_filter(df: DataFrame, selections: FacetSelections) -> DataFrame:
    """Return the rows that match every facet."""
    return df.where(matches_facets(selections))


def facet_filter_except(
    df: DataFrame, selections: FacetSelections, ignore: str
) -> DataFrame:
    """Return the rows that match every facet except ``ignore``."""
    return df.where(matches_facets(selections, ignore))


def explode_facets(
    df: DataFrame, facets: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and facet: ``keep``, ``facet`` and a string ``facet_value``."""
    string_df = df.select(*keep, *(col(facet).cast("string") for facet in facets))
    return string_df.unpivot(list(keep), list(facets), "facet", "facet_value")


def distinct_facet_values(
    df: DataFrame, facets: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null values of every facet per group, in a single scan."""
    return (
        explode_facets(df, facets, group_cols)
        .where("facet_value IS NOT NULL")
        .distinct()
    )


def facet_counts(df: DataFrame, selections: FacetSelections) -> DataFrame:
    """Return each facet value's ``selected`` flag and count ``n`` of rows matching the other facets."""
    facet_structs = array(
        *(
            struct(
                lit(facet).alias("facet"),
                col(facet).cast("string").alias("facet_value"),
                is_selected(col(facet), values).alias("selected"),
                matches_facets(selections, ignore=facet).alias("passes_others"),
            )
            for facet, values in selections.items()
        )
    )
    return (
        df.select(inline(facet_structs))
        .where("facet_value IS NOT NULL")
        .groupBy("facet", "facet_value", "selected")
        .agg(count_if("passes_others").alias("n"))
    )
