"""Batch reports for all saved selections, each cleaned with its own IQR fences.

The records are scanned once and pre-aggregated into counts. Selections with the same four filter
lists share a ``filter_id``, so they are matched and cleaned once and the results are joined back
to each selection.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
)

from payatlas.functions.conditions import first_match
from payatlas.functions.labels import labels_to_codes
from payatlas.operators.joins import join_lookup
from payatlas.plans.cleaning import (
    apply_selection,
    aggregate_record_counts,
    trim_and_exclude,
)
from payatlas.plans.kpis import compute_headline_kpis
from payatlas.plans.reports import top_k_by_mean_salary, mean_by_country
from payatlas.rules import EXPERIENCE_LABELS
from payatlas.schema import AMOUNT_COLUMN
from payatlas.workspace import checkpoint, checkpoint_as_table

# Maps each record column to the list column that filters it, most selective first.
_FACET_LIST_COLUMNS = {
    "job_title": "job_titles",
    "country": "countries",
    "work_year": "work_years",
    "experience_level": "levels",
}
_SCOPE, _WEIGHT = ("filter_id",), "n_records"


def selection_kpis(salaries: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and the seven headline KPIs per selection; zeros if nothing matches."""
    selections = with_filter_id(selections)
    filter_ids = _get_distinct_filters(selections).select(*_SCOPE)
    kpis = compute_headline_kpis(
        _clean_per_filter(salaries, selections), filter_ids, weight=_WEIGHT
    )
    return _expand_to_selections(kpis, selections)


def selection_maps(
    salaries: DataFrame, selections: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Compute the mean salary by country for each selection, ignoring its country filter."""
    worldwide = with_filter_id(
        selections.withColumn("countries", expr("NULL::array<string>"))
    )
    country_means = mean_by_country(
        _clean_per_filter(salaries, worldwide), country_codes, _SCOPE, _WEIGHT
    )
    return _expand_to_selections(country_means, worldwide)


def selection_rankings(salaries: DataFrame, selections: DataFrame) -> DataFrame:
    """Rank each selection's best-paid categories, or the titles within its ``drill_category``."""
    selections = with_filter_id(selections)
    ranking_keys = [*_SCOPE, "drill_category"]
    items = _clean_per_filter(salaries, selections).selectExpr(
        "*",
        "stack(2, NULL, job_category, job_category, job_title) AS (drill_category, item)",
    )
    requested_items = join_lookup(
        items, selections.select(ranking_keys).distinct(), ranking_keys, "semi"
    )
    rankings = top_k_by_mean_salary(
        requested_items, "item", per=ranking_keys, weight=_WEIGHT
    )
    return _expand_to_selections(rankings, selections, "drill_category")


def with_filter_id(selections: DataFrame) -> DataFrame:
    """Normalize the filter lists and add ``filter_id``, the lowest id among identical filters."""
    levels = transform(
        "experience_labels", lambda label: labels_to_codes(label, EXPERIENCE_LABELS)
    )
    list_exprs = {
        name: sort_array(array_distinct(array_compact(name)))
        for name in _FACET_LIST_COLUMNS.values()
    }
    normalized = selections.withColumn("levels", levels).withColumns(list_exprs)
    hashed = normalized.withColumn("lists", sha2(to_json(struct(*list_exprs)), 256))
    filter_ids = hashed.groupBy("lists").agg(F.min("selection_id").alias("filter_id"))
    return checkpoint(join_lookup(hashed, filter_ids, ["lists"]))


def match_filters(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Return each row once per filter it matches, with that filter's ``filter_id``.

    To avoid a cross join, each filter is indexed by the values of its most selective list, and
    each row is joined to that index on its four facet values. The single filter with no lists, if
    present, matches all rows without a join.
    """
    index_facet = first_match(
        (column, isnotnull(name)) for column, name in _FACET_LIST_COLUMNS.items()
    )
    index_values = coalesce(
        *(col(name).cast("array<string>") for name in _FACET_LIST_COLUMNS.values())
    )
    filter_index = filters.withColumn("value", explode(index_values)).select(
        concat_ws(" ", index_facet, "value").alias("anchor"),
        *(*_SCOPE, "work_years", "levels"),
        isnull("countries").alias("any_country"),
    )
    join_keys = array(
        *(concat_ws(" ", lit(column), column) for column in _FACET_LIST_COLUMNS)
    )
    candidates = (
        join_lookup(
            df.withColumn("anchor", explode(join_keys)), filter_index, ["anchor"]
        )
        .where("work_years IS NULL OR array_contains(work_years, work_year)")
        .where("levels IS NULL OR array_contains(levels, experience_level)")
    )
    filter_countries = filters.selectExpr(
        *_SCOPE, "explode(countries) AS country", "TRUE AS is_listed"
    )
    matches = (
        join_lookup(candidates, filter_countries, [*_SCOPE, "country"], "left")
        .where("any_country OR is_listed")
        .select(*df.columns, *_SCOPE)
    )
    match_all_filter = filters.where(index_facet.isNull()).select(*_SCOPE).first()
    if match_all_filter is None:
        return matches
    return matches.union(df.withColumn("filter_id", lit(match_all_filter.filter_id)))


def _get_distinct_filters(selections: DataFrame) -> DataFrame:
    return selections.where("selection_id = filter_id")


def _clean_per_filter(salaries: DataFrame, selections: DataFrame) -> DataFrame:
    counts = aggregate_record_counts(
        apply_selection(salaries), "work_year", "experience_level"
    )
    matches = match_filters(counts, _get_distinct_filters(selections))
    projected = matches.select(
        *_SCOPE, "country", "job_title", "job_category", AMOUNT_COLUMN, _WEIGHT
    )
    return trim_and_exclude(checkpoint_as_table(projected), _SCOPE, _WEIGHT)


def _expand_to_selections(
    report: DataFrame, selections: DataFrame, *extra_keys: str
) -> DataFrame:
    join_keys = [*_SCOPE, *extra_keys]
    return join_lookup(
        selections.select("selection_id", *join_keys), report, join_keys
    ).drop(*join_keys)
