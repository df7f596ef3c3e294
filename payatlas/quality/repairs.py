"""Repair records instead of dropping them, with an audit log of every change.

The output directory contains::

    repaired/      the repaired records, a drop-in replacement for the raw input of any job
    changes/       ``row_id``, ``column_name``, ``old_value`` and ``new_value`` of each change
    quarantine/    the removed duplicates, unmodified, each with the ``kept_row_id`` of its burst
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    lower,
    nullif,
    struct,
    trim,
    upper,
    when,
)

from payatlas.concurrency import run_concurrently
from payatlas.functions.conditions import first_match
from payatlas.operators.bursts import flag_burst_candidates, mark_burst_duplicates
from payatlas.operators.joins import join_lookup, materialize_lookup
from payatlas.operators.rows import column_named
from payatlas.operators.sieves import bloom_filter_join
from payatlas.quality.suspects import MAX_BURST_GAP, with_usd_conversion_check
from payatlas.rules import COMPANY_SIZE_LABELS, EXPERIENCE_LABELS
from payatlas.schema import AMOUNT_COLUMN, ANSWER_TYPES, RESIDENCE_COLUMN
from payatlas.sources.tables import write_table
from payatlas.titles.spelling import find_spelling_variants
from payatlas.workspace import checkpoint_split

# Intermediate columns. Input columns with these names are temporarily renamed to avoid collisions.
_TEMP_COLUMNS = (
    "converted_usd",
    "status",
    "country_key",
    "known_country",
    "preferred_title",
)


def repair_salary_records(
    salaries: DataFrame,
    country_codes: DataFrame,
    exchange_rates: DataFrame,
    output_dir: str,
    max_gap: timedelta = MAX_BURST_GAP,
) -> DataFrame:
    """Write the three output tables and return the repaired records with their ``n_repairs``.

    Each burst of identical submissions is deduplicated to its first record. Titles are normalized
    to their most frequent spelling and codes to their canonical form. Missing or unconverted USD
    amounts are derived from the local-currency salary. All repairs are determined from the raw
    records, including duplicates. Incomplete records and outliers are retained.
    """
    salaries = salaries.drop("n_repairs")
    input_columns = [column_named(name) for name in salaries.columns]
    dedup_keys = list(ANSWER_TYPES)
    time_column = "submitted_at"
    title_corrections = find_spelling_variants(salaries).where(
        "job_title <> preferred_title"
    )
    flagged = flag_burst_candidates(
        salaries, dedup_keys, time_column, max_gap, "_close"
    )
    with_repairs = _with_repaired_values(
        flagged, title_corrections, country_codes, exchange_rates
    )

    new_values = {name: col(f"_new_{name}") for name in _build_repair_expressions()}
    n_repairs = sum(value.isNotNull().cast("int") for value in new_values.values())
    # Store duplicate candidates and changed records in separate files, so only one output has to
    # scan the remaining records.
    checkpointed = checkpoint_split(
        with_repairs.withColumn("_changed", n_repairs > 0), ["_close", "_changed"]
    )
    marked = mark_burst_duplicates(
        checkpointed,
        dedup_keys,
        time_column,
        "row_id",
        max_gap,
        "kept_row_id",
        "_close",
    )
    deduplicated = marked.where("kept_row_id IS NULL")

    repaired = deduplicated.withColumns(
        {name: coalesce(value, name) for name, value in new_values.items()}
    )
    changes = array_compact(
        array(*(_build_change_entry(name, value) for name, value in new_values.items()))
    )
    tables = {
        "repaired": repaired.select(*input_columns, n_repairs.alias("n_repairs")),
        "changes": deduplicated.where("_changed").select("row_id", inline(changes)),
        "quarantine": marked.where("kept_row_id IS NOT NULL").select(
            *input_columns, "kept_row_id"
        ),
    }
    write_tasks = {
        name: partial(write_table, df, output_dir, name) for name, df in tables.items()
    }
    return run_concurrently(salaries.sparkSession, write_tasks)["repaired"]


def _with_repaired_values(
    records: DataFrame,
    title_corrections: DataFrame,
    country_codes: DataFrame,
    exchange_rates: DataFrame,
) -> DataFrame:
    """Add ``_new_<column>`` for each repairable column, null where the value is unchanged."""
    country_lookup = country_codes.groupBy(lower("alpha_2").alias("country_key")).agg(
        F.min(upper("alpha_2")).alias("known_country")
    )
    temp_aliases = {name: f"_submitted_{name}" for name in _TEMP_COLUMNS}
    records = with_usd_conversion_check(
        records.withColumnsRenamed(temp_aliases), exchange_rates
    )
    records = records.withColumn("country_key", _code_lookup_key(RESIDENCE_COLUMN))
    records = join_lookup(records, country_lookup, ["country_key"], "left")
    title_lookup = materialize_lookup(title_corrections["job_title", "preferred_title"])
    records = bloom_filter_join(
        records, title_lookup, ["job_title"], "left", join_lookup
    )
    new_values = {
        f"_new_{name}": nullif(expr, col(name))
        for name, expr in _build_repair_expressions().items()
    }
    records = records.withColumns(new_values).drop(*_TEMP_COLUMNS)
    return records.withColumnsRenamed(
        {alias: name for name, alias in temp_aliases.items()}
    )


def _build_repair_expressions() -> dict[str, Column]:
    """Map each repairable column to an expression for its corrected value, null if unknown."""
    return {
        "experience_level": _normalize_code("experience_level", EXPERIENCE_LABELS),
        "job_title": col("preferred_title"),
        AMOUNT_COLUMN: _repaired_amount(),
        RESIDENCE_COLUMN: col("known_country"),
        "company_size": _normalize_code("company_size", COMPANY_SIZE_LABELS),
    }


def _repaired_amount() -> Column:
    """Return the converted salary where the USD amount is missing or was left unconverted."""
    is_unconverted = (
        f"status = 'mismatch' AND {AMOUNT_COLUMN} = salary AND salary_currency <> 'USD'"
    )
    needs_repair = F.expr(f"status = 'filled' OR ({is_unconverted})")
    converted = col("converted_usd")
    # Check the range explicitly: a cast alone would accept 2^63, one above the bigint maximum.
    in_bigint_range = (converted >= -(2.0**63)) & (converted < 2.0**63)
    return when(needs_repair & in_bigint_range, F.round(converted).cast("bigint"))


def _normalize_code(column: str, labels: Mapping[str, str]) -> Column:
    key = _code_lookup_key(column)
    return first_match(
        (code, key.isin(code.lower(), labels[code].lower())) for code in labels
    )


def _code_lookup_key(column: str) -> Column:
    return lower(trim(column))


def _build_change_entry(column: str, new_value: Column) -> Column:
    entry = struct(
        lit(column).alias("column_name"),
        col(column).cast("string").alias("old_value"),
        coalesce(new_value, column).cast("string").alias("new_value"),
    )
    return when(new_value.isNotNull(), entry)
