"""Load and validate delivered CSV files, parsing each according to its own header.

These functions operate on a table of lines (see ``payatlas.sources.csv_lines``). Headers form
a lookup table with one row per file, so lines can be parsed and cast without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    size,
    when,
)

from payatlas.functions.conditions import all_not_null, any_of, first_match
from payatlas.functions.csv_fields import (
    FIELD_TYPES,
    narrowest_type,
    split_fields,
    parse_integer,
)
from payatlas.operators.joins import Lookup, join_lookup, materialize_lookup
from payatlas.rules import REQUIRED_FIELDS
from payatlas.schema import ANSWER_TYPES, RESIDENCE_COLUMN, to_loaded_types
from payatlas.sources.tables import write_table
from payatlas.workspace import checkpoint

# Columns loaded from each file, before and after renaming.
FILE_COLUMN_TYPES = {**ANSWER_TYPES, "remark": "string"}
LOADED_TYPES = to_loaded_types(FILE_COLUMN_TYPES)

# A file is rejected if its header is missing any of these columns.
REQUIRED_COLUMNS = (
    "employee_residence",
    "experience_level",
    "job_title",
    "salary",
    "salary_in_usd",
    "work_year",
)
# A file missing one of these still loads, but does not contribute to the report on that column.
OPTIONAL_COLUMNS = ("company_size", "remote_ratio")

NUMERIC_COLUMNS = [
    name for name, data_type in FILE_COLUMN_TYPES.items() if data_type != "string"
]


def parse_file_headers(lines: DataFrame) -> Lookup:
    """Build a lookup of each file's header, missing columns and column positions.

    ``n_lines`` counts the non-empty lines after the header.
    """
    column_names = split_fields(col("header_text"))
    headers = (
        extract_header_lines(lines)
        .withColumn("column_names", column_names)
        .withColumns(
            {
                "missing_required": _missing_columns(REQUIRED_COLUMNS),
                "missing_optional": _missing_columns(OPTIONAL_COLUMNS),
                **{
                    f"{name}_at": expr(
                        f"int(array_position(column_names, '{name}')) - 1"
                    )
                    for name in FILE_COLUMN_TYPES
                },
            }
        )
    )
    return materialize_lookup(headers)


def extract_header_lines(lines: DataFrame) -> DataFrame:
    """Return ``header_no``, ``header_text`` and ``n_lines`` per file, without sorting the lines."""
    first_line = min_by("line_text", "line_no")
    per_file = lines.groupBy(col("file_id").alias("file")).agg(
        # collect_set avoids the sort-based aggregation Spark otherwise uses for string aggregates.
        collect_set("file_id")[0].alias("file_id"),
        F.min("line_no").alias("header_no"),
        _strip_bom(first_line).alias("header_text"),
        (expr("count_if(line_text <> '')") - (first_line != "").cast("int")).alias(
            "n_lines"
        ),
    )
    return per_file.drop("file")


def get_rejected_files(headers: Lookup) -> DataFrame:
    """Return each rejected file with the required columns missing from its header."""
    return headers.table.where("missing_required <> ''").select(
        "file_id", "missing_required"
    )


def get_missing_optional_columns(headers: Lookup) -> list[str]:
    """Return the non-required columns that are missing from every loadable file."""
    optional_columns = [
        name for name in FILE_COLUMN_TYPES if name not in REQUIRED_COLUMNS
    ]
    file_counts = (
        headers.table.where("missing_required = ''")
        .selectExpr(
            *(f"count_if({name}_at >= 0) AS {name}" for name in optional_columns)
        )
        .first()
    )
    return [name for name in optional_columns if not file_counts[name]]


def load_records(
    lines: DataFrame, headers: Lookup | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Load complete, typed records with their ``file_id`` from files with all required columns.

    ``keep`` selects extra columns from the lines or headers, or the raw string ``fields`` array.
    """
    parsed = _parse_typed_lines(lines, headers or parse_file_headers(lines))
    # Header rows need no separate filter: their year is not numeric, so they count as incomplete.
    return parsed.where(_is_loadable()).select("file_id", *LOADED_TYPES, *keep)


def validate_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Return each non-empty data line with ``is_ragged``, ``has_bad_number`` and ``reason``.

    ``reason`` is the rejection reason, or null if the line can be loaded.
    """
    parsed = _parse_typed_lines(lines.where("line_text <> ''"), headers).where(
        "line_no > header_no"
    )
    parse_errors = {
        name: expr(f"{name} IS NULL AND {name}_text <> ''") for name in NUMERIC_COLUMNS
    }
    is_ragged = size("fields") != size("column_names")
    reasons = [
        ("missing_column", col("missing_required") != ""),
        (
            "bad_number",
            any_of(
                parse_errors[name] for name in parse_errors if name in REQUIRED_FIELDS
            ),
        ),
        ("ragged", is_ragged),
    ]
    return parsed.select(
        *lines.columns,
        is_ragged.alias("is_ragged"),
        any_of(parse_errors.values()).eqNullSafe(True).alias("has_bad_number"),
        when(~_is_loadable(), first_match(reasons, "incomplete")).alias("reason"),
    )


def validate_files(lines: DataFrame, output_folder: str) -> DataFrame:
    """Count valid and invalid lines per file, and write rejected lines to ``quarantine``.

    Output of ``read_lines`` must be passed through ``renumber_lines`` first.
    """
    headers = parse_file_headers(lines)
    invalid_lines = checkpoint(
        validate_lines(lines, headers).where(
            "is_ragged OR has_bad_number OR reason IS NOT NULL"
        )
    )
    rejected = invalid_lines.where("reason IS NOT NULL").select(
        *lines.columns, "reason"
    )
    write_table(rejected, output_folder, "quarantine")

    error_counts = invalid_lines.groupBy("file_id").agg(
        count_if("is_ragged").alias("n_ragged"),
        count_if("has_bad_number").alias("n_bad_number"),
        count("reason").alias("n_rejected"),
    )
    files = headers.table.select(
        "file_id", "missing_required", "missing_optional", "n_lines"
    )
    return (
        files.join(error_counts, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (n_rejected)", "n_lines - n_rejected AS n_loaded", "n_rejected"
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file and count its non-empty values."""
    headers = parse_file_headers(lines)
    line = col("line_text")
    values = (
        join_lookup(lines, headers, ["file_id"])
        .where(_strip_bom(line) != col("header_text"))
        .select("file_id", posexplode(split_fields(line)).alias("position", "value"))
        .where("value <> ''")
    )
    column_stats = values.groupBy("file_id", "position").agg(
        F.max(narrowest_type(col("value"))).alias("type_index"),
        count("*").alias("n_values"),
    )
    columns = headers.table.select(
        "file_id", posexplode("column_names").alias("position", "column_name")
    )
    inferred_type = get(lit(list(FIELD_TYPES)), "type_index")
    return columns.join(column_stats, ["file_id", "position"], "left").select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        "column_name",
        coalesce(inferred_type, lit("string")).alias("inferred_type"),
        coalesce("n_values", lit(0)).alias("n_values"),
    )


def _parse_typed_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Join lines to their headers and add each column's raw ``<name>_text`` and typed value."""
    # Splitting before the join keeps later filters from repeating the split for every column.
    split_lines = lines.withColumn("fields", split_fields(col("line_text")))
    raw_cols = {
        f"{name}_text": get("fields", f"{name}_at") for name in FILE_COLUMN_TYPES
    }
    typed_cols = {
        name: (
            parse_integer(col(f"{name}_text"), data_type)
            if name in NUMERIC_COLUMNS
            else expr(f"nullif({name}_text, '')")
        )
        for name, data_type in FILE_COLUMN_TYPES.items()
    }
    joined = join_lookup(split_lines, headers, ["file_id"])
    return (
        joined.withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumnRenamed(RESIDENCE_COLUMN, "country")
    )


def _is_loadable() -> Column:
    return (col("missing_required") == "") & all_not_null(REQUIRED_FIELDS)


def _missing_columns(columns: Sequence[str]) -> Column:
    return array_join(array_except(lit(list(columns)), "column_names"), ",")


def _strip_bom(line: Column) -> Column:
    return regexp_replace(line, r"\A\x{FEFF}", "")
