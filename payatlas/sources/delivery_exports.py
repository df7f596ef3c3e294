"""CSV exports that preserve each delivery's own columns.

Spark's CSV writer uses one header for all files. This module builds lines with column expressions
and writes them as text, so one job handles any number of schemas. An export has about one
``file_id=<id>/part=<n>`` partition per million lines, each holding a single file with a header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    asc_nulls_first,
    ceil,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    sequence,
    transform,
    when,
    xxhash64,
)

from payatlas.functions.conditions import first_match
from payatlas.functions.csv_fields import join_fields, split_fields
from payatlas.operators.joins import Lookup, join_lookup
from payatlas.operators.rows import union_by_name_with_nulls
from payatlas.operators.summaries import count_by
from payatlas.schema import RESIDENCE_COLUMN
from payatlas.sources.csv_files import ROWS_PER_FILE
from payatlas.sources.deliveries import (
    LOADED_TYPES,
    NUMERIC_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    load_records,
)

_EXPORTED_FILE = r"/file_id=(-?[0-9]+)/part=[0-9]+/[^/]+$"
_CATEGORY = "job_category"
# Source columns are not exported if they are unnamed or collide with an output column.
_DROPPED = ("", "country", _CATEGORY)
_NOT_EXTRA = (*_DROPPED, *REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)


def load_for_export(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Load records like ``load_records``, adding ``line_no``, export ``part`` and ``csv_line``.

    ``csv_line`` preserves the source column order and keeps the first of any duplicate columns.
    Numeric columns use their parsed values; all other columns keep their original text.
    """

    def format_field(position: Column) -> Column:
        name = get("column_names", position)
        numeric_cases = (
            (col(column).cast("string"), name == column) for column in NUMERIC_COLUMNS
        )
        return first_match(numeric_cases, get("fields", position))

    records = load_records(
        lines, headers, keep=("line_no", "fields", "column_names", "n_lines")
    )
    return records.select(
        "file_id",
        *LOADED_TYPES,
        "line_no",
        pmod(xxhash64("line_no"), _num_export_parts()).alias("part"),
        join_fields(transform(_exported_positions(), format_field)).alias("csv_line"),
    )


def export_deliveries(clean: DataFrame, headers: Lookup, path: str) -> None:
    """Write cleaned records from ``load_for_export``, overwriting any previous export.

    ``job_category`` is the last column. A loadable file with no cleaned records gets only a header.
    """

    def get_output_name(position: Column) -> Column:
        source_name = get("column_names", position)
        return when(source_name == RESIDENCE_COLUMN, "country").otherwise(source_name)

    output_names = array_append(
        transform(_exported_positions(), get_output_name), _CATEGORY
    )
    header_lines = headers.table.where("missing_required = ''").select(
        "file_id",
        explode(sequence(lit(0), _num_export_parts() - 1)).alias("part"),
        join_fields(output_names).alias("value"),
    )
    line = concat_ws(",", "csv_line", join_fields(array(_CATEGORY)))
    data_lines = clean.select("file_id", "part", line.alias("value"), "line_no")
    (
        union_by_name_with_nulls(header_lines, data_lines)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("file_id", "part")
        .text(path, lineSep="\n")
    )


def count_extra_values(spark: SparkSession, path: str) -> DataFrame:
    """Count exported records as ``n`` per file, extra ``column_name`` and non-empty ``value``."""
    file_id = regexp_extract("_metadata.file_path", _EXPORTED_FILE, 1).cast("bigint")
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = raw_lines.withColumn("file_id", file_id)
    # Only header lines end with the category column's name; data lines end with its value.
    is_header = col("value").endswith(f",{_CATEGORY}")
    fields = split_fields(col("value"))
    extra_columns = (
        lines.where(is_header)
        .select("file_id", posexplode(fields).alias("position", "column_name"))
        .where(~col("column_name").isin(*_NOT_EXTRA))
        .distinct()
    )
    records = lines.where(~is_header).select("file_id", fields.alias("fields"))
    extra_values = join_lookup(records, extra_columns, ["file_id"]).select(
        "file_id", "column_name", get("fields", "position").alias("value")
    )
    return count_by(extra_values.where("value <> ''"), extra_values.columns, "n")


def _exported_positions() -> Column:
    names = array_except("column_names", lit(list(_DROPPED)))
    return transform(
        names, lambda name: array_position("column_names", name).cast("int") - 1
    )


def _num_export_parts() -> Column:
    return greatest(ceil(col("n_lines") / ROWS_PER_FILE), lit(1))
