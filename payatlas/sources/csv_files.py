"""Read and write CSV files that share a single schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

# Standard CSV with a header row and quotes escaped by doubling. Timestamps keep microseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd[ ]['T']HH:mm[:ss][.SSSSSS]"

# Limit file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read CSV files with a header. If ``schema`` is omitted, infer it in an extra pass.

    Timestamps without a time zone become ``timestamp_ntz``; those with one remain strings. Quoted
    fields may contain newlines. If none do, pass ``multiLine=False`` to make files splittable.
    """
    defaults = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "timestampNTZFormat": _TIMESTAMP_NTZ_FORMAT,
    }
    read_options = {**defaults, **options}
    if schema is None:
        reader = spark.read.options(
            **{"timestampFormat": _TIMESTAMP_NTZ_FORMAT, **read_options}
        )
        inferred_schema = reader.csv(path, inferSchema=True).schema
        type_overrides = (
            {}
            if "timestampFormat" in options
            else {TimestampType(): TimestampNTZType()}
        )
        fields = [
            StructField(f.name, type_overrides.get(f.dataType, f.dataType))
            for f in inferred_schema
        ]
        schema = StructType(fields)
    return spark.read.options(**read_options).csv(path, schema=schema)


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write UTF-8 CSV files, each with a header. Nulls and empty strings become empty fields."""
    ordered = df.orderBy(*order_by) if order_by else df
    writer = ordered.write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        maxRecordsPerFile=ROWS_PER_FILE,
        partitionOverwriteMode="static",
    )
    writer.partitionBy(*partition_by).csv(path, mode=mode)


def read_export(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all files written by ``write_csv`` under ``path``, preserving their values."""
    return read_csv(
        spark, path, schema, **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
