"""CSV exports of the cleaned records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from payatlas.schema import AMOUNT_COLUMN
from payatlas.sources.csv_files import write_csv, read_export
from payatlas.sources.versions import VersionedTable

_MANIFEST_SCHEMA = (
    "job_category string, work_year int, n_rows bigint, n_titles bigint, "
    "min_usd bigint, max_usd bigint"
)


def export_records(clean: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite ``export`` with the records and return them as read back from the files."""
    path = f"{output_folder}/export"
    write_csv(clean, path, mode="overwrite")
    return read_export(clean.sparkSession, path, clean.schema)


def publish_extracts(
    clean: DataFrame, output_folder: str, year: int | None = None
) -> DataFrame:
    """Write ``extracts/year=.../category=...`` CSV partitions and return their manifest.

    If ``year`` is given, only that year's partitions and manifest rows are overwritten. The
    manifest is computed from the written files, so it reflects their actual contents.
    """
    spark = clean.sparkSession
    manifest = get_manifest_table(spark, output_folder)
    path = f"{output_folder}/extracts"
    # Spark omits partition columns from the data files, so partition by copies of them.
    partition_columns = {"year": col("work_year"), "category": col("job_category")}
    if year is not None:
        path = f"{path}/year={year:d}"
        clean = clean.where(partition_columns.pop("year") == year)

    # Rebalance so that a small partition is written by one task and a large one by several.
    rebalanced = clean.withColumns(partition_columns).hint(
        "rebalance", *partition_columns
    )
    write_csv(rebalanced, path, partition_by=list(partition_columns), mode="overwrite")

    entries = (
        read_export(spark, path, clean.schema)
        .groupBy("job_category", col("work_year").cast("int").alias("work_year"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("job_title").alias("n_titles"),
            F.min(AMOUNT_COLUMN).cast("bigint").alias("min_usd"),
            F.max(AMOUNT_COLUMN).cast("bigint").alias("max_usd"),
        )
    )
    if year is not None:
        entries = entries.unionByName(manifest.read().where(col("work_year") != year))
    return manifest.write(entries)


def get_manifest_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    """Return the manifest table that lists the published extracts."""
    return VersionedTable(spark, f"{output_folder}/manifest", _MANIFEST_SCHEMA)
