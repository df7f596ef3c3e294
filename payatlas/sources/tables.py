"""Read and write Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payatlas.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as table ``name`` in a job's output directory and return the written rows.

    Overwrites any existing table with that name and leaves the rest of the directory unchanged.
    """
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)
