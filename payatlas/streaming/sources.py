"""Streaming sources backed by Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from payatlas.schema import TABLE_SCHEMAS
from payatlas.sources.tables import read_table, table_path
from payatlas.workspace import new_temp_path

# When a table has to be split for a replay, each batch gets this many files to read in parallel.
_FILES_PER_BATCH = 4


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job.

    A table with at least ``num_batches`` files is read in place. Otherwise it is first split into
    smaller files in the shared folder.
    """
    source_df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    if len(source_df.inputFiles()) < num_batches:
        folder = new_temp_path(spark, "replay")
        rows_per_file = math.ceil(source_df.count() / (num_batches * _FILES_PER_BATCH))
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        source_df = spark.read.schema(source_df.schema).parquet(folder)
    return read_file_stream(
        spark, folder, table, math.ceil(len(source_df.inputFiles()) / num_batches)
    )
