"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, get, split


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return path_exists(spark, f"{path}/_SUCCESS")


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's URL-encoded source file path, relative to ``folder``.

    Falls back to the file name if ``folder`` is a file, or the full path if it is a glob pattern.
    """
    if any(character in folder for character in "*?[{"):
        return col("_metadata.file_path")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    depth = file_system.makeQualified(hadoop_path).toString().rstrip("/").count("/") + 1
    relative_path = get(split("_metadata.file_path", "/", depth + 1), depth)
    return coalesce(relative_path, "_metadata.file_name")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
