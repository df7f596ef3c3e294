"""Checkpoints and temporary paths in shared storage, for data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Default Parquet row group size. It is divided among a task's open files, so together they buffer
# no more than a single writer would.
_ROW_GROUP_BYTES = 128 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster must name
    one, because its executors cannot read each other's disks.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="payatlas-")
    if not current_dir or urlparse(folder).path not in current_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as a Parquet table, giving the planner accurate size statistics.

    Iterative joins need this. A plain checkpoint keeps its plan's size estimate, a product whose
    digit count multiplies with each iteration until planning takes longer than execution.
    """
    path = new_temp_path(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_split(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Like ``checkpoint_as_table``, but partitioned by the boolean columns in ``flags``.

    Filters on those columns then read only the matching rows, through partition pruning.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "checkpoint")
    n_files = 2 ** len(flags)
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES // n_files)
    original_max_writers = spark.conf.get(MAX_FILE_WRITERS_SETTING)
    # A task sorts its rows by partition unless its open file count stays below this limit.
    spark.conf.set(MAX_FILE_WRITERS_SETTING, str(n_files + 1))
    try:
        writer.parquet(path, partitionBy=list(flags))
    finally:
        spark.conf.set(MAX_FILE_WRITERS_SETTING, original_max_writers)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(
    df: DataFrame,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics over all its rows in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    checkpointed = store(df.observe(observation, *metrics))
    return checkpointed, observation.get
