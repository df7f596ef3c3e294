"""Base classes for streaming jobs, covering checkpointing, execution and sinks.

No job sets a watermark, because submissions can arrive years late and none may be dropped.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from payatlas.literals import create_literal_df
from payatlas.schema import TABLE_SCHEMAS
from payatlas.sources.versions import VersionedTable
from payatlas.streaming.tables import BatchTable, latest_by_key

# State is never evicted, so keep it on disk in RocksDB unless the session overrides these settings.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` to resume on restart."""

    # Input table that defines the stream's schema.
    source_table = "salaries"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. ``trigger`` arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _SETTINGS_LOCK, _use_rocksdb_state_store(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def _versions(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema)


class SubmissionJob(StreamJob):
    """A job whose output is a single DataFrame transformation of all submissions so far."""

    @abstractmethod
    def transform(self, salaries: DataFrame) -> DataFrame:
        """Transform the submissions. Must support both batch and streaming DataFrames."""

    def _result_schema(self) -> str:
        empty_df = create_literal_df(self.spark, [], TABLE_SCHEMAS[self.source_table])
        return self.transform(empty_df).schema.toDDL()


class AppendJob(SubmissionJob):
    """Appends rows using Spark's file sink, whose metadata log provides exactly-once semantics."""

    partition_by: Sequence[str] = ()

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._result_schema()).parquet(
            f"{self.folder}/table"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.transform(stream).writeStream.format("parquet")
        return writer.partitionBy(*self.partition_by).option(
            "path", f"{self.folder}/table"
        )


class UpsertJob(SubmissionJob):
    """Aggregates in Spark's state store and upserts the groups updated by each micro-batch."""

    keys: Sequence[str]

    def result(self) -> DataFrame:
        return self._table().read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.transform(stream).writeStream.outputMode("update")
        return writer.foreachBatch(self._table().write)

    def _table(self) -> BatchTable:
        return BatchTable(
            self._versions("table", self._result_schema()), latest_by_key(self.keys)
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults. Queries copy the config on start, so they retain them."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
