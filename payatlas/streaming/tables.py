"""Parquet tables that support exactly-once micro-batch writes from a stream."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from payatlas.operators.ordering import last_per_key
from payatlas.operators.rows import union_groups
from payatlas.sources.folders import is_write_complete
from payatlas.sources.tables import write_table
from payatlas.sources.versions import VersionedTable

# Merges the rows of several batches, identified by ``version``, into the table's state.
MergeFunction = Callable[[DataFrame], DataFrame]


def latest_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return an upsert merge function that keeps each key's row from the latest batch."""
    return lambda rows: last_per_key(rows, keys, ["version"]).drop("version")


def sum_by_key(keys: Sequence[str], measure: str) -> MergeFunction:
    """Return a merge function that sums ``measure`` per key across batches."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(measure).alias(measure))


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table that stores each batch's changes as a version keyed by batch ID.

    A batch retried after a restart overwrites its own version, so nothing is double-counted.
    A full snapshot is written every ``snapshot_every`` batches to bound the cost of a read.
    """

    versions: VersionedTable
    fold: MergeFunction
    snapshot_every: int = 16

    def write(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changes, or a full snapshot when due, and return the stored rows."""
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            versioned_changes = changes.withColumn("version", lit(batch_id))
            changes = self.fold(
                self.unfolded(batch_id - 1).unionByName(versioned_changes)
            )
        return self.versions.write(changes, batch_id)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table as of ``batch_id``, defaulting to the latest batch."""
        return self.fold(
            self.unfolded(self.versions.latest() if batch_id is None else batch_id)
        )

    def unfolded(self, batch_id: int) -> DataFrame:
        """Return the unmerged rows as of ``batch_id``, so callers can filter before merging."""
        return self.versions.read_range(
            batch_id - batch_id % self.snapshot_every, batch_id
        )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one version per batch and tiered compaction.

    Every ``fan_in`` batches are compacted into one folder, every ``fan_in`` of those into another,
    and so on. Both the number of folders per read and the number of copies per row grow
    logarithmically with the batch count. If a compaction was interrupted, reads use its inputs.
    """

    versions: VersionedTable
    fan_in: int = 16

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch and compact any batch ranges that it completes."""
        self.versions.write(rows, batch_id)
        end, span = batch_id + 1, self.fan_in
        while end % span == 0:
            parts = self._runs(end - span, end, span // self.fan_in)
            compacted = union_groups(*parts).hint("rebalance")
            write_table(
                compacted, self.versions.path, _compacted_folder_name(end - span, end)
            )
            span *= self.fan_in

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        end, span = self.versions.latest() + 1, 1
        while span < end:
            span *= self.fan_in
        return union_groups(*self._runs(0, end, span))

    def _runs(self, start: int, end: int, span: int) -> Iterator[DataFrame]:
        """Yield DataFrames covering batches ``[start, end)``, using compacted ranges if available.

        ``span`` is the size, in batches, of the largest compacted range to look for.
        """
        if span == 1:
            yield self.versions.read_range(start, end - 1).drop("version")
            return
        spark = self.versions.spark
        for range_start in range(start, end, span):
            path = f"{self.versions.path}/{_compacted_folder_name(range_start, range_start + span)}"
            if range_start + span <= end and is_write_complete(spark, path):
                yield spark.read.schema(self.versions.schema).parquet(path)
            else:
                yield from self._runs(
                    range_start, min(range_start + span, end), span // self.fan_in
                )


def _compacted_folder_name(start: int, end: int) -> str:
    return f"batches={start}-{end - 1}"
