"""Parquet tables with one directory per version, so an interrupted write cannot corrupt them."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payatlas.literals import create_literal_df
from payatlas.sources.folders import is_write_complete, list_folder
from payatlas.sources.tables import write_table


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as directories ``version=0``, ``version=1``, ... under ``path``.

    A version is committed once its write completes. Until then readers see the previous version,
    and a retry overwrites the incomplete one. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str

    def latest(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        names = list_folder(self.spark, self.path)
        matches = (re.fullmatch(r"version=(\d+)", name) for name in names)
        versions = sorted((int(match[1]) for match in matches if match), reverse=True)
        return next(
            (v for v in versions if is_write_complete(self.spark, self._folder(v))), -1
        )

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as ``version`` (default: the next one) and return the written rows."""
        version = self.latest() + 1 if version is None else version
        return write_table(df, self.path, f"version={version}", partition_by)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a single version (default: the latest). Version -1 is empty."""
        version = self.latest() if version is None else version
        return self.read_range(version, version).drop("version")

    def read_appended(self, last: int | None = None) -> DataFrame:
        """Read all versions of an append-only table through ``last`` (default: the latest)."""
        return self.read_range(0, self.latest() if last is None else last).drop(
            "version"
        )

    def read_range(self, first: int, last: int) -> DataFrame:
        """Read versions ``first`` through ``last`` inclusive, with a ``version`` column."""
        empty_df = create_literal_df(self.spark, [], f"{self.schema}, version bigint")
        version_paths = [
            self._folder(version) for version in range(max(first, 0), last + 1)
        ]
        if not version_paths:
            return empty_df
        df = (
            self.spark.read.schema(empty_df.schema)
            .option("basePath", self.path)
            .parquet(*version_paths)
        )
        return df.select(*map(col, empty_df.columns))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"
