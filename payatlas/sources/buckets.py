"""A write-once, hash-bucketed table optimized for looking up a few keys at a time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from payatlas.literals import create_literal_df
from payatlas.sources.folders import path_exists
from payatlas.sources.tables import write_table

_LAYOUT_SCHEMA = "n_buckets bigint"


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table hash-partitioned by unique ``key``, about ``bucket_rows`` rows per bucket."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    bucket_rows: int

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        n_buckets = df.count() // self.bucket_rows + 1
        write_table(
            create_literal_df(self.spark, [(n_buckets,)], _LAYOUT_SCHEMA),
            self.path,
            "layout",
        )
        bucketed = df.withColumn("bucket", self._bucket(n_buckets)).repartition(
            "bucket"
        )
        return write_table(bucketed, self.path, "rows", ["bucket"]).drop("bucket")

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read all rows of the buckets that ``keys`` hash to, without listing other partitions."""
        (n_buckets,) = (
            self.spark.read.schema(_LAYOUT_SCHEMA)
            .parquet(f"{self.path}/layout")
            .first()
        )
        bucket_ids = keys.select(self._bucket(n_buckets)).distinct().collect()
        bucket_paths = [f"{self.path}/rows/bucket={bucket}" for (bucket,) in bucket_ids]
        existing_paths = [
            path for path in bucket_paths if path_exists(self.spark, path)
        ]
        if not existing_paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )

    def _bucket(self, n_buckets: int) -> Column:
        # Cast to string so the hash does not depend on the key's integer width.
        return pmod(xxhash64(col(self.key).cast("string")), lit(n_buckets))
