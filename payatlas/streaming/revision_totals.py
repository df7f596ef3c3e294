"""Incremental salary aggregates per year and job category over out-of-order revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2
from pyspark.sql.streaming import DataStreamWriter

from payatlas.functions.conditions import all_not_null
from payatlas.functions.numbers import exact, safe_divide
from payatlas.ingest.revisions import REVISION_ORDER, get_latest_revisions
from payatlas.operators.joins import join_evenly, materialize_lookup
from payatlas.operators.ordering import last_per_key
from payatlas.operators.rows import union_groups, union_by_name_with_nulls
from payatlas.plans.cleaning import (
    apply_selection,
    rename_residence_to_country,
    with_job_category,
)
from payatlas.rules import REPORTED_FIELDS
from payatlas.schema import AMOUNT_COLUMN
from payatlas.sources.buckets import BucketedTable
from payatlas.streaming.job import StreamJob
from payatlas.streaming.tables import BatchTable, latest_by_key
from payatlas.workspace import checkpoint

_GROUP_KEYS = ("work_year", "job_category")
_GROUP_SCHEMA = "work_year int, job_category string"
_RECORD_SCHEMA = (
    f"row_id bigint, {_GROUP_SCHEMA}, {AMOUNT_COLUMN} bigint, counts boolean"
)
_RECORD_COLUMNS = ("row_id", *_GROUP_KEYS, AMOUNT_COLUMN, "counts")


class RevisionTotals(StreamJob):
    """Maintains the count and mean salary of complete records from a stream of revisions.

    The state holds each record's contribution to the totals: originals are written once, and the
    latest revisions as they arrive. Each batch retracts its records' previous contributions and
    adds the new ones. Sums are decimals, so retractions cause no floating-point error. Originals
    are stored in buckets of about ``bucket_rows`` records; a batch reads only the affected buckets.
    """

    source_table = "salary_revisions"

    def __init__(
        self, spark: SparkSession, folder: str, bucket_rows: int = 250_000
    ) -> None:
        super().__init__(spark, folder)
        self._originals = BucketedTable(
            spark, f"{folder}/originals", _RECORD_SCHEMA, "row_id", bucket_rows
        )
        revision_schema = (
            f"{_RECORD_SCHEMA}, revised_at timestamp_ntz, revision_id bigint"
        )
        self._decisions = BatchTable(
            self._versions("decisions", revision_schema), latest_by_key(["row_id"])
        )
        # Version 0 is the state before any revision; version n + 1 is the state after batch n.
        self._totals = self._versions(
            "totals",
            f"{_GROUP_SCHEMA}, n_rows bigint, n_amounts bigint, total decimal(38, 0)",
        )

    def initialise(self, salaries: DataFrame) -> None:
        """Seed the state from the original records. Does nothing if already initialised."""
        if self._totals.latest() < 0:
            records = apply_selection(salaries).withColumn("counts", lit(True))
            originals = self._originals.write(
                with_job_category(records).select(*_RECORD_COLUMNS)
            )
            self._totals.write(_sum_deltas(_to_signed_deltas(originals, 1)), 0)

    def result(self) -> DataFrame:
        mean = safe_divide(col("total"), col("n_amounts"))
        return self._totals.read().select(
            *_GROUP_KEYS, "n_rows", mean.alias("avg_salary_usd")
        )

    def apply_batch(self, revisions: DataFrame, batch_id: int) -> None:
        """Apply a batch on top of the previous batch's state, which makes retries idempotent."""
        is_counted = (col("change_type") == "upsert") & all_not_null(REPORTED_FIELDS)
        latest_revisions = with_job_category(
            rename_residence_to_country(get_latest_revisions(revisions))
        )
        incoming = materialize_lookup(
            latest_revisions.withColumn("counts", is_counted).select(
                *_RECORD_COLUMNS, *REVISION_ORDER
            )
        )

        originals = self._originals.read_around(incoming.table)
        history = union_by_name_with_nulls(
            originals, self._decisions.unfolded(batch_id - 1)
        )
        affected = join_evenly(history, incoming, ["row_id"], "semi")
        # Original records have a null revised_at, so they sort before any revision.
        current_records = last_per_key(affected, ["row_id"], REVISION_ORDER)
        updates = checkpoint(
            incoming.table.join(
                current_records.selectExpr("row_id", "struct(*) AS old"),
                "row_id",
                "left",
            ).where("(revised_at, revision_id) > (old.revised_at, old.revision_id)")
        )

        self._decisions.write(updates.drop("old"), batch_id)
        totals_and_deltas = union_groups(
            self._totals.read(batch_id),
            _to_signed_deltas(updates, 1),
            _to_signed_deltas(updates.select("old.*"), -1),
        )
        self._totals.write(_sum_deltas(totals_and_deltas), batch_id + 1)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if self._totals.latest() < 0:
            raise ValueError(
                "The job must be initialised before it can apply revisions"
            )
        return stream.writeStream.foreachBatch(self.apply_batch)


def _to_signed_deltas(records: DataFrame, sign: int) -> DataFrame:
    return records.where("counts").select(
        *_GROUP_KEYS,
        lit(sign).alias("n_rows"),
        nvl2(AMOUNT_COLUMN, lit(sign), lit(0)).alias("n_amounts"),
        (exact(col(AMOUNT_COLUMN)) * sign).alias("total"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*_GROUP_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_amounts").alias("n_amounts"),
        F.sum("total").cast("decimal(38, 0)").alias("total"),
    )
    return sums.where("n_rows > 0")
