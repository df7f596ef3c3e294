"""Streaming jobs for submission enrichment, deduplication and outlier alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, current_timestamp, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from payatlas.functions.conditions import all_not_null, first_match
from payatlas.plans.cleaning import (
    filter_complete_records,
    compute_country_fences,
    apply_selection,
    filter_non_null_amounts,
    rename_residence_to_country,
    with_job_category,
)
from payatlas.plans.countries import with_iso3
from payatlas.rules import REQUIRED_FIELDS
from payatlas.schema import AMOUNT_COLUMN, ANSWER_TYPES, to_loaded_types, to_ddl
from payatlas.streaming.job import AppendJob, StreamJob
from payatlas.streaming.tables import AppendTable


class SalaryIngest(AppendJob):
    """Appends complete submissions, enriched with job category and ISO alpha-3 country code.

    Incomplete submissions go to a quarantine partition in the same commit, so every submission is
    written to exactly one of the two partitions.
    """

    partition_by = ("outcome",)

    def __init__(
        self, spark: SparkSession, folder: str, country_codes: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._country_codes = country_codes

    def transform(self, salaries: DataFrame) -> DataFrame:
        enriched = with_iso3(
            with_job_category(rename_residence_to_country(salaries)),
            self._country_codes,
        )
        outcome = when(all_not_null(REQUIRED_FIELDS), "accepted").otherwise(
            "quarantined"
        )
        return enriched.withColumn("outcome", outcome)

    def result(self) -> DataFrame:
        return super().result().where("outcome = 'accepted'").drop("outcome")

    def quarantined(self) -> DataFrame:
        """Return incomplete submissions, with their null required fields listed in ``missing``."""
        missing_fields = concat_ws(
            ",", *(when(isnull(name), name) for name in REQUIRED_FIELDS)
        )
        quarantined_df = (
            super().result().where("outcome = 'quarantined'").drop("outcome")
        )
        return quarantined_df.withColumn("missing", missing_fields)


class DistinctSubmissions(StreamJob):
    """Deduplicates submissions by answers and submission date, however late a duplicate arrives.

    Streaming ``dropDuplicates`` would shuffle all duplicates of a submission to one task. Grouping
    pre-aggregates them before the shuffle; a group is new if it appears only in the current batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._columns = {"submitted_on": "date", **to_loaded_types(ANSWER_TYPES)}
        self._table = AppendTable(self._versions("table", to_ddl(self._columns)))

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        first_occurrences = (
            filter_complete_records(stream)
            .where("submitted_at IS NOT NULL")
            .withColumn("submitted_on", col("submitted_at").cast("date"))
            # In a stream, current_timestamp() is fixed per micro-batch and stable across retries.
            .withColumn("batch_time", current_timestamp())
            .groupBy(*self._columns)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
            .drop("is_new")
        )
        return first_occurrences.writeStream.outputMode("update").foreachBatch(
            self._table.write
        )


class OutlierAlerts(AppendJob):
    """Appends alerts for amounts after ``last_history_year`` outside historical country fences."""

    def __init__(
        self, spark: SparkSession, folder: str, last_history_year: int
    ) -> None:
        super().__init__(spark, folder)
        self._is_history = col("work_year") <= last_history_year
        self._fences = self._versions("fences", "country string, lo double, hi double")

    def initialise(self, salaries: DataFrame) -> None:
        """Compute and store the historical outlier fences. Existing fences are never updated."""
        if self._fences.latest() < 0:
            fences = compute_country_fences(
                apply_selection(salaries).where(self._is_history)
            )
            self._fences.write(fences.where("trims").select("country", "lo", "hi"))

    def transform(self, salaries: DataFrame) -> DataFrame:
        if self._fences.latest() < 0:
            raise ValueError(
                "The job must be initialised before it can judge submissions"
            )
        amount = col(AMOUNT_COLUMN)
        alert_conditions = {
            "no_history": isnull("lo"),
            "low": amount < col("lo"),
            "high": amount > col("hi"),
        }
        fence_expr = "CASE alert WHEN 'low' THEN lo WHEN 'high' THEN hi END AS fence"
        return (
            filter_non_null_amounts(apply_selection(salaries))
            .where(~self._is_history)
            .join(self._fences.read(), "country", "left")
            .withColumn("alert", first_match(alert_conditions.items()))
            .where("alert IS NOT NULL")
            .selectExpr("row_id", "country", AMOUNT_COLUMN, "alert", fence_expr)
        )
