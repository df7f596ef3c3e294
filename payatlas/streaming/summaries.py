"""Streaming jobs that maintain running aggregates over all submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, nvl2
from pyspark.sql.streaming import DataStreamWriter

from payatlas.functions.conditions import all_not_null
from payatlas.functions.numbers import exact_mean, exact_sum, safe_divide
from payatlas.operators.facets import explode_facets
from payatlas.operators.rows import drop_incomplete
from payatlas.operators.summaries import count_by
from payatlas.plans.cleaning import (
    filter_complete_records,
    drop_excluded_records,
    apply_selection,
    trim_and_exclude,
    rename_residence_to_country,
)
from payatlas.plans.countries import filter_known_countries
from payatlas.plans.selection import FACETS
from payatlas.rules import REPORTED_FIELDS
from payatlas.schema import AMOUNT_COLUMN
from payatlas.streaming.job import StreamJob, UpsertJob
from payatlas.streaming.tables import BatchTable, sum_by_key


class RunningMeans(UpsertJob):
    """Counts and salary statistics per country, year and experience level.

    Known bad records are excluded, but outliers are not trimmed.
    """

    keys = ("country", "work_year", "experience_level")

    def transform(self, salaries: DataFrame) -> DataFrame:
        records = drop_excluded_records(apply_selection(salaries))
        return records.groupBy(*self.keys).agg(
            count("*").alias("n_rows"),
            count(AMOUNT_COLUMN).alias("n_amounts"),
            exact_mean(col(AMOUNT_COLUMN)).cast("double").alias("avg_salary_usd"),
            F.min(AMOUNT_COLUMN).alias("min_usd"),
            F.max(AMOUNT_COLUMN).alias("max_usd"),
        )


class FacetOptions(UpsertJob):
    """Record count and first and last submission timestamps per filter option."""

    keys = ("facet", "facet_value")

    def transform(self, salaries: DataFrame) -> DataFrame:
        return (
            explode_facets(
                filter_complete_records(salaries), FACETS, keep=["submitted_at"]
            )
            .where("facet_value IS NOT NULL")
            .groupBy(*self.keys)
            .agg(
                count("*").alias("n_rows"),
                F.min("submitted_at").alias("first_seen"),
                F.max("submitted_at").alias("last_seen"),
            )
        )


class RollingIntake(UpsertJob):
    """Volume and completeness per country, in four-week sliding windows starting every Monday."""

    keys = ("window_start", "country")

    def transform(self, salaries: DataFrame) -> DataFrame:
        # Windows align to the Unix epoch, a Thursday, so offset by four days to start on Monday.
        window = F.window("submitted_at", "28 days", "7 days", startTime="4 days")
        is_complete = all_not_null(REPORTED_FIELDS)
        return (
            drop_incomplete(
                rename_residence_to_country(salaries), ["submitted_at", "country"]
            )
            .withColumn("window_start", window["start"].cast("date"))
            .groupBy(*self.keys)
            .agg(
                count("*").alias("n_rows"),
                count_if(~is_complete).alias("n_incomplete"),
                count_if(isnull(AMOUNT_COLUMN)).alias("n_no_amount"),
            )
        )


class WorldMap(StreamJob):
    """Exact world map aggregates over all submissions so far, published after each batch.

    A new record can shift its country's outlier bounds, changing which earlier records are
    outliers. Trimming needs only the counts per country and amount, so the job stores those as
    state and never rereads a record.
    """

    def __init__(
        self, spark: SparkSession, folder: str, country_codes: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._country_codes = country_codes
        self._counts = BatchTable(
            self._versions(
                "amount_counts",
                f"country string, {AMOUNT_COLUMN} bigint, n_rows bigint",
            ),
            sum_by_key(["country", AMOUNT_COLUMN], "n_rows"),
        )
        self._map = self._versions(
            "map",
            "country string, iso_alpha string, n_rows bigint, avg_salary_usd double",
        )

    def result(self) -> DataFrame:
        return self._map.read()

    def apply_batch(self, salaries: DataFrame, batch_id: int) -> None:
        """Update the counts and publish the map. Retrying the last batch is idempotent."""
        self._counts.write(
            count_by(apply_selection(salaries), ["country", AMOUNT_COLUMN]), batch_id
        )
        clean = trim_and_exclude(self._counts.unfolded(batch_id), weight="n_rows")
        total = exact_sum(AMOUNT_COLUMN, "n_rows")
        means = clean.groupBy("country").agg(
            F.sum("n_rows").alias("n_rows"),
            safe_divide(total, F.sum(nvl2(AMOUNT_COLUMN, "n_rows", lit(0)))).alias(
                "avg_salary_usd"
            ),
        )
        self._map.write(filter_known_countries(means, self._country_codes), batch_id)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply_batch)
