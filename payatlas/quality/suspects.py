"""Data quality checks for suspicious records and amounts that cleaning may not remove."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from payatlas.functions.conditions import first_match
from payatlas.operators.bursts import find_bursts
from payatlas.operators.joins import join_lookup
from payatlas.operators.ordering import last_per_key
from payatlas.operators.outliers import MIN_TRIM_COUNT, QUARTILES, fences_from_quartiles
from payatlas.operators.quantiles import exact_quantiles
from payatlas.plans.cleaning import (
    amount_counts,
    compute_country_fences,
    apply_selection,
    filter_non_null_amounts,
)
from payatlas.schema import AMOUNT_COLUMN, ANSWER_TYPES
from payatlas.workspace import checkpoint_as_table

PEER_GROUP_KEYS = ("country", "work_year", "experience_level", "job_title")

# Minimum record count and share of a country's records for an amount to count as a spike.
SPIKE_RECORDS, SPIKE_SHARE = 5, 0.1
# Maximum gap between consecutive identical submissions in the same burst.
MAX_BURST_GAP = timedelta(hours=1)


def find_duplicate_submissions(
    salaries: DataFrame, max_gap: timedelta = MAX_BURST_GAP
) -> DataFrame:
    """Find bursts of two or more submissions with identical answers, at most ``max_gap`` apart."""
    bursts = find_bursts(
        salaries, list(ANSWER_TYPES), "submitted_at", "row_id", max_gap
    )
    return bursts.where("n > 1").selectExpr(
        "first_id AS first_row_id", "n AS n_records", "first_at", "last_at"
    )


def find_amount_spikes(
    salaries: DataFrame,
    min_records: int = SPIKE_RECORDS,
    min_share: float = SPIKE_SHARE,
) -> DataFrame:
    """Find amounts that are unusually frequent within a country, such as a form's default value.

    ``survives_trim`` flags spikes within the outlier fences, which only an exclusion rule removes.
    """
    counts = amount_counts(filter_non_null_amounts(apply_selection(salaries)))
    return find_spikes_from_counts(
        counts, compute_country_fences(counts, "n_rows"), min_records, min_share
    )


def find_spikes_from_counts(
    counts: DataFrame,
    fences: DataFrame,
    min_records: int = SPIKE_RECORDS,
    min_share: float = SPIKE_SHARE,
) -> DataFrame:
    """Find the same spikes as ``find_amount_spikes`` from precomputed amount counts and fences."""
    frequent_amounts = counts.where(col("n_rows") >= min_records)
    return (
        join_lookup(frequent_amounts, fences, ["country"])
        .selectExpr(
            "country",
            AMOUNT_COLUMN,
            "n_rows",
            "n_rows / n AS share",
            f"{AMOUNT_COLUMN} BETWEEN lo AND hi AS survives_trim",
        )
        .withColumnRenamed("n_rows", "n")
        .where(col("share") >= min_share)
    )


def find_peer_group_outliers(salaries: DataFrame) -> DataFrame:
    """Find amounts outside the outlier fences for their country, year, experience level and title.

    ``country_outlier`` flags amounts that are also outside the country-level fences.
    """
    with_amounts = filter_non_null_amounts(apply_selection(salaries))
    records = checkpoint_as_table(
        with_amounts.select("row_id", *PEER_GROUP_KEYS, AMOUNT_COLUMN)
    )
    peer_fences = (
        exact_quantiles(
            records, PEER_GROUP_KEYS, AMOUNT_COLUMN, QUARTILES, min_count=MIN_TRIM_COUNT
        )
        .withColumns(fences_from_quartiles())
        .selectExpr(*PEER_GROUP_KEYS, "n AS n_peers", "lo", "hi")
    )
    outliers = join_lookup(
        records, peer_fences, PEER_GROUP_KEYS, frequency="n_peers"
    ).where(f"{AMOUNT_COLUMN} NOT BETWEEN lo AND hi")
    fences = compute_country_fences(amount_counts(records), "n_rows")
    country_fences = fences.selectExpr(
        "country", "lo AS country_lo", "hi AS country_hi"
    )
    return join_lookup(outliers, country_fences, ["country"]).selectExpr(
        "row_id",
        AMOUNT_COLUMN,
        "n_peers",
        "lo",
        "hi",
        f"{AMOUNT_COLUMN} NOT BETWEEN country_lo AND country_hi AS country_outlier",
    )


def get_latest_rates(exchange_rates: DataFrame) -> DataFrame:
    """Return the latest valid rate per currency and year, breaking ties by the highest rate."""
    keys = ["salary_currency", "work_year"]
    valid_rates = exchange_rates.dropna(subset=keys).where(
        "usd_per_unit > 0 AND usd_per_unit < double('infinity')"
    )
    return last_per_key(valid_rates, keys, ["published_on", "usd_per_unit"]).drop(
        "published_on"
    )


def usd_conversion_audit(
    salaries: DataFrame, exchange_rates: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare each reported USD amount with the local salary converted at that year's rate."""
    audited = with_usd_conversion_check(
        salaries.where("salary IS NOT NULL"), exchange_rates, tolerance
    )
    return audited.select("row_id", AMOUNT_COLUMN, "converted_usd", "status")


def with_usd_conversion_check(
    salaries: DataFrame, exchange_rates: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Add ``converted_usd`` and a ``status`` column comparing it with the reported amount.

    The allowed difference is one dollar plus ``tolerance`` times the converted amount.
    """
    reported = col(AMOUNT_COLUMN)
    converted = col("converted_usd")
    status_conditions = {
        "no_rate": converted.isNull(),
        "filled": reported.isNull(),
        "mismatch": F.abs(reported - converted) > 1 + tolerance * F.abs(converted),
    }
    rates = get_latest_rates(exchange_rates)
    return (
        join_lookup(salaries, rates, ["salary_currency", "work_year"], "left")
        .withColumn("converted_usd", col("salary") * col("usd_per_unit"))
        .withColumn("status", first_match(status_conditions.items(), "ok"))
        .drop("usd_per_unit")
    )
