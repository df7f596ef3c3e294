"""Low-cost approximate statistics using fixed-size sketches and stratified sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from payatlas.operators.joins import join_evenly
from payatlas.operators.ordering import top_k
from payatlas.operators.outliers import QUARTILES, fences_from_quartiles
from payatlas.operators.summaries import count_by
from payatlas.plans.cleaning import filter_non_null_amounts
from payatlas.schema import AMOUNT_COLUMN

# An HLL sketch with 2 ** 14 registers estimates a distinct count with a standard error of 0.8%.
TITLE_SKETCH_LOG_SIZE = 14
# A KLL sketch of this size has a rank error below 0.4% with 99% confidence.
AMOUNT_SKETCH_SIZE = 800
# With this many counters, the error in a title's count is at most 0.035% of the row count.
TITLE_SKETCH_MAX_ITEMS = 10_000
NUM_MERGE_GROUPS = 1024


def approx_country_fences(records: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each country's quartiles (within ``rank_error``) and outlier fences in one scan."""
    estimates = percentile_approx(
        AMOUNT_COLUMN, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        filter_non_null_amounts(records)
        .groupBy("country")
        .agg(
            count("*").alias("n"),
            *(
                estimates[i].cast("double").alias(name)
                for i, name in enumerate(QUARTILES)
            ),
        )
        .withColumns(fences_from_quartiles())
    )


def build_kpi_sketches(clean_df: DataFrame) -> DataFrame:
    """Build mergeable, bounded-size sketches for each year and country."""
    return clean_df.groupBy("work_year", "country").agg(
        count("*").alias("n_rows"),
        count(AMOUNT_COLUMN).alias("n_amounts"),
        # Hash the title first, because the HLL sketch ignores empty strings.
        hll_sketch_agg(xxhash64("job_title"), TITLE_SKETCH_LOG_SIZE).alias("titles"),
        kll_sketch_agg_bigint(AMOUNT_COLUMN, AMOUNT_SKETCH_SIZE).alias("amounts"),
    )


def rollup_kpi_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into row count, distinct titles and median by year, by country and overall."""
    grouped = sketches.groupingSets(
        [["work_year"], ["country"], []], "work_year", "country"
    )
    merged = grouped.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_amounts").alias("n_amounts"),
        hll_sketch_estimate(hll_union_agg("titles")).alias("n_titles"),
        kll_merge_agg_bigint("amounts", AMOUNT_SKETCH_SIZE).alias("amounts"),
    )
    median = when(
        col("n_amounts") > 0, kll_sketch_get_quantile_bigint("amounts", lit(0.5))
    )
    return merged.select(
        "work_year",
        "country",
        "n_rows",
        "n_titles",
        median.cast("double").alias("median_usd"),
    )


def approx_frequent_titles(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find titles with at least ``min_share`` of the records, without counting the long tail.

    The threshold is lowered by the sketch's maximum error, so there are no false negatives.
    """
    threshold = min_share - 3.5 / TITLE_SKETCH_MAX_ITEMS
    if threshold < min_share / 2:
        raise ValueError(
            f"A share of {min_share} is too small for {TITLE_SKETCH_MAX_ITEMS} counters"
        )
    merged_sketch = f"approx_top_k_combine(sketch, {TITLE_SKETCH_MAX_ITEMS})"
    top_titles = expr(
        f"approx_top_k_estimate({merged_sketch}, {math.ceil(2 / threshold)})"
    )
    # Merge the per-partition sketches in two stages so that no single task receives them all.
    return (
        records.where("job_title IS NOT NULL")
        .groupBy(spark_partition_id() % NUM_MERGE_GROUPS)
        .agg(
            expr(
                f"approx_top_k_accumulate(job_title, {TITLE_SKETCH_MAX_ITEMS}) AS sketch"
            ),
            count("*").alias("total"),
        )
        .agg(top_titles.alias("top"), F.sum("total").alias("total"))
        .select(inline("top"), "total")
        .where(col("count") >= threshold * col("total"))
        .selectExpr("item AS job_title", "count AS n_estimate")
    )


def stratified_sample(
    clean_df: DataFrame, per_country: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_country`` records from each country and add their sampling ``weight``.

    Records are ranked by a seeded hash of ``row_id``, so the sample is deterministic for a given
    seed, regardless of input order or partitioning.
    """
    sort_keys = [xxhash64(lit(seed), "row_id"), "row_id"]
    sampled = top_k(clean_df, sort_keys, per_country, per=["country"])
    country_counts = count_by(clean_df, ["country"], "n")
    weight = col("n") / least("n", lit(per_country))
    return (
        join_evenly(sampled, country_counts, ["country"])
        .withColumn("weight", weight)
        .drop("place", "n")
    )
