"""Pay gaps between comparable groups of cleaned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    nvl2,
    struct,
    when,
)

from payatlas.functions.numbers import safe_divide
from payatlas.plans.cleaning import filter_positive_amounts
from payatlas.rules import EXPERIENCE_LABELS
from payatlas.schema import AMOUNT_COLUMN

ON_SITE_RATIO = 0
OFF_SITE_RATIOS = (50, 100)


def experience_pivot(clean_df: DataFrame) -> DataFrame:
    """Pivot mean salary by experience level for each country and category."""
    level = col("experience_level")
    amount = col(AMOUNT_COLUMN)
    conditions = {
        label.lower(): level == code for code, label in EXPERIENCE_LABELS.items()
    }
    conditions["other"] = ~level.isin(*EXPERIENCE_LABELS)
    return (
        clean_df.groupBy("country", "job_category")
        .agg(
            *(
                avg(when(cond, amount)).alias(f"{name}_usd")
                for name, cond in conditions.items()
            )
        )
        .withColumn("senior_premium", safe_divide(col("senior_usd"), col("entry_usd")))
    )


def remote_pay_gap(clean_df: DataFrame) -> DataFrame:
    """Compute hybrid and remote to on-site pay ratios, matched on country, year, level and category."""
    amount_by_ratio = {
        ratio: when(col("remote_ratio") == ratio, col(AMOUNT_COLUMN).cast("double"))
        for ratio in (ON_SITE_RATIO, *OFF_SITE_RATIOS)
    }
    off_site_aggs = (
        struct(
            lit(ratio).alias("remote_ratio"),
            count(amount_by_ratio[ratio]).alias("records"),
            F.sum(amount_by_ratio[ratio]).alias("total"),
        )
        for ratio in OFF_SITE_RATIOS
    )
    group_stats = (
        filter_positive_amounts(clean_df)
        .groupBy("country", "work_year", "experience_level", "job_category")
        .agg(
            avg(amount_by_ratio[ON_SITE_RATIO]).alias("benchmark"),
            array(*off_site_aggs).alias("modes"),
        )
        .select("job_category", "benchmark", inline("modes"))
        .where("records > 0")
    )
    matched_total = expr("sum(total) FILTER (WHERE benchmark IS NOT NULL)")
    return group_stats.groupBy("job_category", "remote_ratio").agg(
        F.sum("records").alias("n"),
        F.sum(nvl2("benchmark", "records", lit(0))).alias("n_matched"),
        safe_divide(matched_total, expr("sum(records * benchmark)")).alias("pay_ratio"),
    )
