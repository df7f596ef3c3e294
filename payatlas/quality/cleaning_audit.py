"""Cleaning audits: rejected records, rejection reasons and sensitivity to the outlier settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from payatlas import rules
from payatlas.functions.conditions import all_not_null, any_of, first_match, has_values
from payatlas.functions.numbers import exact_sum, safe_divide
from payatlas.literals import create_literal_df
from payatlas.operators.joins import join_lookup
from payatlas.operators.outliers import fences_from_quartiles, with_fences
from payatlas.operators.quantiles import exact_quantiles
from payatlas.operators.repeated_trim import iterative_iqr_trim
from payatlas.operators.rows import union_by_name_with_nulls
from payatlas.plans.cleaning import (
    amount_counts,
    compute_country_fences,
    drop_excluded_records,
    apply_selection,
    rename_residence_to_country,
)
from payatlas.schema import AMOUNT_COLUMN
from payatlas.workspace import checkpoint

# The cleaning stages in order, each mapped to its rejection reasons.
REJECTION_REASONS_BY_STAGE = {
    "loaded": ["incomplete"],
    "selected": ["no_experience"],
    "trimmed": ["no_amount", "below_fence", "above_fence"],
    "clean": ["excluded_country", "excluded_amount"],
}


def with_rejection_reason(salaries: DataFrame) -> DataFrame:
    """Add each record's first matching rejection ``reason`` and violated ``fence``, if any."""
    fences = compute_country_fences(apply_selection(salaries))
    amount = col(AMOUNT_COLUMN)
    rejection_conditions = {
        "incomplete": ~all_not_null(rules.REQUIRED_FIELDS),
        "no_experience": isnull("experience_level"),
        "no_amount": isnotnull("fence_lo") & amount.isNull(),
        "below_fence": amount < col("fence_lo"),
        "above_fence": amount > col("fence_hi"),
        "excluded_country": col("country").isin(*rules.EXCLUDED_COUNTRIES),
        "excluded_amount": any_of(map(has_values, rules.EXCLUDED_ENTRIES)),
    }
    violated_fence = "CASE reason WHEN 'below_fence' THEN fence_lo WHEN 'above_fence' THEN fence_hi END"
    return (
        with_fences(rename_residence_to_country(salaries), fences, ["country"])
        .withColumn("reason", first_match(rejection_conditions.items()))
        .withColumn("fence", expr(violated_fence))
        .drop("fence_lo", "fence_hi")
    )


def get_rejected_records(salaries: DataFrame) -> DataFrame:
    """Return the records that cleaning rejects, with all columns plus ``reason`` and ``fence``."""
    return with_rejection_reason(salaries).where("reason IS NOT NULL")


def build_cleaning_funnel(salaries: DataFrame) -> DataFrame:
    """Compute per-country row counts after each stage, and the mean before and after cleaning."""
    reason = col("reason")
    pass_conditions, cumulative_reasons = {}, []
    for stage, reasons in REJECTION_REASONS_BY_STAGE.items():
        cumulative_reasons += reasons
        pass_conditions[stage] = reason.isNull() | ~reason.isin(cumulative_reasons)
    annotated = with_rejection_reason(salaries)
    return annotated.groupBy("country").agg(
        count("*").alias("n_raw"),
        *(
            count_if(condition).alias(f"n_{stage}")
            for stage, condition in pass_conditions.items()
        ),
        avg(when(pass_conditions["selected"], col(AMOUNT_COLUMN))).alias("mean_before"),
        avg(when(pass_conditions["clean"], col(AMOUNT_COLUMN))).alias("mean_after"),
    )


def fence_sensitivity(
    salaries: DataFrame, multipliers: Sequence[float] = (0.5, 1, 1.5, 2, 3)
) -> DataFrame:
    """Compute the count, mean, median and maximum after cleaning for each IQR multiplier ``k``.

    The records are scanned once. Each multiplier is evaluated on the counts per country and amount.
    """
    multipliers = sorted({float(multiplier) for multiplier in multipliers})
    counts = amount_counts(apply_selection(salaries))
    retained_counts = checkpoint(
        join_lookup(
            drop_excluded_records(counts),
            compute_country_fences(counts, "n_rows"),
            ["country"],
        )
        .withColumn("k", explode(lit(multipliers)))
        .withColumns(fences_from_quartiles(col("k")))
        .where(f"NOT trims OR {AMOUNT_COLUMN} BETWEEN lo AND hi")
        .groupBy("k", AMOUNT_COLUMN)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    medians = exact_quantiles(
        retained_counts, ["k"], AMOUNT_COLUMN, {"median_usd": 0.5}, "n_rows"
    )
    multipliers_df = create_literal_df(
        salaries.sparkSession, [(k,) for k in multipliers], "k double"
    )
    combined = union_by_name_with_nulls(retained_counts, medians, multipliers_df)
    return combined.groupBy("k").agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        safe_divide(exact_sum(AMOUNT_COLUMN, "n_rows"), F.max("n")).alias("mean_usd"),
        F.max("median_usd").alias("median_usd"),
        F.max(AMOUNT_COLUMN).alias("max_usd"),
    )


def trim_until_stable(salaries: DataFrame) -> DataFrame:
    """Compare a single IQR trim with trimming until convergence, per country."""
    trimmed = iterative_iqr_trim(apply_selection(salaries), ["country"], AMOUNT_COLUMN)
    return trimmed.withColumnsRenamed(
        {"smallest": "min_usd", "largest": "max_usd", "mean": "avg_salary_usd"}
    )
