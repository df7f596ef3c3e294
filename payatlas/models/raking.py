"""Raking (iterative proportional fitting) to give every year the same marginal distributions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from payatlas.operators.joins import Lookup, join_lookup, materialize_lookup
from payatlas.plans.cleaning import filter_non_null_amounts
from payatlas.schema import AMOUNT_COLUMN
from payatlas.workspace import checkpoint_as_table, checkpoint_with_metrics

MARGIN_COLUMNS = ("country", "job_category", "experience_level")


def compute_raking_weights(clean_df: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Return count ``n``, ``total`` pay and ``weight`` per year, country, category and level.

    Each iteration scales every year's weights to match the all-years distribution of country, then
    category, then level. A weight is therefore a product of three factors, one per margin. The
    cells are checkpointed up front, and each adjustment recomputes one factor table from them.
    """
    cells, metrics = checkpoint_with_metrics(
        filter_non_null_amounts(clean_df)
        .groupBy("work_year", *MARGIN_COLUMNS)
        .agg(
            count("*").alias("n"),
            F.sum(col(AMOUNT_COLUMN).cast("double")).alias("total"),
        ),
        records=F.sum("n"),
    )
    cells_with_totals = cells
    for key in (*MARGIN_COLUMNS, "work_year"):
        totals = cells.groupBy(key).agg(F.sum("n").alias(f"{key}_n"))
        cells_with_totals = join_lookup(
            cells_with_totals, totals, [key], frequency=f"{key}_n"
        )
    cells = checkpoint_as_table(cells_with_totals)

    factors = {}
    for margin in MARGIN_COLUMNS * n_iterations:
        factors.pop(margin, None)
        target_count = expr(
            f"max(work_year_n / {metrics['records'] or 1} * {margin}_n)"
        )
        grouped = _apply_raking_factors(cells, factors).groupBy("work_year", margin)
        factors[margin] = materialize_lookup(
            grouped.agg((target_count / expr("sum(n * weight)")).alias("factor")),
            checkpoint_as_table,
        )
    return _apply_raking_factors(cells, factors).select(
        "work_year", *MARGIN_COLUMNS, "n", "total", "weight"
    )


def weighted_yearly_means(weights: DataFrame) -> DataFrame:
    """Return the raw mean, weighted mean and effective sample size for each year."""
    return weights.groupBy("work_year").agg(
        F.sum("n").alias("n"),
        expr("sum(total) / sum(n)").alias("raw_mean_usd"),
        expr("sum(weight * total) / sum(weight * n)").alias("weighted_mean_usd"),
        expr("pow(sum(weight * n), 2) / sum(weight * weight * n)").alias("effective_n"),
    )


def _apply_raking_factors(cells: DataFrame, factors: Mapping[str, Lookup]) -> DataFrame:
    cells = cells.withColumn("weight", lit(1.0))
    for margin, lookup in factors.items():
        joined = join_lookup(cells, lookup, ["work_year", margin])
        cells = joined.selectExpr(
            "* EXCEPT (weight, factor)", "weight * factor AS weight"
        )
    return cells
