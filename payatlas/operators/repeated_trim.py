"""Iterative IQR outlier removal (Tukey's fences), repeated until convergence.

The remaining values of a group always form a contiguous range in sort order. Values are therefore
ranked only once; each pass looks up a range's quartiles by rank and narrows it to the fences.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from payatlas.functions.numbers import exact_sum, safe_divide
from payatlas.operators.joins import Lookup, join_lookup, materialize_lookup
from payatlas.operators.outliers import MIN_TRIM_COUNT, QUARTILES, fences_from_quartiles
from payatlas.operators.quantiles import quantile_by_rank, with_running_totals
from payatlas.operators.rows import union_groups
from payatlas.operators.summaries import count_by
from payatlas.workspace import checkpoint, checkpoint_as_table

# A rank range covers `n` values, starting after the `_below` smallest values of its group.
_RUN_COLUMNS = ("n_start", "n_after_first", "n", "_below")


def iterative_iqr_trim(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Trim outliers until convergence and return summary statistics per group.

    Reports the initial count, the count after one pass and the final count. ``passes`` is the
    number of passes that removed values; ``smallest``, ``largest`` and ``mean`` describe the
    remaining values. Nulls are ignored.
    """
    values = df.select(*by, col(value_col).alias("_value")).where("_value IS NOT NULL")
    counts = checkpoint(count_by(values, values.columns, "_count"))
    ranked = checkpoint_as_table(with_running_totals(counts, by, "_value", ["_count"]))
    ranges = materialize_lookup(
        counts.groupBy(*by)
        .agg(F.sum("_count").alias("n"))
        .selectExpr(
            "*", "n AS n_start", "bigint(NULL) AS n_after_first", "0L AS _below"
        )
    )
    converged_dfs = []
    while True:
        trimmed = materialize_lookup(_apply_trim_pass(ranked, ranges, by))
        converged = trimmed.table.where("_stable").withColumn(
            "passes", lit(len(converged_dfs))
        )
        converged_dfs.append(converged.withColumnRenamed("n", "n_final"))
        ranges = trimmed.where("NOT _stable").select(*by, *_RUN_COLUMNS)
        if ranges.table.isEmpty():
            return union_groups(*converged_dfs).select(
                *by,
                "n_start",
                "n_after_first",
                "n_final",
                "passes",
                "smallest",
                "largest",
                "mean",
            )


def _apply_trim_pass(ranked: DataFrame, ranges: Lookup, by: Sequence[str]) -> DataFrame:
    """Apply one trim pass and return the new rank ranges, flagged ``_stable`` if unchanged."""
    rank_in_range = expr("_count_at_most - _below")
    fences = (
        join_lookup(ranked, ranges, by, frequency="n_start")
        .withColumn("_end", rank_in_range)
        .groupBy(*by, *_RUN_COLUMNS)
        .agg(*(quantile_by_rank(p).alias(name) for name, p in QUARTILES.items()))
        .withColumns(fences_from_quartiles())
    )
    return (
        join_lookup(ranked, fences, by, frequency="n_start")
        .where(rank_in_range.between(1, col("n")))
        .where(f"n < {MIN_TRIM_COUNT} OR _value BETWEEN lo AND hi")
        .groupBy(*by, "n_start")
        .agg(
            expr("coalesce(max(n_after_first), sum(_count)) AS n_after_first"),
            expr("sum(_count) = max(n) AS _stable"),
            expr("min(_count_at_most - _count) AS _below"),
            F.sum("_count").alias("n"),
            F.min("_value").alias("smallest"),
            F.max("_value").alias("largest"),
            safe_divide(exact_sum("_value", "_count"), F.sum("_count")).alias("mean"),
        )
    )
