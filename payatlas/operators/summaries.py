"""Counts, shares and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log10,
    rint,
    try_divide,
)
from pyspark.sql.types import IntegralType

from payatlas.functions.conditions import first_match
from payatlas.functions.numbers import exact
from payatlas.operators.joins import join_lookup
from payatlas.workspace import checkpoint, checkpoint_with_metrics


def count_by(
    df: DataFrame, keys: Sequence[Column | str], name: str = "n_rows"
) -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Checkpoint ``df`` and add group-level aggregates to each row without a window function."""
    if by:
        checkpointed = checkpoint(df)
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        group_stats = checkpointed.groupBy(*by).agg(
            *agg_exprs, count("*").alias("_members")
        )
        return join_lookup(checkpointed, group_stats, by, frequency="_members").drop(
            "_members"
        )
    checkpointed, metrics = checkpoint_with_metrics(df, **aggregates)
    dtypes = (field.dataType for field in df.agg(*aggregates.values()).schema)
    return checkpointed.withColumns(
        {
            name: lit(metrics[name]).cast(dtype)
            for name, dtype in zip(aggregates, dtypes, strict=True)
        }
    )


def with_share(counts: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share``, each row's ``count_col`` as a fraction of its group total."""
    with_totals = with_group_aggregates(
        counts, by, _total=F.sum(count_col).cast("double")
    )
    return with_totals.withColumn("share", try_divide(count_col, "_total")).drop(
        "_total"
    )


def with_bin_width(ranges: DataFrame, max_bins: int) -> DataFrame:
    """Add the smallest bin width that covers each range in at most ``max_bins`` bins.

    The range is from ``smallest`` to ``largest``. The width is 1, 2 or 5 times a power of ten,
    expressed as a ratio of two whole numbers, ``numerator`` and ``denominator``.
    """
    min_value = col("smallest")
    max_value = col("largest")
    if isinstance(ranges.schema["smallest"].dataType, IntegralType):
        min_value = exact(min_value)
        max_value = exact(max_value)
    spans = [
        (max_value - min_value, max_value > min_value),
        (F.abs(min_value), min_value != 0),
    ]
    exponent = floor(log10(col("_span") / max_bins))
    scales = {
        "_unit": F.pow(10.0, greatest(exponent, lit(0))),
        "denominator": F.pow(10.0, greatest(-exponent, lit(0))),
    }
    unit = col("_unit")
    scaled_span = col("_span") * col("denominator")
    widths = (
        (digit * unit, scaled_span <= max_bins * digit * unit) for digit in (1, 2, 5)
    )
    return (
        ranges.withColumn("_span", first_match(spans, 1).cast("double"))
        .withColumns(scales)
        .withColumn("numerator", first_match(widths, 10 * unit))
        .drop("_span", "_unit")
    )


def histogram(
    df: DataFrame, value_col: str, max_bins: int = 40, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``bin_start``, ``bin_end`` and ``n`` for each group's non-empty bins, ignoring nulls.

    Edges are aligned to multiples of the group's bin width, so the result can exceed ``max_bins``
    by one. Bins are left-closed and right-open, except the last, which is closed on both sides.
    """
    counts = count_by(
        df.where(isnotnull(value_col)), [*by, col(value_col).alias("_value")], "_count"
    )
    ranges = with_group_aggregates(
        counts, by, smallest=F.min("_value"), largest=F.max("_value")
    )
    numerator = col("numerator")
    denominator = col("denominator")
    bin_index = col("_edge")

    # Scale by whole numbers to keep values on a bin edge exact; dividing by 0.05 would not.
    def to_bin_units(name: str) -> Column:
        return col(name) * denominator / numerator

    last_bin = greatest(
        -_floor_as_double(-to_bin_units("largest")) - 1,
        _floor_as_double(to_bin_units("smallest")),
    )
    return (
        with_bin_width(ranges, max_bins)
        .withColumn("_edge", least(_floor_as_double(to_bin_units("_value")), last_bin))
        .groupBy(
            *by,
            (bin_index * numerator / denominator).alias("bin_start"),
            ((bin_index + 1) * numerator / denominator).alias("bin_end"),
        )
        .agg(F.sum("_count").alias("n"))
    )


def _floor_as_double(value: Column) -> Column:
    """Return the floor as a double, since Spark's ``floor`` is limited to 64-bit integers."""
    rounded = rint(value)
    return rounded - (rounded > value).cast("double")
