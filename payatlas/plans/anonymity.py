"""Anonymized export that enforces distinct l-diversity through column suppression.

Records with the same visible quasi-identifiers form a group (equivalence class). A group is
released once it has enough distinct amounts. The remaining records are regrouped with more columns
masked, and any that still fail at the last mask level are withheld.

Output folder layout::

    download/    the released records as CSV
    summary/     the number of records released at each level, and the number withheld
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    isnotnull,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from payatlas.literals import create_literal_df
from payatlas.operators.joins import find_hot_keys, join_evenly
from payatlas.operators.rows import union_by_name_with_nulls
from payatlas.plans.cleaning import filter_non_null_amounts
from payatlas.schema import AMOUNT_COLUMN
from payatlas.sources.csv_files import write_csv
from payatlas.sources.tables import write_table
from payatlas.workspace import (
    checkpoint_as_table,
    checkpoint_split,
    checkpoint_with_metrics,
)

MIN_AMOUNTS = 5

MASK_LEVELS = range(4)
# Quasi-identifier columns, each mapped to the highest mask level at which it is still visible.
SHOWN_UP_TO = {
    "work_year": 3,
    "experience_level": 3,
    "job_category": 3,
    "job_title": 0,
    "company_size": 1,
    "remote_ratio": 1,
    "country": 2,
}
_JOB = list(SHOWN_UP_TO)


def publish_anonymized(
    clean: DataFrame, output_folder: str, min_amounts: int = MIN_AMOUNTS
) -> DataFrame:
    """Mask, validate, publish and return the cleaned records that have a non-null amount.

    Masked columns are null. If validation fails, the previous download is left unchanged.
    """
    records = checkpoint_as_table(
        filter_non_null_amounts(clean).select(*_JOB, AMOUNT_COLUMN)
    )
    n_records = {}
    masked = mask_levels(records, min_amounts, n_records)
    released = masked.where(isnotnull("mask_level")).select(
        "mask_level", *_JOB, AMOUNT_COLUMN
    )
    check_l_diversity(released, min_amounts)
    # Sort to avoid leaking submission order. The last key spreads duplicate rows across tasks.
    sort_keys = [*released.columns, monotonically_increasing_id()]
    write_csv(released, f"{output_folder}/download", sort_keys, mode="overwrite")
    write_table(
        _build_masking_summary(clean.sparkSession, n_records), output_folder, "summary"
    )
    return released


def mask_levels(
    records: DataFrame,
    min_amounts: int = MIN_AMOUNTS,
    n_records: dict[int | None, int] | None = None,
) -> DataFrame:
    """Mask and checkpoint records, adding the ``mask_level`` that releases each (null if withheld).

    All amounts must be non-null. Each level reads and shuffles only the records not yet released,
    and only its visible columns. If given, ``n_records`` is updated in place with the record count
    per ``mask_level``, collected during checkpointing.
    """
    checkpoint_fn = partial(checkpoint_split, flags=["is_diverse"])
    pending, released_dfs = records, []
    for level in MASK_LEVELS:
        visible_columns = [
            name for name, max_level in SHOWN_UP_TO.items() if level <= max_level
        ]
        masked = pending.drop(*(name for name in _JOB if name not in visible_columns))
        flagged = (
            _with_distinct_amount_count(masked, visible_columns)
            .withColumn("is_diverse", col("n_amounts") >= min_amounts)
            .drop("n_amounts")
        )
        checkpointed, metrics = checkpoint_with_metrics(
            flagged, checkpoint_fn, rows=count("*"), released=count_if("is_diverse")
        )
        released_dfs.append(
            checkpointed.where("is_diverse").withColumn("mask_level", lit(level))
        )
        pending = checkpointed.where("NOT is_diverse").drop("is_diverse")
        if n_records is not None:
            n_records.update(
                {
                    level: metrics["released"],
                    None: metrics["rows"] - metrics["released"],
                }
            )
    return union_by_name_with_nulls(*released_dfs, pending).drop("is_diverse")


def check_l_diversity(released: DataFrame, min_amounts: int = MIN_AMOUNTS) -> None:
    """Raise if any equivalence class has fewer than ``min_amounts`` distinct amounts."""
    groups = released.groupBy(*released.drop(AMOUNT_COLUMN).columns)
    violations = groups.agg(count_distinct(AMOUNT_COLUMN).alias("n")).where(
        col("n") < min_amounts
    )
    if n_violations := violations.count():
        raise ValueError(
            f"{n_violations} groups hold fewer than {min_amounts} distinct amounts"
        )


def _with_distinct_amount_count(records: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``n_amounts``, the number of distinct amounts among records with the same ``keys``.

    Hot keys, whose groups are too large for one task, are counted with an aggregation so that
    their records are not shuffled.
    """
    key_hash = xxhash64(*keys)
    hashed = records.withColumn("_hash", key_hash)
    hot_keys = find_hot_keys(hashed, ["_hash"], count("*"))
    hot_records, other_records = (
        join_evenly(hashed, hot_keys, ["_hash"], how).drop("_hash")
        for how in ("semi", "anti")
    )
    # The hash speeds up the sort but does not compress, so recompute it after the shuffle.
    window = Window.partitionBy("_hash", *keys)
    counted = (
        other_records.repartition(*keys)
        .withColumn("_hash", key_hash)
        .withColumn("_rank", dense_rank().over(window.orderBy(AMOUNT_COLUMN)))
        .withColumn("n_amounts", F.max("_rank").over(window))
        .drop("_hash", "_rank")
    )
    if hot_keys.table.isEmpty():
        return counted
    hot_counts = hot_records.groupBy(*keys).agg(
        count_distinct(AMOUNT_COLUMN).alias("n_amounts")
    )
    return counted.unionByName(join_evenly(hot_records, hot_counts, keys))


def _build_masking_summary(
    spark: SparkSession, n_records: Mapping[int | None, int]
) -> DataFrame:
    """Build one row per mask level and one for withheld records, including zero counts."""
    rows = [("released", level, n_records[level]) for level in MASK_LEVELS]
    rows.append(("withheld", None, n_records[None]))
    schema = "outcome string, mask_level int, n_records bigint"
    return create_literal_df(spark, rows, schema).coalesce(1)
