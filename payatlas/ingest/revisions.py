"""Upserts and deletes of salary records.

Revisions can arrive late, out of order or duplicated. For each record, the valid revision with
the latest ``revised_at`` takes precedence, with ties broken by the highest ``revision_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from payatlas.functions.conditions import first_match
from payatlas.operators.joins import join_evenly, join_lookup, materialize_lookup
from payatlas.operators.ordering import last_per_key, with_row_number
from payatlas.operators.sieves import bloom_filter_join
from payatlas.schema import AMOUNT_COLUMN, RECORD_TYPES, RESIDENCE_COLUMN, TABLE_SCHEMAS
from payatlas.sources.versions import VersionedTable
from payatlas.workspace import checkpoint_as_table

REVISION_ORDER = ("revised_at", "revision_id")
HISTORY_COLUMNS = ("work_year", "job_title", RESIDENCE_COLUMN, AMOUNT_COLUMN)


def invalid_reason() -> Column:
    """Return the reason a revision is invalid, or null if it is valid."""
    is_known_change = col("change_type").isin("upsert", "delete").eqNullSafe(True)
    return first_match(
        [
            ("unknown_change_type", ~is_known_change),
            ("no_revised_at", isnull("revised_at")),
        ]
    )


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the upserts and deletes with a non-null ``revised_at``."""
    return revisions.where(invalid_reason().isNull())


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision for each record."""
    return last_per_key(filter_valid_revisions(revisions), ["row_id"], REVISION_ORDER)


class SalaryStore:
    """A versioned salary table into which revisions are merged.

    A revised record keeps the timestamp and id of its latest revision, and a deleted record is
    kept as a tombstone. Merges are therefore idempotent, and a late-arriving older revision has
    no effect.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = TABLE_SCHEMAS["salary_revisions"]
        self._table = VersionedTable(spark, f"{base_dir}/salaries", schema)
        self._quarantine = VersionedTable(
            spark, f"{base_dir}/quarantine", f"{schema}, reason string"
        )

    def initialise(self, salaries: DataFrame) -> None:
        """Write the unrevised base records, unless the store is already initialised."""
        if self._table.latest() < 0:
            self._table.write(salaries.select(*RECORD_TYPES))

    def merge(self, revisions: DataFrame) -> None:
        """Merge valid revisions into a new table version and quarantine the invalid ones."""
        current_version = self._table.latest()
        if current_version < 0:
            raise ValueError(
                "The store must be initialised before revisions are merged"
            )
        invalid_revisions = revisions.withColumn("reason", invalid_reason()).where(
            "reason IS NOT NULL"
        )
        self._quarantine.write(invalid_revisions, current_version)

        snapshot = self._table.read(current_version)
        applied_revisions = snapshot.where("revision_id IS NOT NULL")
        latest_revisions = checkpoint_as_table(
            get_latest_revisions(applied_revisions.unionByName(revisions))
        )
        revised_ids = materialize_lookup(
            latest_revisions.select("row_id"), checkpoint_as_table
        )
        unrevised = bloom_filter_join(
            snapshot.where("revision_id IS NULL"), revised_ids, ["row_id"], "anti"
        )
        self._table.write(unrevised.unionByName(latest_revisions), current_version + 1)

    def records(self) -> DataFrame:
        """Return the current non-deleted records, each with its latest ``revision_id``, if any."""
        active_records = self._table.read().where(
            "change_type IS DISTINCT FROM 'delete'"
        )
        return active_records.select(*RECORD_TYPES, "revision_id")

    def quarantined(self) -> DataFrame:
        """Return the distinct invalid revisions from all merges, each with its ``reason``."""
        return self._quarantine.read_appended(self._table.latest() - 1).distinct()


def build_revision_history(salaries: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with 1-based versions, ``valid_from`` and ``valid_to``.

    Only the revisions are sorted, and skewed keys are spread across several tasks. The original
    records only need a lookup of their first revision's timestamp.
    """
    is_deleted = col("change_type") == "delete"
    changes = filter_valid_revisions(revisions).select(
        "row_id",
        "revision_id",
        col("revised_at").alias("valid_from"),
        is_deleted.alias("is_deleted"),
        *(when(~is_deleted, col(name)).alias(name) for name in HISTORY_COLUMNS),
    )
    changes = with_row_number(
        changes.distinct(), ["row_id"], ["valid_from", "revision_id"], "step"
    )
    end_times = materialize_lookup(
        changes.selectExpr("row_id", "step - 1 AS step", "valid_from AS valid_to")
    )
    original_end_times = end_times.where("step = 0").select("row_id", "valid_to")

    originals = bloom_filter_join(
        salaries.select("row_id", *HISTORY_COLUMNS),
        original_end_times,
        ["row_id"],
        "left",
    ).withColumns({"version_no": lit(1).cast("bigint"), "is_deleted": lit(False)})

    revised_originals = bloom_filter_join(
        salaries.select("row_id"), original_end_times, ["row_id"], "semi"
    )
    version_offsets = revised_originals.withColumn("versions_before", lit(1))
    revised_versions = join_evenly(changes, end_times, ["row_id", "step"], "left")
    revised_versions = join_lookup(
        revised_versions, version_offsets, ["row_id"], "left"
    ).withColumn("version_no", expr("step + coalesce(versions_before, 0)"))
    return originals.unionByName(revised_versions, allowMissingColumns=True).select(
        "row_id",
        "version_no",
        "revision_id",
        "valid_from",
        "valid_to",
        "is_deleted",
        *HISTORY_COLUMNS,
    )
