"""Incremental refresh of the cleaned table after revisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from payatlas.functions.numbers import exact
from payatlas.ingest.revisions import get_latest_revisions
from payatlas.literals import create_literal_df
from payatlas.operators.joins import Lookup, join_evenly, materialize_lookup
from payatlas.operators.outliers import iqr_fences, with_fences, within_fences
from payatlas.operators.sieves import bloom_filter_join
from payatlas.operators.summaries import count_by
from payatlas.plans.cleaning import (
    clean_with_fences,
    drop_excluded_records,
    apply_selection,
    with_job_category,
)
from payatlas.schema import AMOUNT_COLUMN, CLEAN_TYPES, RECORD_TYPES, to_ddl
from payatlas.sources.tables import write_table
from payatlas.sources.versions import VersionedTable
from payatlas.workspace import checkpoint


def open_clean_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Open the cleaned table. Version 0 is the state before any revision."""
    return VersionedTable(spark, f"{base_dir}/clean", to_ddl(CLEAN_TYPES))


def refresh_clean_table(
    salaries: DataFrame, revisions: DataFrame, base_dir: str
) -> DataFrame:
    """Write the cleaned table with all ``revisions`` applied and return the changed records.

    Revisions shift their countries' IQR fences, so unrevised records can also be added or
    removed. Those are checked against the old and new fences without being shuffled. Only revised
    records are joined to detect changes. Every call with the same ``base_dir`` must use the same
    ``salaries``; new records must be supplied as revisions.
    """
    table = open_clean_table(salaries.sparkSession, base_dir)
    _validate_base_digest(salaries, base_dir)
    selected = apply_selection(salaries)
    latest_revisions = checkpoint(get_latest_revisions(revisions))
    revised_ids = materialize_lookup(
        latest_revisions.selectExpr("row_id", "TRUE AS revised")
    )
    upserts = apply_selection(
        latest_revisions.where("change_type = 'upsert'").select(*RECORD_TYPES)
    )
    old_fences, new_fences = _compute_old_and_new_fences(selected, revised_ids, upserts)

    if table.latest() < 0:
        table.write(clean_with_fences(selected, old_fences))
    baseline = table.read(0)

    direct_changes = _diff_records(
        bloom_filter_join(baseline, revised_ids, ["row_id"], "semi"),
        clean_with_fences(upserts, new_fences),
    )
    fence_changes = _find_fence_induced_changes(selected, old_fences, new_fences)
    indirect_changes = join_evenly(fence_changes, revised_ids, ["row_id"], "anti")
    changes = write_table(
        direct_changes.unionByName(indirect_changes), base_dir, "changes"
    )

    unchanged = bloom_filter_join(
        baseline, materialize_lookup(changes.select("row_id")), ["row_id"], "anti"
    )
    table.write(unchanged.unionByName(changes.where("new IS NOT NULL").select("new.*")))
    return changes.selectExpr(
        "row_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'updated' END"
        " AS change",
        f"old.{AMOUNT_COLUMN} AS old_usd",
        f"new.{AMOUNT_COLUMN} AS new_usd",
        "revised",
    )


def _validate_base_digest(salaries: DataFrame, base_dir: str) -> None:
    """Store a digest of the records on the first call, and raise if it differs on a later call."""
    spark = salaries.sparkSession
    hash_sum = F.sum(exact(xxhash64(to_json(struct(*RECORD_TYPES)))))
    digest = salaries.agg(concat_ws(":", count("*"), hash_sum)).first()
    digest_table = VersionedTable(spark, f"{base_dir}/base", "digest string")
    if digest_table.latest() < 0:
        digest_table.write(create_literal_df(spark, [digest], digest_table.schema))
    elif digest_table.read().first() != digest:
        raise ValueError(
            f"{base_dir} was built from other records; add new ones as revisions"
        )


def _compute_old_and_new_fences(
    selected: DataFrame, revised_ids: Lookup, upserts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the IQR fences before and after the revisions in a single pass over the records."""
    originals = bloom_filter_join(selected, revised_ids, ["row_id"], "left").selectExpr(
        "country",
        AMOUNT_COLUMN,
        "IF(revised, array('old'), array('old', 'new')) AS states",
    )
    amounts = originals.union(
        upserts.selectExpr("country", AMOUNT_COLUMN, "array('new')")
    )
    counts = checkpoint(count_by(amounts, amounts.columns)).withColumn(
        "state", explode("states")
    )
    fences = checkpoint(
        iqr_fences(counts, ["state", "country"], AMOUNT_COLUMN, weight="n_rows")
    )
    return fences.where("state = 'old'"), fences.where("state = 'new'")


def _flag_within_fences(
    records: DataFrame, fences: DataFrame, flag_col: str
) -> DataFrame:
    records_with_fences = with_fences(records, fences, ["country"])
    return records_with_fences.withColumn(flag_col, within_fences(AMOUNT_COLUMN)).drop(
        "fence_lo", "fence_hi"
    )


def _record_struct() -> Column:
    return struct(*CLEAN_TYPES)


def _diff_records(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select("row_id", _record_struct().alias("old"))
    new = after.select("row_id", _record_struct().alias("new"))
    changed = old.join(new, "row_id", "full").where("old IS DISTINCT FROM new")
    return changed.withColumn("revised", lit(True))


def _find_fence_induced_changes(
    records: DataFrame, old_fences: DataFrame, new_fences: DataFrame
) -> DataFrame:
    flagged = _flag_within_fences(
        _flag_within_fences(drop_excluded_records(records), old_fences, "was_in"),
        new_fences,
        "is_in",
    )
    return with_job_category(flagged.where("was_in <> is_in")).select(
        "row_id",
        when(col("was_in"), _record_struct()).alias("old"),
        when(col("is_in"), _record_struct()).alias("new"),
        lit(False).alias("revised"),
    )
