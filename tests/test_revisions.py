import pytest
from pyspark.sql.functions import col, sha2

from payatlas.ingest.clean_refresh import open_clean_table, refresh_clean_table
from payatlas.ingest.revisions import SalaryStore
from payatlas.plans.cleaning import clean_salaries
from payatlas.sources.tables import read_table
from payatlas.sources.versions import VersionedTable
from tests.support import (
    make_revision,
    make_revisions_df,
    make_salaries_df,
    collect_sorted_tuples,
)


def test_merge_ignores_stale_and_replayed_revisions(spark, tmp_path):
    store = SalaryStore(spark, str(tmp_path))
    store.initialise(
        make_salaries_df(spark, [{"salary_in_usd": usd} for usd in (10, 20, 30, 40)])
    )
    first_batch = [
        make_revision(1, 1, day=5, salary_in_usd=None),
        make_revision(2, 2, day=5, change="delete"),
        make_revision(3, 3, day=5, change="delete"),
        make_revision(4, 4, day=None),
        make_revision(5, 4, day=5, change="UPSERT"),
    ]
    second_batch = [
        make_revision(6, 1, day=4, salary_in_usd=11),
        make_revision(7, 2, day=4, salary_in_usd=21),
        make_revision(8, 3, day=5, salary_in_usd=31),
        make_revision(9, 9, day=1, salary_in_usd=91),
    ]
    for batch in (first_batch, second_batch, first_batch):
        store.initialise(make_salaries_df(spark, []))
        store.merge(make_revisions_df(spark, batch))

    merged_df = store.records().select("row_id", "salary_in_usd", "revision_id")
    assert collect_sorted_tuples(merged_df) == [
        (1, None, 1),
        (3, 31, 8),
        (4, 40, None),
        (9, 91, 9),
    ]
    quarantined_df = store.quarantined().select("revision_id", "reason")
    assert collect_sorted_tuples(quarantined_df) == [
        (4, "no_revised_at"),
        (5, "unknown_change_type"),
    ]


def test_merge_does_not_shuffle_unchanged_records(
    spark, tmp_path, as_if_large, shuffled_bytes
):
    # Use hashes as synthetic remarks: they compress poorly, so every shuffled record adds bytes.
    remark = sha2(col("row_id").cast("string"), 512)
    store = SalaryStore(spark, str(tmp_path))
    store.initialise(make_salaries_df(spark, [{}] * 4000).withColumn("remark", remark))
    store.merge(
        make_revisions_df(
            spark, [make_revision(1, 1, day=5), make_revision(2, 2, 5, change="delete")]
        )
    )
    assert 0 < shuffled_bytes() < 10 * 4000
    unchanged_rows = [(row_id, None) for row_id in range(3, 4001)]
    assert collect_sorted_tuples(store.records()["row_id", "revision_id"]) == [
        (1, 1),
        *unchanged_rows,
    ]


def test_merge_requires_initialised_store(spark, tmp_path):
    with pytest.raises(ValueError, match="initialised"):
        SalaryStore(spark, str(tmp_path)).merge(make_revisions_df(spark, []))


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_tuples(table.read()) == []
    table.write(spark.range(1))
    (tmp_path / "version=1").mkdir()
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "version=1/part-0.parquet").write_bytes(b"cut off")
    assert collect_sorted_tuples(table.read()) == [(0,)]

    table.write(spark.range(5, 6))
    assert collect_sorted_tuples(table.read_range(0, table.latest())) == [
        (0, 0),
        (5, 1),
    ]


def test_refresh_matches_full_recompute_and_is_idempotent(spark, awkward_dir, tmp_path):
    salaries_df = read_table(spark, awkward_dir, "salaries")
    revisions_df = read_table(spark, awkward_dir, "salary_revisions")
    store = SalaryStore(spark, str(tmp_path))
    store.initialise(salaries_df)
    store.merge(revisions_df)
    expected = collect_sorted_tuples(
        clean_salaries(store.records().drop("revision_id"))
    )

    refresh_results = []
    for _ in range(2):
        refresh_results.append(
            collect_sorted_tuples(
                refresh_clean_table(salaries_df, revisions_df, str(tmp_path))
            )
        )
        assert (
            collect_sorted_tuples(open_clean_table(spark, str(tmp_path)).read())
            == expected
        )
    assert refresh_results[0] == refresh_results[1]


def test_refresh_rejects_mismatched_source_records(spark, tmp_path):
    empty_revisions_df = make_revisions_df(spark, [])
    refresh_clean_table(
        make_salaries_df(spark, [{}] * 3), empty_revisions_df, str(tmp_path)
    )
    with pytest.raises(ValueError, match="other records"):
        refresh_clean_table(
            make_salaries_df(spark, [{}] * 4), empty_revisions_df, str(tmp_path)
        )
    assert open_clean_table(spark, str(tmp_path)).read().count() == 3
