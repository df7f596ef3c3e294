import pytest

from payatlas.literals import create_literal_df
from payatlas.plans.inputs import read_country_codes, read_salaries
from payatlas.sources.buckets import BucketedTable
from payatlas.sources.versions import VersionedTable
from payatlas.streaming.intake import DistinctSubmissions, OutlierAlerts, SalaryIngest
from payatlas.streaming.revision_totals import RevisionTotals
from payatlas.streaming.sources import read_file_stream, replay_table
from payatlas.streaming.summaries import (
    FacetOptions,
    RollingIntake,
    RunningMeans,
    WorldMap,
)
from payatlas.streaming.tables import AppendTable, BatchTable, latest_by_key, sum_by_key
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    assert_tables_equal,
    records,
    make_revision,
    make_revisions_df,
    run_sql,
    make_salaries_df,
    load_reference_sql,
    collect_sorted_tuples,
    write_parquet,
)

JOBS = {
    "stream_salary_ingest": SalaryIngest,
    "stream_distinct_submissions": DistinctSubmissions,
    "stream_outlier_alerts": OutlierAlerts,
    "stream_running_means": RunningMeans,
    "stream_facet_options": FacetOptions,
    "stream_rolling_intake": RollingIntake,
    "stream_world_map": WorldMap,
    "stream_revision_totals": RevisionTotals,
}


def create_job(job_class, spark, job_dir, data_dir):
    country_codes_df = read_country_codes(spark, data_dir)
    extra_args = {
        SalaryIngest: [country_codes_df],
        WorldMap: [country_codes_df],
        OutlierAlerts: [2023],
    }
    job = job_class(spark, str(job_dir), *extra_args.get(job_class, []))
    if job_class in (OutlierAlerts, RevisionTotals):
        job.initialise(read_salaries(spark, data_dir))
    return job


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_failure_between_write_and_commit(
    spark, awkward_dir, tmp_path, name
):
    job_class = JOBS[name]
    input_dir = tmp_path / "arrivals"
    job_dir = tmp_path / "job"
    rows = build_edge_case_tables()[job_class.source_table][::-1]
    input_dir.mkdir()

    def write_input_and_run(file_name, batch_rows):
        write_parquet(input_dir / file_name, job_class.source_table, batch_rows)
        stream_df = read_file_stream(spark, str(input_dir), job_class.source_table)
        return create_job(job_class, spark, job_dir, awkward_dir).catch_up(stream_df)

    write_input_and_run("first.parquet", rows[:150])
    # Delete the checkpoint commits so the batch is reprocessed after its output has been written.
    for commit_file in (job_dir / "progress/commits").iterdir():
        commit_file.unlink()
    write_input_and_run("nothing.parquet", [])
    result_df = write_input_and_run("rest.parquet", rows[150:])
    assert_tables_equal(
        result_df.toArrow(), run_sql(load_reference_sql(name), awkward_dir)
    )


def test_ingest_preserves_all_rows_across_replayed_micro_batches(
    spark, awkward_dir, tmp_path
):
    job = create_job(SalaryIngest, spark, tmp_path, awkward_dir)
    conf_before = spark.conf.getAll
    query = job.start(replay_table(spark, awkward_dir, "salaries"), availableNow=True)
    query.awaitTermination()

    assert spark.conf.getAll == conf_before
    assert len(query.recentProgress) == 3
    output_ids_df = (
        job.result().select("row_id").union(job.quarantined().select("row_id"))
    )
    assert collect_sorted_tuples(output_ids_df) == collect_sorted_tuples(
        read_salaries(spark, awkward_dir).select("row_id")
    )
    for row in job.quarantined().collect():
        assert all(row[field] is None for field in row.missing.split(","))


def test_duplicates_are_pre_aggregated_before_state_store_lookup(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    write_parquet(input_dir / "flood.parquet", "salaries", records([{}] * 5000))
    job = DistinctSubmissions(spark, str(tmp_path / "job"))
    query = job.start(
        read_file_stream(spark, str(input_dir), "salaries"), availableNow=True
    )
    query.awaitTermination()

    assert job.result().count() == 1
    assert query.lastProgress.stateOperators[0].customMetrics["rocksdbGetCount"] < 10


def test_revision_reads_only_matching_bucket_of_base_table(
    spark, tmp_path, monkeypatch
):
    job = RevisionTotals(spark, str(tmp_path), bucket_rows=100)
    job.initialise(make_salaries_df(spark, [{}] * 2000))
    original_read_around = BucketedTable.read_around
    captured_dfs = []

    def spy_read_around(table, keys):
        captured_dfs.append(original_read_around(table, keys))
        return captured_dfs[-1]

    monkeypatch.setattr(BucketedTable, "read_around", spy_read_around)
    job.apply_batch(
        make_revisions_df(spark, [make_revision(1, 77, day=1, salary_in_usd=52_000)]), 0
    )
    (bucket_df,) = captured_dfs
    assert len(bucket_df.inputFiles()) == 1 and bucket_df.count() < 150
    assert collect_sorted_tuples(job.result()) == [(2023, "Data Science", 2000, 50_001)]


@pytest.mark.parametrize(
    ("fold", "expected"),
    [
        (latest_by_key(["k"]), [(0, 4), (1, 3)]),
        (sum_by_key(["k"], "v"), [(0, 6), (1, 4)]),
    ],
)
def test_batch_table_writes_are_idempotent_across_snapshots(
    spark, tmp_path, fold, expected
):
    schema = "k int, v bigint"
    table = BatchTable(
        VersionedTable(spark, str(tmp_path), schema), fold, snapshot_every=3
    )
    assert collect_sorted_tuples(table.read()) == []
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.write(
            create_literal_df(spark, [(batch_id % 2, batch_id)], schema), batch_id
        )
    assert collect_sorted_tuples(table.read()) == expected
    assert {row.version for row in table.unfolded(4).collect()} == {3, 4}


def test_append_table_compacts_batches_without_duplicates(spark, tmp_path):
    schema = "batch int"
    table = AppendTable(VersionedTable(spark, str(tmp_path), schema), fan_in=2)
    assert collect_sorted_tuples(table.read()) == []
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.write(create_literal_df(spark, [(batch_id,)], schema), batch_id)
    # Simulate a failure after a batch is written but before its batch range is compacted.
    table.versions.write(create_literal_df(spark, [(5,)], schema), 5)
    result_df = table.read()
    assert collect_sorted_tuples(result_df) == [(batch_id,) for batch_id in range(6)]
    scanned_dirs = {path.split("/")[-2] for path in result_df.inputFiles()}
    assert scanned_dirs == {"batches=0-3", "version=4", "version=5"}
