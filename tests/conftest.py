"""Fixtures shared by all tests. TEST_DATA_DIR names the folder that holds sf0.001 and sf0.01."""

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from payatlas.operators.joins import BROADCAST_LIMIT_SETTING
from payatlas.schema import TABLE_SCHEMAS
from payatlas.session import build_session
from payatlas.sources.tables import table_path
from tests.awkward_tables import build_edge_case_tables
from tests.support import write_parquet

# The tests run thousands of tiny jobs, which finish before the optimising JIT compiler pays off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("awkward"))
    for table, rows in build_edge_case_tables().items():
        write_parquet(table_path(folder, table), table, rows)
    return folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in TABLE_SCHEMAS:
        write_parquet(table_path(folder, table), table, [])
    return folder


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch) -> None:
    """Force large-table code paths: no broadcasts or coalescing, and a low hot-key threshold."""
    monkeypatch.setattr("payatlas.operators.joins.HOT_KEY_ROWS", 10)
    settings(BROADCAST_LIMIT_SETTING, 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that reports the shuffle bytes written by the test's jobs so far."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline = get_shuffle_write_bytes()
    return lambda: get_shuffle_write_bytes() - baseline


@pytest.fixture
def rows_read(spark):
    """Yield a function that reports the input rows read by the test's jobs so far."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    tracker = context.statusTracker()

    def count_input_records() -> int:
        context.listenerBus().waitUntilEmpty()
        jobs = (
            tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
        return sum(
            context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    context.addJobTag(tag)
    yield count_input_records
    context.removeJobTag(tag)
