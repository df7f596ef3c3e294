"""Compare each catalog query that has reference SQL against the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from payatlas.catalog import QUERIES
from tests.support import assert_tables_equal, run_sql, load_reference_sql

WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]
# Queries that return fixed rows or read back their own output, even when the input is empty.
EMPTY_INPUT_QUERIES = [
    "anonymized_download",
    "column_profile",
    "dashboard_from_csv",
    "dashboard_per_file",
    "fence_sensitivity",
    "grid_sessions",
    "incremental_file_load",
    "keyword_rule_audit",
    "kpi_year_end_backfill",
    "repair_salary_records",
    "salary_cube",
    "stream_running_means",
    "stream_salary_ingest",
]
CASES = [
    *((name, tables) for tables in ("small_dir", "awkward_dir") for name in WITH_SQL),
    *((name, "empty_dir") for name in EMPTY_INPUT_QUERIES),
]


def assert_matches_sql(spark, name, data_dir):
    assert_tables_equal(
        QUERIES[name](spark, data_dir).toArrow(),
        run_sql(load_reference_sql(name), data_dir),
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since a single small job barely uses one core."""
    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]

    def submit_comparison(pool, name, data_dir_fixture):
        compare = inheritable_thread_target(spark)(assert_matches_sql)
        return pool.submit(
            compare, spark, name, request.getfixturevalue(data_dir_fixture)
        )

    with ThreadPoolExecutor(6) as pool:
        return {case: submit_comparison(pool, *case) for case in cases}


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "anonymized_download",
        "clean_salaries",
        "dashboard_per_file",
        "grid_sessions",
        "load_salary_csv",
        "merge_salary_revisions",
        "repair_salary_records",
        "salary_revision_history",
        "selection_rankings",
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(spark, name, awkward_dir)
