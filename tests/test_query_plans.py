"""Test the physical plan properties that determine whether the jobs scale."""

import re
from itertools import takewhile
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from payatlas.catalog import QUERIES
from payatlas.literals import create_literal_df
from payatlas.operators import regression
from payatlas.operators.components import connected_components
from payatlas.operators.joins import BROADCAST_LIMIT_SETTING, materialize_lookup
from payatlas.plans.exports import publish_extracts
from payatlas.plans.inputs import load_clean_records
from payatlas.sources.deliveries import extract_header_lines
from payatlas.sources.tables import read_table
from payatlas.workspace import (
    MAX_FILE_WRITERS_SETTING,
    checkpoint_as_table,
    checkpoint_split,
    new_temp_path,
    get_shared_folder,
)


@pytest.fixture
def plan_of(capsys, settings):
    # Disable auto-broadcast so small test files get the same join strategy as large inputs.
    settings("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run_by(spark, settings):
    """Return a function that runs a job and lists each query's final plan, including checkpoints."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.maxMetadataStringLength", 1000)
    settings("spark.sql.ui.explainMode", "simple")
    store = spark._jsparkSession.sharedState().statusStore()

    def iter_latest_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    def run(job):
        last_id = next(
            (execution.executionId() for execution in iter_latest_executions()), -1
        )
        job().write.format("noop").mode("overwrite").save()
        job_executions = takewhile(
            lambda execution: execution.executionId() > last_id,
            iter_latest_executions(),
        )
        return [
            execution.physicalPlanDescription().split("== Initial Plan ==")[0]
            for execution in job_executions
        ]

    return run


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("selection_kpis", 1),
        ("selection_maps", 1),
        ("selection_rankings", 1),
        ("kpi_year_end_backfill", 1),
        ("trim_until_stable", 1),
        ("grid_sessions", 6),
        ("anonymized_download", 3),
        ("repair_salary_records", 3),
        ("predict_salary", 3),
        ("implausible_record_scores", 5),
    ],
)
def test_jobs_limit_scans_and_avoid_cross_joins_and_python_udfs(
    spark, small_dir, plans_run_by, name, scans
):
    plans = "\n".join(plans_run_by(lambda: QUERIES[name](spark, small_dir)))
    assert len(re.findall(r"FileScan .*/salaries\.parquet", plans)) == scans
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plans)


@pytest.mark.parametrize("limit", [0, 2000])
def test_large_model_does_not_double_scans_per_factor(
    spark, as_if_large, settings, plans_run_by, limit
):
    settings(BROADCAST_LIMIT_SETTING, limit)
    levels = {
        "a": expr("id % 2"),
        "b": expr("id % 3"),
        "title": expr("greatest(id, 100)"),
    }
    effect_rows = [
        ("a", "1", 0.5),
        ("b", "2", 0.25),
        *(("title", str(t), float(t)) for t in range(200)),
    ]
    effects = materialize_lookup(
        create_literal_df(
            spark, effect_rows, "factor string, level string, effect double"
        )
    )
    results = []

    def job():
        results.append(
            regression.with_summed_effects(spark.range(200), effects, levels, "total")
        )
        return results[0]

    assert "\n".join(plans_run_by(job)).count("Range (0, 200,") == 3
    assert sorted(results[0].collect()) == [
        (i, max(i, 100) + 0.5 * (i % 2 == 1) + 0.25 * (i % 3 == 2)) for i in range(200)
    ]


def test_solver_runs_one_query_per_iteration_without_broadcasts(
    spark, as_if_large, monkeypatch, plans_run_by
):
    monkeypatch.setattr("payatlas.operators.linear_systems.COARSE_UNKNOWNS", 3)
    df = spark.range(300).selectExpr(
        "id * id % 7 AS c", "int(sqrt(id)) AS t", "sin(id) AS y"
    )
    plans = plans_run_by(
        lambda: regression.fit_additive_effects(df, "y", {"c": 0, "t": 1})
    )
    step_indices = [i for i, plan in enumerate(plans) if "curvature" in plan]
    assert len(step_indices) > 2 and step_indices == list(
        range(step_indices[0], step_indices[-1] + 1)
    )
    assert not any("stack(" in plans[i] for i in step_indices)


def test_connected_components_uses_skew_join_for_high_degree_vertex(
    spark, settings, plans_run_by
):
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    star_edges = spark.range(1, 200_000).selectExpr("id AS a", "0L AS b")
    join_plans = [
        plan
        for plan in plans_run_by(lambda: connected_components(star_edges))
        if "Join" in plan
    ]
    assert join_plans and all("skew=true" in plan for plan in join_plans)


def test_small_extract_writes_one_file_regardless_of_input_partitions(
    spark, small_dir, tmp_path
):
    clean = load_clean_records(spark, small_dir).where("work_year = 2024")
    publish_extracts(checkpoint_as_table(clean.repartition(8)), str(tmp_path))
    partition_dirs = list(tmp_path.glob("extracts/year=*/category=*"))
    assert partition_dirs and all(
        len(list(path.glob("*.csv"))) == 1 for path in partition_dirs
    )


def test_checkpoint_split_avoids_sort_and_prunes_partitions(spark, plans_run_by):
    df = spark.range(9).selectExpr("id", "id < 2 AS low")
    original_max_writers = spark.conf.get(MAX_FILE_WRITERS_SETTING)
    read_plan, write_plan = plans_run_by(
        lambda: checkpoint_split(df, ["low"]).where("low")
    )
    assert not re.search("Sort|Exchange", write_plan)
    assert re.search(r"PartitionFilters: \[[^]]*low", read_plan)
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == original_max_writers


def test_header_extraction_does_not_sort(spark, small_dir, plan_of):
    assert "Sort" not in plan_of(
        extract_header_lines(read_table(spark, small_dir, "salary_csv_lines"))
    )


def test_cleaning_does_not_shuffle_records(spark, small_dir, plan_of):
    plan = plan_of(load_clean_records(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange|Python", plan)


def test_selection_filters_are_pushed_down(spark, small_dir, plan_of):
    pushed_filters = re.search(
        "PushedFilters: (.*)", plan_of(QUERIES["facet_filter"](spark, small_dir))
    )[1]
    for column in ("work_year", "employee_residence", "job_title", "experience_level"):
        assert f"In({column}," in pushed_filters
    assert "IsNotNull(salary)" in pushed_filters


def test_ranking_prunes_columns_and_limits_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["top_titles_per_category"](spark, small_dir))
    assert re.search(r"row_number\(\), 10, Partial", plan)
    assert not re.search("remark|submitted_at|company_size", plan)


@pytest.mark.parametrize("name", ["selection_rankings", "reclassify_with_draft_rules"])
def test_matching_uses_only_equi_joins(spark, small_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(QUERIES[name](spark, small_dir))
    )


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert new_temp_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
