"""Tests that compare sketches, samples and confidence intervals with exact values."""

import math

import numpy as np
import pytest

from payatlas.analysis import queries
from payatlas.analysis.bootstrap import bootstrap_median_intervals
from payatlas.analysis.previews import approx_frequent_titles, stratified_sample
from payatlas.literals import create_literal_df
from payatlas.plans.cleaning import filter_complete_records, apply_selection
from payatlas.plans.inputs import load_clean_records, read_salaries
from tests.support import group_rows_by, collect_sorted_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def amounts(rows):
    return sorted(row.salary_in_usd for row in rows if row.salary_in_usd is not None)


def assert_between_positions(value, sorted_values, low, high):
    last_index = len(sorted_values) - 1
    assert (
        sorted_values[max(math.floor(low), 0)]
        <= value
        <= sorted_values[min(math.ceil(high), last_index)]
    )


def assert_near_quantile(value, sorted_values, p, rank_error):
    last_index = len(sorted_values) - 1
    assert_between_positions(
        value,
        sorted_values,
        (p - rank_error) * last_index,
        (p + rank_error) * last_index,
    )


def test_approx_quartiles_are_within_half_percent_rank_error(spark, data_dir):
    rows_by_country = group_rows_by(
        apply_selection(read_salaries(spark, data_dir)).collect(), "country"
    )
    result = queries.approx_country_fences(spark, data_dir).collect()
    assert {row.country for row in result} == {
        c for c, rows in rows_by_country.items() if amounts(rows)
    }
    for row in result:
        sorted_amounts = amounts(rows_by_country[row.country])
        fence_margin = 1.5 * (row.q3 - row.q1)
        assert_near_quantile(row.q1, sorted_amounts, 0.25, 0.005)
        assert_near_quantile(row.q3, sorted_amounts, 0.75, 0.005)
        assert (row.n, row.lo, row.hi) == (
            len(sorted_amounts),
            row.q1 - fence_margin,
            row.q3 + fence_margin,
        )


def test_merged_sketches_estimate_kpis_by_year_by_country_and_overall(spark, data_dir):
    clean_rows = load_clean_records(spark, data_dir).collect()
    groups = {(None, None): clean_rows}
    groups |= {
        (year, None): rows
        for year, rows in group_rows_by(clean_rows, "work_year").items()
    }
    groups |= {
        (None, country): rows
        for country, rows in group_rows_by(clean_rows, "country").items()
    }
    result = queries.approx_kpi_rollup(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        rows = groups[row.work_year, row.country]
        assert row.n_rows == len(rows)
        assert row.n_titles == pytest.approx(
            len({r.job_title for r in rows}), rel=0.05, abs=2
        )
        if amounts(rows):
            assert_near_quantile(row.median_usd, amounts(rows), 0.5, 0.02)
        else:
            assert row.median_usd is None


def assert_frequent_titles(result_df, records_df):
    exact_counts = dict(records_df.groupBy("job_title").count().collect())
    total = sum(exact_counts.values())
    estimated_counts = dict(result_df.collect())
    assert estimated_counts.keys() >= {
        title for title, n in exact_counts.items() if n >= 0.005 * total
    }
    for title, estimate in estimated_counts.items():
        assert exact_counts[title] >= 0.004 * total
        assert abs(estimate - exact_counts[title]) <= 0.001 * total


def test_frequent_titles(spark, data_dir):
    records_df = filter_complete_records(read_salaries(spark, data_dir))
    assert_frequent_titles(queries.approx_frequent_titles(spark, data_dir), records_df)


def test_frequent_titles_when_long_tail_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id < 1000 THEN 'enough' WHEN id < 1799 THEN 'too few' ELSE string(id) END"
    records_df = spark.range(200_000, numPartitions=3).selectExpr(
        f"{title_expr} AS job_title"
    )
    assert_frequent_titles(approx_frequent_titles(records_df), records_df)


def test_stratified_sample_covers_every_country_uniformly(spark, data_dir):
    rows_by_country = group_rows_by(
        load_clean_records(spark, data_dir).collect(), "country"
    )
    samples_by_country = group_rows_by(
        queries.stratified_preview_sample(spark, data_dir).collect(), "country"
    )
    assert samples_by_country.keys() == rows_by_country.keys()
    for country, sample in samples_by_country.items():
        ids = sorted(row.row_id for row in rows_by_country[country])
        sampled_ids = sorted({row.row_id for row in sample} & set(ids))
        assert len(sample) == len(sampled_ids) == min(len(ids), 100)
        assert sum(row.weight for row in sample) == pytest.approx(len(ids))
        ecdfs = [
            np.searchsorted(values, ids, "right") / len(values)
            for values in (ids, sampled_ids)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.3


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    clean_df = load_clean_records(spark, awkward_dir)
    sample = collect_sorted_tuples(stratified_sample(clean_df, 5))
    assert (
        collect_sorted_tuples(stratified_sample(clean_df.repartition(7), 5)) == sample
    )
    assert collect_sorted_tuples(stratified_sample(clean_df, 5, seed=1)) != sample


def test_median_intervals_are_within_theoretical_bounds(spark, data_dir):
    rows_by_category = group_rows_by(
        load_clean_records(spark, data_dir).collect(), "job_category"
    )
    result = queries.bootstrap_median_intervals(spark, data_dir).collect()
    eligible_categories = {
        category
        for category, rows in rows_by_category.items()
        if len(amounts(rows)) >= 30
    }
    assert {row.job_category for row in result} == eligible_categories
    for row in result:
        sorted_amounts = amounts(rows_by_category[row.job_category])
        median_rank = (len(sorted_amounts) - 1) / 2
        sqrt_n = math.sqrt(len(sorted_amounts))
        assert (row.n, row.median_usd) == (
            len(sorted_amounts),
            np.median(sorted_amounts),
        )
        assert_between_positions(
            row.low_usd,
            sorted_amounts,
            median_rank - 1.5 * sqrt_n,
            median_rank - 0.5 * sqrt_n,
        )
        assert_between_positions(
            row.high_usd,
            sorted_amounts,
            median_rank + 0.5 * sqrt_n,
            median_rank + 1.5 * sqrt_n,
        )


def test_median_intervals_match_numpy_bootstrap_and_are_deterministic(spark):
    rows = [(str(n), amount) for n in (100, 101) for amount in range(n)]
    clean_df = create_literal_df(
        spark, rows, "job_category string, salary_in_usd bigint"
    )
    result = collect_sorted_tuples(
        bootstrap_median_intervals(clean_df, resamples=20_000)
    )
    assert (
        collect_sorted_tuples(
            bootstrap_median_intervals(clean_df.repartition(3), resamples=20_000)
        )
        == result
    )
    for _, n, _, low, high in result:
        medians = np.median(
            np.random.default_rng(0).integers(n, size=(20_000, n)), axis=1
        )
        assert [low, high] == pytest.approx(np.quantile(medians, [0.025, 0.975]), abs=1)
