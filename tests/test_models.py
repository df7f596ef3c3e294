"""Test models against a closed-form solution where one exists, otherwise on held-out records."""

import itertools
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from payatlas.literals import create_literal_df
from payatlas.models import classifiers, queries, raking, salary
from payatlas.models.effects import FEATURE_COLUMNS
from payatlas.models.plausibility import implausible_record_scores
from payatlas.operators.clustering import refine_clusters
from payatlas.operators.joins import BROADCAST_LIMIT_SETTING
from payatlas.operators.regression import fit_additive_effects
from payatlas.plans.cleaning import rename_residence_to_country, with_job_category
from payatlas.plans.inputs import load_clean_records, read_salaries
from tests.support import group_rows_by, make_salaries_df, collect_sorted_tuples


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_regression_rows(spark, data_dir):
    clean = load_clean_records(spark, data_dir).where("salary_in_usd > 0")
    return clean.selectExpr(
        "*", "'all' AS intercept", "ln(salary_in_usd) AS y"
    ).collect()


def brute_force_ridge(rows, penalties):
    """Fit ridge regression on the full design matrix; return ``{(factor, level): (n, effect)}``."""
    levels = [
        [(f, str(row[f])) for f in penalties if row[f] is not None] for row in rows
    ]
    index = {
        level: i for i, level in enumerate({level for row in levels for level in row})
    }
    design = np.zeros((len(rows), len(index)))
    for i, row in enumerate(levels):
        design[i, [index[level] for level in row]] = 1
    matrix = design.T @ design + np.diag([penalties[factor] for factor, _ in index])
    effects = np.linalg.solve(matrix, design.T @ [row.y for row in rows])
    return {level: (design[:, i].sum(), effects[i]) for level, i in index.items()}


def test_pay_drivers(spark, data_dir):
    penalties = {"intercept": 0} | dict.fromkeys(FEATURE_COLUMNS, 10)
    expected = brute_force_ridge(collect_regression_rows(spark, data_dir), penalties)
    result = queries.pay_drivers(spark, data_dir).collect()
    assert {
        row[:2]: pytest.approx((row.n, np.log(row.multiplier))) for row in result
    } == expected


def test_title_pay_net_of_country(spark, data_dir):
    solution = brute_force_ridge(
        collect_regression_rows(spark, data_dir), {"country": 0, "job_title": 5}
    )
    expected = {
        level: fit for (factor, level), fit in solution.items() if factor == "job_title"
    }
    result = queries.title_pay_net_of_country(spark, data_dir).collect()
    actual = {
        title: pytest.approx((n, np.log(multiplier)), abs=0.001)
        for title, n, multiplier in result
    }
    assert actual == expected


@pytest.mark.parametrize(
    ("coarse", "broadcast_limit"), [(1024, 0), (10, 2**25), (0, 2**25)]
)
def test_weakly_connected_markets_match_ridge_across_size_thresholds(
    spark, settings, monkeypatch, coarse, broadcast_limit
):
    monkeypatch.setattr("payatlas.operators.linear_systems.COARSE_UNKNOWNS", coarse)
    settings(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = np.random.default_rng(5)
    cells = [(c, c // 3 * 40 + rng.integers(41)) for c in rng.integers(9, size=4000)]
    rows = [
        (int(c), f"t={t}", 10 + c / 4 + t / 60 + rng.normal(0, 0.2)) for c, t in cells
    ]
    rows += [(0, None, 9.0), (None, "nowhere", 1.0)]
    df = create_literal_df(spark, rows, "c int, t string, y double")
    penalties = {"c": 0, "t": 5}
    effects = fit_additive_effects(df, "y", penalties).collect()
    expected = brute_force_ridge(df.collect(), penalties)
    assert {row[:2]: pytest.approx(row[2:], abs=0.001) for row in effects} == expected


def test_nested_factor_hint_does_not_change_effects(spark, monkeypatch):
    monkeypatch.setattr("payatlas.operators.linear_systems.COARSE_UNKNOWNS", 4)
    monkeypatch.setattr("payatlas.operators.regression.NESTED_FAMILIES", 3)
    rng = np.random.default_rng(6)
    titles = rng.integers(60, size=900).tolist()
    rows = [(t % 4, t, t % 4 + rng.normal(10, 0.2)) for t in titles]
    df = create_literal_df(
        spark, [*rows, (0, 1, 9.0), (None, 99, 1.0)], "c int, t int, y double"
    )
    penalties = {"c": 0, "t": 1}
    effects = fit_additive_effects(df, "y", penalties, nested=("t", "c")).collect()
    expected = brute_force_ridge(df.collect(), penalties)
    assert {row[:2]: pytest.approx(row[2:], abs=0.001) for row in effects} == expected


def test_salary_model_beats_country_mean_baseline_on_held_out_years(
    spark, small_dir, tmp_path
):
    clean = load_clean_records(spark, small_dir)
    scored = salary.predict_salary(clean, 2024, str(tmp_path)).toPandas()
    records = (
        clean.drop("salary_in_usd")
        .toPandas()
        .merge(scored, on="row_id", validate="1:1")
    )
    assert len(records) == clean.count()
    predictors = [*FEATURE_COLUMNS, "job_title"]
    assert records.groupby(predictors, dropna=False).predicted_usd.nunique().max() == 1

    labeled = records[records.salary_in_usd > 0].assign(
        y=lambda pdf: np.log(pdf.salary_in_usd)
    )
    training = labeled[labeled.work_year <= 2024]
    held_out = labeled[labeled.held_out]
    baseline_pred = held_out.country.map(training.groupby("country").y.mean()).fillna(
        training.y.mean()
    )
    model_mae = (np.log(held_out.predicted_usd) - held_out.y).abs().mean()
    baseline_mae = (baseline_pred - held_out.y).abs().mean()
    assert model_mae < 0.7 * baseline_mae
    metrics = spark.read.parquet(str(tmp_path / "evaluation")).first()
    assert tuple(metrics) == pytest.approx((len(held_out), model_mae, baseline_mae))


@pytest.mark.parametrize("training", ["work_year <= 2024", "work_year = 2023", "FALSE"])
def test_predictions_are_finite_and_positive(spark, awkward_dir, training):
    clean = load_clean_records(spark, awkward_dir)
    scored = salary.with_predicted_salary(
        clean, salary.fit_salary_model(clean.where(training))
    )
    assert all(0 < row.predicted_usd < np.inf for row in scored.collect())


def test_rare_title_gets_own_effect_at_high_cardinality(spark):
    common = [{"job_title": f"Clerk {i}"} for i in range(600)] * 5
    rare = [{"job_title": "Chief Clerk", "salary_in_usd": 400_000}] * 4
    records = with_job_category(
        rename_residence_to_country(make_salaries_df(spark, common + rare))
    )
    scored = salary.with_predicted_salary(records, salary.fit_salary_model(records))
    # With four records and a ridge penalty of 1, the effect shrinks to 4/5 of its unpenalized value.
    estimate = scored.where("job_title = 'Chief Clerk'").first().predicted_usd
    assert estimate == pytest.approx(50_000 * 8**0.8, rel=0.01)


def test_trend_extrapolation_is_capped_at_given_years(spark):
    effects = [("intercept", "all", 2, np.log(1000))]
    effects += [("work_year", "2020", 1, -np.log(2)), ("work_year", "2021", 1, 0.0)]
    model = create_literal_df(
        spark, effects, "factor string, level string, n bigint, effect double"
    )
    future_df = with_job_category(
        rename_residence_to_country(make_salaries_df(spark, [{"work_year": 2024}]))
    )
    scored = (
        salary.with_predicted_salary(future_df, model, years) for years in (0, 2, 9)
    )
    assert [df.first().predicted_usd for df in scored] == [1000, 4000, 8000]


def test_inferred_levels_beat_majority_class_baseline(spark, small_dir, tmp_path):
    salaries = read_salaries(spark, small_dir)
    predicted = classifiers.infer_experience_level(salaries, 2024, str(tmp_path))
    records = predicted.join(salaries, "row_id").toPandas()
    assert set(records.predicted_level) == {"EN", "MI", "SE", "EX"}
    assert set(records.role[records.experience_level.isna()]) == {"unknown"}

    held_out = records[records.role == "held_out"]
    majority_class = records.experience_level[records.role == "train"].mode()[0]
    is_correct = held_out.predicted_level == held_out.experience_level
    assert (
        is_correct.mean() > (held_out.experience_level == majority_class).mean() + 0.1
    )
    confusion = spark.read.parquet(str(tmp_path / "confusion"))
    assert (
        sum(n for label, prediction, n in confusion.collect() if label == prediction)
        == is_correct.sum()
    )


def test_suggested_categories_match_rules_on_held_out_titles(
    spark, small_dir, tmp_path
):
    salaries = read_salaries(spark, small_dir)
    titles = classifiers.suggest_job_categories(
        salaries, 2024, str(tmp_path)
    ).toPandas()
    held_out = titles[titles.role == "held_out"]
    accuracy = (held_out.suggested_category == held_out.rule_category).mean()
    assert len(held_out) >= 100 and accuracy > 0.9
    assert spark.read.parquet(str(tmp_path / "accuracy")).first() == (
        len(held_out),
        accuracy,
    )
    assert "Autre" not in set(titles.suggested_category)
    assert titles.confidence.between(0, 1).all()
    assert titles.groupby(titles.job_title.str.lower()).confidence.nunique().max() == 1


def test_classifiers_handle_one_or_no_training_labels(spark, tmp_path):
    overrides = [{"experience_level": None}, {"work_year": 2025, "job_title": ""}]
    salaries = make_salaries_df(spark, overrides)
    levels = classifiers.infer_experience_level(salaries, 2024, str(tmp_path))
    assert collect_sorted_tuples(levels) == [
        (1, "unknown", "MI"),
        (2, "held_out", "MI"),
    ]
    titles = classifiers.suggest_job_categories(salaries, 2024, str(tmp_path))
    assert {row.suggested_category for row in titles.collect()} == {"Data Science"}


def test_market_tiers_converge_and_are_no_worse_than_equal_frequency_bins(
    spark, data_dir
):
    groups = group_rows_by(
        collect_regression_rows(spark, data_dir), "country", "job_category"
    )
    markets = queries.pay_market_clusters(spark, data_dir).collect()
    assert {row[:2]: list(row[2:5]) for row in markets} == {
        market: list(
            np.quantile([row.salary_in_usd for row in rows], [0.25, 0.5, 0.75])
        )
        for market, rows in groups.items()
        if len(rows) >= 10
    }

    markets.sort(key=lambda row: (row.median_usd, row.country, row.job_category))
    points = np.log([row[2:5] for row in markets])
    indices = np.arange(len(markets))

    def evaluate_tiers(tiers):
        centroids = np.array([points[tiers == tier].mean(axis=0) for tier in range(5)])
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return centroids, distances[indices, tiers], distances.min(axis=1)

    centroids, assigned_dist, nearest_dist = evaluate_tiers(
        np.array([row.tier - 1 for row in markets])
    )
    sort_keys = centroids[:, [1, 0, 2]].round(9).tolist()
    assert all(lower < higher for lower, higher in itertools.pairwise(sort_keys))
    assert (assigned_dist <= nearest_dist).mean() >= 0.98
    assert assigned_dist.sum() <= evaluate_tiers(indices * 5 // len(markets))[1].sum()


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([0.1] * 9, [1] * 9),
        ([1] * 8 + [2], [1] * 8 + [2]),
        ([1] * 7 + [8, 9], [1] * 7 + [2, 3]),
    ],
)
def test_cluster_count_drops_only_with_too_few_distinct_points(spark, values, clusters):
    rows = [(float(value), i // 3) for i, value in enumerate(values)]
    points = create_literal_df(spark, rows, "x double, cluster int")
    assert [
        cluster
        for _, cluster in collect_sorted_tuples(
            refine_clusters(points, ["x"], "cluster")
        )
    ] == clusters


def test_raking_weights_match_with_and_without_broadcasts(spark, awkward_dir, settings):
    clean = load_clean_records(spark, awkward_dir)
    with_broadcast = collect_sorted_tuples(raking.compute_raking_weights(clean, 2))
    settings(BROADCAST_LIMIT_SETTING, 0)
    without_broadcast = collect_sorted_tuples(raking.compute_raking_weights(clean, 2))
    assert [row[-1] for row in without_broadcast] == pytest.approx(
        [row[-1] for row in with_broadcast]
    )


def test_injected_anomalies_are_queued_with_expected_reason(spark, small_dir):
    # Synthetic submissions: one valid record, plus copies with one anomaly each.
    valid = {"salary": 140_000, "salary_in_usd": 140_000}
    anomalies = {
        "pay": {"salary": 9_000_000, "salary_in_usd": 9_000_000},
        "conversion": {"salary": 1400},
        "future_year": {"work_year": 2025, "submitted_at": datetime(2021, 1, 1)},
        "title": {"job_title": "???"},
        "rare_code": {"remote_ratio": 7, "company_size": "huge"},
        "blanks": dict.fromkeys(["remote_ratio", "company_size", "salary_currency"]),
    }
    injected_df = make_salaries_df(
        spark, [valid, *(valid | overrides for overrides in anomalies.values())]
    )
    salaries = read_salaries(spark, small_dir).union(
        injected_df.withColumn("row_id", -col("row_id"))
    )
    scores = {row.row_id: row for row in implausible_record_scores(salaries).collect()}

    assert len(scores) == salaries.count()
    actual = [
        (scores[-i].queued, scores[-i].reasons.split(",")[0]) for i in range(1, 8)
    ]
    assert actual == [(False, ""), *((True, reason) for reason in anomalies)]
    assert np.mean([row.queued for row in scores.values()]) < 0.1


def test_edge_case_records_get_finite_scores(spark, awkward_dir):
    scores = queries.implausible_record_scores(spark, awkward_dir).collect()
    assert len(scores) == read_salaries(spark, awkward_dir).count()
    assert all(0 <= row.score < np.inf for row in scores)
