"""Test catalog queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest
from pytest import approx

from payatlas.catalog import QUERIES
from payatlas.sources.tables import table_path
from tests.support import records, make_revision, collect_sorted_tuples, write_parquet

SCIENCE = "Data Science"


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(name, salary_rows, **tables):
        for table_name, rows in {"salaries": records(salary_rows), **tables}.items():
            write_parquet(table_path(str(tmp_path), table_name), table_name, rows)
        return collect_sorted_tuples(QUERIES[name](spark, str(tmp_path)))

    return run_query


def make_salary_records(*amounts, **overrides):
    return [{"salary_in_usd": amount, **overrides} for amount in amounts]


# Across all five US salaries the quartiles are 20 and 40, so 100 is an outlier. Filtering to 2024
# leaves only two salaries, so 100 is retained.
SELECTION_RECORDS = [
    *make_salary_records(10, 20, 30),
    *make_salary_records(
        40, work_year=2024, job_title="Data Analyst", experience_level="MI"
    ),
    *make_salary_records(100, work_year=2024, job_title="BI Analyst"),
    *make_salary_records(7, 7, employee_residence="NA"),
]
SELECTIONS = [
    {"selection_id": 1},
    {"selection_id": 2, "work_years": [2024, None, 2024]},
    {"selection_id": 3, "work_years": [2024], "drill_category": "Data Analyst"},
    {"selection_id": 4, "countries": []},
    {"selection_id": 5, "experience_labels": ["Mid", "MI"]},
    {"selection_id": 6, "job_titles": ["Data Scientist"], "countries": ["NA"]},
]


def test_outlier_bounds_are_computed_per_selection(result_of):
    assert result_of(
        "selection_kpis", SELECTION_RECORDS, saved_selections=SELECTIONS
    ) == [
        (1, 6, 19, 15, 7, 40, 2, 2, 2),
        (2, 2, 70, 70, 40, 100, 1, 2, 1),
        (3, 2, 70, 70, 40, 100, 1, 2, 1),
        (4, 0, 0, 0, 0, 0, 0, 0, 0),
        (5, 1, 40, 40, 40, 40, 1, 1, 1),
        (6, 2, 7, 7, 7, 7, 1, 1, 1),
    ]


def test_selection_maps_ignore_country_filter(result_of):
    country_codes = [{"alpha_2": "US", "alpha_3": "USA"}]
    map_rows = result_of(
        "selection_maps",
        SELECTION_RECORDS,
        saved_selections=SELECTIONS,
        country_codes=country_codes,
    )
    assert map_rows == [
        (i, "US", "USA", mean) for i, mean in enumerate([25, 70, 70, 25, 40, 20], 1)
    ]


def test_selection_ranks_categories_or_drill_down_titles(result_of):
    assert result_of(
        "selection_rankings", SELECTION_RECORDS, saved_selections=SELECTIONS
    ) == [
        (1, 1, "Data Analyst", 40),
        (1, 2, SCIENCE, 14.8),
        (2, 1, "Data Analyst", 70),
        (3, 1, "BI Analyst", 100),
        (3, 2, "Data Analyst", 40),
        (5, 1, "Data Analyst", 40),
        (6, 1, SCIENCE, 7),
    ]


@pytest.mark.parametrize(
    ("amounts", "median"),
    [([2**53 + 1], 2**53 + 1), ([2**63 - 1, 2**63 - 4], 2**63 - 3), ([-2, -1], -1)],
)
def test_median_preserves_bigint_precision(result_of, amounts, median):
    assert result_of("kpi_salary_stats", make_salary_records(*amounts)) == [
        (median, median, min(amounts), max(amounts))
    ]


def test_cube_counts_null_salaries_and_includes_all_subtotals(result_of):
    cube_rows = result_of(
        "salary_cube",
        [
            *make_salary_records(10, None),
            *make_salary_records(20, 60, employee_residence="GB"),
        ],
    )
    assert len(cube_rows) == 8 * 3
    assert {(row[1], *row[4:]) for row in cube_rows} == {
        (None, 4, 30, 20),
        ("GB", 2, 40, 40),
        ("US", 2, 10, 10),
    }


def test_distribution_shift_is_max_cdf_distance_between_consecutive_years(result_of):
    salary_rows = [
        *make_salary_records(10, 20, 20, 30),
        *make_salary_records(20, 30, 30, 40, work_year=2024),
    ]
    salary_rows += make_salary_records(25, work_year=2021)
    assert result_of("distribution_shift", salary_rows) == [
        (SCIENCE, 2024, 4, 4, 3 / 4 - 1 / 4)
    ]


def test_like_for_like_growth_is_unaffected_by_mix_shift(result_of):
    salary_rows = [
        *make_salary_records(200),
        *make_salary_records(100, 100, 100, employee_residence="GB"),
    ]
    salary_rows += [*make_salary_records(210, 210, work_year=2024)]
    salary_rows += make_salary_records(
        105, 105, employee_residence="GB", work_year=2024
    )
    assert result_of("like_for_like_growth", salary_rows) == [
        (2024, 157.5 / 125, 2, approx(1.05))
    ]


def test_yoy_growth_is_null_after_missing_year_and_moving_mean_is_count_weighted(
    result_of,
):
    salary_rows = [
        *make_salary_records(100, 100, work_year=2020),
        *make_salary_records(130, work_year=2021),
        *make_salary_records(150),
    ]
    assert result_of("year_over_year_growth", salary_rows) == [
        ("US", SCIENCE, 2020, 2, 100, None, 100),
        ("US", SCIENCE, 2021, 1, 130, 1.3, 110),
        ("US", SCIENCE, 2023, 1, 150, None, 140),
    ]


def test_remote_pay_gap_uses_only_matching_onsite_jobs(result_of):
    salary_rows = [
        *make_salary_records(90, 110),
        *make_salary_records(120, remote_ratio=100),
        *make_salary_records(100, remote_ratio=25),
    ]
    salary_rows += make_salary_records(130, remote_ratio=100, work_year=2024)
    salary_rows += make_salary_records(95, remote_ratio=50, employee_residence="GB")
    assert result_of("remote_pay_gap", salary_rows) == [
        (SCIENCE, 50, 1, 0, None),
        (SCIENCE, 100, 2, 1, 1.2),
    ]


def test_revision_history_is_ordered_by_timestamp_not_id(result_of):
    raise_revision = make_revision(9, 1, day=2, salary_in_usd=20)
    revisions = [
        make_revision(8, 1, 5, "delete"),
        raise_revision,
        raise_revision,
        make_revision(7, 1, 3, "review"),
    ]
    updated_at = datetime(2024, 1, 2)
    deleted_at = datetime(2024, 1, 5)
    job_fields = (2023, "Data Scientist", "US")
    assert result_of(
        "salary_revision_history", make_salary_records(10), salary_revisions=revisions
    ) == [
        (1, 1, None, None, updated_at, False, *job_fields, 10),
        (1, 2, 9, updated_at, deleted_at, False, *job_fields, 20),
        (1, 3, 8, deleted_at, None, True, None, None, None, None),
    ]


def test_conversion_audit_uses_latest_valid_rate_with_one_dollar_plus_one_percent_tolerance(
    result_of,
):
    rate_history = [
        (9.0, None),
        (1.5, date(2024, 1, 1)),
        (2.0, date(2024, 1, 1)),
        (0, date(2024, 2, 1)),
    ]
    rates = [
        {
            "salary_currency": "EUR",
            "work_year": 2023,
            "usd_per_unit": rate,
            "published_on": published_on,
        }
        for rate, published_on in rate_history
    ]
    salary_rows = make_salary_records(
        1011, 1012, None, salary=500, salary_currency="EUR"
    )
    salary_rows += [
        *make_salary_records(5, salary_currency="eur"),
        *make_salary_records(5, salary=None),
    ]
    assert result_of("usd_conversion_audit", salary_rows, exchange_rates=rates) == [
        (1, 1011, 1000, "ok"),
        (2, 1012, 1000, "mismatch"),
        (3, None, 1000, "filled"),
        (4, 5, None, "no_rate"),
    ]


def test_facet_counts_apply_only_the_other_three_filters(result_of):
    salary_rows = [
        {},
        {},
        {"work_year": 2020},
        {"work_year": 2020, "employee_residence": "FR"},
    ]
    assert result_of("facet_counts", [*salary_rows, {"experience_level": None}]) == [
        ("country", "FR", False, 0),
        ("country", "US", True, 2),
        ("experience_level", "SE", True, 2),
        ("job_title", "Data Scientist", True, 2),
        ("work_year", "2020", False, 1),
        ("work_year", "2023", True, 2),
    ]


@pytest.mark.parametrize(
    ("name", "column", "code", "label"),
    [
        ("mean_by_company_size", "company_size", "L", "Large"),
        ("mean_by_experience", "experience_level", "SE", "Senior"),
    ],
)
def test_code_and_label_are_grouped_separately(result_of, name, column, code, label):
    salary_rows = [
        *make_salary_records(10, 15, **{column: code}),
        *make_salary_records(20, **{column: label}),
    ]
    salary_rows += make_salary_records(12, **{column: None})
    assert result_of(name, salary_rows) == [(code, label, 12.5), (label, label, 20)]
