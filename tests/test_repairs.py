from datetime import datetime, timedelta
from hashlib import sha512

import pytest

from payatlas.cli import main
from payatlas.literals import create_literal_df
from payatlas.operators.joins import BROADCAST_LIMIT_SETTING
from payatlas.plans.cleaning import clean_salaries
from payatlas.quality.repairs import repair_salary_records
from payatlas.schema import RECORD_TYPES, TABLE_SCHEMAS
from tests.support import (
    records,
    make_salaries_df,
    collect_sorted_tuples,
    write_parquet,
)

EXCHANGE_RATES = [("EUR", 2023, 1.5, None), ("USD", 2023, 2.0, None)]


@pytest.fixture
def repair(spark, tmp_path):
    codes = create_literal_df(
        spark, [("US", "USA"), ("NA", "NAM")], TABLE_SCHEMAS["country_codes"]
    )
    rates = create_literal_df(spark, EXCHANGE_RATES, TABLE_SCHEMAS["exchange_rates"])

    def run(submissions):
        repaired = repair_salary_records(
            make_salaries_df(spark, submissions), codes, rates, str(tmp_path)
        )
        audit_dfs = (
            spark.read.parquet(f"{tmp_path}/{name}")
            for name in ("changes", "quarantine")
        )
        return repaired, *audit_dfs

    return run


def make_submission(minutes, **overrides):
    submitted_at = (
        None if minutes is None else datetime(2023, 1, 1) + timedelta(minutes=minutes)
    )
    return {"submitted_at": submitted_at, **overrides}


def test_deduplication_keeps_first_record_regardless_of_burst_length(
    repair, as_if_large
):
    minutes = [120, 0, 60, 181, None, None, *[30] * 20]
    repaired, changes, quarantine = repair(
        make_submission(minute, company_size=None) for minute in minutes
    )
    assert collect_sorted_tuples(repaired.select("row_id")) == [(2,), (4,), (5,), (6,)]
    duplicates = [(row_id, 2) for row_id in (1, 3, *range(7, 27))]
    assert (
        collect_sorted_tuples(quarantine.select("row_id", "kept_row_id")) == duplicates
    )
    assert changes.isEmpty()


def test_duplicates_and_canonical_spellings_are_determined_from_raw_records(repair):
    uppercase = [make_submission(0, job_title="COOK")] * 3
    repaired, _, _ = repair(
        [
            *uppercase,
            make_submission(0, job_title="Cook"),
            make_submission(500, job_title="Cook"),
        ]
    )
    expected = [(1, "COOK", 0), (4, "COOK", 1), (5, "COOK", 1)]
    assert (
        collect_sorted_tuples(repaired.select("row_id", "job_title", "n_repairs"))
        == expected
    )


def test_recomputes_only_missing_and_unconverted_amounts(repair):
    cases = [
        ("EUR", 3, None, 5),
        ("EUR", -3, None, -5),
        ("EUR", 100, 100, 150),
        ("EUR", 100, 99, 99),
        ("EUR", 1, 1, 1),
        ("USD", 100, 100, 100),
        ("eur", 100, None, None),
        ("EUR", None, None, None),
        ("USD", 2**62, None, None),
        ("USD", -(2**62), None, -(2**63)),
    ]
    repaired, _, _ = repair(
        {"salary_currency": currency, "salary": salary, "salary_in_usd": reported_usd}
        for currency, salary, reported_usd, _ in cases
    )
    expected = list(enumerate((case[-1] for case in cases), 1))
    assert collect_sorted_tuples(repaired.select("row_id", "salary_in_usd")) == expected


def test_logs_every_change_and_overwrites_log_on_rerun(repair):
    repair([{"company_size": "small"}] * 2)
    repaired, changes, quarantine = repair(
        [
            {
                "employee_residence": " na ",
                "experience_level": "senior ",
                "company_size": "LARGE",
            },
            {
                "employee_residence": "uk",
                "experience_level": "\tSE",
                "company_size": None,
            },
        ]
    )
    assert collect_sorted_tuples(repaired.select("row_id", "n_repairs")) == [
        (1, 3),
        (2, 0),
    ]
    assert collect_sorted_tuples(changes) == [
        (1, "company_size", "LARGE", "L"),
        (1, "employee_residence", " na ", "NA"),
        (1, "experience_level", "senior ", "SE"),
    ]
    assert quarantine.isEmpty()


def test_cleaning_accepts_repaired_table(spark, tmp_path):
    table_path = str(tmp_path / "salaries.parquet")
    rates_path = str(tmp_path / "rates.parquet")
    write_parquet(table_path, "salaries", records([{"employee_residence": "fr"}] * 2))
    write_parquet(rates_path, "exchange_rates", [])
    main(["repair", table_path, rates_path, str(tmp_path)])
    clean = clean_salaries(spark.read.parquet(f"{tmp_path}/repaired"))
    assert collect_sorted_tuples(clean.select("row_id", "country")) == [(1, "FR")]


def test_unique_records_are_not_shuffled(repair, as_if_large, settings, shuffled_bytes):
    # Simulate a large survey: the rates and codes can be broadcast but the bursts cannot.
    settings(BROADCAST_LIMIT_SETTING, 1000)
    # Use incompressible synthetic currency codes so every shuffled record adds to the byte count.
    codes = [sha512(bytes(i)).hexdigest() for i in range(4000)]
    submissions = [
        make_submission(60 * hour, salary_currency=code)
        for hour, code in enumerate(codes)
    ]
    _, _, quarantine = repair([*submissions, *submissions[:10]])
    assert 0 < shuffled_bytes() < 64 * len(submissions)
    assert collect_sorted_tuples(quarantine["row_id", "kept_row_id"]) == [
        (4000 + i, i) for i in range(1, 11)
    ]


def test_detects_duplicates_across_hour_boundaries(repair):
    hours = range(600)
    _, _, quarantine = repair(
        make_submission(60 * h + offset, salary=h) for h in hours for offset in (-1, 59)
    )
    assert collect_sorted_tuples(quarantine["row_id", "kept_row_id"]) == [
        (2 * h + 2, 2 * h + 1) for h in hours
    ]


def test_unchanged_records_are_read_back_once(repair, rows_read):
    submissions = [make_submission(60 * hour, salary=hour) for hour in range(1000)]
    repair([*submissions, submissions[0], make_submission(0, company_size="small")])
    assert len(submissions) <= rows_read() < 1.1 * len(submissions)


def test_duplicate_is_quarantined_unmodified_and_not_logged(repair, as_if_large):
    invalid_record = make_submission(0, company_size="small", salary_in_usd=None)
    repaired, changes, quarantine = repair([invalid_record, invalid_record])
    columns = ("row_id", "company_size", "salary_in_usd")
    assert collect_sorted_tuples(repaired.select(*columns, "n_repairs")) == [
        (1, "S", 2, 2)
    ]
    assert collect_sorted_tuples(changes) == [
        (1, "company_size", "small", "S"),
        (1, "salary_in_usd", None, "2"),
    ]
    assert quarantine.columns == [*RECORD_TYPES, "kept_row_id"]
    assert collect_sorted_tuples(quarantine.select(*columns, "kept_row_id")) == [
        (2, "small", None, 1)
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_preserves_null_records_and_duplicate_ids(repair, copies):
    null_record = {**dict.fromkeys(RECORD_TYPES), "row_id": 1}
    repaired, changes, quarantine = repair(
        [null_record, make_submission(0, row_id=2, company_size="m")] * copies
    )
    expected = [(1, None, 0)] * copies + [(2, "M", 1)] * copies
    assert repaired.columns == [*RECORD_TYPES, "n_repairs"]
    assert (
        collect_sorted_tuples(repaired["row_id", "company_size", "n_repairs"])
        == expected
    )
    assert collect_sorted_tuples(changes) == [(2, "company_size", "m", "M")] * copies
    assert quarantine.isEmpty()


def test_quarantine_preserves_extra_columns(spark, tmp_path):
    salaries = make_salaries_df(spark, [{}, {}]).selectExpr("*", "'new' AS status")
    codes = create_literal_df(spark, [], TABLE_SCHEMAS["country_codes"])
    rates = create_literal_df(spark, EXCHANGE_RATES, TABLE_SCHEMAS["exchange_rates"])
    repair_salary_records(salaries, codes, rates, str(tmp_path))
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine")["row_id", "status"]
    ) == [(2, "new")]
