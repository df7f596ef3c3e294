from hashlib import sha512

import pytest
from pyspark.sql.functions import lit

from payatlas.cli import main
from payatlas.plans import anonymity
from payatlas.plans.anonymity import mask_levels, publish_anonymized
from payatlas.plans.cleaning import rename_residence_to_country, with_job_category
from payatlas.sources.csv_files import read_export
from tests.support import (
    records,
    make_salaries_df,
    collect_sorted_tuples,
    write_parquet,
)


def make_salary_records(*amounts, **job):
    return [{"salary_in_usd": amount, **job} for amount in amounts]


def make_clean_salaries_df(spark, overrides):
    return with_job_category(
        rename_residence_to_country(make_salaries_df(spark, overrides))
    )


def test_each_mask_level_releases_only_remaining_records(spark, tmp_path):
    rows = [
        *make_salary_records(1, 2, 3, 4, 5, 5, None, company_size=None),
        *make_salary_records(11, 12, 13),
        *make_salary_records(14, 15, job_title="Lead Data Scientist"),
        *make_salary_records(21, 21, 21, 21, 22, company_size="S"),
        *make_salary_records(23, 24, 25, remote_ratio=100),
        *make_salary_records(31, 32, 33, employee_residence="GB"),
        *make_salary_records(34, 35, employee_residence="gb"),
        *make_salary_records(41, 42, 43, 44, 44, work_year=2020),
    ]
    released_df = publish_anonymized(make_clean_salaries_df(spark, rows), str(tmp_path))
    assert collect_sorted_tuples(
        released_df.drop("work_year", "experience_level", "job_category")
    ) == [
        *(
            (0, "Data Scientist", None, 0, "US", amount)
            for amount in (1, 2, 3, 4, 5, 5)
        ),
        *((1, None, "M", 0, "US", amount) for amount in range(11, 16)),
        *(
            (2, None, None, None, "US", amount)
            for amount in (21, 21, 21, *range(21, 26))
        ),
        *((3, None, None, None, None, amount) for amount in range(31, 36)),
    ]
    assert collect_sorted_tuples(
        read_export(spark, f"{tmp_path}/download", released_df.schema)
    ) == collect_sorted_tuples(released_df)
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/summary")) == [
        *(("released", level, n) for level, n in enumerate((6, 5, 8, 5))),
        ("withheld", None, 5),
    ]


def test_failed_anonymity_check_preserves_previous_download(
    spark, tmp_path, monkeypatch
):
    clean_df = make_clean_salaries_df(
        spark,
        [
            *make_salary_records(1, 2, 3, 4, 5),
            *make_salary_records(6, job_title="Lead Data Scientist"),
        ],
    )
    previous_df = publish_anonymized(clean_df, str(tmp_path))
    assert previous_df.count() == 5

    def force_mask_level_zero(*args):
        return mask_levels(*args).withColumn("mask_level", lit(0))

    monkeypatch.setattr(anonymity, "mask_levels", force_mask_level_zero)
    with pytest.raises(ValueError, match="1 groups hold fewer than 5"):
        publish_anonymized(clean_df, str(tmp_path))
    assert collect_sorted_tuples(
        read_export(spark, f"{tmp_path}/download", previous_df.schema)
    ) == collect_sorted_tuples(previous_df)


def test_download_does_not_leak_submission_order(spark, tmp_path, capsys):
    input_path = str(tmp_path / "salaries.parquet")
    write_parquet(input_path, "salaries", records(make_salary_records(30, 10, 20)))
    main(["anonymize", input_path, str(tmp_path), "--min-amounts", "3"])
    assert "withheld" in capsys.readouterr().out
    (download_path,) = (tmp_path / "download").glob("*.csv")
    last_fields = [
        line.split(",")[-1] for line in download_path.read_text().splitlines()
    ]
    assert last_fields == ["salary_in_usd", "10", "20", "30"]


def test_rare_jobs_are_shuffled_once_per_level(
    spark, tmp_path, as_if_large, shuffled_bytes
):
    # Use incompressible 128-byte synthetic titles so every record shows up in the shuffle metrics.
    titles = [sha512(bytes(i)).hexdigest() for i in range(4000)]
    rows = [
        {"job_title": title, "salary_in_usd": i, "work_year": i // 5}
        for i, title in enumerate(titles)
    ]
    released_df = publish_anonymized(make_clean_salaries_df(spark, rows), str(tmp_path))
    assert 0 < shuffled_bytes() < 4 * 128 * len(titles)
    assert collect_sorted_tuples(released_df["mask_level", "salary_in_usd"]) == [
        (1, n) for n in range(4000)
    ]


def test_records_are_not_reread_from_earlier_mask_levels(spark, tmp_path, rows_read):
    rows = [{"employee_residence": f"C{n}", "salary_in_usd": n} for n in range(200)]
    released_df = publish_anonymized(make_clean_salaries_df(spark, rows), str(tmp_path))
    # Reads per record: two for each of the four levels, one for the check, two for the sorted download.
    assert 0 < rows_read() <= 11 * len(rows)
    assert collect_sorted_tuples(released_df["mask_level", "salary_in_usd"]) == [
        (3, n) for n in range(200)
    ]


def test_nulls_and_duplicate_rows_are_released_and_counted(
    spark, tmp_path, as_if_large
):
    null_fields = dict.fromkeys(
        ["work_year", "job_title", "employee_residence", "company_size"]
    )
    rows = [
        *make_salary_records(1, 2, 3, 4, 5, 6, **null_fields),
        *make_salary_records(11, 12, 13, company_size=""),
        *make_salary_records(14, 15, company_size=None),
        *make_salary_records(*[21] * 6, None, work_year=2020),
    ]
    clean_df = make_clean_salaries_df(spark, rows)
    released_df = publish_anonymized(clean_df.union(clean_df), str(tmp_path))
    assert collect_sorted_tuples(
        released_df["mask_level", "country", "salary_in_usd"]
    ) == [
        *((0, None, amount) for amount in sorted([*range(1, 7)] * 2)),
        *((2, "US", amount) for amount in sorted([*range(11, 16)] * 2)),
    ]
    summary_df = spark.read.parquet(f"{tmp_path}/summary")
    assert collect_sorted_tuples(summary_df.drop("outcome")) == [
        (None, 12),
        (0, 12),
        (1, 0),
        (2, 10),
        (3, 0),
    ]


def test_empty_input_gives_zero_counts_in_summary(spark, tmp_path):
    assert publish_anonymized(
        make_clean_salaries_df(spark, []), str(tmp_path)
    ).isEmpty()
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/summary")) == [
        *(("released", level, 0) for level in range(4)),
        ("withheld", None, 0),
    ]
