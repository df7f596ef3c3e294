import csv
from datetime import datetime

import pytest

from payatlas.plans import dashboard
from payatlas.plans.cleaning import rename_residence_to_country, with_job_category
from payatlas.plans.exports import export_records, get_manifest_table, publish_extracts
from payatlas.plans.inputs import read_country_codes
from payatlas.plans.selection import Selection
from payatlas.sources.csv_files import write_csv
from tests.support import make_salaries_df, collect_sorted_tuples

HEADER = "work_year,experience_level,job_title,salary,salary_in_usd,employee_residence"


def read_csv_rows(directory):
    """Read all CSV files under a directory without Spark, as an external consumer would."""
    rows = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.fixture
def codes(spark, small_dir):
    return read_country_codes(spark, small_dir)


def test_initial_load_skips_reports_whose_column_is_missing_from_all_valid_files(
    spark, codes, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "spring.csv").write_text(f"{HEADER}\n2023,SE,ML Engineer,1,100,US\n")
    (input_dir / "autumn.csv").write_text(
        f"remote_ratio,{HEADER}\r\n50,2024,EN,Analyst,1,300,NA\r\n"
    )
    (input_dir / "7.csv").write_text("job_title,company_size\nAnalyst,L\n")

    reports = dashboard.build_dashboard_from_csv(
        spark, str(input_dir), codes, str(output_dir)
    )

    required_reports = {
        "kpi",
        "year",
        "experience",
        "category",
        "drilldown",
        "histogram",
        "map",
    }
    assert set(reports) == required_reports | {"work_mode"}
    assert collect_sorted_tuples(reports["drilldown"])[0] == (
        "AI",
        1,
        "ML Engineer",
        100,
    )
    assert [
        row.file_id for row in spark.read.parquet(str(output_dir / "refused")).collect()
    ] == [7]
    assert collect_sorted_tuples(reports["map"]) == [
        ("NA", "NAM", 300),
        ("US", "USA", 100),
    ]
    assert len(list((output_dir / "options").glob("facet=*"))) == 4
    exported_rows = read_csv_rows(output_dir / "export")
    assert sorted(row["job_category"] for row in exported_rows) == [
        "AI",
        "Data Analyst",
    ]


def test_rerun_after_interruption_produces_consistent_output(
    spark, codes, tmp_path, monkeypatch
):
    salaries_df = make_salaries_df(
        spark, [{"work_year": 2022}, {"work_year": 2023, "salary_in_usd": 7}]
    )
    (tmp_path / "notes.txt").write_text("not ours")
    dashboard.refresh_dashboard(salaries_df, codes, str(tmp_path))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dashboard, "export_records", raise_interrupted)
        dashboard.refresh_dashboard(
            salaries_df, codes, str(tmp_path), Selection(years=[2023])
        )
    with pytest.raises(FileNotFoundError):
        dashboard.read_dashboard(spark, str(tmp_path))

    no_company_size_df = salaries_df.drop("company_size")
    dashboard.refresh_dashboard(
        no_company_size_df, codes, str(tmp_path), Selection(years=[2023])
    )
    reports = dashboard.read_dashboard(spark, str(tmp_path))
    assert collect_sorted_tuples(reports["year"]) == [(2023, 7, "7")]
    assert "company_size" not in reports
    assert spark.read.parquet(str(tmp_path / "reports/company_size")).isEmpty()
    assert [row["row_id"] for row in read_csv_rows(tmp_path / "export")] == ["2"]
    assert (tmp_path / "notes.txt").exists()


def test_export_preserves_all_values(spark, tmp_path):
    # Synthetic remarks covering values that CSV writers and readers commonly corrupt.
    remarks = [
        " padded ",
        "\t",
        '"',
        '""',
        'a "b", c',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "\\",
    ]
    remarks += [
        '\\"',
        "NA",
        "NULL",
        "\\N",
        "#x",
        "\x00",
        "\N{BYTE ORDER MARK}x",
        "x" * 50_000,
    ]
    remarks += [
        "e\N{COMBINING ACUTE ACCENT}🙂\N{LINE SEPARATOR}\N{NO-BREAK SPACE}",
        None,
    ]
    timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(2024, 3, 31, 2, 30, 0, 1),
        None,
    ]
    rows = [{"remark": r, "job_title": r} for r in remarks] + [
        {"submitted_at": t} for t in timestamps
    ]
    salaries_df = make_salaries_df(spark, rows)

    assert collect_sorted_tuples(
        export_records(salaries_df, str(tmp_path))
    ) == collect_sorted_tuples(salaries_df)
    exported_remarks = {
        int(row["row_id"]): row["remark"] for row in read_csv_rows(tmp_path)
    }
    assert [exported_remarks[i + 1] or None for i in range(len(remarks))] == remarks


def test_ordered_export_is_sorted_across_part_files(spark, as_if_large, tmp_path):
    write_csv(spark.range(500).repartition(4), str(tmp_path / "out"), order_by=["id"])
    assert [int(row["id"]) for row in read_csv_rows(tmp_path)] == list(range(500))


def test_republishing_one_year_preserves_other_partitions(spark, tmp_path):
    def make_clean_df(*jobs):
        rows = [{"work_year": year, "job_title": title} for year, title in jobs]
        return with_job_category(
            rename_residence_to_country(make_salaries_df(spark, rows))
        )

    publish_extracts(
        make_clean_df((2022, "AI"), (2023, "AI"), (2023, "Cloud")), str(tmp_path)
    )
    files_2022 = set((tmp_path / "extracts/year=2022").rglob("*.csv"))
    publish_extracts(
        make_clean_df((2022, "Cloud"), (2023, "AI"), (2023, "ML")),
        str(tmp_path),
        year=2023,
    )

    manifest_df = get_manifest_table(spark, str(tmp_path)).read()
    assert [row[:4] for row in collect_sorted_tuples(manifest_df)] == [
        ("AI", 2022, 1, 1),
        ("AI", 2023, 2, 2),
    ]
    assert set((tmp_path / "extracts/year=2022").rglob("*.csv")) == files_2022
    assert {row["job_category"] for row in read_csv_rows(tmp_path / "extracts")} == {
        "AI"
    }
