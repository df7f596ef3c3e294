"""Tests for per-file dashboards. All CSV inputs, including malformed lines, are synthetic."""

import csv

import pytest

from payatlas.cli import main
from payatlas.plans.countries import get_iso_country_codes
from payatlas.plans.dashboard import (
    extract_dashboard_metrics,
    build_dashboard_from_csv,
    read_dashboard,
)
from payatlas.plans.file_dashboards import build_per_file_dashboards
from payatlas.sources import delivery_exports
from tests.awkward_tables import FILES, HEADER
from tests.support import collect_sorted_tuples

EXPORTED_COLUMNS = HEADER.replace("employee_residence", "country").split(",")


@pytest.fixture
def publish(spark, tmp_path):
    """Return a helper that writes CSV files, builds their dashboards and returns (tables, file IDs)."""

    def publish_files(files):
        for name, lines in files.items():
            path = tmp_path / "in" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("\n".join(lines), encoding="utf-8")
        country_codes = get_iso_country_codes(spark)
        tables = build_per_file_dashboards(
            spark, f"{tmp_path}/in", country_codes, f"{tmp_path}/out"
        )
        return tables, {
            row.path.split("/in/")[1]: row.file_id for row in tables["files"].collect()
        }

    return publish_files


def make_csv_lines(*amounts):
    return [HEADER, *(f"2023,SE,Cook,1,{amount},US" for amount in amounts)]


def read_exported_parts(tmp_path, file_id):
    parts = []
    for path in tmp_path.glob(f"out/export/file_id={file_id}/part=*/part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts


def test_files_with_same_name_get_separate_outlier_fences(publish, tmp_path):
    tables, file_ids = publish(
        {
            "a/pay.csv": make_csv_lines(10, 11, 12, 13, 500),
            "b/pay.csv": make_csv_lines(500, 501, 502),
            "a/1.csv": make_csv_lines(7),
            "b/1.csv": make_csv_lines(8),
            "bare.csv": make_csv_lines(),
            "broken.csv": ["job_title,salary", "Cook,5"],
        }
    )
    expected_max = {
        "a/pay.csv": 13,
        "b/pay.csv": 502,
        "a/1.csv": 7,
        "b/1.csv": 8,
        "bare.csv": 0,
    }
    actual_max = dict(collect_sorted_tuples(tables["kpi"].select("file_id", "max_usd")))
    assert actual_max == {
        file_ids[name]: amount for name, amount in expected_max.items()
    }
    rejected_df = tables["files"].where("missing_required <> ''")
    assert collect_sorted_tuples(rejected_df.select("file_id")) == [
        (file_ids["broken.csv"],)
    ]
    assert read_exported_parts(tmp_path, file_ids["bare.csv"]) == [
        [[*EXPORTED_COLUMNS, "job_category"]]
    ]
    assert read_exported_parts(tmp_path, file_ids["broken.csv"]) == []
    assert tables["company_size"].isEmpty() and tables["work_mode"].isEmpty()


def test_export_preserves_extra_column_values_and_order(publish, tmp_path):
    lines = [
        f'"a,""b",country,{HEADER},,wave,Wave,wave,job_category',
        '" x,""y"" ",FR,2023.0,SE,Cook,+1,50,NA,lost,007,1.0\r\\,lost,lost,surplus',
        ",FR,2023,SE,Analyst,1,85k,NA,lost,007",
    ]
    tables, _ = publish({"3.csv": lines})
    assert read_exported_parts(tmp_path, 3) == [
        [
            ['a,"b', *EXPORTED_COLUMNS, "wave", "Wave", "job_category"],
            [
                ' x,"y" ',
                "2023",
                "SE",
                "Cook",
                "1",
                "50",
                "NA",
                "007",
                "1.0\r\\",
                "Autre",
            ],
            ["", "2023", "SE", "Analyst", "1", "", "NA", "007", "", "Data Analyst"],
        ]
    ]
    expected_counts = [
        (3, "Wave", "1.0\r\\", 1),
        (3, 'a,"b', ' x,"y" ', 1),
        (3, "wave", "007", 2),
    ]
    assert collect_sorted_tuples(tables["extras"]) == expected_counts


def test_large_file_is_exported_as_part_files_with_headers(
    publish, tmp_path, monkeypatch
):
    monkeypatch.setattr(delivery_exports, "ROWS_PER_FILE", 10)
    tables, _ = publish({"1.csv": [f"{line},x" for line in make_csv_lines(*range(25))]})
    parts = read_exported_parts(tmp_path, 1)
    assert [part[0] for part in parts] == [[*EXPORTED_COLUMNS, "x", "job_category"]] * 3
    assert sorted(int(line[4]) for part in parts for line in part[1:]) == list(
        range(25)
    )
    assert collect_sorted_tuples(tables["extras"]) == [(1, "x", "x", 25)]


def test_per_file_metrics_match_standalone_dashboard(spark, publish, tmp_path):
    tables, _ = publish({f"{file_id}.csv": lines for file_id, lines in FILES.items()})
    country_codes = get_iso_country_codes(spark)
    standalone_tables = build_dashboard_from_csv(
        spark, f"{tmp_path}/in/6.csv", country_codes, f"{tmp_path}/alone"
    )
    file_metrics_df = (
        extract_dashboard_metrics(tables, ["file_id"])
        .where("file_id = 6")
        .drop("file_id")
    )
    assert collect_sorted_tuples(file_metrics_df) == collect_sorted_tuples(
        extract_dashboard_metrics(standalone_tables)
    )


def test_filtered_rerun_on_single_file_overwrites_all_output(spark, publish, tmp_path):
    publish({"1.csv": FILES[1], "2.csv": make_csv_lines(5)})
    main(["dashboards", f"{tmp_path}/in/1.csv", f"{tmp_path}/out", "--countries", "NA"])
    tables = read_dashboard(spark, f"{tmp_path}/out")
    assert collect_sorted_tuples(tables["kpi"].select("file_id", "max_usd")) == [
        (1, 70_000)
    ]
    assert collect_sorted_tuples(tables["map"].select("file_id", "country")) == [
        (1, "NA"),
        (1, "US"),
    ]
    assert [len(part) for part in read_exported_parts(tmp_path, "*")] == [2]
