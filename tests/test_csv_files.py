"""Tests for CSV schema inference and lossless export round trips."""

from datetime import datetime

from payatlas.sources.csv_files import write_csv, read_csv
from tests.support import make_salaries_df, collect_sorted_tuples


def test_export_round_trip_preserves_values_and_infers_types(spark, settings, tmp_path):
    settings("spark.sql.session.timeZone", "Europe/Paris")
    dst_gap_timestamp = datetime(2023, 3, 26, 2, 30, 0, 123456)
    rows = [
        {"salary": 2**40, "remark": ' a,"b"\r\nc\\ ', "employee_residence": "NA"},
        {"submitted_at": dst_gap_timestamp, "remote_ratio": None, "remark": "x\ny"},
    ]
    salaries_df = make_salaries_df(spark, rows)
    write_csv(salaries_df, str(tmp_path / "export"))
    loaded_df = read_csv(spark, str(tmp_path / "export"))

    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(salaries_df)
    assert {name: dtype for name, dtype in loaded_df.dtypes if dtype != "string"} == {
        "row_id": "int",
        "work_year": "int",
        "salary": "bigint",
        "salary_in_usd": "int",
        "remote_ratio": "int",
        "submitted_at": "timestamp_ntz",
    }


def test_timestamps_with_utc_offset_remain_strings(spark, tmp_path):
    (tmp_path / "times.csv").write_bytes(
        b"local,zoned,day\r\n2023-06-01T08:30:00,2023-06-01T08:30:00+02:00,2023-06-01\r\n"
    )
    local_timestamp = datetime(2023, 6, 1, 8, 30)
    loaded_df = read_csv(spark, str(tmp_path / "times.csv"))
    assert collect_sorted_tuples(loaded_df) == [
        (local_timestamp, "2023-06-01T08:30:00+02:00", local_timestamp.date())
    ]
