import re

import pytest

from payatlas.catalog import QUERIES
from payatlas.cli import main
from payatlas.ingest.incremental import DeliveryStore
from payatlas.ingest.revisions import SalaryStore
from payatlas.plans.dashboard import read_dashboard
from payatlas.sources.csv_files import write_csv, read_csv
from payatlas.streaming.revision_totals import RevisionTotals
from tests.awkward_tables import FILES
from tests.support import (
    records,
    make_revision,
    make_salaries_df,
    collect_sorted_tuples,
    write_parquet,
)


def run(*args):
    main([str(arg) for arg in args])


def test_builds_and_refreshes_dashboard_from_single_csv(spark, tmp_path, capsys):
    csv_path = tmp_path / "pay.csv"
    output_dir = tmp_path / "output"
    csv_path.write_text("\n".join(FILES[1]))
    run("dashboard", csv_path, output_dir)
    assert "80,000" in capsys.readouterr().out

    run(
        "refresh",
        output_dir / "records",
        output_dir,
        "--experience",
        "Mid",
        "--years",
        2023,
        2024,
    )
    assert collect_sorted_tuples(read_dashboard(spark, str(output_dir))["map"]) == [
        ("NA", "NAM", 70000)
    ]


def test_refresh_from_csv_exports_extra_columns(spark, tmp_path):
    csv_path = tmp_path / "pay.csv"
    csv_path.write_text(f"{FILES[1][0]},co. location\n{FILES[1][1]},Paris\n")
    run("refresh", "--csv", csv_path, tmp_path)
    (export_path,) = (tmp_path / "export").glob("*.csv")
    header, record = export_path.read_text().splitlines()
    assert header.endswith("country,co. location,job_category")
    assert record == f"{FILES[1][1]},Paris,Data Science"


def test_refresh_from_export_round_trips_and_writes_filter_options(spark, tmp_path):
    remarks = ['two\nlines, "quoted"', "ends\r\n", None]
    salaries_df = make_salaries_df(spark, [{"remark": remark} for remark in remarks])
    write_csv(salaries_df, str(tmp_path / "in"))
    run("refresh", "--csv", tmp_path / "in", tmp_path / "out")

    exported_df = read_csv(spark, str(tmp_path / "out/export"))
    assert collect_sorted_tuples(
        exported_df.drop("job_category")
    ) == collect_sorted_tuples(salaries_df)
    options_df = spark.read.parquet(str(tmp_path / "out/options"))
    assert {row.label for row in options_df.collect()} == {
        "2023",
        "US",
        "Data Scientist",
        "Senior",
    }


def test_browse_supports_search_sorting_and_pagination(spark, tmp_path, capsys):
    rows = [
        {"salary_in_usd": 100 + i // 4, "remark": "Paris" * (i % 2)} for i in range(12)
    ]
    write_parquet(tmp_path / "salaries.parquet", "salaries", records(rows))
    cli_args = [
        "--search",
        "pAr",
        "--order",
        "salary_in_usd:desc",
        "--page-size",
        3,
        "--page",
    ]
    pages = []
    for page in (1, 2, 3):
        run("browse", tmp_path / "salaries.parquet", *cli_args, page)
        pages.append(re.findall(r"(?m)^\| *\d+\| *(\d+)\|", capsys.readouterr().out))
    assert pages == [["10", "12", "6"], ["8", "2", "4"], []]


@pytest.mark.parametrize("days", [("day=1", "day=2"), ("monday", "late/tuesday")])
def test_files_with_same_name_are_parsed_with_their_own_headers(spark, tmp_path, days):
    reordered_lines = [
        ",".join(reversed(line.replace("0000", "1000").split(","))) for line in FILES[1]
    ]
    for day, lines in zip(days, (FILES[1], reordered_lines)):
        (tmp_path / "inbox" / day).mkdir(parents=True)
        (tmp_path / "inbox" / day / "salaries.csv").write_text("\n".join(lines))
        run("load", tmp_path / "inbox", tmp_path / "store")
    run("dashboard", tmp_path / "inbox", tmp_path / "page")
    run("validate", tmp_path / "inbox", tmp_path / "checks")

    stored_df = DeliveryStore(spark, str(tmp_path / "store")).records()
    for loaded_df in (stored_df, spark.read.parquet(str(tmp_path / "page/records"))):
        assert collect_sorted_tuples(loaded_df.select("salary_in_usd")) == [
            (70000,),
            (71000,),
            (90000,),
            (91000,),
        ]
    files_df = spark.read.parquet(str(tmp_path / "checks/files"))
    assert collect_sorted_tuples(files_df.select("n_loaded", "n_rejected")) == [
        (2, 0),
        (2, 0),
    ]


def test_validate_and_load(spark, tmp_path):
    csv_path = tmp_path / "1.csv"
    csv_path.write_text("\n".join(FILES[1]))
    run("validate", csv_path, tmp_path / "checks")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "checks/files")).select("n_loaded")
    ) == [(2,)]
    run("load", csv_path, tmp_path / "store")
    assert DeliveryStore(spark, str(tmp_path / "store")).records().count() == 2


def test_merge_and_stream_revisions(spark, tmp_path):
    salaries_path = tmp_path / "salaries.parquet"
    revisions_dir = tmp_path / "arrivals"
    revisions_dir.mkdir()
    write_parquet(salaries_path, "salaries", records([{}, {}]))
    write_parquet(
        revisions_dir / "1.parquet",
        "salary_revisions",
        [make_revision(1, 1, 1, "delete")],
    )

    run("merge", revisions_dir, tmp_path / "store", "--salaries", salaries_path)
    assert SalaryStore(spark, str(tmp_path / "store")).records().count() == 1
    run(
        "stream",
        "revisions",
        revisions_dir,
        tmp_path / "job",
        "--salaries",
        salaries_path,
    )
    totals_df = RevisionTotals(spark, str(tmp_path / "job")).result()
    assert collect_sorted_tuples(totals_df) == [(2023, "Data Science", 1, 50000)]


def test_lists_and_runs_catalog_queries(spark, small_dir, tmp_path, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    run("query", "column_profile", small_dir, "--output", tmp_path)
    assert spark.read.parquet(str(tmp_path / "column_profile")).count() == 9
