import pytest

from payatlas.cli import main
from payatlas.plans import grid
from payatlas.plans.grid import (
    GridView,
    SortKey,
    open_session,
    read_page,
    write_sessions,
)
from payatlas.plans.selection import Selection
from payatlas.schema import CLEAN_TYPES
from tests.support import (
    records,
    make_salaries_df,
    collect_sorted_tuples,
    write_parquet,
)

COMPANY_SIZE_RECORDS = [{"company_size": size} for size in ("M", None, "m", "L", "M")]


@pytest.mark.parametrize(
    ("descending", "ids"), [(False, [4, 1, 5, 3, 2]), (True, [3, 1, 5, 4, 2])]
)
def test_sorts_nulls_last_and_breaks_ties_by_id(spark, tmp_path, descending, ids):
    view = GridView(order=[SortKey("company_size", descending)], page_size=2)
    (matches,) = write_sessions(
        make_salaries_df(spark, COMPANY_SIZE_RECORDS), {str(tmp_path): view}
    ).values()
    assert matches.columns == ["place", "page_no", "n_pages", *CLEAN_TYPES]
    expected = zip(range(1, 6), [1, 1, 2, 2, 3], [3] * 5, ids, strict=True)
    assert collect_sorted_tuples(
        matches.select("place", "page_no", "n_pages", "row_id")
    ) == list(expected)


def test_read_page_scans_only_its_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(grid, "PAGES_PER_BLOCK", 2)
    open_session(
        make_salaries_df(spark, COMPANY_SIZE_RECORDS),
        GridView(page_size=1),
        str(tmp_path),
    )
    pages = [read_page(spark, str(tmp_path), page_no) for page_no in range(1, 7)]
    ids = [[row.row_id for row in page.collect()] for page in pages]
    assert ids == [[1], [2], [3], [4], [5], []]
    assert {path.split("/")[-2] for path in pages[2].inputFiles()} == {"page_block=1"}


def test_new_view_overwrites_session(spark, tmp_path):
    salaries = make_salaries_df(
        spark, [{"job_title": "Database Admin"}, {"job_title": "Data Analyst"}]
    )
    first_df = open_session(salaries, GridView(term="DATA "), str(tmp_path))
    assert collect_sorted_tuples(first_df.select("place", "row_id")) == [(1, 2)]
    empty_df = open_session(salaries, GridView(Selection(years=[])), str(tmp_path))
    assert empty_df.isEmpty() and empty_df.columns == first_df.columns


def test_invalid_requests_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_page(spark, str(tmp_path), 1)
    with pytest.raises(ValueError, match="from 1"):
        read_page(spark, str(tmp_path), 0)
    with pytest.raises(ValueError, match="at least one"):
        GridView(page_size=0)


def test_later_pages_do_not_read_source_table(spark, tmp_path, capsys):
    table_path = str(tmp_path / "salaries.parquet")
    session_path = str(tmp_path / "session")
    write_parquet(
        table_path,
        "salaries",
        records({"job_title": title} for title in ("Cook", "Baker")),
    )
    main(
        [
            "browse",
            table_path,
            "--order",
            "job_title",
            "--page-size",
            "1",
            "--session",
            session_path,
        ]
    )
    assert "Baker" in capsys.readouterr().out
    write_parquet(table_path, "salaries", [])
    main(["page", session_path, "2"])
    output = capsys.readouterr().out
    assert "Cook" in output and "Baker" not in output


def test_search_scans_source_once(spark, tmp_path, rows_read):
    table_path = str(tmp_path / "salaries.parquet")
    write_parquet(table_path, "salaries", records([{}] * 100))
    write_sessions(
        spark.read.parquet(table_path),
        {str(tmp_path / "session"): GridView(term="data")},
    )
    # The other two scans compute the IQR fences.
    assert rows_read() == 3 * 100


@pytest.mark.parametrize("copies", [0, 2])
def test_views_with_shared_input_preserve_nulls_and_duplicates(spark, tmp_path, copies):
    base_df = make_salaries_df(
        spark, [*COMPANY_SIZE_RECORDS[:3], {"job_title": None}, {"job_title": "Cook"}]
    )
    salaries = base_df.crossJoin(spark.range(copies)).drop("id")
    cases = [
        (
            GridView(
                term="SCIENCE", order=[SortKey("company_size", True)], page_size=2
            ),
            [3, 1, 2],
        ),
        (GridView(order=[SortKey("company_size")], page_size=2), [1, 5, 3, 2]),
        (GridView(term="", page_size=2), [1, 2, 3, 5]),
        # This digit appears only in the row positions and page numbers of other sessions.
        (GridView(term="4"), []),
        (GridView(Selection(titles=["Cook"]), page_size=2), [5]),
    ]
    views = {str(tmp_path / str(i)): view for i, (view, _) in enumerate(cases)}
    sessions = write_sessions(salaries, views)
    assert list(sessions) == list(views)
    for matches, (_, ids) in zip(sessions.values(), cases, strict=True):
        assert matches.columns == ["place", "page_no", "n_pages", *CLEAN_TYPES]
        numbered_ids = enumerate((row_id for row_id in ids for _ in range(copies)), 1)
        expected = [
            (position, (position + 1) // 2, len(ids), row_id)
            for position, row_id in numbered_ids
        ]
        assert (
            collect_sorted_tuples(matches["place", "page_no", "n_pages", "row_id"])
            == expected
        )
