import pytest

from payatlas.ingest.incremental import DeliveryStore
from payatlas.sources.csv_lines import renumber_lines, read_lines, restore_files
from payatlas.sources.deliveries import load_records, validate_files
from payatlas.sources.versions import VersionedTable
from tests.awkward_tables import FILES, GOOD_LINES, HEADER
from tests.support import make_csv_lines_df, collect_sorted_tuples


def enumerate_lines(files):
    return [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def test_line_order_is_preserved_across_part_files_and_input_splits(
    spark, settings, as_if_large, tmp_path
):
    settings("spark.sql.files.maxPartitionBytes", 700)
    long_file = [f"line {i}" if i % 7 else "" for i in range(1500)]
    files = {-1: ["only"], 5: long_file, 2**40: ["a", "b"]}
    restore_files(
        make_csv_lines_df(spark, files).repartition(5), str(tmp_path / "inbox")
    )

    assert len(list((tmp_path / "inbox/file_id=5").glob("part-*"))) > 1
    assert collect_sorted_tuples(
        renumber_lines(read_lines(spark, str(tmp_path / "inbox")))
    ) == enumerate_lines(files)


def test_columns_are_resolved_by_name_regardless_of_order(spark):
    reordered_lines = [",".join(reversed(line.split(","))) for line in FILES[1]]
    loaded_rows = collect_sorted_tuples(
        load_records(make_csv_lines_df(spark, {1: FILES[1], 2: reordered_lines}))
    )
    assert [row[1:] for row in loaded_rows[:2]] == [row[1:] for row in loaded_rows[2:]]
    assert loaded_rows[1] == (
        1,
        2024,
        "MI",
        "ML Engineer",
        2,
        None,
        70000,
        "NA",
        None,
        None,
        None,
    )


def test_duplicate_file_ids_raise_error(spark, tmp_path):
    (tmp_path / "again").mkdir()
    for name in ("7.csv", "again/7.csv"):
        (tmp_path / name).write_text(HEADER)
    with pytest.raises(ValueError, match="number 7"):
        read_lines(spark, str(tmp_path))


def test_restored_line_preserves_trailing_carriage_return(spark, tmp_path):
    header = (
        "work_year,experience_level,job_title,salary_in_usd,employee_residence,salary"
    )
    lines_df = make_csv_lines_df(
        spark, {1: [header, "2023,SE,Analyst,1,US,2\r", "2023,SE,Analyst,1,US,3"]}
    )
    restore_files(lines_df, str(tmp_path / "inbox"))
    loaded_df = load_records(read_lines(spark, str(tmp_path / "inbox")))
    assert collect_sorted_tuples(loaded_df.select("salary")) == [(3,)]
    assert validate_files(lines_df, str(tmp_path)).first().n_loaded == 1


def test_rejected_lines_are_quarantined_with_their_reason(spark, tmp_path):
    # Synthetic lines with one defect each, mapped to the expected rejection reason.
    malformed_lines = {
        "2023,SE,Analyst,85k,1,US": "bad_number",
        '2023,SE,"Analy': "ragged",
        "2023,SE,,1,1,US": "incomplete",
    }
    files = {1: [HEADER, *malformed_lines, "", *GOOD_LINES], 2: ["salary", "5"]}
    validate_files(renumber_lines(make_csv_lines_df(spark, files)), str(tmp_path))
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        *(
            (1, line_no, *case)
            for line_no, case in enumerate(malformed_lines.items(), start=2)
        ),
        (2, 2, "5", "missing_column"),
    ]


def test_loads_each_file_exactly_once_despite_interruption(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    store = DeliveryStore(spark, str(tmp_path / "store"))
    input_dir.mkdir()

    def write_and_load_files(*file_ids):
        for file_id in file_ids:
            (input_dir / f"{file_id}.csv").write_text("\n".join(FILES[file_id]))
        store.load_folder(str(input_dir))

    original_write = VersionedTable.write

    def fail_on_ledger_write(table, *args, **kwargs):
        if table.path.endswith("ledger"):
            raise InterruptedError
        return original_write(table, *args, **kwargs)

    write_and_load_files(1, 4)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write", fail_on_ledger_write)
        write_and_load_files(8, 9, 10, 11)
    assert store.records().count() == 2

    write_and_load_files(12)
    written_paths = set((tmp_path / "store").rglob("*"))
    write_and_load_files()
    assert set((tmp_path / "store").rglob("*")) == written_paths
    assert any(path.name == "work_year=2024" for path in written_paths)
    assert collect_sorted_tuples(store.summary()) == [
        (1, "loaded", None, 2, 90000),
        (4, "loaded", None, 0, None),
        (8, "duplicate", 1, 0, None),
        (9, "duplicate", 4, 0, None),
        (10, "refused", None, 0, None),
        (11, "loaded", None, 3, 90000),
        (12, "duplicate", 11, 0, None),
    ]
