"""Helpers for building small test tables and comparing results."""

import importlib
import itertools
import operator
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payatlas.catalog import QUERIES
from payatlas.literals import create_literal_df
from payatlas.schema import RECORD_TYPES, REVISION_TYPES, TABLE_SCHEMAS
from payatlas.sources.tables import table_path

DEFAULT_RECORD = {
    "work_year": 2023,
    "experience_level": "SE",
    "job_title": "Data Scientist",
    "salary": 1,
    "salary_currency": "USD",
    "salary_in_usd": 50_000,
    "employee_residence": "US",
    "remote_ratio": 0,
    "company_size": "M",
    "submitted_at": datetime(2023, 6, 1),
    "remark": None,
}


def records(overrides: Iterable[Mapping]) -> list[dict]:
    """Build one record per override on top of ``DEFAULT_RECORD``, with row IDs starting at 1."""
    return [
        {"row_id": row_id, **DEFAULT_RECORD, **override}
        for row_id, override in zip(itertools.count(1), overrides)
    ]


def make_salaries_df(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    rows = [[record[name] for name in RECORD_TYPES] for record in records(overrides)]
    return create_literal_df(spark, rows, TABLE_SCHEMAS["salaries"])


def make_revision(
    revision_id: int, row_id: int, day: int | None, change="upsert", **overrides
) -> dict:
    revised_at = None if day is None else datetime(2024, 1, day)
    metadata = {
        "revision_id": revision_id,
        "change_type": change,
        "revised_at": revised_at,
    }
    return {**DEFAULT_RECORD, "row_id": row_id, **metadata, **overrides}


def make_revisions_df(spark: SparkSession, revisions: Iterable[Mapping]) -> DataFrame:
    rows = [[revision[name] for name in REVISION_TYPES] for revision in revisions]
    return create_literal_df(spark, rows, TABLE_SCHEMAS["salary_revisions"])


def make_csv_line_rows(files: Mapping[int, list[str]]) -> list[dict]:
    """Build one row per line. Line numbers have gaps and start at a different offset per file."""
    return [
        {"file_id": file_id, "line_no": file_id + 3 * index, "line_text": text}
        for file_id, lines in files.items()
        for index, text in enumerate(lines)
    ]


def make_csv_lines_df(spark: SparkSession, files: Mapping[int, list[str]]) -> DataFrame:
    rows = [list(row.values()) for row in make_csv_line_rows(files)]
    return create_literal_df(spark, rows, TABLE_SCHEMAS["salary_csv_lines"])


def write_parquet(path: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to one Parquet file with an input table's schema. Needs an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def group_rows_by(rows: Iterable[Row], *columns: str) -> dict[object, list[Row]]:
    groups = {}
    for row in rows:
        groups.setdefault(operator.itemgetter(*columns)(row), []).append(row)
    return groups


def load_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a catalog query, or None if it has no SQL equivalent."""
    module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(module, f"{name.upper()}_SQL", None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {actual_row} instead of {expected_row}"
            )
