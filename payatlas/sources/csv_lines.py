"""Read delivered CSV files as a table of raw lines: ``file_id``, ``line_no`` and ``line_text``.

Spark's CSV reader applies one schema to all files, but each delivery has its own header. Reading
them as text handles any number of schemas in a single scan and keeps large files splittable.

A delivery is a single file or a ``file_id=<number>`` directory of consecutive part files, at any
depth under the input directory. A file named ``<number>.csv`` uses that number as its ID, and IDs
must be unique across deliveries. Any other file's ID is a hash of its path relative to the input
directory, so it does not reflect arrival order.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
    xxhash64,
)

from payatlas.operators.ordering import with_row_number
from payatlas.sources.folders import relative_file_path

_PARTITION_DIR_PATTERN = r"file_id=(?=-?[0-9]+/[^/]+$)"
_NUMBERED_FILE_PATTERN = r"(?=(?:0|[1-9][0-9]{0,17})\.csv$)"
_FILE_ID_PATTERN = (
    rf"(?:^|/)(?:{_PARTITION_DIR_PATTERN}|{_NUMBERED_FILE_PATTERN})(-?[0-9]+)"
)
_PART_FILE_PATTERN = r"((?:^|/)file_id=-?[0-9]+)/[^/]+$"


def read_lines(
    spark: SparkSession,
    folder: str,
    from_id: int | None = None,
    unique_numbers: bool = True,
) -> DataFrame:
    """Read the lines of the deliveries in ``folder``, skipping files with an ID below ``from_id``.

    ``line_no`` is only a sort key within each file; ``renumber_lines`` makes it a line number.
    If ``unique_numbers`` is false, duplicate IDs fall back to path hashes instead of raising.
    """
    raw_lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    file_id = _file_id(raw_lines, folder, unique_numbers)
    if from_id is not None:
        raw_lines = raw_lines.where(file_id >= from_id)
    sort_key = struct(
        length("_metadata.file_name").alias("name_length"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("in_block"),
    )
    line = expr(r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return raw_lines.select(
        file_id.alias("file_id"), sort_key.alias("line_no"), line.alias("line_text")
    )


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_id`` of each file in ``folder`` without reading file contents."""
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files.select(_file_id(files, folder).alias("file_id"))


def get_delivery_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each delivery or its first part file. Duplicate IDs become hashes."""
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    file_paths = files.select(
        _file_id(files, folder, unique_numbers=False).alias("file_id"), "path"
    )
    return file_paths.groupBy("file_id").agg(F.min("path").alias("path"))


def renumber_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_no`` with consecutive line numbers, starting at 1 in each file."""
    numbered = with_row_number(lines, ["file_id"], ["line_no"], "position")
    return numbered.selectExpr("file_id", "position AS line_no", "line_text")


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines back to files in a new directory. Large files are split into parts."""
    ordered = lines.orderBy("file_id", "line_no").select("file_id", "line_text")
    # read_lines strips one trailing carriage return, so write CRLF to preserve any in the data.
    ordered.write.partitionBy("file_id").text(folder, lineSep="\r\n")


def _file_id(files: DataFrame, folder: str, unique_numbers: bool = True) -> Column:
    """Build an expression that derives each row's delivery ID from its file path."""
    matches_by_id, duplicate_ids = {}, set()
    for match in filter(
        None, (re.search(_FILE_ID_PATTERN, path) for path in files.inputFiles())
    ):
        existing = matches_by_id.setdefault(int(match[1]), match)
        if existing.string[: existing.end()] == match.string[: match.end()]:
            continue
        if unique_numbers:
            raise ValueError(
                f"{existing.string} and {match.string} both claim the number {match[1]}"
            )
        duplicate_ids.add(int(match[1]))
    digits = regexp_extract(
        substring_index("_metadata.file_path", "/", -2), _FILE_ID_PATTERN, 1
    )
    parsed_id = digits.try_cast("bigint")
    if duplicate_ids:
        parsed_id = when(~parsed_id.isin(sorted(duplicate_ids)), parsed_id)
    delivery_path = regexp_replace(
        relative_file_path(files.sparkSession, folder), _PART_FILE_PATTERN, "$1"
    )
    return coalesce(parsed_id, xxhash64(delivery_path))
