"""Write pages as WARC files and read them back as records, tolerating corrupt files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    xxhash64,
)

from payatlas.llm.batches import utf8
from payatlas.sources.folders import relative_file_path

RECORD_START = "WARC/1."
_CRLF = "\r\n"


def write_warc(
    pages: DataFrame, output_dir: str, capture_date: str, compress: bool = False
) -> None:
    """Write ``(page_id, url, html)`` rows to a new directory as WARC 1.1 resource records.

    Each task writes one file. ``capture_date`` is a timestamp such as ``2024-01-01T00:00:00Z``.
    Null html becomes an empty block and a null URL becomes ``about:blank``; line breaks in a URL
    are escaped. Record ids are derived from the row, so duplicate rows give identical records.
    """
    digest = md5(to_json(struct("page_id", "url", xxhash64("html"))))
    uuid = regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    target_uri = expr(
        r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')"
    )
    lines = [
        lit(f"{RECORD_START}1"),
        lit("WARC-Type: resource"),
        concat(lit("WARC-Record-ID: <urn:uuid:"), uuid, lit(">")),
        lit(f"WARC-Date: {capture_date}"),
        concat(lit("WARC-Target-URI: "), target_uri),
        lit("Content-Type: text/html; charset=utf-8"),
        concat(lit("Content-Length: "), length(utf8("html")).cast("string")),
        lit(""),
        coalesce("html", lit("")),
    ]
    records = pages.select(concat_ws(_CRLF, *lines))
    records.write.text(output_dir, "gzip" if compress else "none", lineSep=2 * _CRLF)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw bytes of every ``record`` under ``input_dir``, along with its source ``file``.

    Records are delimited by ``WARC/1.``. Length fields are ignored, so corruption is confined to
    the affected records and large files can be split across tasks. A payload that contains the
    delimiter is split into two rows. ``split`` and ``position`` give the order within a file.
    Each file's first row represents any content before the first record, and usually has none.

    ``.gz`` files are decompressed and have a null ``file_size``. If a file becomes unreadable
    partway through, the rest is skipped without an error, so an audit reports it as missing.
    """
    reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    return reader.text(input_dir, lineSep=RECORD_START).select(
        relative_file_path(spark, input_dir).alias("file"),
        expr(
            "IF(endswith(_metadata.file_name, '.gz'), NULL, _metadata.file_size) AS file_size"
        ),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        concat(lit(RECORD_START.encode()), col("value").cast("binary")).alias("record"),
    )


def get_header_field(record: Column, name: str) -> Column:
    """Return the value of a record's header field, or null if it is missing or empty."""
    header = substring_index(record.cast("string"), 2 * _CRLF, 1)
    return nullif(regexp_extract(header, rf"(?i)\n{name}: *([^\r\n]*)", 1), lit(""))
