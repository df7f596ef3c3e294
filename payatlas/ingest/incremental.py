"""Incremental loading of salary deliveries, ingesting each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr

from payatlas.functions.conditions import first_match
from payatlas.operators.joins import (
    Lookup,
    join_evenly,
    join_lookup,
    materialize_lookup,
)
from payatlas.schema import AMOUNT_COLUMN, to_ddl
from payatlas.sources.csv_lines import list_deliveries, renumber_lines, read_lines
from payatlas.sources.deliveries import LOADED_TYPES, parse_file_headers, load_records
from payatlas.sources.versions import VersionedTable
from payatlas.workspace import checkpoint

_LEDGER_SCHEMA = (
    "file_id bigint, fingerprint string, status string, duplicate_of bigint"
)
_RECORD_SCHEMA = f"file_id bigint, {to_ddl(LOADED_TYPES)}"


class DeliveryStore:
    """Stores the loaded ``records``, partitioned by year, and a ``ledger`` of processed files.

    Each run appends one version to both tables and commits by writing the ledger last. Records are
    visible only up to the latest ledger version, so an interrupted run has no effect and can be
    safely retried.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._ledger = VersionedTable(spark, f"{base_dir}/ledger", _LEDGER_SCHEMA)
        self._records = VersionedTable(spark, f"{base_dir}/records", _RECORD_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return one row per processed file, with ``status`` loaded, duplicate or refused."""
        return self._ledger.read_appended()

    def records(self) -> DataFrame:
        """Return the records from all committed runs."""
        return self._records.read_appended(self._ledger.latest())

    def load_folder(self, input_dir: str) -> None:
        """Process a directory's new files, without reading any file before the first new one."""
        new_files = list_deliveries(self._spark, input_dir).join(
            self.ledger(), "file_id", "anti"
        )
        first_new_id = new_files.agg(F.min("file_id")).first()[0]
        if first_new_id is not None:
            self.load(read_lines(self._spark, input_dir, from_id=first_new_id))

    def load(self, lines: DataFrame) -> None:
        """Process the files in ``lines`` that are not yet in the ledger."""
        version = self._ledger.latest() + 1
        ledger = self.ledger()
        new_lines = renumber_lines(
            join_lookup(lines, ledger.select("file_id"), ["file_id"], "anti")
        )
        headers = parse_file_headers(new_lines)
        if headers.table.isEmpty():
            return

        entries = materialize_lookup(_build_ledger_entries(new_lines, headers, ledger))
        accepted_files = entries.where("status = 'loaded'")
        records = load_records(
            join_lookup(new_lines, accepted_files, ["file_id"], "semi"), headers
        )
        self._records.write(records, version, partition_by=["work_year"])
        self._ledger.write(entries.table, version)

    def summary(self) -> DataFrame:
        """Return the ledger with each file's loaded row count and maximum amount."""
        by_file = self.records().groupBy("file_id")
        file_stats = by_file.agg(
            count("*").alias("n_rows"), F.max(AMOUNT_COLUMN).alias("max_usd")
        )
        ledger = self.ledger().drop("fingerprint")
        return ledger.join(file_stats, "file_id", "left").fillna(0, ["n_rows"])


def _build_ledger_entries(
    lines: DataFrame, headers: Lookup, ledger: DataFrame
) -> DataFrame:
    files = checkpoint(
        join_evenly(_compute_file_fingerprints(lines), headers, ["file_id"])
    )
    # A file from an earlier run remains the original even if its duplicate has a smaller id.
    processed_files = ledger.selectExpr(
        "fingerprint", "coalesce(duplicate_of, file_id) AS earlier_id"
    )
    originals = (
        files.select("fingerprint", "file_id")
        .unionByName(processed_files, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(coalesce(F.min("earlier_id"), F.min("file_id")).alias("original"))
    )
    status_cases = [
        ("refused", col("missing_required") != ""),
        ("duplicate", col("original") != col("file_id")),
    ]
    return (
        join_lookup(files, originals, ["fingerprint"])
        .withColumn("status", first_match(status_cases, "loaded"))
        .withColumn("duplicate_of", expr("IF(status = 'duplicate', original, NULL)"))
        .select("file_id", "fingerprint", "status", "duplicate_of")
    )


def _compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute a 180-bit digest of each file's numbered lines. XOR allows partial aggregation."""
    digests = lines.selectExpr(
        "file_id", "sha2(concat(line_no, ':', line_text), 256) AS digest"
    )
    digest_parts = (
        expr(f"hex(bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10))))")
        for start in (1, 16, 31)
    )
    return digests.groupBy("file_id").agg(
        concat_ws("-", *digest_parts).alias("fingerprint")
    )
