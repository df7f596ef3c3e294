"""Entry points for the load and revision jobs, each run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from payatlas.ingest.clean_refresh import refresh_clean_table
from payatlas.ingest.incremental import DeliveryStore
from payatlas.ingest.revisions import SalaryStore, build_revision_history
from payatlas.plans.inputs import read_salaries, restore_delivery_files
from payatlas.sources import deliveries
from payatlas.sources.csv_lines import read_lines
from payatlas.sources.tables import read_table, write_table
from payatlas.workspace import new_temp_path


def load_salary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into one typed table, parsing each with its own header."""
    lines = read_lines(spark, restore_delivery_files(spark, data_dir))
    return write_table(
        deliveries.load_records(lines), new_temp_path(spark, "load"), "records"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered file to expose schema drift."""
    return deliveries.infer_schemas(read_table(spark, data_dir, "salary_csv_lines"))


def validate_salary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file and quarantine the lines that cannot be loaded."""
    lines = read_table(spark, data_dir, "salary_csv_lines")
    return deliveries.validate_files(lines, new_temp_path(spark, "validation"))


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half of the deliveries, then the rest, and return the ledger summary."""
    lines = read_table(spark, data_dir, "salary_csv_lines")
    cutoff_file_id = lines.agg(avg("file_id")).first()[0]
    store = DeliveryStore(spark, new_temp_path(spark, "load"))
    store.load(lines.where(col("file_id") <= cutoff_file_id))
    store.load(lines)
    return store.summary()


def merge_salary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the base records, merge all revisions into them and return the result."""
    store = SalaryStore(spark, new_temp_path(spark, "merge"))
    store.initialise(read_salaries(spark, data_dir))
    store.merge(read_table(spark, data_dir, "salary_revisions"))
    return store.records()


def salary_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every record with its validity period (SCD Type 2)."""
    revisions = read_table(spark, data_dir, "salary_revisions")
    history = build_revision_history(read_salaries(spark, data_dir), revisions)
    return write_table(history, new_temp_path(spark, "revisions"), "history")


def refresh_clean_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all revisions to the stored cleaned table and return the changed records."""
    revisions = read_table(spark, data_dir, "salary_revisions")
    output_dir = new_temp_path(spark, "cleaning")
    return refresh_clean_table(read_salaries(spark, data_dir), revisions, output_dir)
