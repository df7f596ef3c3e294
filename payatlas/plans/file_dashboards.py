"""Per-file dashboards that treat each CSV file as a separate survey.

All files are processed together with ``file_id`` as an additional key, so the number of Spark jobs
does not grow with the number of files. The output layout matches ``dashboard``, with ``file_id``
in every table, and includes::

    files/                     each file's ID, path and missing columns
    export/file_id=.../        each file's cleaned records as CSV, with its own header
    extras/                    value counts for each file's extra columns, computed from the export
"""

from pyspark.sql import DataFrame, SparkSession

from payatlas.operators.facets import facet_filter
from payatlas.operators.joins import join_evenly
from payatlas.operators.rows import union_groups
from payatlas.plans.dashboard import (
    Reports,
    extract_dashboard_metrics,
    mark_run_incomplete,
    write_reports,
)
from payatlas.plans.reports import clean_for_map
from payatlas.plans.selection import SELECT_ALL, Selection, build_facet_options
from payatlas.sources.csv_lines import get_delivery_paths, read_lines
from payatlas.sources.deliveries import parse_file_headers
from payatlas.sources.delivery_exports import (
    count_extra_values,
    export_deliveries,
    load_for_export,
)
from payatlas.sources.tables import write_table
from payatlas.workspace import checkpoint_as_table

_SCOPE = ("file_id",)


def build_per_file_dashboards(
    spark: SparkSession,
    csv_path: str,
    country_codes: DataFrame,
    output_folder: str,
    selection: Selection = SELECT_ALL,
) -> Reports:
    """Write the filter options, reports and export for a CSV file, or each file under a folder.

    Outlier fences are computed per file. A file missing a required column appears only in
    ``files``; one missing company size or work mode has no rows in the corresponding report.
    Returns the written tables.
    """
    lines = read_lines(spark, csv_path, unique_numbers=False)
    headers = parse_file_headers(lines)
    records = checkpoint_as_table(load_for_export(lines, headers))
    mark_run_incomplete(spark, output_folder)
    all_countries = write_table(
        clean_for_map(records, selection, _SCOPE), output_folder, "clean"
    )
    clean = facet_filter(all_countries, {"country": selection.countries})

    def write_file_metadata() -> DataFrame:
        header_checks = headers.select(
            "file_id", "missing_required", "missing_optional"
        )
        files = join_evenly(get_delivery_paths(spark, csv_path), header_checks, _SCOPE)
        return write_table(files, output_folder, "files")

    def write_options() -> DataFrame:
        return write_table(
            build_facet_options(records, _SCOPE), output_folder, "options", ["facet"]
        )

    def write_export() -> DataFrame:
        path = f"{output_folder}/export"
        export_deliveries(clean, headers, path)
        return write_table(count_extra_values(spark, path), output_folder, "extras")

    valid_file_ids = headers.table.where("missing_required = ''").select(*_SCOPE)
    extra_jobs = {
        "extras": write_export,
        "options": write_options,
        "files": write_file_metadata,
    }
    return write_reports(
        clean, all_countries, country_codes, output_folder, extra_jobs, valid_file_ids
    )


def extract_per_file_metrics(tables: Reports) -> DataFrame:
    """Return each file's metrics, options and extras as ``report``, ``item`` and ``figure``."""
    options = tables["options"].selectExpr(
        "file_id",
        "'option:' || facet AS report",
        "facet_value AS item",
        "double(sort_position) AS figure",
    )
    extras = tables["extras"].selectExpr(
        "file_id",
        "'extra:' || column_name AS report",
        "value AS item",
        "double(n) AS figure",
    )
    return union_groups(extract_dashboard_metrics(tables, _SCOPE), options, extras)
