"""Batch job that loads or refreshes the dashboard and writes every report.

Output folder layout::

    reports/<name>/     one Parquet table per report
    export/             the cleaned, selected records as CSV
    clean/              the cleaned records for all countries, used as input to the reports
    contents/           manifest of report names; empty until a run has written all reports

Loading from CSV files also writes::

    records/            the loaded records, reusable as input to later refreshes
    options/facet=.../  the option lists for the four filters
    refused/            the rejected files and their missing required columns
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from payatlas.concurrency import Jobs, run_concurrently
from payatlas.literals import create_literal_df
from payatlas.operators.facets import facet_filter
from payatlas.operators.rows import union_groups
from payatlas.plans import kpis, reports
from payatlas.plans.cleaning import filter_complete_records
from payatlas.plans.exports import export_records
from payatlas.plans.selection import SELECT_ALL, Selection, build_facet_options
from payatlas.schema import ANSWER_TYPES
from payatlas.sources.csv_lines import read_lines
from payatlas.sources.deliveries import (
    get_missing_optional_columns,
    parse_file_headers,
    load_records,
    get_rejected_files,
)
from payatlas.sources.folders import is_write_complete, path_exists
from payatlas.sources.tables import write_table

Reports = dict[str, DataFrame]

# Chart builders for the selected records. The KPI and map reports are added separately.
_REPORTS = {
    "year": reports.mean_by_year,
    "experience": reports.mean_by_experience,
    "company_size": reports.mean_by_company_size,
    "category": reports.top_categories,
    "drilldown": reports.top_titles,
    "work_mode": reports.work_mode_shares,
    "histogram": reports.salary_histogram,
}
# Optional reports and the column each requires. A report is skipped if its column is missing.
_OPTIONAL = {"company_size": "company_size", "work_mode": "remote_ratio"}

# The (dimension, measure) expressions plotted by each chart.
_AXES = {
    "kpi": ("name", "number"),
    "year": ("work_year", reports.MEAN_COLUMN),
    "experience": ("experience_level", reports.MEAN_COLUMN),
    "company_size": ("company_size", reports.MEAN_COLUMN),
    "category": ("job_category", reports.MEAN_COLUMN),
    "work_mode": ("work_mode", "n"),
    "histogram": ("CAST(bin_start AS decimal(38, 2))", "n"),
    "map": ("country", reports.MEAN_COLUMN),
}


def refresh_dashboard(
    salaries: DataFrame,
    country_codes: DataFrame,
    output_folder: str,
    selection: Selection = SELECT_ALL,
    with_options: bool = False,
) -> Reports:
    """Write every report and the CSV export for a selection; return the written reports.

    The company size and work mode reports are skipped if ``salaries`` lacks their column.
    The filter options do not depend on the selection, so they are written only on request.
    """
    mark_run_incomplete(salaries.sparkSession, output_folder)
    options_job = {
        "options": partial(
            _write_facet_options, filter_complete_records(salaries), output_folder
        )
    }
    extra_jobs = options_job if with_options else {}
    return _publish_dashboard(
        salaries, country_codes, output_folder, selection, extra_jobs
    )


def build_dashboard_from_csv(
    spark: SparkSession,
    input_folder: str,
    country_codes: DataFrame,
    output_folder: str,
    selection: Selection = SELECT_ALL,
) -> Reports:
    """Ingest a folder of CSV files and write the filter options, every report and the export."""
    lines = read_lines(spark, input_folder)
    headers = parse_file_headers(lines)
    loaded = load_records(lines, headers).drop(
        "file_id", *get_missing_optional_columns(headers)
    )
    mark_run_incomplete(spark, output_folder)
    records = write_table(loaded, output_folder, "records")

    def write_rejected_files() -> DataFrame:
        return write_table(get_rejected_files(headers), output_folder, "refused")

    write_options = partial(_write_facet_options, records, output_folder)
    extra_jobs = {"options": write_options, "refused": write_rejected_files}
    return _publish_dashboard(
        records, country_codes, output_folder, selection, extra_jobs
    )


def read_dashboard(spark: SparkSession, output_folder: str) -> Reports:
    """Read the reports from the latest run. Raises if that run did not finish."""
    manifest_path = f"{output_folder}/contents"
    names = (
        spark.read.parquet(manifest_path).first().reports
        if is_write_complete(spark, manifest_path)
        else []
    )
    if not names:
        raise FileNotFoundError(f"{output_folder} holds no complete set of reports")
    return {
        name: spark.read.parquet(f"{output_folder}/reports/{name}") for name in names
    }


def extract_dashboard_metrics(tables: Reports, scope: Sequence[str] = ()) -> DataFrame:
    """Return all metrics except drill-downs as ``report``, ``item`` and ``figure`` rows."""
    unpivoted_kpis = tables["kpi"].unpivot(
        list(scope), list(kpis.KPI_NAMES), "name", "number"
    )
    charts = {**tables, "kpi": unpivoted_kpis}
    return union_groups(
        *(
            charts[name].selectExpr(
                *scope,
                f"'{name}' AS report",
                f"string({dimension}) AS item",
                f"double({measure}) AS figure",
            )
            for name, (dimension, measure) in _AXES.items()
            if name in charts
        )
    )


def mark_run_incomplete(spark: SparkSession, output_folder: str) -> None:
    """Clear the manifest so that ``read_dashboard`` raises until ``write_reports`` completes."""
    _write_report_manifest(spark, output_folder, [])


def write_reports(
    clean: DataFrame,
    all_countries: DataFrame,
    country_codes: DataFrame,
    output_folder: str,
    extra_jobs: Jobs,
    scopes: DataFrame | None = None,
) -> Reports:
    """Write all reports and run ``extra_jobs`` concurrently; return the written tables.

    ``all_countries`` is ``clean`` before the country filter. If ``scopes`` is given, every report
    is computed separately for each of its rows.
    """
    spark = clean.sparkSession
    scope = [] if scopes is None else scopes.columns
    skipped = [
        name for name, column in _OPTIONAL.items() if column not in clean.columns
    ]
    for name in skipped:
        _clear_stale_report(clean, output_folder, name)
    charts = [name for name in _REPORTS if name not in skipped]
    builders = {
        "kpi": partial(kpis.headline_kpis, clean, scopes),
        **{name: partial(_REPORTS[name], clean, scope=scope) for name in charts},
        "map": partial(reports.mean_by_country, all_countries, country_codes, scope),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(builders[name](), output_folder, f"reports/{name}")

    report_jobs = {name: partial(write_report, name) for name in builders}
    tables = run_concurrently(spark, {**report_jobs, **extra_jobs})
    _write_report_manifest(spark, output_folder, list(builders))
    return tables


def _publish_dashboard(
    salaries: DataFrame,
    country_codes: DataFrame,
    output_folder: str,
    selection: Selection,
    extra_jobs: Jobs,
) -> Reports:
    # Fences are per country, so the country filter can be applied after cleaning. This lets the
    # map and the other reports share one cleaning pass.
    all_countries = write_table(
        reports.clean_for_map(salaries, selection), output_folder, "clean"
    )
    clean = facet_filter(all_countries, {"country": selection.countries})
    non_report_jobs = {
        "export": partial(export_records, clean, output_folder),
        **extra_jobs,
    }
    tables = write_reports(
        clean, all_countries, country_codes, output_folder, non_report_jobs
    )
    return {
        name: report for name, report in tables.items() if name not in non_report_jobs
    }


def _write_facet_options(records: DataFrame, output_folder: str) -> DataFrame:
    return write_table(
        build_facet_options(records), output_folder, "options", ["facet"]
    )


def _clear_stale_report(clean: DataFrame, output_folder: str, name: str) -> None:
    """Overwrite a skipped report, if it exists, so it does not show data from a previous run."""
    if path_exists(clean.sparkSession, f"{output_folder}/reports/{name}"):
        column = _OPTIONAL[name]
        with_null_column = clean.withColumn(
            column, lit(None).cast(ANSWER_TYPES[column])
        )
        write_table(_REPORTS[name](with_null_column), output_folder, f"reports/{name}")


def _write_report_manifest(
    spark: SparkSession, output_folder: str, names: list[str]
) -> None:
    manifest = create_literal_df(spark, [(names,)], "reports array<string>")
    write_table(manifest, output_folder, "contents")
