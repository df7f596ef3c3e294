"""Entry points for the dashboard jobs. Each runs against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from payatlas.operators import facets
from payatlas.operators.rows import union_groups
from payatlas.plans import (
    cleaning,
    dashboard,
    exports,
    kpis,
    reports,
    saved_selections,
    selection,
)
from payatlas.plans.anonymity import publish_anonymized
from payatlas.plans.file_dashboards import (
    extract_per_file_metrics,
    build_per_file_dashboards,
)
from payatlas.plans.grid import GridView, SortKey, write_sessions
from payatlas.plans.inputs import (
    CORE_ROLES_SELECTION,
    load_clean_records,
    read_country_codes,
    read_salaries,
    restore_delivery_files,
)
from payatlas.schema import AMOUNT_COLUMN
from payatlas.sources.tables import read_table, table_path, write_table
from payatlas.workspace import new_temp_path


def dashboard_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full dashboard from the delivered CSV files and return every plotted metric."""
    input_dir = restore_delivery_files(spark, data_dir)
    output_dir = new_temp_path(spark, "dashboard")
    report_tables = dashboard.build_dashboard_from_csv(
        spark, input_dir, read_country_codes(spark, data_dir), output_dir
    )
    return dashboard.extract_dashboard_metrics(report_tables)


def dashboard_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dashboard per CSV file and return its metrics, filter options and extra columns."""
    input_dir = restore_delivery_files(spark, data_dir)
    output_dir = new_temp_path(spark, "dashboards")
    country_codes = read_country_codes(spark, data_dir)
    return extract_per_file_metrics(
        build_per_file_dashboards(spark, input_dir, country_codes, output_dir)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every report for the core roles and return every plotted metric."""
    # Read with the table's own schema to detect which optional columns are present.
    salaries = spark.read.parquet(table_path(data_dir, "salaries"))
    country_codes = read_country_codes(spark, data_dir)
    output_dir = new_temp_path(spark, "dashboard")
    report_tables = dashboard.refresh_dashboard(
        salaries, country_codes, output_dir, CORE_ROLES_SELECTION
    )
    return dashboard.extract_dashboard_metrics(report_tables)


def clean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all records and write them to a table for the reports."""
    return write_table(
        load_clean_records(spark, data_dir), new_temp_path(spark, "cleaning"), "clean"
    )


def country_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-country quartiles and outlier fences used during cleaning."""
    return cleaning.compute_country_fences(
        cleaning.apply_selection(read_salaries(spark, data_dir))
    )


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the four facet filters, in display order."""
    return selection.build_facet_options(
        cleaning.filter_complete_records(read_salaries(spark, data_dir))
    )


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that match the core roles selection, before cleaning."""
    return cleaning.apply_selection(
        read_salaries(spark, data_dir), CORE_ROLES_SELECTION
    )


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records matching each facet option, with the other facets set to the core roles."""
    records = cleaning.filter_complete_records(read_salaries(spark, data_dir))
    return facets.facet_counts(records, CORE_ROLES_SELECTION.choices())


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven headline KPIs on the cleaned records, with display text for the amounts."""
    return kpis.headline_kpis(load_clean_records(spark, data_dir))


def kpi_year_end_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the headline KPIs as of each year end from 2020 to 2025."""
    return kpis.compute_year_end_kpis(read_salaries(spark, data_dir), range(2020, 2026))


def world_map_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary of the core roles per country, ignoring the country filter."""
    all_countries_df = reports.clean_for_map(
        read_salaries(spark, data_dir), CORE_ROLES_SELECTION
    )
    return reports.mean_by_country(
        all_countries_df, read_country_codes(spark, data_dir)
    )


def mean_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary per year from the cleaned records."""
    return reports.mean_by_year(load_clean_records(spark, data_dir))


def mean_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary per experience level from the cleaned records."""
    return reports.mean_by_experience(load_clean_records(spark, data_dir))


def mean_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary per company size from the cleaned records."""
    return reports.mean_by_company_size(load_clean_records(spark, data_dir))


def work_mode_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of on-site, hybrid and remote jobs in the cleaned records."""
    return reports.work_mode_shares(load_clean_records(spark, data_dir))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the cleaned salaries with about 40 bins."""
    return reports.salary_histogram(load_clean_records(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 job categories by mean salary, after per-country outlier removal."""
    return reports.top_categories(load_clean_records(spark, data_dir))


def top_titles_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the top 10 job titles by mean salary for every category drill-down."""
    return reports.top_titles(load_clean_records(spark, data_dir))


def category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 AI job titles by mean salary at mid and senior level from 2023 to 2025."""
    recent_mid_senior = selection.Selection(
        years=(2023, 2024, 2025), experience=("Mid", "Senior")
    )
    return reports.build_category_drilldown(
        load_clean_records(spark, data_dir, recent_mid_senior), "AI"
    )


def browse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of cleaned records containing "Se", sorted by salary descending."""
    order = [desc_nulls_last(AMOUNT_COLUMN), "row_id"]
    return reports.get_grid_page(
        load_clean_records(spark, data_dir), order, "Se", offset=200, limit=100
    )


def grid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three searched and sorted data grid sessions and return all their pages."""
    views = (
        GridView(
            order=[SortKey("job_title"), SortKey(AMOUNT_COLUMN, descending=True)],
            page_size=100,
        ),
        GridView(
            term="ENGINEER",
            order=[SortKey("submitted_at", descending=True)],
            page_size=50,
        ),
        GridView(
            CORE_ROLES_SELECTION,
            term="data ",
            order=[SortKey("company_size")],
            page_size=25,
        ),
    )
    views_by_folder = {new_temp_path(spark, "grid"): view for view in views}
    sessions = write_sessions(read_salaries(spark, data_dir), views_by_folder).values()
    output_columns = (
        "row_id",
        "job_title",
        "country",
        AMOUNT_COLUMN,
        "company_size",
        "submitted_at",
    )
    return union_groups(
        *(
            matches.select(
                lit(session_no).alias("session_no"),
                "place",
                "page_no",
                "n_pages",
                *output_columns
            )
            for session_no, matches in enumerate(sessions, 1)
        )
    )


def export_filtered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned records of the core roles as CSV and read the files back."""
    clean = load_clean_records(spark, data_dir, CORE_ROLES_SELECTION)
    return exports.export_records(clean, new_temp_path(spark, "download"))


def anonymized_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned records, masking details of rare jobs to prevent re-identification."""
    return publish_anonymized(
        load_clean_records(spark, data_dir), new_temp_path(spark, "download")
    )


def category_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV extracts partitioned by category and year, and return the manifest."""
    return exports.publish_extracts(
        load_clean_records(spark, data_dir), new_temp_path(spark, "download")
    )


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for every saved selection."""
    selections_df = read_table(spark, data_dir, "saved_selections")
    return saved_selections.selection_kpis(
        read_salaries(spark, data_dir), selections_df
    )


def selection_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the world map data for every saved selection."""
    selections_df = read_table(spark, data_dir, "saved_selections")
    country_codes = read_country_codes(spark, data_dir)
    return saved_selections.selection_maps(
        read_salaries(spark, data_dir), selections_df, country_codes
    )


def selection_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 10 ranking for every saved selection."""
    selections_df = read_table(spark, data_dir, "saved_selections")
    return saved_selections.selection_rankings(
        read_salaries(spark, data_dir), selections_df
    )
