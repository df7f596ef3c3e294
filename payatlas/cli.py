"""Command-line interface."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from payatlas.catalog import QUERIES
from payatlas.ingest.incremental import DeliveryStore
from payatlas.ingest.revisions import SalaryStore
from payatlas.plans.anonymity import MIN_AMOUNTS, publish_anonymized
from payatlas.plans.cleaning import clean_salaries
from payatlas.plans.countries import get_iso_country_codes
from payatlas.plans.dashboard import build_dashboard_from_csv, refresh_dashboard
from payatlas.plans.file_dashboards import build_per_file_dashboards
from payatlas.plans.grid import GridView, SortKey, open_session, read_page
from payatlas.plans.reports import get_grid_page
from payatlas.plans.selection import Selection
from payatlas.quality.repairs import repair_salary_records
from payatlas.session import build_session
from payatlas.sources.csv_files import read_csv
from payatlas.sources.csv_lines import renumber_lines, read_lines
from payatlas.sources.deliveries import validate_files
from payatlas.sources.tables import write_table
from payatlas.streaming.intake import DistinctSubmissions, OutlierAlerts, SalaryIngest
from payatlas.streaming.revision_totals import RevisionTotals
from payatlas.streaming.sources import read_file_stream
from payatlas.streaming.summaries import (
    FacetOptions,
    RollingIntake,
    RunningMeans,
    WorldMap,
)

_STREAM_FACTORIES = {
    "ingest": lambda spark, args: SalaryIngest(
        spark, args.store, _country_codes(spark, args)
    ),
    "distinct": lambda spark, args: DistinctSubmissions(spark, args.store),
    "alerts": lambda spark, args: OutlierAlerts(
        spark, args.store, args.last_history_year
    ),
    "means": lambda spark, args: RunningMeans(spark, args.store),
    "options": lambda spark, args: FacetOptions(spark, args.store),
    "intake": lambda spark, args: RollingIntake(spark, args.store),
    "map": lambda spark, args: WorldMap(spark, args.store, _country_codes(spark, args)),
    "revisions": lambda spark, args: RevisionTotals(spark, args.store),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _dashboard(args: argparse.Namespace) -> None:
    """Build the filter options, all reports and the export from CSV files."""
    spark = build_session()
    country_codes = _country_codes(spark, args)
    build_dashboard_from_csv(
        spark, args.csv, country_codes, args.output, _build_selection(args)
    )["kpi"].show()


def _dashboards(args: argparse.Namespace) -> None:
    """Build a separate dashboard for each CSV file, preserving its extra columns."""
    spark = build_session()
    country_codes = _country_codes(spark, args)
    tables = build_per_file_dashboards(
        spark, args.csv, country_codes, args.output, _build_selection(args)
    )
    tables["files"].orderBy("missing_required", ascending=False).show(truncate=False)


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild all reports and the export for a selection from a table of records."""
    spark = build_session()
    salaries = _read_salaries(spark, args)
    country_codes = _country_codes(spark, args)
    selection = _build_selection(args)
    refresh_dashboard(
        salaries, country_codes, args.output, selection, with_options=args.csv
    )["kpi"].show()


def _browse(args: argparse.Namespace) -> None:
    """Show one page of cleaned records after filtering, searching and sorting."""
    salaries = _read_salaries(build_session(), args)
    view = GridView(_build_selection(args), args.search, args.order, args.page_size)
    if args.session:
        page_df = open_session(salaries, view, args.session, args.page)
    else:
        clean_df = clean_salaries(salaries, view.selection)
        offset = (args.page - 1) * view.page_size
        page_df = get_grid_page(
            clean_df,
            view.full_order(clean_df.columns),
            view.term,
            offset,
            view.page_size,
        )
    page_df.show(view.page_size, 40)


def _page(args: argparse.Namespace) -> None:
    """Show a page of a saved grid session."""
    page_df = read_page(build_session(), args.session, args.page)
    page_df.show(page_df.count(), 40)


def _repair(args: argparse.Namespace) -> None:
    """Deduplicate submissions, normalize titles and codes, and repair USD amounts."""
    spark = build_session()
    salaries = spark.read.parquet(args.salaries)
    rates = spark.read.parquet(args.exchange_rates)
    repaired = repair_salary_records(
        salaries, _country_codes(spark, args), rates, args.output
    )
    repaired.groupBy("n_repairs").count().orderBy("n_repairs").show()


def _anonymize(args: argparse.Namespace) -> None:
    """Publish the selected cleaned records, anonymized to enforce a minimum group size."""
    spark = build_session()
    clean_df = clean_salaries(_read_salaries(spark, args), _build_selection(args))
    publish_anonymized(clean_df, args.output, args.min_amounts)
    spark.read.parquet(f"{args.output}/summary").orderBy("outcome", "mask_level").show()


def _validate(args: argparse.Namespace) -> None:
    """Validate CSV files and quarantine malformed lines."""
    lines = renumber_lines(read_lines(build_session(), args.csv))
    write_table(validate_files(lines, args.output), args.output, "files").show()


def _load(args: argparse.Namespace) -> None:
    """Incrementally load unprocessed CSV files into a stored table."""
    store = DeliveryStore(build_session(), args.store)
    store.load_folder(args.csv)
    store.ledger().groupBy("status").count().show()


def _merge(args: argparse.Namespace) -> None:
    """Merge a Parquet table of revisions into a stored table of records."""
    spark = build_session()
    store = SalaryStore(spark, args.store)
    if args.salaries:
        store.initialise(spark.read.parquet(args.salaries))
    store.merge(spark.read.parquet(args.revisions))


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    spark = build_session()
    job = _STREAM_FACTORIES[args.job](spark, args)
    if args.salaries and isinstance(job, OutlierAlerts | RevisionTotals):
        job.initialise(spark.read.parquet(args.salaries))
    stream = read_file_stream(
        spark, args.arrivals, job.source_table, args.files_per_batch
    )
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream).show()


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    result = QUERIES[args.name](build_session(), args.tables)
    if args.output:
        write_table(result, args.output, args.name)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:31}{query.__doc__}")


def _country_codes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.country_codes:
        return spark.read.parquet(args.country_codes)
    return get_iso_country_codes(spark)


def _read_salaries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return read_csv(spark, args.salaries, multiLine=not args.single_line)
    return spark.read.parquet(args.salaries)


def _parse_sort_key(term: str) -> SortKey:
    return SortKey(term.removesuffix(":desc"), descending=term.endswith(":desc"))


def _build_selection(args: argparse.Namespace) -> Selection:
    return Selection(args.years, args.countries, args.titles, args.experience)


def _build_parser() -> argparse.ArgumentParser:
    country_args = argparse.ArgumentParser(add_help=False)
    country_args.add_argument(
        "--country-codes", help="Parquet table to use instead of ISO 3166-1"
    )
    filter_args = argparse.ArgumentParser(add_help=False)
    filter_args.add_argument("--years", nargs="*", type=int)
    filter_args.add_argument("--countries", nargs="*")
    filter_args.add_argument("--titles", nargs="*")
    filter_args.add_argument(
        "--experience", nargs="*", help="Entry, Mid, Senior, Exec or a raw code"
    )
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "salaries", help="for example the table 'records' of a dashboard"
    )
    input_args.add_argument(
        "--csv",
        action="store_true",
        help="the table is CSV of one layout; keep all its columns",
    )
    input_args.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV field has a line break; split big files",
    )
    init_args = argparse.ArgumentParser(add_help=False)
    init_args.add_argument(
        "--salaries", help="Parquet table of records to start from (first run)"
    )

    parser = argparse.ArgumentParser(
        prog="payatlas", description="Salary analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    csv_help = "a CSV file or a folder of them"
    store_help = "folder that is kept between runs"

    for name, handler in (("dashboard", _dashboard), ("dashboards", _dashboards)):
        dashboard = add_command(name, handler, country_args, filter_args)
        dashboard.add_argument("csv", help=csv_help)
        dashboard.add_argument("output")

    refresh = add_command("refresh", _refresh, input_args, country_args, filter_args)
    refresh.add_argument("output")

    browse = add_command("browse", _browse, input_args, filter_args)
    browse.add_argument(
        "--search", help="text that some column must contain, in any case"
    )
    browse.add_argument(
        "--order",
        nargs="*",
        type=_parse_sort_key,
        default=[],
        help="such as salary_in_usd:desc country",
    )
    browse.add_argument("--page", type=int, default=1)
    browse.add_argument("--page-size", type=int, default=100)
    browse.add_argument("--session", help="folder to store all matches in, for 'page'")

    page = add_command("page", _page)
    page.add_argument("session", help="folder written by 'browse --session'")
    page.add_argument("page", type=int)

    repair = add_command("repair", _repair, country_args)
    repair.add_argument("salaries")
    repair.add_argument("exchange_rates")
    repair.add_argument("output")

    anonymize = add_command("anonymize", _anonymize, input_args, filter_args)
    anonymize.add_argument("output")
    anonymize.add_argument(
        "--min-amounts",
        type=int,
        default=MIN_AMOUNTS,
        help="distinct amounts that a group needs",
    )

    validate = add_command("validate", _validate)
    validate.add_argument("csv", help=csv_help)
    validate.add_argument("output")

    load = add_command("load", _load)
    load.add_argument("csv", help=csv_help)
    load.add_argument("store", help=store_help)

    merge = add_command("merge", _merge, init_args)
    merge.add_argument("revisions")
    merge.add_argument("store", help=store_help)

    stream = add_command("stream", _stream, country_args, init_args)
    stream.add_argument("job", choices=_STREAM_FACTORIES)
    stream.add_argument("arrivals")
    stream.add_argument("store", help=store_help)
    stream.add_argument(
        "--every", help="keep running with this trigger, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--last-history-year", type=int, default=2023, help="for alerts"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    query.add_argument("tables")
    query.add_argument(
        "--output", help="store the result in this folder instead of showing it"
    )

    add_command("list", _list)
    return parser
