"""Data grid sessions: materialize searched and sorted results once for direct page access.

A session is a snapshot, so its pages stay the same while new records arrive. Directory layout::

    matches/page_block=.../    numbered matching rows, one partition per ``PAGES_PER_BLOCK`` pages
    columns/                   an empty table that stores their schema
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from payatlas.concurrency import run_concurrently
from payatlas.operators.ordering import with_row_number
from payatlas.operators.rows import column_named, search_rows
from payatlas.plans.cleaning import clean_salaries
from payatlas.plans.selection import SELECT_ALL, Selection
from payatlas.sources.folders import is_write_complete, path_exists
from payatlas.sources.tables import write_table
from payatlas.workspace import checkpoint_with_metrics

PAGES_PER_BLOCK = 50_000


class SortKey(NamedTuple):
    """A column to sort by. Strings sort by code point, and nulls come last in either direction."""

    column: str
    descending: bool = False

    def ordering(self) -> Column:
        """Return the sort expression for this key."""
        column = column_named(self.column)
        return column.desc_nulls_last() if self.descending else column.asc_nulls_last()


@dataclass(frozen=True)
class GridView:
    """A user's filter, search, sort and paging settings. Without a ``term``, all records match."""

    selection: Selection = SELECT_ALL
    term: str | None = None
    order: Sequence[SortKey] = ()
    page_size: int = 100

    def __post_init__(self) -> None:
        if self.page_size < 1:
            raise ValueError("a page must hold at least one record")

    def full_order(self, columns: Sequence[str]) -> list[Column]:
        """Return the sort order, breaking ties by ``row_id`` if present, else by all columns."""
        tie_breakers = ["row_id"] if "row_id" in columns else columns
        return [key.ordering() for key in (*self.order, *map(SortKey, tie_breakers))]


def open_session(
    salaries: DataFrame, view: GridView, session_folder: str, page_no: int = 1
) -> DataFrame:
    """Overwrite the session in ``session_folder`` with the view's results and return one page."""
    write_sessions(salaries, {session_folder: view})
    return read_page(salaries.sparkSession, session_folder, page_no)


def write_sessions(
    salaries: DataFrame, views: Mapping[str, GridView]
) -> dict[str, DataFrame]:
    """Write and return the matching rows for each folder's view.

    Views with equal selections share one cleaned DataFrame. A view without a search term
    materializes every cleaned record to assign row numbers, so other views with the same selection
    reuse those rows instead of reading and cleaning the salaries again.
    """
    selections = []
    clean_dfs = []
    jobs = dict.fromkeys(views)
    for folder, view in sorted(views.items(), key=lambda entry: bool(entry[1].term)):
        is_new_selection = view.selection not in selections
        if is_new_selection:
            selections.append(view.selection)
            clean_dfs.append(clean_salaries(salaries, view.selection))
        clean = clean_dfs[selections.index(view.selection)]
        if is_new_selection and not view.term:
            paginated_df = paginate_matches(clean, view)
            clean_dfs[-1] = paginated_df.drop("place", "page_no", "n_pages")
            jobs[folder] = partial(_write_matches, paginated_df, folder)
        else:
            jobs[folder] = partial(_write_session, clean, view, folder)
    return run_concurrently(salaries.sparkSession, jobs)


def read_page(spark: SparkSession, session_folder: str, page_no: int) -> DataFrame:
    """Read one sorted page of a stored session, scanning only the partition that contains it.

    The result is empty if ``page_no`` is past the last page.
    """
    if page_no < 1:
        raise ValueError("pages are numbered from 1")
    if not is_write_complete(spark, f"{session_folder}/matches"):
        raise FileNotFoundError(f"{session_folder} holds no complete session")
    empty_df = spark.read.parquet(f"{session_folder}/columns")
    partition_path = f"{session_folder}/matches/page_block={page_no // PAGES_PER_BLOCK}"
    if not path_exists(spark, partition_path):
        return empty_df
    partition_df = spark.read.schema(empty_df.schema).parquet(partition_path)
    return partition_df.where(col("page_no") == page_no).orderBy("place")


def paginate_matches(clean: DataFrame, view: GridView) -> DataFrame:
    """Return the matching rows with 1-based ``place`` and ``page_no`` columns and ``n_pages``."""
    order = view.full_order(clean.columns)
    if view.term:
        # A sort scans its input twice, first to sample it. Checkpoint so the search runs only once.
        matches, metrics = checkpoint_with_metrics(
            search_rows(clean, view.term), n=count("*")
        )
        numbered_df = with_row_number(matches, [], order, "place")
        n_matches = metrics["n"]
    else:
        numbered_df = with_row_number(clean, [], order, "place")
        n_matches = numbered_df.count()
    n_pages = (n_matches + view.page_size - 1) // view.page_size
    return numbered_df.select(
        "place",
        expr(f"(place - 1) DIV {view.page_size:d} + 1").alias("page_no"),
        lit(n_pages).cast("bigint").alias("n_pages"),
        *map(column_named, clean.columns),
    )


def _write_session(clean: DataFrame, view: GridView, folder: str) -> DataFrame:
    return _write_matches(paginate_matches(clean, view), folder)


def _write_matches(matches: DataFrame, folder: str) -> DataFrame:
    write_table(matches.limit(0), folder, "columns")
    with_block_df = matches.withColumn(
        "page_block", expr(f"page_no DIV {PAGES_PER_BLOCK}")
    )
    sorted_df = with_block_df.sortWithinPartitions("page_block", "place")
    return write_table(sorted_df, folder, "matches", ["page_block"]).drop("page_block")
