"""Detection of spelling variants and typos in job titles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    length,
    lower,
    min_by,
    monotonically_increasing_id,
    struct,
)

from payatlas.functions.text import spelling_key
from payatlas.operators.components import connected_components
from payatlas.operators.joins import join_evenly, join_lookup
from payatlas.operators.summaries import count_by
from payatlas.operators.text_matching import find_single_edit_edges
from payatlas.titles.keywords import count_by_title
from payatlas.workspace import checkpoint


def find_spelling_variants(salaries: DataFrame) -> DataFrame:
    """Map titles differing only in case, whitespace or Unicode form to the most common spelling."""
    key = spelling_key(col("job_title"))
    titles = checkpoint(count_by_title(salaries).withColumn("title_key", key))
    return _with_most_frequent_title(
        titles, "title_key", "job_title", "preferred_title", "n_variants"
    )


def cluster_title_typos(salaries: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster lowercased titles into connected components linked by one-character edits.

    Titles shorter than ``min_length`` code points remain singletons, because one edit can turn a
    short title such as "cto" into a different job.
    """
    counts = count_by(salaries, [lower("job_title").alias("title")]).where(
        "title IS NOT NULL"
    )
    titles = checkpoint(counts.withColumn("node", monotonically_increasing_id()))
    candidates = titles.where(length("title") >= min_length).selectExpr(
        "node id", "title text"
    )
    components = connected_components(find_single_edit_edges(candidates))
    clustered = join_evenly(titles, components, ["node"], "left").selectExpr(
        "title", "n_rows", "coalesce(component, node) AS cluster"
    )
    labelled = _with_most_frequent_title(
        clustered, "cluster", "title", "cluster_title", "cluster_size"
    )
    return labelled.drop("cluster")


def _with_most_frequent_title(
    titles: DataFrame, group_col: str, title_col: str, label_col: str, size_col: str
) -> DataFrame:
    """Add each group's size and most frequent title, breaking ties by ascending title."""
    most_frequent = min_by(title_col, struct(-col("n_rows"), title_col))
    groups = titles.groupBy(group_col).agg(
        most_frequent.alias(label_col), count("*").alias(size_col)
    )
    return join_lookup(titles, groups, [group_col], frequency=size_col)
