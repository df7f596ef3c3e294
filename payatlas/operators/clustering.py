"""k-means initialised from an existing cluster assignment, which Spark ML does not support."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    element_at,
    expr,
    lit,
)

Centroids = Sequence[Sequence[float]]


def refine_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    cluster_col: str,
    tolerance: float = 0.005,
) -> DataFrame:
    """Refine the assignment in ``cluster_col`` with Lloyd's algorithm, never increasing its cost.

    Converges when the fraction of points closer to another centroid than to their own is at most
    ``tolerance``. Empty clusters are reseeded, so the cluster count drops only if there are too few
    distinct points. Clusters are numbered from 1 by the mean of the first feature, with ties broken
    by the means of the following features.

    Each iteration is one aggregation over ``points`` that returns one row per cluster.
    """
    centroids = [
        row.centre
        for row in _summarise_clusters(points, feature_cols, col(cluster_col))
    ]
    k, prev_assignment = len(centroids), None
    while centroids:
        assignment = _nearest_centroid(feature_cols, centroids)
        is_reassigned = (
            lit(True) if prev_assignment is None else assignment != prev_assignment
        )
        clusters = _summarise_clusters(
            points, feature_cols, assignment, count_if(is_reassigned).alias("moved")
        )
        if sum(row.moved for row in clusters) <= tolerance * sum(
            row.n for row in clusters
        ):
            cluster_ids = lit(_rank_centroids(centroids))
            return points.withColumn(
                cluster_col, element_at(cluster_ids, prev_assignment)
            )

        all_non_empty = len(clusters) == len(centroids)
        centroids = [row.centre for row in clusters]
        reseed_points = (
            _find_reseed_points(points, feature_cols, assignment)
            if len(centroids) < k
            else []
        )
        centroids += reseed_points[: k - len(centroids)]
        prev_assignment = assignment if all_non_empty and not reseed_points else None
    return points.withColumn(cluster_col, lit(None).cast("int"))


def _summarise_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    assignment: Column,
    *extra_aggs: Column,
) -> list[Row]:
    centroid = array(*map(avg, feature_cols)).alias("centre")
    clusters = points.groupBy(assignment.alias("id")).agg(
        centroid, count("*").alias("n"), *extra_aggs
    )
    return sorted(clusters.collect())


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return the one-based index of the nearest centroid, with ties going to the lowest index."""
    distances = ", ".join(
        " + ".join(
            f"pow(`{name}` - {coord!r}D, 2)"
            for name, coord in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances}))))"
    )


def _rank_centroids(centroids: Centroids) -> list[int]:
    # Round so that floating-point noise from the summation order cannot break a tie.
    order = sorted(
        range(len(centroids)), key=lambda i: [round(mean, 9) for mean in centroids[i]]
    )
    return [order.index(i) + 1 for i in range(len(centroids))]


def _find_reseed_points(
    points: DataFrame, feature_cols: Sequence[str], assignment: Column
) -> Centroids:
    """Return an extreme point of each cluster with multiple distinct points, largest cluster first."""
    point = array(*feature_cols)
    extremes = F.min(point).alias("lowest"), F.max(point).alias("highest")
    clusters = sorted(
        _summarise_clusters(points, feature_cols, assignment, *extremes),
        key=lambda c: -c.n,
    )
    return [row.highest for row in clusters if row.lowest != row.highest]
