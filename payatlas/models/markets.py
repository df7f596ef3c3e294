"""Cluster job markets into pay tiers. A market is a (country, job category) pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, ln

from payatlas.analysis.growth import MARKET_KEYS
from payatlas.operators.clustering import refine_clusters
from payatlas.operators.ordering import with_row_number
from payatlas.operators.quantiles import exact_quantiles
from payatlas.plans.cleaning import filter_positive_amounts
from payatlas.schema import AMOUNT_COLUMN
from payatlas.workspace import checkpoint_with_metrics

_QUARTILES = {"q1": 0.25, "median_usd": 0.5, "q3": 0.75}


def pay_market_clusters(
    clean_df: DataFrame, n_tiers: int = 5, min_count: int = 10
) -> DataFrame:
    """Return each market's pay quartiles and ``tier``, where tier 1 has the lowest pay.

    Markets are clustered on their log quartiles. Clusters are initialised as equal-sized buckets
    ordered by median, so the result is deterministic.
    """
    markets = exact_quantiles(
        filter_positive_amounts(clean_df),
        MARKET_KEYS,
        AMOUNT_COLUMN,
        _QUARTILES,
        min_count=min_count,
    )
    features = {f"log_{name}": ln(name) for name in ("median_usd", "q1", "q3")}
    points, metrics = checkpoint_with_metrics(
        with_row_number(markets, [], ["median_usd", *MARKET_KEYS], "place").withColumns(
            features
        ),
        markets=count("*"),
    )
    initial_tier = floor((col("place") - 1) * n_tiers / max(metrics["markets"], 1))
    clustered = refine_clusters(
        points.withColumn("tier", initial_tier), list(features), "tier"
    )
    return clustered.select(*MARKET_KEYS, *_QUARTILES, "tier")
