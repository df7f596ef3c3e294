"""Filter URLs by host reputation, using empirical-Bayes shrinkage.

Bad-page rates follow a hierarchy of beta priors: a host's is centred on its registered domain, a
domain's on its public suffix, and a suffix's on the overall crawl rate. The prior strength at each
level is estimated from the labels. As a result, one bad page does not block a host but a thousand
do, and an unseen host falls back to the estimate for its domain.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sin,
    sqrt,
    struct,
    when,
)

from payatlas.llm import urls
from payatlas.llm.columns import unique_column_name
from payatlas.operators.joins import join_lookup
from payatlas.workspace import checkpoint_as_table

HOST_LEVELS = ("name", "domain", "suffix")

# Minimum, default and maximum prior strength, as pseudo-counts of pages.
WEAKEST_PRIOR = 1.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 1000.0
# Page count at which a group's weight is capped when estimating the prior strength.
FULL_WEIGHT = 20.0

# Keywords for gambling, pharmaceutical and adult spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
)


@dataclass(frozen=True)
class ReputationModel:
    """Page counts and prior strength for each level in ``HOST_LEVELS``."""

    evidence: Mapping[str, DataFrame]
    strengths: Mapping[str, float]
    overall_rate: float
    compound_suffixes: Sequence[str]


def label_by_content(
    pages_df: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return heuristic ``(url, bad)`` labels for an unlabelled crawl.

    A page is bad if its ``html`` contains a spam word or at least ten occurrences of ``!!``. The
    label is null if ``html`` is null.
    """
    has_spam_word = col("html").rlike(
        rf"(?i)(?<![a-z])({'|'.join(map(re.escape, spam_words))})(?![a-z])"
    )
    has_many_exclamations = regexp_count("html", lit("!!")) >= 10
    return pages_df.select("url", (has_spam_word | has_many_exclamations).alias("bad"))


def fit_reputation(
    labels_df: DataFrame, compound_suffixes: Sequence[str] = urls.COMPOUND_SUFFIXES
) -> ReputationModel:
    """Fit a reputation model on ``(url, bad)`` labels, ignoring rows without a label or a host."""
    host_labels_df = labels_df.select(
        urls.url_host(col("url")).alias("host"), "bad"
    ).dropna()
    host_counts_df = host_labels_df.groupBy("host").agg(
        count("*").alias("n"), count_if(col("bad").cast("boolean")).alias("bad")
    )
    counts_df = _with_host_levels(host_counts_df, compound_suffixes).where("name <> ''")
    evidence, strengths = {}, {}
    for depth, level in enumerate(HOST_LEVELS):
        sum_exprs = (
            F.sum(count_col).cast("double").alias(count_col)
            for count_col in ("n", "bad")
        )
        counts_df = checkpoint_as_table(
            counts_df.groupBy(*HOST_LEVELS[depth:]).agg(*sum_exprs)
        )
        strengths[level] = estimate_prior_strength(counts_df, HOST_LEVELS[depth + 1 :])
        # Each group is a single draw from its parent's prior, whatever its page count. Scale its
        # counts down to about the prior strength before rolling up, so one huge host cannot dominate.
        rollup_weight = (strengths[level] + 1) / (strengths[level] + col("n"))
        evidence_struct = struct("n", "bad", rollup_weight.alias("voice"))
        evidence[level] = counts_df.select(level, evidence_struct.alias(f"of_{level}"))
        counts_df = counts_df.withColumns(
            {count_col: col(count_col) * rollup_weight for count_col in ("n", "bad")}
        )
    n_pages, n_bad = counts_df.agg(F.sum("n"), F.sum("bad")).first()
    return ReputationModel(
        evidence,
        strengths,
        ((n_bad or 0) + 0.5) / ((n_pages or 0) + 1),
        compound_suffixes,
    )


def estimate_prior_strength(counts_df: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the prior's ``alpha + beta`` from the per-group counts ``n`` and ``bad``.

    Uses the weighted method-of-moments estimator of Kleinman (1973), pooled over parent groups.
    Weights are capped at ``FULL_WEIGHT`` so that the largest host does not dominate. Returns
    ``DEFAULT_PRIOR`` if the labels are uninformative.
    """
    weighted_df = counts_df.withColumns(
        {"w": least("n", lit(FULL_WEIGHT)), "p": expr("bad / n")}
    )
    parent_stats_df = weighted_df.groupBy(*parent_cols).agg(
        expr("sum(w * p * p) - pow(sum(w * p), 2) / sum(w) AS scatter"),
        expr("sum(w / n) - sum(w * w / n) / sum(w) AS by_chance"),
        expr("sum(w) - sum(w * w) / sum(w) AS by_difference"),
        expr("sum(IF(n > 1, (w - 1) * p * (1 - p) * n / (n - 1), 0)) AS inside"),
        expr("sum(w - 1) AS inside_weight"),
    )
    totals = (
        parent_stats_df.groupBy()
        .sum(*parent_stats_df.columns[len(parent_cols) :])
        .first()
    )
    between_ss, within_coef, between_coef, within_ss, within_weight = (
        total or 0 for total in totals
    )
    if min(between_coef, within_weight, between_ss + within_ss) < 1e-9:
        return DEFAULT_PRIOR
    within_variance = within_ss / within_weight
    between_variance = (between_ss - within_coef * within_variance) / between_coef
    strength = (
        within_variance / between_variance if between_variance > 0 else STRONGEST_PRIOR
    )
    return min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def classify_urls(
    pages_df: DataFrame,
    model: ReputationModel,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``bad_rate``, ``bad_rate_bound``, ``rule`` and ``verdict``.

    ``bad_rate`` is the posterior mean for the host of ``url``, and ``bad_rate_bound`` is its lower
    credible bound at the given ``confidence``. The longest matching rule sets the verdict (see
    ``urls.matching_rule``). If no rule matches, the verdict is ``block`` when the bound exceeds
    ``max_bad_rate`` and ``allow`` otherwise. A null or malformed URL gets an empty host and path and
    is scored as an unseen site. No rows are dropped; input columns with these names are overwritten.
    """
    url = col("url")
    parsed_df = pages_df.withColumns(
        {"host": urls.url_host(url), "path": urls.url_path(url)}
    )
    host_scores_df = score_hosts(parsed_df.groupBy("host").count(), model, confidence)
    count_col = unique_column_name(pages_df, "pages")
    lookup_df = host_scores_df.select(
        "host", "bad_rate", "bad_rate_bound", col("count").alias(count_col)
    )
    scored_df = join_lookup(
        parsed_df.drop("bad_rate", "bad_rate_bound"),
        lookup_df,
        ["host"],
        "left",
        count_col,
    )
    rule_match = urls.matching_rule(col("host"), col("path"), rules or {})
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = coalesce(rule_match.verdict, reputation_verdict)
    return scored_df.drop(count_col).withColumns(
        {"rule": rule_match.rule, "verdict": verdict}
    )


def score_hosts(
    hosts_df: DataFrame, model: ReputationModel, confidence: float = 0.95
) -> DataFrame:
    """Add ``bad_rate`` and ``bad_rate_bound`` to a DataFrame with one row per ``host``."""
    enriched_df = checkpoint_as_table(
        _with_host_levels(hosts_df, model.compound_suffixes)
    )
    for level in HOST_LEVELS:
        enriched_df = enriched_df.join(model.evidence[level], level, "left")
    rate, concentration = _posterior_params(model)
    lower_bound = _beta_lower_bound(
        col("bad_rate"), concentration, NormalDist().inv_cdf(confidence)
    )
    scored_df = enriched_df.withColumn("bad_rate", rate).withColumn(
        "bad_rate_bound", lower_bound
    )
    return scored_df.select(*hosts_df.columns, "bad_rate", "bad_rate_bound")


def _with_host_levels(
    hosts_df: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    return (
        hosts_df.withColumn("name", urls.host_name(col("host")))
        .withColumn("suffix", urls.public_suffix(col("name"), compound_suffixes))
        .withColumn("domain", urls.registered_domain(col("name"), col("suffix")))
    )


def _posterior_params(model: ReputationModel) -> tuple[Column, Column]:
    """Return a host's posterior mean and concentration (``alpha + beta``), from the suffix down.

    Each level subtracts the counts rolled up from its child, so no page is counted twice.
    """

    def count_excluding_child(depth: int, field: str) -> Column:
        level_count = coalesce(f"of_{HOST_LEVELS[depth]}.{field}", lit(0))
        if not depth:
            return level_count
        child = col(f"of_{HOST_LEVELS[depth - 1]}")
        return greatest(
            level_count - coalesce(child[field] * child.voice, lit(0)), lit(0)
        )

    rate = lit(model.overall_rate)
    for depth in reversed(range(len(HOST_LEVELS))):
        strength = model.strengths[HOST_LEVELS[depth]]
        concentration = strength + count_excluding_child(depth, "n")
        rate = (strength * rate + count_excluding_child(depth, "bad")) / concentration
    return rate, concentration


def _beta_lower_bound(mean: Column, concentration: Column, z: float) -> Column:
    """Estimate a lower beta quantile using a normal approximation on the arcsine scale."""
    angle = asin(sqrt(least(mean, lit(1.0)))) - z / (2 * sqrt(concentration + 1))
    return F.pow(sin(greatest(angle, lit(0.0))), 2)
