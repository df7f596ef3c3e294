"""Audits of the job title keyword rules and impact analysis of draft rules.

Records are first aggregated by distinct title, so text matching runs only once per title.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    lower,
    min_by,
    stack,
    struct,
    when,
)

from payatlas.functions.conditions import any_of
from payatlas.functions.numbers import exact, safe_divide
from payatlas.functions.text import contains_word, words
from payatlas.operators.joins import join_lookup
from payatlas.operators.summaries import count_by
from payatlas.operators.text_matching import join_on_substring
from payatlas.plans.cleaning import with_job_category
from payatlas.rules import CATEGORIES, CATEGORY_KEYWORDS, DEFAULT_CATEGORY
from payatlas.schema import AMOUNT_COLUMN
from payatlas.workspace import checkpoint

_SUM_COLUMNS = ("n", "n_amounts", "total")


def count_by_title(salaries: DataFrame) -> DataFrame:
    """Count records per raw, non-null job title as ``n_rows``."""
    return count_by(salaries.where("job_title IS NOT NULL"), ["job_title"])


def classify_job_titles(salaries: DataFrame) -> DataFrame:
    """Return each job title with its category and record count."""
    return with_job_category(count_by_title(salaries)).select(
        "job_title", "job_category", "n_rows"
    )


def keyword_rule_audit(salaries: DataFrame) -> DataFrame:
    """Count each keyword's matching records, including shadowed and partial-word matches.

    A match is shadowed when an earlier rule also matches the title.
    """
    title = col("title")

    def count_records_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))

    audits, prior_matches = [], []
    for rule_no, (_, keywords) in enumerate(CATEGORY_KEYWORDS, start=1):
        is_shadowed = any_of(prior_matches)
        for keyword in keywords:
            is_match = title.contains(keyword)
            prior_matches.append(is_match)
            audits.append(
                struct(
                    lit(keyword).alias("keyword"),
                    lit(rule_no).alias("rule_no"),
                    count_records_where(is_match).alias("n_matched"),
                    count_records_where(is_match & is_shadowed).alias("n_shadowed"),
                    count_records_where(
                        is_match & ~contains_word(title, keyword)
                    ).alias("n_inside_word"),
                )
            )
    titles = count_by_title(salaries).withColumn("title", lower("job_title"))
    return titles.agg(array(*audits).alias("audits")).select(inline("audits"))


def find_uncategorized_title_words(
    salaries: DataFrame, min_records: int = 5
) -> DataFrame:
    """Find frequent words in titles that match no rule, as candidates for new keywords."""
    uncategorized_count = when(col("job_category") == DEFAULT_CATEGORY, col("n_rows"))
    return (
        classify_job_titles(salaries)
        .withColumn("word", explode(words(col("job_title"))))
        .groupBy("word")
        .agg(
            F.sum(uncategorized_count).alias("n_uncategorized"),
            count(uncategorized_count).alias("n_titles"),
            (F.sum(uncategorized_count) / F.sum("n_rows")).alias("uncategorized_share"),
        )
        .where(col("n_uncategorized") >= min_records)
    )


def reclassify_with_draft_rules(clean: DataFrame, draft_rules: DataFrame) -> DataFrame:
    """Return the record count and mean salary per draft rule set, old category and new category.

    Every record starts in the default category of every rule set. Signed deltas then move matched
    titles to their new category, which avoids a cross join of titles and rule sets.
    """
    titles = checkpoint(
        clean.groupBy("job_title", col("job_category").alias("old_category")).agg(
            count("*").alias("n"),
            count(AMOUNT_COLUMN).alias("n_amounts"),
            F.sum(exact(col(AMOUNT_COLUMN))).alias("total"),
        )
    )
    category_sums = titles.groupBy("old_category").agg(
        *(F.sum(c).alias(c) for c in _SUM_COLUMNS)
    )
    rule_sets = draft_rules.select("rule_set").distinct()
    baseline = join_lookup(
        rule_sets.withColumn("old_category", explode(lit(list(CATEGORIES)))),
        category_sums,
        ["old_category"],
    ).withColumns({"new_category": lit(DEFAULT_CATEGORY), "sign": lit(1)})
    signed_categories = stack(
        lit(2), "category", lit(1), lit(DEFAULT_CATEGORY), lit(-1)
    )
    deltas = _first_matching_rules(titles, draft_rules).select(
        "rule_set",
        "old_category",
        *_SUM_COLUMNS,
        signed_categories.alias("new_category", "sign")
    )
    keys = ["rule_set", "old_category", "new_category"]
    return (
        baseline.unionByName(deltas)
        .groupBy(*keys)
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in _SUM_COLUMNS))
        .where("n > 0")
        .select(
            *keys,
            "n",
            safe_divide(col("total"), col("n_amounts")).alias("avg_salary_usd")
        )
    )


def _first_matching_rules(titles: DataFrame, draft_rules: DataFrame) -> DataFrame:
    """Return the first matching rule's ``category`` for each title and rule set with a match."""
    valid_rules = draft_rules.where("category IS NOT NULL").withColumn(
        "keyword", lower("keyword")
    )
    lowercase_titles = titles.withColumn("lowered", lower("job_title"))
    precedence = struct(isnull("rule_order"), "rule_order", "rule_id")
    return (
        join_on_substring(lowercase_titles, "lowered", valid_rules, "keyword")
        .groupBy(*titles.columns, "rule_set")
        .agg(min_by("category", precedence).alias("category"))
    )
