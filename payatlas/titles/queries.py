"""Entry points that run the job title and keyword rule queries on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.plans.inputs import load_clean_records, read_salaries
from payatlas.sources.tables import read_table
from payatlas.titles import keywords, spelling


def classify_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job title with its category and record count."""
    return keywords.classify_job_titles(read_salaries(spark, data_dir))


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's matches, including partial-word ones and those an earlier rule shadows."""
    return keywords.keyword_rule_audit(read_salaries(spark, data_dir))


def reclassify_with_draft_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how each draft rule set would reclassify the cleaned records."""
    draft_rules = read_table(spark, data_dir, "category_rules")
    return keywords.reclassify_with_draft_rules(
        load_clean_records(spark, data_dir), draft_rules
    )


def uncategorized_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in titles that match no rule."""
    return keywords.find_uncategorized_title_words(read_salaries(spark, data_dir))


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map titles that differ only in case, whitespace or Unicode form to a preferred spelling."""
    return spelling.find_spelling_variants(read_salaries(spark, data_dir))


def title_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles linked by one-character typos, labelled by their most frequent title."""
    return spelling.cluster_title_typos(read_salaries(spark, data_dir))
