"""Classifiers that impute a record's experience level and a job title's category."""

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    lit,
    ln,
    lower,
    nvl,
    rint,
)

from payatlas.functions.conditions import first_match
from payatlas.functions.text import character_ngrams, words
from payatlas.operators.classification import TokenClassifier
from payatlas.operators.joins import join_lookup
from payatlas.operators.summaries import count_by
from payatlas.plans.cleaning import filter_complete_records, with_job_category
from payatlas.rules import CATEGORIES, DEFAULT_CATEGORY, EXPERIENCE_LABELS
from payatlas.schema import AMOUNT_COLUMN
from payatlas.sources.tables import write_table
from payatlas.workspace import checkpoint

# Bucket width, on the log scale, for pay relative to the country's geometric mean.
PAY_BAND_WIDTH = 0.15
# The level predicted for every record when there is no training data.
FALLBACK_LEVEL = "MI"
NGRAM_SIZES = (2, 5)


def infer_experience_level(
    salaries: DataFrame, last_training_year: int, output_dir: str
) -> DataFrame:
    """Predict each complete record's level from title, relative pay, company size and remote ratio.

    Trains a naive Bayes model on the labelled records of the training years. Also writes a
    ``confusion`` table with the counts of actual versus predicted levels in the held-out years.
    """
    level = col("experience_level")
    split_conditions = {
        "unknown": ~level.isin(*EXPERIENCE_LABELS).eqNullSafe(True),
        "train": col("work_year") <= last_training_year,
    }
    records = filter_complete_records(salaries).withColumn(
        "role", first_match(split_conditions.items(), "held_out")
    )
    mean_log_pay = (
        records.where("role = 'train'")
        .groupBy("country")
        .agg(avg(ln(AMOUNT_COLUMN)).alias("usual"))
    )
    records = join_lookup(records, mean_log_pay, ["country"], "left").withColumn(
        "pay_band", rint((ln(AMOUNT_COLUMN) - col("usual")) / PAY_BAND_WIDTH)
    )

    feature_columns = ["pay_band", "company_size", "remote_ratio"]
    tokens = concat(words(col("job_title")), _feature_tokens(feature_columns))
    examples = count_by(
        records.where("role = 'train'"),
        ["job_title", *feature_columns, level.alias("label")],
        "weight",
    )
    classifier = TokenClassifier.fit(
        examples.withColumn("tokens", tokens),
        list(EXPERIENCE_LABELS),
        NaiveBayes(smoothing=0.1),
    )
    predicted = classifier.predict(records.withColumn("tokens", tokens)).select(
        "row_id",
        "role",
        level,
        nvl("predicted", lit(FALLBACK_LEVEL)).alias("predicted_level"),
    )
    predictions = write_table(predicted, output_dir, "predictions")
    confusion = count_by(
        predictions.where("role = 'held_out'"), [level, "predicted_level"]
    )
    write_table(confusion, output_dir, "confusion")
    return predictions.drop("experience_level")


def suggest_job_categories(
    salaries: DataFrame, last_training_year: int, output_dir: str
) -> DataFrame:
    """Suggest a category for every title, training only on the text of titles that match a rule.

    Uses logistic regression on character n-grams, which also recognises misspelled keywords. Writes
    an ``accuracy`` table measuring agreement with the rules on titles first seen in held-out years.
    """
    split_conditions = {
        "uncategorized": col("job_category") == DEFAULT_CATEGORY,
        "train": col("first_year") <= last_training_year,
    }
    padded_title = concat(lit(" "), lower("job_title"), lit(" "))
    titles = checkpoint(
        salaries.where("job_title IS NOT NULL")
        .groupBy("job_title")
        .agg(F.min("work_year").alias("first_year"))
        .transform(with_job_category)
        .withColumn("role", first_match(split_conditions.items(), "held_out"))
        # Titles are small but CPU-heavy, so Spark's size-based partitioning would leave cores idle.
        .repartition(salaries.sparkSession.sparkContext.defaultParallelism, "job_title")
    ).withColumn(
        "tokens",
        concat(*(character_ngrams(padded_title, size) for size in NGRAM_SIZES)),
    )

    examples = titles.where("role = 'train'").selectExpr(
        "tokens", "job_category label", "1 weight"
    )
    estimator = LogisticRegression(maxIter=20, regParam=1e-4, standardization=False)
    classifier = TokenClassifier.fit(examples, CATEGORIES, estimator)
    suggested = classifier.predict(titles).selectExpr(
        "job_title",
        "job_category AS rule_category",
        "role",
        "predicted AS suggested_category",
        "confidence",
    )
    suggestions = write_table(suggested, output_dir, "suggestions")
    accuracy = suggestions.where("role = 'held_out'").selectExpr(
        "count(*) AS n_held_out",
        "avg(int(suggested_category = rule_category)) AS accuracy",
    )
    write_table(accuracy, output_dir, "accuracy")
    return suggestions


def _feature_tokens(columns: list[str]) -> Column:
    return array(*(concat_ws("=", lit(column), column) for column in columns))
