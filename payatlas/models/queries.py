"""Entry points that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.models import classifiers, effects, markets, plausibility, raking, salary
from payatlas.plans.inputs import load_clean_records, read_salaries
from payatlas.sources.tables import write_table
from payatlas.workspace import new_temp_path

# Later years are held out for model evaluation.
LAST_TRAINING_YEAR = 2024


def pay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted pay effects of year, country, category, level, size and work mode."""
    return effects.pay_drivers(load_clean_records(spark, data_dir))


def title_pay_net_of_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's pay factor, controlling for country of residence."""
    return effects.title_pay_net_of_country(load_clean_records(spark, data_dir))


def predict_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cleaned record's pay with a saved model trained on the years up to 2024."""
    output_dir = new_temp_path(spark, "salary-model")
    return salary.predict_salary(
        load_clean_records(spark, data_dir), LAST_TRAINING_YEAR, output_dir
    )


def infer_experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's experience level, including where it is missing or unknown."""
    salaries = read_salaries(spark, data_dir)
    output_dir = new_temp_path(spark, "experience-model")
    return classifiers.infer_experience_level(salaries, LAST_TRAINING_YEAR, output_dir)


def suggest_job_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every title, including those that match no keyword rule."""
    salaries = read_salaries(spark, data_dir)
    output_dir = new_temp_path(spark, "category-model")
    return classifiers.suggest_job_categories(salaries, LAST_TRAINING_YEAR, output_dir)


def pay_market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the job markets into five pay tiers by their quartiles."""
    return markets.pay_market_clusters(load_clean_records(spark, data_dir))


def rake_yearly_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raking weights that align each year's margins, and return raw and weighted means."""
    weights = raking.compute_raking_weights(load_clean_records(spark, data_dir))
    stored_weights = write_table(weights, new_temp_path(spark, "raking"), "weights")
    return raking.weighted_yearly_means(stored_weights)


def implausible_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every submission and queue the least plausible for review."""
    return plausibility.implausible_record_scores(read_salaries(spark, data_dir))
