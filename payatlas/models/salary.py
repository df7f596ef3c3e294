"""Salary prediction with a regularised additive model.

Log salary is an intercept plus one effect per feature and job title; an L2 penalty shrinks the
effects of rare titles. Null or unseen levels contribute zero. Years after the training period are
extrapolated from the linear trend of the year effects. The model is a DataFrame with columns
``factor``, ``level``, ``n`` and ``effect``, so it can be saved and queried like any other table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    lower,
    rint,
    when,
)

from payatlas.models.effects import FEATURE_COLUMNS, with_log_amount
from payatlas.operators.joins import join_lookup, materialize_lookup
from payatlas.operators.regression import fit_additive_effects, with_summed_effects
from payatlas.schema import AMOUNT_COLUMN
from payatlas.sources.tables import write_table
from payatlas.workspace import checkpoint_as_table, checkpoint_with_metrics

L2_PENALTY = 1.0

_FACTORS = (*FEATURE_COLUMNS, "title")


def fit_salary_model(train_df: DataFrame) -> DataFrame:
    """Fit the salary model on cleaned records."""
    records = with_log_amount(train_df).withColumn("title", lower("job_title"))
    penalties = {"intercept": 0.0, **dict.fromkeys(_FACTORS, L2_PENALTY)}
    return fit_additive_effects(
        records, "log_amount", penalties, nested=("title", "job_category")
    )


def with_predicted_salary(
    records: DataFrame, model: DataFrame, max_trend_years: int = 5
) -> DataFrame:
    """Add ``predicted_usd``, rounded to the cent, to records that have a ``job_category``.

    Extrapolation is capped at ``max_trend_years`` to keep predictions plausible for outlier years.
    """
    effects = materialize_lookup(model)
    intercept, last_year, slope = _get_intercept_and_trend(effects.table)
    years_ahead = greatest(col("work_year").cast("bigint") - last_year, lit(0))
    levels = {feature: col(feature) for feature in FEATURE_COLUMNS}
    levels["work_year"] = when(years_ahead > 0, last_year).otherwise(col("work_year"))
    levels["title"] = lower("job_title")

    trend = slope * least(years_ahead, lit(max_trend_years))
    cents = rint(100 * exp(intercept + trend + col("effects")))
    scored = with_summed_effects(records, effects, levels, "effects")
    return scored.withColumn("predicted_usd", greatest(cents, lit(1)) / 100).drop(
        "effects"
    )


def materialize_model_columns(clean_df: DataFrame) -> DataFrame:
    """Checkpoint the columns needed for fitting and scoring, so that cleaning runs only once."""
    return checkpoint_as_table(
        clean_df.select("row_id", *FEATURE_COLUMNS, "job_title", AMOUNT_COLUMN)
    )


def predict_salary(
    clean_df: DataFrame,
    last_training_year: int,
    output_dir: str,
    max_trend_years: int = 5,
) -> DataFrame:
    """Train on years through ``last_training_year``, write ``model`` and score every record.

    Also writes the ``evaluation`` table: the mean absolute error of log salary on the held-out
    later years, for both the model and a baseline that predicts the country mean.
    """
    is_held_out = col("work_year") > last_training_year
    records = materialize_model_columns(clean_df).withColumn("held_out", is_held_out)
    model = write_table(
        fit_salary_model(records.where("NOT held_out")), output_dir, "model"
    )
    scored = checkpoint_as_table(
        with_predicted_salary(records, model, max_trend_years).select(
            "row_id", "held_out", AMOUNT_COLUMN, "predicted_usd", "country"
        )
    )
    evaluation = _evaluate(scored.where("NOT held_out"), scored.where("held_out"))
    write_table(evaluation, output_dir, "evaluation")
    return scored.drop("country")


def _get_intercept_and_trend(model: DataFrame) -> tuple[float, int, float]:
    """Return the intercept, last training year and weighted least-squares slope of year effects."""
    years = model.withColumn(
        "year", expr("IF(factor = 'work_year', double(level), NULL)")
    )
    moments = years.withColumn("weight", expr("nvl2(year, n, NULL)")).selectExpr(
        "max(IF(factor = 'intercept', effect, NULL)) AS base",
        "max(year) AS last_year",
        "sum(weight * year) / sum(weight) AS x",
        "sum(weight * effect) / sum(weight) AS y",
        "sum(weight * year * year) / sum(weight) AS xx",
        "sum(weight * year * effect) / sum(weight) AS xy",
    )
    return moments.selectExpr(
        "coalesce(base, 0)",
        "int(coalesce(last_year, 0))",
        "coalesce(try_divide(xy - x * y, xx - x * x), 0)",
    ).first()


def _evaluate(train_df: DataFrame, held_out_df: DataFrame) -> DataFrame:
    country_means, metrics = checkpoint_with_metrics(
        with_log_amount(train_df)
        .groupBy("country")
        .agg(avg("log_amount").alias("country_mean"), count("*").alias("n")),
        mean=expr("sum(country_mean * n) / sum(n)"),
    )
    baseline = coalesce("country_mean", lit(metrics["mean"]))
    return join_lookup(
        with_log_amount(held_out_df), country_means, ["country"], "left"
    ).agg(
        count("*").alias("n_held_out"),
        avg(F.abs(ln("predicted_usd") - col("log_amount"))).alias("model_error"),
        avg(F.abs(baseline - col("log_amount"))).alias("baseline_error"),
    )
