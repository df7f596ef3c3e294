"""Estimate the effect of each feature on pay, controlling for the other features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, ln

from payatlas.operators.regression import fit_additive_effects
from payatlas.plans.cleaning import filter_positive_amounts
from payatlas.schema import AMOUNT_COLUMN

FEATURE_COLUMNS = (
    "work_year",
    "country",
    "job_category",
    "experience_level",
    "company_size",
    "remote_ratio",
)


def with_log_amount(clean_df: DataFrame) -> DataFrame:
    """Filter to positive amounts and add ``log_amount`` and a constant ``intercept`` column."""
    columns = {"log_amount": ln(AMOUNT_COLUMN), "intercept": lit("all")}
    return filter_positive_amounts(clean_df).withColumns(columns)


def pay_drivers(clean_df: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate the pay ``multiplier`` of each feature value; the intercept's is the base pay."""
    penalties = {"intercept": 0.0, **dict.fromkeys(FEATURE_COLUMNS, penalty)}
    effects = fit_additive_effects(with_log_amount(clean_df), "log_amount", penalties)
    return effects.selectExpr(
        "factor", "level AS factor_value", "n", "exp(effect) AS multiplier"
    )


def title_pay_net_of_country(clean_df: DataFrame, shrinkage: float = 5.0) -> DataFrame:
    """Estimate each title's ``pay_factor``, controlling for country of residence.

    ``shrinkage`` regularises factors toward 1, like adding that many records at baseline pay.
    """
    penalties = {"country": 0.0, "job_title": shrinkage}
    effects = fit_additive_effects(with_log_amount(clean_df), "log_amount", penalties)
    title_effects = effects.where("factor = 'job_title'")
    return title_effects.selectExpr(
        "level AS job_title", "n", "exp(effect) AS pay_factor"
    )
