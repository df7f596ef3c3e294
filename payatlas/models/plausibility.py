"""Anomaly scoring of submissions, used to queue the least plausible ones for review.

Each check's score approximates the negative log-likelihood of the observed value in a genuine
record, so the scores of independent checks can be summed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    ln,
    log1p,
    lower,
    nvl,
    nvl2,
    rint,
    sort_array,
    struct,
    trim,
    when,
    year,
)

from payatlas.models.effects import with_log_amount
from payatlas.models.salary import (
    fit_salary_model,
    materialize_model_columns,
    with_predicted_salary,
)
from payatlas.operators.facets import explode_facets
from payatlas.operators.joins import join_lookup, materialize_lookup
from payatlas.operators.quantiles import exact_quantiles
from payatlas.operators.regression import with_summed_effects
from payatlas.operators.summaries import count_by
from payatlas.plans.cleaning import (
    amount_counts,
    clean_with_fences,
    compute_country_fences,
    apply_selection,
    filter_non_null_amounts,
    rename_residence_to_country,
    with_job_category,
)
from payatlas.quality.suspects import find_spikes_from_counts
from payatlas.schema import AMOUNT_COLUMN, ANSWER_TYPES, to_loaded_types
from payatlas.workspace import checkpoint, checkpoint_with_metrics

# Records that score at least this much are queued for review.
REVIEW_SCORE_THRESHOLD = 7.0
# Scores for issues seen in about 1 in 3,000 and 1 in 20 genuine records, respectively.
MAJOR_ISSUE_SCORE = 8.0
MINOR_ISSUE_SCORE = 3.0

# A value in these columns adds to the score if its share of records is below RARE_SHARE_THRESHOLD.
CODED_COLUMNS = (
    "work_year",
    "experience_level",
    "salary_currency",
    "remote_ratio",
    "company_size",
)
RARE_SHARE_THRESHOLD = 0.02
# Typical log-scale deviation of a genuine record's implied exchange rate from the median rate.
EXCHANGE_RATE_SPREAD = 0.05
# Lower bound on the spread of the pay residuals, however closely the model fits.
MIN_PAY_SPREAD = 0.1
UNKNOWN_COUNTRY_FACTOR = 3
# Longer titles are assumed to be pasted text.
MAX_TITLE_LENGTH = 120


def implausible_record_scores(salaries: DataFrame) -> DataFrame:
    """Return each record's ``score``, ``queued`` flag and ``reasons``, highest-scoring first."""
    records = with_job_category(rename_residence_to_country(salaries))
    selected = apply_selection(salaries)
    amount_freqs = amount_counts(filter_non_null_amounts(selected))
    fences = checkpoint(compute_country_fences(amount_freqs, "n_rows"))
    records = _with_pay_score(
        records, materialize_model_columns(clean_with_fences(selected, fences))
    )
    records = _with_exchange_rate_score(records, salaries)
    records = _with_rare_code_score(records, salaries)
    spikes = find_spikes_from_counts(amount_freqs, fences).selectExpr(
        "country", AMOUNT_COLUMN, "TRUE AS piles_up"
    )
    records = join_lookup(records, spikes, ["country", AMOUNT_COLUMN], "left")

    title = col("job_title")
    is_invalid_title = (
        ~title.rlike(r"\p{L}")
        | lower(trim(title)).isin("null", "none", "n/a", "test")
        | (length(title) > MAX_TITLE_LENGTH)
    )
    null_count = sum(
        isnull(column).cast("int") for column in to_loaded_types(ANSWER_TYPES)
    )
    checks = {
        "pay": col("pay_points"),
        "conversion": col("conversion_points"),
        "pile_up": when(col("piles_up"), MAJOR_ISSUE_SCORE),
        "future_year": when(col("work_year") > year("submitted_at"), MAJOR_ISSUE_SCORE),
        "title": when(is_invalid_title, MAJOR_ISSUE_SCORE),
        "country": when(~col("country").rlike(r"\A[A-Z]{2}\z"), MINOR_ISSUE_SCORE),
        "rare_code": col("rare_code_points"),
        "blanks": MINOR_ISSUE_SCORE * null_count,
    }
    score_columns = (
        nvl(score, lit(0.0)).alias(check) for check, score in checks.items()
    )
    findings = array(
        *(
            struct(col(check).alias("points"), lit(check).alias("check"))
            for check in checks
        )
    )
    top_findings = F.filter(
        findings, lambda finding: finding["points"] >= col("score") / len(checks)
    )
    reasons = array_join(sort_array(top_findings, asc=False)["check"], ",")
    return (
        records.select("row_id", *score_columns)
        .withColumn("score", rint(100 * sum(map(col, checks))) / 100)
        .withColumn("queued", col("score") >= REVIEW_SCORE_THRESHOLD)
        .withColumn("reasons", when(col("queued"), reasons).otherwise(""))
        .select("row_id", "score", "queued", "reasons")
    )


def _anomaly_score(deviation: Column, spread: Column | float) -> Column:
    """Score a deviation under Student's t (df=4), whose heavy tails allow for genuine variation."""
    return 2.5 * log1p(F.pow(deviation / spread, 2) / 4)


def _with_pay_score(records: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Score the amount's deviation from the predicted salary. Amounts below 1 are clamped to 1."""
    model = fit_salary_model(clean_df)
    residual = when(
        isnotnull(AMOUNT_COLUMN),
        ln(greatest(AMOUNT_COLUMN, lit(1))) - ln("predicted_usd"),
    )
    mae_df = with_predicted_salary(with_log_amount(clean_df), model).agg(
        avg(F.abs(residual))
    )
    base_spread = max(round(mae_df.first()[0] or 0.0, 4), MIN_PAY_SPREAD)
    # Country is the strongest predictor, so widen the spread when it is missing.
    spread = nvl2(
        "country", lit(base_spread), lit(base_spread * UNKNOWN_COUNTRY_FACTOR)
    )
    return with_predicted_salary(records, model).withColumn(
        "pay_points", _anomaly_score(residual, spread)
    )


def _with_exchange_rate_score(records: DataFrame, salaries: DataFrame) -> DataFrame:
    """Score the implied exchange rate's deviation from the median for its currency and year."""
    keys = ["salary_currency", "work_year"]
    # Quantise the log rate to ten-thousandths so that equal rates are grouped together.
    log_rate = expr(f"bigint(rint((ln({AMOUNT_COLUMN}) - ln(salary)) * 10000))")
    rates = salaries.dropna(subset=keys).withColumn("rate", log_rate)
    counts = checkpoint(count_by(rates, [*keys, "rate"]))
    median_rates = exact_quantiles(
        counts, keys, "rate", {"usual_rate": 0.5}, "n_rows"
    ).drop("n")
    score = _anomaly_score((log_rate - col("usual_rate")) / 10000, EXCHANGE_RATE_SPREAD)
    return join_lookup(records, median_rates, keys, "left").withColumn(
        "conversion_points", score
    )


def _with_rare_code_score(records: DataFrame, salaries: DataFrame) -> DataFrame:
    """Score coded values by how far their share of records is below ``RARE_SHARE_THRESHOLD``."""
    combinations, metrics = checkpoint_with_metrics(
        count_by(salaries, CODED_COLUMNS), total=F.sum("n_rows")
    )
    rarity = ln(RARE_SHARE_THRESHOLD * (metrics["total"] or 0) / F.sum("n_rows"))
    rare_values = materialize_lookup(
        explode_facets(combinations, CODED_COLUMNS, keep=["n_rows"])
        .groupBy(col("facet").alias("factor"), col("facet_value").alias("level"))
        .agg(rarity.alias("effect"))
        .where("effect > 0 AND level IS NOT NULL")
    )
    levels = {column: col(column) for column in CODED_COLUMNS}
    scores = with_summed_effects(
        combinations.drop("n_rows"), rare_values, levels, "rare_code_points"
    )
    return join_lookup(records, scores, CODED_COLUMNS, "left")
