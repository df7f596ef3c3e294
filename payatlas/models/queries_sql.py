"""Row-level reference implementation of raking in DuckDB SQL, which the tests compare against."""

from payatlas.plans.queries_sql import WITH_CLEAN

_RAKING_CTES = "".join(
    f""",
    raked_{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (weight * count(*) OVER (PARTITION BY work_year)
            * count(*) OVER (PARTITION BY {margin}) / count(*) OVER ()
            / sum(weight) OVER (PARTITION BY work_year, {margin}) AS weight)
        FROM raked_{step})"""
    for step, margin in enumerate(["country", "job_category", "experience_level"] * 10)
)

RAKE_YEARLY_WEIGHTS_SQL = f"""{WITH_CLEAN},
    raked_0 AS (
        SELECT work_year, country, job_category, experience_level, salary_in_usd,
            1::DOUBLE AS weight
        FROM clean WHERE salary_in_usd IS NOT NULL){_RAKING_CTES}
    SELECT work_year, count(*) AS n, avg(salary_in_usd) AS raw_mean_usd,
        sum(weight * salary_in_usd) / sum(weight) AS weighted_mean_usd,
        sum(weight) ** 2 / sum(weight ** 2) AS effective_n
    FROM raked_30 GROUP BY work_year"""
