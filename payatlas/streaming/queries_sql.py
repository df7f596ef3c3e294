"""DuckDB batch queries that give each stream's expected final result, used by the tests."""

from payatlas.ingest.queries_sql import REVISION_CTES
from payatlas.plans.queries_sql import (
    CATEGORY_EXPR,
    FENCE_COLUMNS,
    IS_NOT_EXCLUDED,
    IS_COMPLETE,
    MEAN_EXPR,
    COUNTRY_CODES_JOIN,
    RAW_SUBQUERY,
    WITH_CLEAN,
)

STREAM_SALARY_INGEST_SQL = f"""{WITH_CLEAN}
    SELECT complete.*, {CATEGORY_EXPR} AS job_category, alpha_3 AS iso_alpha
    FROM complete LEFT {COUNTRY_CODES_JOIN}"""

STREAM_DISTINCT_SUBMISSIONS_SQL = f"""{WITH_CLEAN}
    SELECT DISTINCT submitted_at::DATE AS submitted_on, * EXCLUDE (row_id, submitted_at, remark)
    FROM complete WHERE submitted_at IS NOT NULL"""

STREAM_OUTLIER_ALERTS_SQL = f"""{WITH_CLEAN},
    history AS (
        SELECT country, {FENCE_COLUMNS} FROM selected WHERE work_year <= 2023
        GROUP BY country HAVING n >= 3)
    SELECT row_id, country, salary_in_usd,
        CASE WHEN n IS NULL THEN 'no_history' WHEN salary_in_usd < lo THEN 'low'
            WHEN salary_in_usd > hi THEN 'high' END AS alert,
        CASE alert WHEN 'low' THEN lo WHEN 'high' THEN hi END AS fence
    FROM selected LEFT JOIN history USING (country)
    WHERE work_year > 2023 AND salary_in_usd IS NOT NULL AND alert IS NOT NULL"""

STREAM_RUNNING_MEANS_SQL = f"""{WITH_CLEAN}
    SELECT country, work_year, experience_level, count(*) AS n_rows,
        count(salary_in_usd) AS n_amounts, {MEAN_EXPR},
        min(salary_in_usd) AS min_usd, max(salary_in_usd) AS max_usd
    FROM selected WHERE {IS_NOT_EXCLUDED} GROUP BY ALL"""

STREAM_FACET_OPTIONS_SQL = f"""{WITH_CLEAN}
    SELECT facet, facet_value, count(*) AS n_rows,
        min(submitted_at) AS first_seen, max(submitted_at) AS last_seen
    FROM (SELECT * REPLACE (work_year::VARCHAR AS work_year) FROM complete)
    UNPIVOT (facet_value FOR facet IN (work_year, country, job_title, experience_level))
    GROUP BY ALL"""

STREAM_ROLLING_INTAKE_SQL = f"""
    SELECT date_trunc('week', submitted_at)::DATE - 7 * weeks_back::INT AS window_start, country,
        count(*) AS n_rows,
        count(*) FILTER (NOT ({IS_COMPLETE}) OR experience_level IS NULL) AS n_incomplete,
        count(*) FILTER (salary_in_usd IS NULL) AS n_no_amount
    FROM {RAW_SUBQUERY}, range(4) weeks(weeks_back)
    WHERE submitted_at IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2"""

STREAM_WORLD_MAP_SQL = f"""{WITH_CLEAN}
    SELECT country, alpha_3 AS iso_alpha, count(*) AS n_rows, {MEAN_EXPR}
    FROM clean {COUNTRY_CODES_JOIN} GROUP BY ALL"""

STREAM_REVISION_TOTALS_SQL = f"""WITH {REVISION_CTES}
    SELECT work_year, {CATEGORY_EXPR} AS job_category, count(*) AS n_rows, {MEAN_EXPR}
    FROM restated WHERE {IS_COMPLETE} AND experience_level IS NOT NULL GROUP BY ALL"""
