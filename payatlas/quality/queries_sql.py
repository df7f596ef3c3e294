"""DuckDB SQL reference implementations of the audits, used by the tests for comparison."""

from payatlas.plans.queries_sql import (
    FENCE_COLUMNS,
    IS_NOT_EXCLUDED,
    IS_COMPLETE,
    COUNTRY_CODES_JOIN,
    RAW_SUBQUERY,
    WITH_CLEAN,
)
from payatlas.titles.queries_sql import TITLE_SPELLING_VARIANTS_SQL

_ANSWER_COLUMNS = """work_year, experience_level, job_title, salary, salary_currency, salary_in_usd,
    employee_residence, remote_ratio, company_size"""

REJECTED_ROWS_SQL = f"""{WITH_CLEAN}
    SELECT row_id, country, salary_in_usd,
        CASE
            WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
            WHEN experience_level IS NULL THEN 'no_experience'
            WHEN n >= 3 AND salary_in_usd IS NULL THEN 'no_amount'
            WHEN n >= 3 AND salary_in_usd < lo THEN 'below_fence'
            WHEN n >= 3 AND salary_in_usd > hi THEN 'above_fence'
            WHEN country = 'CD' THEN 'excluded_country'
            ELSE 'excluded_amount' END AS reason,
        CASE reason WHEN 'below_fence' THEN lo WHEN 'above_fence' THEN hi END AS fence
    FROM {RAW_SUBQUERY} LEFT JOIN fences USING (country) WHERE row_id NOT IN (SELECT row_id FROM clean)"""

CLEANING_FUNNEL_SQL = f"""{WITH_CLEAN}
    SELECT employee_residence AS country, count(*) AS n_raw, count(complete.row_id) AS n_loaded,
        count(selected.row_id) AS n_selected, count(trimmed.row_id) AS n_trimmed,
        count(clean.row_id) AS n_clean,
        avg(selected.salary_in_usd) AS mean_before, avg(clean.salary_in_usd) AS mean_after
    FROM salaries LEFT JOIN complete USING (row_id) LEFT JOIN selected USING (row_id)
        LEFT JOIN trimmed USING (row_id) LEFT JOIN clean USING (row_id)
    GROUP BY employee_residence"""

FENCE_SENSITIVITY_SQL = f"""{WITH_CLEAN},
    widths AS (SELECT unnest([0.5, 1, 1.5, 2, 3])::DOUBLE AS k),
    kept AS (
        FROM selected JOIN fences USING (country), widths WHERE {IS_NOT_EXCLUDED}
            AND (n < 3 OR salary_in_usd BETWEEN q1 - k * (q3 - q1) AND q3 + k * (q3 - q1)))
    SELECT k, count(row_id) AS n_rows, avg(salary_in_usd) AS mean_usd,
        quantile_cont(salary_in_usd, 0.5) AS median_usd, max(salary_in_usd) AS max_usd
    FROM widths LEFT JOIN kept USING (k) GROUP BY k"""

COLUMN_PROFILE_SQL = f"""
    WITH cells AS (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM salaries RIGHT JOIN (SELECT 1) ON TRUE)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_ANSWER_COLUMNS}))),
    frequencies AS (
        SELECT column_name, value, count(row_id) AS n,
            CASE column_name WHEN 'experience_level' THEN ['EN', 'MI', 'SE', 'EX']
                WHEN 'company_size' THEN ['S', 'M', 'L']
                WHEN 'remote_ratio' THEN ['0', '50', '100'] END AS known
        FROM cells GROUP BY column_name, value)
    SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
        count(value) AS n_distinct,
        first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
        coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
        (sum(if(NOT list_contains(known, value), n, 0)) FILTER (known IS NOT NULL))::BIGINT
            AS n_unknown
    FROM frequencies GROUP BY column_name"""

RESOLVE_COUNTRY_CODES_SQL = f"""
    SELECT country, alpha_3 AS iso_alpha, count(*) AS n_rows,
        count(*) / sum(count(*)) OVER () AS share
    FROM {RAW_SUBQUERY} LEFT {COUNTRY_CODES_JOIN} WHERE country IS NOT NULL GROUP BY country, alpha_3"""

# Tag each timestamped record with the row_id of the first record in its burst.
_BURST_CTES = f"""
    marked AS (
        SELECT *, coalesce(submitted_at > INTERVAL 1 HOUR + lag(submitted_at) OVER (
            PARTITION BY {_ANSWER_COLUMNS} ORDER BY submitted_at, row_id), TRUE) AS opens
        FROM salaries WHERE submitted_at IS NOT NULL),
    named AS (
        SELECT row_id, submitted_at, last_value(if(opens, row_id, NULL) IGNORE NULLS) OVER (
            PARTITION BY {_ANSWER_COLUMNS} ORDER BY submitted_at, row_id) AS first_row_id
        FROM marked)"""

DUPLICATE_SUBMISSIONS_SQL = f"""WITH {_BURST_CTES}
    SELECT first_row_id, count(*) AS n_records,
        min(submitted_at) AS first_at, max(submitted_at) AS last_at
    FROM named GROUP BY first_row_id HAVING n_records > 1"""

AMOUNT_SPIKES_SQL = f"""{WITH_CLEAN}
    SELECT country, salary_in_usd, count(*) AS n, count(*) / fences.n AS share,
        salary_in_usd BETWEEN lo AND hi AS survives_trim
    FROM selected JOIN fences USING (country) WHERE salary_in_usd IS NOT NULL
    GROUP BY country, salary_in_usd, fences.n, lo, hi
    HAVING count(*) >= 5 AND count(*) * 10 >= fences.n"""

PEER_GROUP_OUTLIERS_SQL = f"""{WITH_CLEAN},
    peers AS (
        SELECT country, work_year, experience_level, job_title, {FENCE_COLUMNS}
        FROM selected GROUP BY 1, 2, 3, 4)
    SELECT row_id, salary_in_usd, peers.n AS n_peers, peers.lo, peers.hi,
        salary_in_usd < fences.lo OR salary_in_usd > fences.hi AS country_outlier
    FROM selected JOIN peers USING (country, work_year, experience_level, job_title)
        JOIN fences USING (country)
    WHERE peers.n >= 3 AND (salary_in_usd < peers.lo OR salary_in_usd > peers.hi)"""

USD_CONVERSION_AUDIT_SQL = """
    WITH rates AS (
        SELECT salary_currency, work_year,
            first(usd_per_unit ORDER BY published_on DESC NULLS LAST, usd_per_unit DESC) AS rate
        FROM exchange_rates WHERE usd_per_unit > 0 AND isfinite(usd_per_unit) GROUP BY ALL)
    SELECT row_id, salary_in_usd, salary * rate AS converted_usd,
        CASE
            WHEN rate IS NULL THEN 'no_rate'
            WHEN salary_in_usd IS NULL THEN 'filled'
            WHEN abs(salary_in_usd - converted_usd) > 1 + 0.01 * abs(converted_usd) THEN 'mismatch'
            ELSE 'ok' END AS status
    FROM salaries LEFT JOIN rates USING (salary_currency, work_year) WHERE salary IS NOT NULL"""

REPAIR_SALARY_RECORDS_SQL = f"""WITH {_BURST_CTES},
    proposed AS (
        SELECT salaries.*, preferred_title AS title,
            coalesce(CASE WHEN status = 'filled' OR (status = 'mismatch'
                    AND salaries.salary_in_usd = salary AND salary_currency <> 'USD')
                THEN TRY_CAST(round(converted_usd) AS BIGINT) END, salaries.salary_in_usd) AS usd,
            if(upper(trim(employee_residence, ' ')) IN (SELECT upper(alpha_2) FROM country_codes),
                upper(trim(employee_residence, ' ')), employee_residence) AS residence,
            coalesce(MAP {{'EN': 'EN', 'MI': 'MI', 'SE': 'SE', 'EX': 'EX', 'ENTRY': 'EN',
                'MID': 'MI', 'SENIOR': 'SE', 'EXEC': 'EX'}}[upper(trim(experience_level, ' '))],
                experience_level) AS experience,
            coalesce(MAP {{'S': 'S', 'M': 'M', 'L': 'L', 'SMALL': 'S', 'MEDIUM': 'M',
                'LARGE': 'L'}}[upper(trim(company_size, ' '))], company_size) AS size
        FROM salaries LEFT JOIN ({TITLE_SPELLING_VARIANTS_SQL}) USING (job_title)
            LEFT JOIN ({USD_CONVERSION_AUDIT_SQL}) USING (row_id)
        WHERE row_id NOT IN (SELECT row_id FROM named WHERE row_id <> first_row_id))
    SELECT row_id, work_year, experience AS experience_level, title AS job_title, salary,
        salary_currency, usd AS salary_in_usd, residence AS employee_residence, remote_ratio,
        size AS company_size, submitted_at, remark,
        (experience IS DISTINCT FROM proposed.experience_level)::INT
            + (title IS DISTINCT FROM proposed.job_title)::INT
            + (usd IS DISTINCT FROM proposed.salary_in_usd)::INT
            + (residence IS DISTINCT FROM proposed.employee_residence)::INT
            + (size IS DISTINCT FROM proposed.company_size)::INT AS n_repairs
    FROM proposed"""
