"""DuckDB SQL reference implementations of the exact statistics, used as test oracles."""

from payatlas.plans.queries_sql import MEAN_EXPR, WITH_CLEAN

_WITH_PAID = f"""{WITH_CLEAN},
    stated AS (FROM clean WHERE salary_in_usd IS NOT NULL),
    paid AS (FROM clean WHERE salary_in_usd > 0)"""

SALARY_CUBE_SQL = f"""{WITH_CLEAN}
    SELECT work_year, country, experience_level, job_category, count(*) AS n, {MEAN_EXPR},
        quantile_cont(salary_in_usd, 0.5) AS median_usd
    FROM clean GROUP BY CUBE (work_year, country, experience_level, job_category) HAVING n > 0"""

SALARY_BANDS_SQL = f"""{_WITH_PAID}
    SELECT country, job_category, experience_level, count(*) AS n,
        quantile_cont(salary_in_usd, 0.1) AS p10, quantile_cont(salary_in_usd, 0.25) AS p25,
        quantile_cont(salary_in_usd, 0.5) AS p50, quantile_cont(salary_in_usd, 0.75) AS p75,
        quantile_cont(salary_in_usd, 0.9) AS p90
    FROM stated GROUP BY ALL HAVING n >= 5"""

SALARY_PERCENTILE_RANK_SQL = f"""{_WITH_PAID}
    SELECT row_id, country, salary_in_usd,
        cume_dist() OVER (PARTITION BY country ORDER BY salary_in_usd) AS country_percentile,
        cume_dist() OVER (ORDER BY salary_in_usd) AS world_percentile
    FROM stated"""

DISTRIBUTION_SHIFT_SQL = f"""{_WITH_PAID},
    sizes AS (SELECT job_category, work_year, count(*) AS n FROM stated GROUP BY ALL),
    pairs AS (
        SELECT later.*, earlier.n AS n_previous
        FROM sizes later JOIN sizes earlier USING (job_category)
        WHERE earlier.work_year = later.work_year::BIGINT - 1),
    amounts AS (
        SELECT pairs.*, salary_in_usd,
            count(*) FILTER (stated.work_year = pairs.work_year) AS own,
            count(*) FILTER (stated.work_year < pairs.work_year) AS previous
        FROM pairs JOIN stated USING (job_category)
        WHERE pairs.work_year::BIGINT - stated.work_year IN (0, 1) GROUP BY ALL),
    gaps AS (
        SELECT *, abs(sum(own) OVER up_to / n - sum(previous) OVER up_to / n_previous) AS gap
        FROM amounts WINDOW up_to AS (PARTITION BY job_category, work_year ORDER BY salary_in_usd))
    SELECT job_category, work_year, n, n_previous, max(gap) AS distance FROM gaps GROUP BY ALL"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""{_WITH_PAID},
    years AS (
        SELECT country, job_category, work_year, count(*) AS n, {MEAN_EXPR} FROM stated GROUP BY ALL),
    spans AS (
        SELECT years.*, avg(salary_in_usd) AS avg_3y_usd,
            avg(salary_in_usd) FILTER (years.work_year::BIGINT - stated.work_year = 1) AS previous
        FROM years JOIN stated USING (country, job_category)
        WHERE years.work_year::BIGINT - stated.work_year BETWEEN 0 AND 2 GROUP BY ALL)
    SELECT country, job_category, work_year, n, avg_salary_usd,
        if(previous > 0, avg_salary_usd / previous, NULL) AS growth_factor, avg_3y_usd
    FROM spans"""

LIKE_FOR_LIKE_GROWTH_SQL = f"""{_WITH_PAID},
    years AS (SELECT work_year, {MEAN_EXPR} FROM paid GROUP BY ALL),
    cells AS (
        SELECT country, job_title, experience_level, work_year, count(*) AS n, {MEAN_EXPR}
        FROM paid GROUP BY ALL),
    alike AS (
        SELECT later.work_year, count(*) AS n_cells,
            sum(earlier.n * later.avg_salary_usd) / sum(earlier.n * earlier.avg_salary_usd)
                AS like_for_like_factor
        FROM cells later JOIN cells earlier USING (country, job_title, experience_level)
        WHERE earlier.work_year = later.work_year::BIGINT - 1 GROUP BY ALL)
    SELECT later.work_year, later.avg_salary_usd / earlier.avg_salary_usd AS raw_factor,
        coalesce(n_cells, 0) AS n_cells, like_for_like_factor
    FROM years later LEFT JOIN alike USING (work_year)
        JOIN years earlier ON earlier.work_year = later.work_year::BIGINT - 1"""

SALARY_TREND_FORECAST_SQL = f"""{_WITH_PAID}
    SELECT country, job_category, count(*) AS n,
        exp(regr_slope(ln(salary_in_usd), work_year)) AS yearly_factor,
        exp(regr_intercept(ln(salary_in_usd), work_year::BIGINT - 2026)) AS forecast_usd
    FROM paid GROUP BY ALL HAVING n >= 10 AND count(DISTINCT work_year) >= 3"""

EXPERIENCE_PIVOT_SQL = f"""{WITH_CLEAN}
    SELECT country, job_category,
        avg(salary_in_usd) FILTER (experience_level = 'EN') AS entry_usd,
        avg(salary_in_usd) FILTER (experience_level = 'MI') AS mid_usd,
        avg(salary_in_usd) FILTER (experience_level = 'SE') AS senior_usd,
        avg(salary_in_usd) FILTER (experience_level = 'EX') AS exec_usd,
        avg(salary_in_usd) FILTER (experience_level NOT IN ('EN', 'MI', 'SE', 'EX')) AS other_usd,
        if(entry_usd > 0, senior_usd / entry_usd, NULL) AS senior_premium
    FROM clean GROUP BY country, job_category"""

REMOTE_PAY_GAP_SQL = f"""{_WITH_PAID},
    compared AS (
        SELECT *, avg(salary_in_usd) FILTER (remote_ratio = 0) OVER (
            PARTITION BY country, work_year, experience_level, job_category) AS benchmark
        FROM paid)
    SELECT job_category, remote_ratio, count(*) AS n, count(benchmark) AS n_matched,
        sum(salary_in_usd) FILTER (benchmark IS NOT NULL) / sum(benchmark) AS pay_ratio
    FROM compared WHERE remote_ratio IN (50, 100) GROUP BY ALL"""
