"""DuckDB SQL reference implementations of the step queries, used by the tests for comparison."""

from payatlas.plans.queries_sql import (
    AMOUNT_KPI_COLUMNS,
    CATEGORY_EXPR,
    CORE_FILTER,
    CORE_WORLDWIDE_FILTER,
    DISTINCT_COUNT_KPI_COLUMNS,
    EXPERIENCE_LABEL_EXPR,
    EXPORTED_COLUMNS,
    MEAN_EXPR,
    COUNTRY_CODES_JOIN,
    RAW_SUBQUERY,
    SIZE_LABEL_EXPR,
    WITH_CLEAN,
    WORK_MODE_EXPR,
    cleaning,
    build_histogram_sql,
    build_rank_sql,
)

CSV_EXPORT_SQL = f"{WITH_CLEAN} SELECT {EXPORTED_COLUMNS} FROM clean"

RENAME_COLUMNS_SQL = f"SELECT * FROM {RAW_SUBQUERY}"

DROP_INCOMPLETE_SQL = f"{WITH_CLEAN} SELECT * FROM complete"

FACET_VALUES_SQL = f"""{WITH_CLEAN}
    SELECT 'work_year' AS facet, work_year::VARCHAR AS facet_value FROM complete
    UNION SELECT 'country', country FROM complete
    UNION SELECT 'job_title', job_title FROM complete"""

EXPERIENCE_OPTIONS_SQL = f"""{WITH_CLEAN}
    SELECT DISTINCT experience_level AS code, {EXPERIENCE_LABEL_EXPR} AS label FROM selected"""

FACET_FILTER_EXCEPT_SQL = (
    f"{WITH_CLEAN} SELECT * FROM complete WHERE {CORE_WORLDWIDE_FILTER}"
)

IQR_FENCES_SQL = (
    f"WITH {cleaning(where=CORE_FILTER)} SELECT *, n >= 3 AS trims FROM fences"
)

IQR_TRIM_SQL = f"{WITH_CLEAN} SELECT * FROM trimmed"

UNION_GROUPS_SQL = f"""{WITH_CLEAN}
    SELECT trimmed.*, if(n < 3, 'small_group', 'within_fences') AS passed
    FROM trimmed JOIN fences USING (country)"""

EXCLUDE_VALUES_SQL = f"{WITH_CLEAN} SELECT * FROM complete WHERE country <> 'CD'"

EXCLUDE_MATCHING_SQL = f"""{WITH_CLEAN}
    SELECT * FROM complete WHERE country <> 'DZ' OR salary_in_usd IS DISTINCT FROM 100000"""

CLASSIFY_KEYWORDS_SQL = f"""{WITH_CLEAN}
    SELECT row_id, job_title, {CATEGORY_EXPR} AS job_category FROM complete"""

CATEGORY_ROWS_SQL = (
    f"{WITH_CLEAN} SELECT * FROM clean WHERE job_category = 'Data Science'"
)

TOP_TITLES_SQL = f"""{WITH_CLEAN}
    SELECT job_category, {build_rank_sql("job_title")}, job_title, {MEAN_EXPR}
    FROM clean WHERE job_category = 'Data Science'
    GROUP BY job_category, job_title QUALIFY place <= 10"""

WITH_ISO3_SQL = f"{WITH_CLEAN} SELECT complete.*, alpha_3 AS iso_alpha FROM complete LEFT {COUNTRY_CODES_JOIN}"

KNOWN_COUNTRIES_SQL = f"{WITH_CLEAN} SELECT complete.*, alpha_3 AS iso_alpha FROM complete {COUNTRY_CODES_JOIN}"

MEAN_BY_COUNTRY_SQL = f"""{WITH_CLEAN}
    SELECT country, alpha_3 AS iso_alpha, {MEAN_EXPR} FROM clean {COUNTRY_CODES_JOIN} GROUP BY ALL"""

KPI_SALARY_STATS_SQL = f"{WITH_CLEAN} SELECT {AMOUNT_KPI_COLUMNS} FROM clean"

KPI_DISTINCT_COUNTS_SQL = f"{WITH_CLEAN} SELECT {DISTINCT_COUNT_KPI_COLUMNS} FROM clean"

WORK_MODE_COUNTS_SQL = f"""{WITH_CLEAN}
    SELECT {WORK_MODE_EXPR} AS work_mode, count(*) AS n
    FROM clean WHERE remote_ratio IS NOT NULL GROUP BY remote_ratio"""

HISTOGRAM_SQL = (
    f"WITH {cleaning(where=CORE_FILTER)} SELECT * FROM ({build_histogram_sql('clean')})"
)

LABEL_CODES_SQL = f"""
    SELECT row_id, {EXPERIENCE_LABEL_EXPR} AS experience_level, {SIZE_LABEL_EXPR} AS company_size,
        {WORK_MODE_EXPR} AS remote_ratio
    FROM salaries"""

UNLABEL_CODES_SQL = """
    SELECT row_id, experience_level,
        CASE experience_level WHEN 'Entry' THEN 'EN' WHEN 'Mid' THEN 'MI'
            WHEN 'Senior' THEN 'SE' WHEN 'Exec' THEN 'EX' ELSE experience_level END AS code
    FROM salaries"""

TRUNCATE_OR_ZERO_SQL = f"""{WITH_CLEAN}
    SELECT country, coalesce(sum(salary_in_usd) // count(salary_in_usd), 0)::BIGINT AS mean_usd
    FROM complete GROUP BY country"""

FORMAT_AMOUNT_SQL = f"""{WITH_CLEAN}
    SELECT job_title,
        format('{{:,}}', ((2 * total + sign(total) * n) // (2 * n))::BIGINT) AS avg_text
    FROM (
        SELECT job_title, sum(salary_in_usd) AS total, count(salary_in_usd) AS n
        FROM complete GROUP BY job_title)"""
