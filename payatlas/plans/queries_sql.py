"""The dashboard's results stated a second time, in plain DuckDB SQL, for the tests to compare."""

CATEGORY_EXPR = """CASE
    WHEN regexp_matches(lower(job_title), 'ai|artificial intelligence|ml|machine learning')
        THEN 'AI'
    WHEN regexp_matches(lower(job_title), 'data engineer|data eng') THEN 'Data Engineer'
    WHEN regexp_matches(lower(job_title), 'data scientist|data science') THEN 'Data Science'
    WHEN contains(lower(job_title), 'analyst') THEN 'Data Analyst'
    WHEN contains(lower(job_title), 'architect') THEN 'Data Architect'
    WHEN contains(lower(job_title), 'manager') THEN 'Manager'
    WHEN contains(lower(job_title), 'product') THEN 'Product'
    WHEN contains(lower(job_title), 'cloud') THEN 'Cloud'
    WHEN contains(lower(job_title), 'director') THEN 'Director'
    WHEN contains(lower(job_title), 'engineer') THEN 'Engineer'
    ELSE 'Autre' END"""
EXPERIENCE_LABEL_EXPR = """CASE experience_level WHEN 'EN' THEN 'Entry' WHEN 'MI' THEN 'Mid'
    WHEN 'SE' THEN 'Senior' WHEN 'EX' THEN 'Exec' ELSE experience_level END"""
SIZE_LABEL_EXPR = """CASE company_size WHEN 'S' THEN 'Small' WHEN 'M' THEN 'Medium'
    WHEN 'L' THEN 'Large' ELSE company_size END"""
WORK_MODE_EXPR = """CASE remote_ratio WHEN 0 THEN 'Présentiel' WHEN 50 THEN 'Hybride'
    WHEN 100 THEN 'Remote' ELSE remote_ratio::VARCHAR END"""

IS_COMPLETE = """work_year IS NOT NULL AND salary IS NOT NULL
    AND country IS NOT NULL AND job_title IS NOT NULL"""
IS_NOT_EXCLUDED = (
    "country <> 'CD' AND (country <> 'DZ' OR salary_in_usd IS DISTINCT FROM 100000)"
)

CORE_YEARS_FILTER = "work_year IN (2022, 2023, 2024)"
CORE_COUNTRIES_FILTER = "country IN ('US', 'GB', 'IN', 'NA', 'DZ', 'CD')"
CORE_TITLES_FILTER = (
    "job_title IN ('Data Scientist', 'Data Engineer', 'Data Analyst', 'ML Engineer')"
)
CORE_LEVELS_FILTER = "experience_level IN ('EN', 'MI', 'SE')"
CORE_WORLDWIDE_FILTER = (
    f"{CORE_YEARS_FILTER} AND {CORE_TITLES_FILTER} AND {CORE_LEVELS_FILTER}"
)
CORE_FILTER = f"{CORE_WORLDWIDE_FILTER} AND {CORE_COUNTRIES_FILTER}"

FENCE_COLUMNS = """count(salary_in_usd) AS n,
    quantile_cont(salary_in_usd, 0.25) AS q1, quantile_cont(salary_in_usd, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi"""
AMOUNT_KPI_COLUMNS = """coalesce(sum(salary_in_usd) // count(salary_in_usd), 0)::BIGINT AS mean_usd,
    coalesce(trunc(quantile_cont(salary_in_usd, 0.5)), 0)::BIGINT AS median_usd,
    coalesce(min(salary_in_usd), 0) AS min_usd, coalesce(max(salary_in_usd), 0) AS max_usd"""
DISTINCT_COUNT_KPI_COLUMNS = """count(DISTINCT country) AS n_countries, count(DISTINCT job_title) AS n_titles,
    count(DISTINCT job_category) AS n_categories"""
MEAN_EXPR = "avg(salary_in_usd) AS avg_salary_usd"
MEAN_TEXT_EXPR = "format('{:,}', round(avg(salary_in_usd))::BIGINT) AS avg_text"

RAW_SUBQUERY = "(SELECT * RENAME (employee_residence AS country) FROM salaries)"


def cleaning(source: str = RAW_SUBQUERY, where: str = "TRUE", scope: str = "") -> str:
    """The steps of the cleaning: ``complete``, ``selected``, ``fences``, ``trimmed``, ``clean``."""
    keys = f"{scope}, country" if scope else "country"
    return f"""
    complete AS (SELECT * FROM {source} WHERE {IS_COMPLETE}),
    selected AS (SELECT * FROM complete WHERE experience_level IS NOT NULL AND {where}),
    fences AS (SELECT {keys}, {FENCE_COLUMNS} FROM selected GROUP BY {keys}),
    trimmed AS (
        SELECT selected.* FROM selected JOIN fences USING ({keys})
        WHERE n < 3 OR salary_in_usd BETWEEN lo AND hi),
    clean AS (SELECT *, {CATEGORY_EXPR} AS job_category FROM trimmed WHERE {IS_NOT_EXCLUDED})"""


def build_histogram_sql(source: str, scope: str = "") -> str:
    """The non-empty bins of a table's amounts, with the bin width in hundredths of a dollar."""
    keys, matching = (f"{scope},", f"USING ({scope})") if scope else ("", "ON TRUE")
    return f"""
    WITH extent AS (
        SELECT {keys} min(salary_in_usd)::HUGEINT * 100 AS low,
            max(salary_in_usd)::HUGEINT * 100 AS high
        FROM {source} GROUP BY ALL),
    width AS (
        SELECT {keys} low, high, min(digit * 10 ** power) AS step
        FROM extent, range(22) powers(power), (VALUES (1), (2), (5)) digits(digit)
        WHERE coalesce(nullif(high - low, 0), nullif(abs(low), 0), 100) <= 40 * digit * 10 ** power
        GROUP BY ALL)
    SELECT {keys} bin * step / 100 AS bin_start, (bin + 1) * step / 100 AS bin_end, count(*) AS n
    FROM (
        SELECT {keys} step, least(floor(salary_in_usd * 100::DOUBLE / step),
            greatest(ceil(high / step) - 1, floor(low / step))) AS bin
        FROM {source} JOIN width {matching} WHERE salary_in_usd IS NOT NULL)
    GROUP BY ALL"""


def build_rank_sql(item: str, per: str = "NULL") -> str:
    """An item's ``place`` by mean pay."""
    order = f"avg(salary_in_usd) DESC NULLS LAST, {item}"
    return f"(row_number() OVER (PARTITION BY {per} ORDER BY {order}))::INT AS place"


WITH_CLEAN = f"WITH {cleaning()}"
COUNTRY_CODES_JOIN = "JOIN country_codes ON upper(country) = alpha_2"

# The fields of each delivered line beside those of its header, and the records that load.
DELIVERY_CTES = r"""
    split AS (
        SELECT file_id, line_no, line_text,
            line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
            regexp_replace(line_text, '^\x{FEFF}', '') AS unmarked,
            list_transform(
                regexp_extract_all(',' || if(is_header, unmarked, line_text),
                    ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
                lambda f: if(starts_with(f, '"'),
                    replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), f)) AS fields
        FROM salary_csv_lines),
    headers AS (
        SELECT file_id, unmarked AS header, fields AS names,
            list_filter(['employee_residence', 'experience_level', 'job_title', 'salary',
                'salary_in_usd', 'work_year'], lambda c: NOT list_contains(fields, c)) AS lacking
        FROM split WHERE is_header),
    picked AS (
        SELECT *, list_transform(
                ['work_year', 'salary', 'salary_in_usd', 'remote_ratio', 'experience_level',
                    'job_title', 'salary_currency', 'employee_residence', 'company_size', 'remark'],
                lambda c: nullif(fields[list_position(names, c)], '')) AS texts,
            list_transform(texts[1:4],
                lambda t: regexp_extract(t, '^([+-]?[0-9]+)(\.0)?$', 1)) AS digits
        FROM split JOIN headers USING (file_id) WHERE NOT is_header AND line_text <> ''),
    typed AS (
        SELECT file_id, TRY_CAST(digits[1] AS INT) AS work_year, texts[5] AS experience_level,
            texts[6] AS job_title, TRY_CAST(digits[2] AS BIGINT) AS salary,
            texts[7] AS salary_currency, TRY_CAST(digits[3] AS BIGINT) AS salary_in_usd,
            texts[8] AS country, TRY_CAST(digits[4] AS INT) AS remote_ratio,
            texts[9] AS company_size, texts[10] AS remark, fields,
            len(fields) <> len(names) AS ragged,
            list_count(texts[1:4]) > list_count([work_year, salary, salary_in_usd, remote_ratio])
                AS bad_number,
            lacking = [] AND work_year IS NOT NULL AND salary IS NOT NULL
                AND country IS NOT NULL AND job_title IS NOT NULL AS loads
        FROM picked),
    loaded AS (SELECT * EXCLUDE (fields, ragged, bad_number, loads) FROM typed WHERE loads)"""

_DASHBOARD_METRICS_SELECT = f"""
    SELECT 'kpi' AS report, item, figure::DOUBLE AS figure
    FROM (UNPIVOT (SELECT {AMOUNT_KPI_COLUMNS}, {DISTINCT_COUNT_KPI_COLUMNS} FROM shown)
        ON COLUMNS(*) INTO NAME item VALUE figure)
    UNION ALL SELECT 'year', work_year::VARCHAR, {MEAN_EXPR} FROM shown GROUP BY work_year
    UNION ALL SELECT 'experience', experience_level, {MEAN_EXPR} FROM shown GROUP BY experience_level
    UNION ALL SELECT 'company_size', company_size, {MEAN_EXPR}
        FROM shown WHERE company_size IS NOT NULL GROUP BY company_size
    UNION ALL (SELECT 'category', job_category, {MEAN_EXPR} FROM shown GROUP BY job_category
        ORDER BY 3 DESC NULLS LAST, 2 LIMIT 10)
    UNION ALL SELECT 'work_mode', {WORK_MODE_EXPR}, count(*)
        FROM shown WHERE remote_ratio IS NOT NULL GROUP BY remote_ratio
    UNION ALL SELECT 'histogram', bin_start::DECIMAL(38, 2)::VARCHAR, n
        FROM ({build_histogram_sql("shown")})
    UNION ALL SELECT 'map', country, {MEAN_EXPR} FROM clean {COUNTRY_CODES_JOIN} GROUP BY country"""

DASHBOARD_FROM_CSV_SQL = f"""
    WITH {DELIVERY_CTES}, {cleaning("loaded")}, shown AS (FROM clean) {_DASHBOARD_METRICS_SELECT}"""

DASHBOARD_PER_FILE_SQL = f"""
    WITH {DELIVERY_CTES}, {cleaning("(FROM typed WHERE loads)", scope="file_id")},
    extras AS (
        SELECT DISTINCT file_id, name, list_position(names, name) AS field_no
        FROM (SELECT file_id, names, unnest(names) AS name FROM headers)
        WHERE name NOT IN ('', 'country', 'job_category', 'work_year', 'experience_level',
            'job_title', 'salary', 'salary_in_usd', 'employee_residence', 'company_size',
            'remote_ratio')),
    headline AS (
        SELECT file_id, {AMOUNT_KPI_COLUMNS}, {DISTINCT_COUNT_KPI_COLUMNS}
        FROM headers LEFT JOIN clean USING (file_id) WHERE lacking = [] GROUP BY file_id)
    SELECT file_id, 'kpi' AS report, item, figure::DOUBLE AS figure
    FROM (UNPIVOT headline ON COLUMNS(* EXCLUDE file_id) INTO NAME item VALUE figure)
    UNION ALL SELECT file_id, 'year', work_year::VARCHAR, {MEAN_EXPR} FROM clean GROUP BY ALL
    UNION ALL SELECT file_id, 'experience', experience_level, {MEAN_EXPR} FROM clean GROUP BY ALL
    UNION ALL SELECT file_id, 'company_size', company_size, {MEAN_EXPR}
        FROM clean WHERE company_size IS NOT NULL GROUP BY ALL
    UNION ALL SELECT file_id, 'category', job_category, avg_salary_usd FROM (
        SELECT file_id, job_category, {MEAN_EXPR}, {build_rank_sql("job_category", "file_id")}
        FROM clean GROUP BY file_id, job_category QUALIFY place <= 10)
    UNION ALL SELECT file_id, 'work_mode', {WORK_MODE_EXPR}, count(*)
        FROM clean WHERE remote_ratio IS NOT NULL GROUP BY file_id, remote_ratio
    UNION ALL SELECT file_id, 'histogram', bin_start::DECIMAL(38, 2)::VARCHAR, n
        FROM ({build_histogram_sql("clean", "file_id")})
    UNION ALL SELECT file_id, 'map', country, {MEAN_EXPR} FROM clean {COUNTRY_CODES_JOIN} GROUP BY ALL
    UNION ALL SELECT file_id, 'option:work_year', work_year::VARCHAR,
        row_number() OVER (PARTITION BY file_id ORDER BY work_year)
        FROM complete GROUP BY file_id, work_year
    UNION ALL SELECT file_id, 'option:country', country,
        row_number() OVER (PARTITION BY file_id ORDER BY country)
        FROM complete GROUP BY file_id, country
    UNION ALL SELECT file_id, 'option:job_title', job_title,
        row_number() OVER (PARTITION BY file_id ORDER BY job_title)
        FROM complete GROUP BY file_id, job_title
    UNION ALL SELECT DISTINCT file_id, 'option:experience_level', experience_level, NULL
        FROM selected
    UNION ALL SELECT file_id, 'extra:' || name, fields[field_no], count(*)
        FROM clean JOIN extras USING (file_id) WHERE fields[field_no] <> '' GROUP BY ALL"""

DASHBOARD_REFRESH_SQL = f"""
    WITH shown AS (WITH {cleaning(where=CORE_FILTER)} FROM clean), {cleaning(where=CORE_WORLDWIDE_FILTER)}
    {_DASHBOARD_METRICS_SELECT}"""

CLEAN_SALARIES_SQL = f"{WITH_CLEAN} SELECT * FROM clean"

COUNTRY_FENCES_SQL = f"{WITH_CLEAN} SELECT *, n >= 3 AS trims FROM fences"

FACET_OPTIONS_SQL = f"""{WITH_CLEAN}
    SELECT 'work_year' AS facet, work_year::VARCHAR AS facet_value, facet_value AS label,
        row_number() OVER (ORDER BY work_year) AS sort_position
    FROM complete GROUP BY work_year
    UNION ALL SELECT 'country', country, country, row_number() OVER (ORDER BY country)
    FROM complete GROUP BY country
    UNION ALL SELECT 'job_title', job_title, job_title, row_number() OVER (ORDER BY job_title)
    FROM complete GROUP BY job_title
    UNION ALL SELECT DISTINCT 'experience_level', experience_level, {EXPERIENCE_LABEL_EXPR}, NULL
    FROM selected"""

FACET_FILTER_SQL = f"WITH {cleaning(where=CORE_FILTER)} SELECT * FROM selected"

FACET_COUNTS_SQL = f"""{WITH_CLEAN}
    SELECT 'work_year' AS facet, work_year::VARCHAR AS facet_value, {CORE_YEARS_FILTER} AS selected,
        count(*) FILTER ({CORE_COUNTRIES_FILTER} AND {CORE_TITLES_FILTER} AND {CORE_LEVELS_FILTER}) AS n
    FROM complete GROUP BY work_year
    UNION ALL SELECT 'country', country, {CORE_COUNTRIES_FILTER}, count(*) FILTER ({CORE_WORLDWIDE_FILTER})
    FROM complete GROUP BY country
    UNION ALL SELECT 'job_title', job_title, {CORE_TITLES_FILTER},
        count(*) FILTER ({CORE_YEARS_FILTER} AND {CORE_COUNTRIES_FILTER} AND {CORE_LEVELS_FILTER})
    FROM complete GROUP BY job_title
    UNION ALL SELECT 'experience_level', experience_level, {CORE_LEVELS_FILTER},
        count(*) FILTER ({CORE_YEARS_FILTER} AND {CORE_COUNTRIES_FILTER} AND {CORE_TITLES_FILTER})
    FROM selected GROUP BY experience_level"""

HEADLINE_KPIS_SQL = f"""{WITH_CLEAN}
    SELECT *, format('{{:,}}', mean_usd) AS mean_text, format('{{:,}}', median_usd) AS median_text,
        format('{{:,}}', min_usd) AS min_text, format('{{:,}}', max_usd) AS max_text
    FROM (SELECT {AMOUNT_KPI_COLUMNS}, {DISTINCT_COUNT_KPI_COLUMNS} FROM clean)"""

KPI_YEAR_END_BACKFILL_SQL = f"""
    WITH dates AS (SELECT range::INT AS as_of_year FROM range(2020, 2026)),
    known AS (FROM {RAW_SUBQUERY} JOIN dates ON submitted_at < make_date(as_of_year + 1, 1, 1)),
    {cleaning("known", scope="as_of_year")}
    SELECT as_of_year, count(row_id) AS n_rows, {AMOUNT_KPI_COLUMNS}, {DISTINCT_COUNT_KPI_COLUMNS}
    FROM dates LEFT JOIN clean USING (as_of_year) GROUP BY as_of_year"""

WORLD_MAP_SALARIES_SQL = f"""WITH {cleaning(where=CORE_WORLDWIDE_FILTER)}
    SELECT country, alpha_3 AS iso_alpha, {MEAN_EXPR} FROM clean {COUNTRY_CODES_JOIN} GROUP BY ALL"""

MEAN_BY_YEAR_SQL = f"{WITH_CLEAN} SELECT work_year, {MEAN_EXPR}, {MEAN_TEXT_EXPR} FROM clean GROUP BY 1"

MEAN_BY_EXPERIENCE_SQL = f"""{WITH_CLEAN}
    SELECT experience_level, {EXPERIENCE_LABEL_EXPR} AS label, {MEAN_EXPR} FROM clean GROUP BY 1"""

MEAN_BY_COMPANY_SIZE_SQL = f"""{WITH_CLEAN}
    SELECT company_size, {SIZE_LABEL_EXPR} AS label, {MEAN_EXPR}
    FROM clean WHERE company_size IS NOT NULL GROUP BY 1"""

WORK_MODE_SHARES_SQL = f"""{WITH_CLEAN}
    SELECT {WORK_MODE_EXPR} AS work_mode, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
    FROM clean WHERE remote_ratio IS NOT NULL GROUP BY remote_ratio"""

SALARY_HISTOGRAM_SQL = f"{WITH_CLEAN} SELECT * FROM ({build_histogram_sql('clean')})"

TOP_CATEGORIES_SQL = f"""{WITH_CLEAN}
    SELECT {build_rank_sql("job_category")}, job_category, {MEAN_EXPR}
    FROM clean GROUP BY job_category QUALIFY place <= 10"""

TOP_TITLES_PER_CATEGORY_SQL = f"""{WITH_CLEAN}
    SELECT job_category, {build_rank_sql("job_title", "job_category")}, job_title, {MEAN_EXPR}
    FROM clean GROUP BY job_category, job_title QUALIFY place <= 10"""

_RECENT_MID_SENIOR_FILTER = (
    "work_year IN (2023, 2024, 2025) AND experience_level IN ('MI', 'SE')"
)
CATEGORY_DRILLDOWN_SQL = f"""WITH {cleaning(where=_RECENT_MID_SENIOR_FILTER)}
    SELECT {build_rank_sql("job_title")}, job_title, {MEAN_EXPR}, {MEAN_TEXT_EXPR}
    FROM clean WHERE job_category = 'AI' GROUP BY job_title QUALIFY place <= 10"""

BROWSE_ROWS_SQL = f"""{WITH_CLEAN}
    SELECT row_number() OVER (ORDER BY salary_in_usd DESC NULLS LAST, row_id) AS place, *
    FROM clean WHERE contains(lower(concat_ws('|', *COLUMNS(*))), 'se')
    QUALIFY place BETWEEN 201 AND 300"""


def _build_grid_session_sql(
    number: int, where: str, term: str, order: str, size: int
) -> str:
    return f"""(WITH {cleaning(where=where)}
    SELECT {number} AS session_no, row_number() OVER (ORDER BY {order} NULLS LAST, row_id) AS place,
        ceil(place / {size})::BIGINT AS page_no, ceil(count(*) OVER () / {size})::BIGINT AS n_pages,
        row_id, job_title, country, salary_in_usd, company_size, submitted_at
    FROM clean WHERE contains(lower(concat_ws('|', *COLUMNS(*))), '{term}'))"""


GRID_SESSIONS_SQL = f"""{_build_grid_session_sql(1, "TRUE", "", "job_title, salary_in_usd DESC", 100)}
    UNION ALL {_build_grid_session_sql(2, "TRUE", "engineer", "submitted_at DESC", 50)}
    UNION ALL {_build_grid_session_sql(3, CORE_FILTER, "data ", "company_size", 25)}"""


def _build_masking_sql(level: int, *shown: str) -> str:
    """The records with the ``mask_level`` that they have once this level has been tried."""
    group = ", ".join(
        ("mask_level", "work_year", "experience_level", "job_category", *shown)
    )
    return f"""tried_{level + 1} AS (
        SELECT * REPLACE (coalesce(mask_level, CASE
            WHEN count(DISTINCT salary_in_usd) OVER (PARTITION BY {group}) >= 5 THEN {level} END)
            AS mask_level)
        FROM tried_{level})"""


ANONYMIZED_DOWNLOAD_SQL = f"""{WITH_CLEAN},
    tried_0 AS (SELECT *, NULL::INT AS mask_level FROM clean WHERE salary_in_usd IS NOT NULL),
    {_build_masking_sql(0, "country", "company_size", "remote_ratio", "job_title")},
    {_build_masking_sql(1, "country", "company_size", "remote_ratio")},
    {_build_masking_sql(2, "country")},
    {_build_masking_sql(3)}
    SELECT mask_level, work_year, experience_level, job_category,
        if(mask_level < 1, job_title, NULL) AS job_title,
        if(mask_level < 2, company_size, NULL) AS company_size,
        if(mask_level < 2, remote_ratio, NULL) AS remote_ratio,
        if(mask_level < 3, country, NULL) AS country, salary_in_usd
    FROM tried_4 WHERE mask_level IS NOT NULL"""

EXPORTED_COLUMNS = """* REPLACE (
    nullif(experience_level, '') AS experience_level, nullif(job_title, '') AS job_title,
    nullif(salary_currency, '') AS salary_currency, nullif(country, '') AS country,
    nullif(company_size, '') AS company_size, nullif(remark, '') AS remark)"""
EXPORT_FILTERED_CSV_SQL = (
    f"WITH {cleaning(where=CORE_FILTER)} SELECT {EXPORTED_COLUMNS} FROM clean"
)

CATEGORY_EXTRACTS_SQL = f"""{WITH_CLEAN}
    SELECT job_category, work_year, count(*) AS n_rows,
        count(DISTINCT nullif(job_title, '')) AS n_titles,
        min(salary_in_usd) AS min_usd, max(salary_in_usd) AS max_usd
    FROM clean GROUP BY ALL"""

_SAVED_WORLDWIDE_SUBQUERY = f"""(
    FROM {RAW_SUBQUERY}, saved_selections
    WHERE (work_years IS NULL OR list_contains(work_years, work_year))
        AND (job_titles IS NULL OR list_contains(job_titles, job_title))
        AND (experience_labels IS NULL OR list_contains(
            list_transform(experience_labels, lambda label: CASE label WHEN 'Entry' THEN 'EN'
                WHEN 'Mid' THEN 'MI' WHEN 'Senior' THEN 'SE' WHEN 'Exec' THEN 'EX' ELSE label END),
            experience_level)))"""
_SAVED_COUNTRIES_FILTER = "(countries IS NULL OR list_contains(countries, country))"
_WITH_SAVED_SELECTIONS = f"WITH {cleaning(_SAVED_WORLDWIDE_SUBQUERY, _SAVED_COUNTRIES_FILTER, 'selection_id')}"

SELECTION_KPIS_SQL = f"""{_WITH_SAVED_SELECTIONS}
    SELECT selection_id, count(row_id) AS n_rows, {AMOUNT_KPI_COLUMNS}, {DISTINCT_COUNT_KPI_COLUMNS}
    FROM saved_selections LEFT JOIN clean USING (selection_id) GROUP BY selection_id"""

SELECTION_MAPS_SQL = f"""WITH {cleaning(_SAVED_WORLDWIDE_SUBQUERY, scope="selection_id")}
    SELECT selection_id, country, alpha_3 AS iso_alpha, {MEAN_EXPR} FROM clean {COUNTRY_CODES_JOIN} GROUP BY ALL"""

SELECTION_RANKINGS_SQL = f"""{_WITH_SAVED_SELECTIONS}
    SELECT selection_id, {build_rank_sql("item", "selection_id")}, item, {MEAN_EXPR}
    FROM (
        SELECT *, if(drill_category IS NULL, job_category, job_title) AS item
        FROM clean WHERE coalesce(drill_category, job_category) = job_category)
    GROUP BY selection_id, item QUALIFY place <= 10"""
