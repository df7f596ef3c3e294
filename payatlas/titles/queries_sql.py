"""DuckDB SQL reference implementations of the job title queries, used by the tests."""

from payatlas.plans.queries_sql import CATEGORY_EXPR, MEAN_EXPR, WITH_CLEAN

CLASSIFY_JOB_TITLES_SQL = f"""
    SELECT job_title, {CATEGORY_EXPR} AS job_category, count(*) AS n_rows
    FROM salaries WHERE job_title IS NOT NULL GROUP BY job_title"""

KEYWORD_RULE_AUDIT_SQL = """
    WITH keywords(keyword, rule_no) AS (VALUES
        ('ai', 1), ('artificial intelligence', 1), ('ml', 1), ('machine learning', 1),
        ('data engineer', 2), ('data eng', 2), ('data scientist', 3), ('data science', 3),
        ('analyst', 4), ('architect', 5), ('manager', 6), ('product', 7), ('cloud', 8),
        ('director', 9), ('engineer', 10)),
    titles AS (SELECT lower(job_title) AS title, count(*) AS n FROM salaries GROUP BY title),
    hits AS (
        SELECT keyword, n, rule_no > min(rule_no) OVER (PARTITION BY title) AS shadowed,
            NOT regexp_matches(title, '(^|[^a-z])' || keyword || '($|[^a-z])') AS inside
        FROM titles JOIN keywords ON contains(title, keyword))
    SELECT keyword, rule_no, coalesce(sum(n), 0)::BIGINT AS n_matched,
        coalesce(sum(n) FILTER (shadowed), 0)::BIGINT AS n_shadowed,
        coalesce(sum(n) FILTER (inside), 0)::BIGINT AS n_inside_word
    FROM keywords LEFT JOIN hits USING (keyword) GROUP BY keyword, rule_no"""

RECLASSIFY_WITH_DRAFT_RULES_SQL = f"""{WITH_CLEAN},
    caught AS (
        SELECT job_title, rule_set,
            first(category ORDER BY rule_order NULLS LAST, rule_id) AS category
        FROM (SELECT DISTINCT job_title FROM clean)
        JOIN category_rules ON contains(lower(job_title), lower(keyword))
        WHERE keyword <> '' AND category IS NOT NULL GROUP BY job_title, rule_set)
    SELECT rule_set, job_category AS old_category, coalesce(category, 'Autre') AS new_category,
        count(*) AS n, {MEAN_EXPR}
    FROM (FROM clean, (SELECT DISTINCT rule_set FROM category_rules))
        LEFT JOIN caught USING (job_title, rule_set)
    GROUP BY ALL"""

UNCATEGORIZED_TITLE_WORDS_SQL = rf"""
    WITH words AS (
        SELECT job_title, {CATEGORY_EXPR} = 'Autre' AS missed,
            unnest(list_distinct(regexp_extract_all(lower(job_title), '[\pL\pM]+'))) AS word
        FROM salaries)
    SELECT word, count(*) FILTER (missed) AS n_uncategorized,
        count(DISTINCT job_title) FILTER (missed) AS n_titles,
        n_uncategorized / count(*) AS uncategorized_share
    FROM words GROUP BY word HAVING n_uncategorized >= 5"""

TITLE_SPELLING_VARIANTS_SQL = r"""
    WITH titles AS (
        SELECT job_title, count(*) AS n_rows, trim(regexp_replace(
            lower(nfc_normalize(job_title)), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ') AS title_key
        FROM salaries WHERE job_title IS NOT NULL GROUP BY job_title)
    SELECT *,
        first(job_title) OVER (PARTITION BY title_key ORDER BY n_rows DESC, job_title)
            AS preferred_title,
        count(*) OVER (PARTITION BY title_key) AS n_variants
    FROM titles"""
