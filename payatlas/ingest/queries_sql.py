"""DuckDB reference queries that the tests use to verify the load and revision jobs."""

from payatlas.plans.queries_sql import DELIVERY_CTES, cleaning

LOAD_SALARY_CSV_SQL = f"WITH {DELIVERY_CTES} SELECT * FROM loaded"

INFER_CSV_SCHEMA_SQL = rf"""WITH {DELIVERY_CTES},
    cells AS (
        SELECT file_id, column_no::INT AS column_no, names[column_no] AS column_name,
            if(unmarked = header, NULL, nullif(fields[column_no], '')) AS value,
            regexp_full_match(value, '[+-]?[0-9]+') AS is_digits
        FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM headers)
        JOIN split USING (file_id))
    SELECT file_id, column_no, column_name,
        CASE
            WHEN count(value) = 0 THEN 'string'
            WHEN count(TRY_CAST(value AS INT)) FILTER (is_digits) = count(value) THEN 'int'
            WHEN count(TRY_CAST(value AS BIGINT)) FILTER (is_digits) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(value) AS n_values
    FROM cells GROUP BY file_id, column_no, column_name"""

VALIDATE_SALARY_FILES_SQL = f"""WITH {DELIVERY_CTES}
    SELECT file_id, coalesce(array_to_string(lacking, ','), '') AS missing_required,
        coalesce(array_to_string(list_filter(['company_size', 'remote_ratio'],
            lambda c: NOT list_contains(names, c)), ','), '') AS missing_optional,
        count(loads) AS n_lines, count(*) FILTER (ragged) AS n_ragged,
        count(*) FILTER (bad_number) AS n_bad_number, count(*) FILTER (loads) AS n_loaded,
        n_lines - n_loaded AS n_rejected
    FROM headers LEFT JOIN typed USING (file_id) GROUP BY file_id, lacking, names"""

INCREMENTAL_FILE_LOAD_SQL = f"""WITH {DELIVERY_CTES},
    files AS (
        SELECT file_id, min(file_id) OVER (PARTITION BY list(line_text ORDER BY line_no)) AS first
        FROM salary_csv_lines GROUP BY file_id),
    ledger AS (
        SELECT file_id,
            CASE WHEN lacking <> [] THEN 'refused' WHEN first < file_id THEN 'duplicate'
                ELSE 'loaded' END AS status,
            if(status = 'duplicate', first, NULL) AS duplicate_of
        FROM files JOIN headers USING (file_id))
    SELECT ledger.*, count(loaded.file_id) AS n_rows, max(salary_in_usd) AS max_usd
    FROM ledger LEFT JOIN loaded ON loaded.file_id = ledger.file_id AND status = 'loaded'
    GROUP BY ALL"""

# The deduplicated valid revisions, and the records that result from applying them.
REVISION_CTES = """
    valid AS (
        SELECT DISTINCT * FROM salary_revisions
        WHERE change_type IN ('upsert', 'delete') AND revised_at IS NOT NULL),
    versions AS (FROM salaries UNION ALL BY NAME FROM valid),
    merged AS (
        SELECT * EXCLUDE (change_type, revised_at) FROM versions
        QUALIFY change_type IS DISTINCT FROM 'delete' AND row_number() OVER (
            PARTITION BY row_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1),
    restated AS (SELECT * EXCLUDE (revision_id) RENAME (employee_residence AS country) FROM merged)
"""

MERGE_SALARY_REVISIONS_SQL = f"WITH {REVISION_CTES} SELECT * FROM merged"

SALARY_REVISION_HISTORY_SQL = f"""WITH {REVISION_CTES}
    SELECT row_id, row_number() OVER in_order AS version_no, revision_id, revised_at AS valid_from,
        lead(revised_at) OVER in_order AS valid_to,
        change_type IS NOT DISTINCT FROM 'delete' AS is_deleted,
        if(is_deleted, NULL, work_year) AS work_year, if(is_deleted, NULL, job_title) AS job_title,
        if(is_deleted, NULL, employee_residence) AS employee_residence,
        if(is_deleted, NULL, salary_in_usd) AS salary_in_usd
    FROM versions
    WINDOW in_order AS (PARTITION BY row_id ORDER BY revised_at NULLS FIRST, revision_id)"""

REFRESH_CLEAN_AFTER_REVISIONS_SQL = f"""WITH {REVISION_CTES},
    old AS (WITH {cleaning()} FROM clean),
    new AS (WITH {cleaning("restated")} FROM clean)
    SELECT row_id,
        CASE WHEN old.row_id IS NULL THEN 'added' WHEN new.row_id IS NULL THEN 'removed'
            ELSE 'updated' END AS change,
        old.salary_in_usd AS old_usd, new.salary_in_usd AS new_usd,
        row_id IN (SELECT row_id FROM valid) AS revised
    FROM old FULL JOIN new USING (row_id)
    WHERE row_id NOT IN (SELECT row_id FROM (FROM old INTERSECT FROM new))"""
