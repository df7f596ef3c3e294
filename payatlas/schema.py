"""Column names and declared schemas of the input tables."""

from collections.abc import Mapping

AMOUNT_COLUMN = "salary_in_usd"
RESIDENCE_COLUMN = "employee_residence"

# Survey answer columns, in form order.
ANSWER_TYPES = {
    "work_year": "int",
    "experience_level": "string",
    "job_title": "string",
    "salary": "bigint",
    "salary_currency": "string",
    "salary_in_usd": "bigint",
    "employee_residence": "string",
    "remote_ratio": "int",
    "company_size": "string",
}
RECORD_TYPES = {
    "row_id": "bigint",
    **ANSWER_TYPES,
    "submitted_at": "timestamp_ntz",
    "remark": "string",
}
REVISION_TYPES = {
    "revision_id": "bigint",
    "row_id": "bigint",
    "change_type": "string",
    "revised_at": "timestamp_ntz",
    **RECORD_TYPES,
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def to_loaded_types(types: Mapping[str, str]) -> dict[str, str]:
    """Return the column types after loading, with the residence column renamed to ``country``."""
    return {
        "country" if name == RESIDENCE_COLUMN else name: types[name] for name in types
    }


CLEAN_TYPES = {**to_loaded_types(RECORD_TYPES), "job_category": "string"}

TABLE_SCHEMAS = {
    "salaries": to_ddl(RECORD_TYPES),
    "salary_revisions": to_ddl(REVISION_TYPES),
    "salary_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "country_codes": "alpha_2 string, alpha_3 string",
    "exchange_rates": (
        "salary_currency string, work_year int, usd_per_unit double, published_on date"
    ),
    "saved_selections": (
        "selection_id bigint, work_years array<int>, countries array<string>, "
        "job_titles array<string>, experience_labels array<string>, drill_category string"
    ),
    "category_rules": (
        "rule_id bigint, rule_set string, rule_order int, keyword string, category string"
    ),
}
