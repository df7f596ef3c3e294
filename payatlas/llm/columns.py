"""Naming of temporary columns to avoid collisions with input columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
