"""Mapping between codes and their display labels."""

from collections.abc import Mapping

from pyspark.sql import Column

from payatlas.functions.conditions import first_match


def codes_to_labels(code_col: Column, labels: Mapping[object, str]) -> Column:
    """Map codes to labels. Unmapped codes are passed through as strings."""
    cases = ((label, code_col == code) for code, label in labels.items())
    return first_match(cases, code_col.cast("string"))


def labels_to_codes(label_col: Column, labels: Mapping[object, str]) -> Column:
    """Map labels to their codes as strings. Unknown labels are passed through unchanged."""
    return codes_to_labels(
        label_col, {label: str(code) for code, label in labels.items()}
    )
