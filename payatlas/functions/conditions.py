"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def has_values(equalities: Mapping[str, Any]) -> Column:
    """Check that each column equals its given value. Null-safe, so the result can be negated."""
    return all_of(col(column).eqNullSafe(value) for column, value in equalities.items())


def first_match(cases: Iterable[tuple[Any, Column]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(value, condition)`` pairs, evaluated in order."""
    expr = None
    for value, condition in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)
