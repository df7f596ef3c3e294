"""Column expressions for parsing and serializing CSV lines whose schema is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from payatlas.functions.conditions import first_match

# Ordered from narrowest to widest. Each type can hold every value of the preceding types.
FIELD_TYPES = ("int", "bigint", "double", "string")

# Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_RAW_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN})?+[^,]*+)'
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. An unclosed quote extends to the end of the line."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_RAW_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def join_fields(fields: Column) -> Column:
    """Join fields into a CSV line, quoting where needed. Nulls become empty fields."""
    return array_join(transform(fields, _quote), ",", "")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a signed integer with an optional ``.0`` suffix as ``data_type``; null if invalid."""
    is_integer = text.rlike(rf"\A{_INTEGER_PATTERN}(?:\.0)?\z")
    return when(is_integer, substring_index(text, ".", 1).try_cast(data_type))


def narrowest_type(text: Column) -> Column:
    """Infer the narrowest type for the text as written and return its index in ``FIELD_TYPES``."""
    as_bigint = when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast("bigint"))
    type_checks = (
        as_bigint.between(-(2**31), 2**31 - 1),
        as_bigint.isNotNull(),
        text.rlike(rf"\A{_DECIMAL_PATTERN}\z"),
    )
    return first_match(enumerate(type_checks), len(type_checks))


def _quote(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike(r'[,"\r\n]|\A\x{FEFF}'), quoted).otherwise(field)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
