"""Column expressions for free text such as job titles."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from payatlas.functions.conditions import any_of, first_match


def classify_keywords(
    text: Column, rules: Iterable[tuple[str, Iterable[str]]], default: str
) -> Column:
    """Return the label of the first ``(label, keywords)`` rule with a keyword in the text.

    Keywords are matched as case-insensitive substrings, ignoring word boundaries.
    """
    lower_text = lower(text)
    cases = (
        (label, any_of(lower_text.contains(keyword.lower()) for keyword in keywords))
        for label, keywords in rules
    )
    return first_match(cases, default)


def contains_word(text: Column, word: str) -> Column:
    """Check whether ``word`` occurs with no letter a-z directly before or after it."""
    return text.rlike(f"(?<![a-z]){re.escape(word)}(?![a-z])")


def words(text: Column) -> Column:
    """Tokenise the lower-cased text into distinct sequences of letters and combining marks."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0))


def character_ngrams(text: Column, size: int) -> Column:
    """Extract the distinct n-grams of ``size`` code points in a single pass over the text."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1))


def unicode_nfc(text: Column) -> Column:
    """Normalise the text to Unicode NFC using the ICU library bundled with Spark."""
    normalizer = lit("com.ibm.icu.text.Normalizer")
    composed = reflect(normalizer, lit("compose"), text, lit(False))
    has_non_ascii = octet_length(text) > length(text)
    return when(has_non_ascii, composed).otherwise(text)


def spelling_key(text: Column) -> Column:
    """Build a comparison key by normalising case, whitespace and Unicode form."""
    return trim(regexp_replace(lower(unicode_nfc(text)), r"[ \t\n\r\xA0]+", " "))
