"""Small corpora and pure-Python reference implementations for tests. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from payatlas.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "One",
    "ÉTÉ été\u00a0x 日本語 😀 a\x00b",
    "x" * 5_000,
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, plus one with a dotted name."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "a.b")))


def random_text(rng: random.Random, n_words: int, vocabulary: int = 2_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingles(text: str | None, size: int) -> frozenset[tuple[str, ...]]:
    words = tokenize_on_whitespace(text)
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_components(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    """Return each row's ID, shingle count, component and link count by comparing all pairs."""
    shingle_sets = [shingles(text, size) for _, text in rows]
    components = [{row} for row in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if not a or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                continue
            overlap = len(a & b)
            if 100 * overlap >= percent * (len(a) + len(b) - overlap):
                link_counts[i] += 1
                link_counts[j] += 1
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    ids = [
        [rows[row][0] for row in component if rows[row][0] is not None]
        for component in components
    ]
    return [
        (doc_id, len(shingle_sets[i]), min(ids[i], default=None), link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
