"""Detection of benchmark contamination in a corpus using an Aho-Corasick automaton.

The automaton contains every word n-gram of the normalised questions and answers. It scans each
document once, regardless of the number of n-grams, and the corpus is never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from payatlas.llm.arrays import (
    list_array,
    counts_to_offsets,
    concat_ranges,
    struct_array,
)
from payatlas.llm.batches import apply_to_texts, utf8
from payatlas.llm.columns import unique_column_name
from payatlas.llm.words import TokenisedTexts, split_words
from payatlas.workspace import checkpoint_as_table

MATCHES_TYPE = "array<struct<first_word:long, end_word:long, start:long, end:long, item_id:string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window: int = 10,
    automaton_text_bytes: int = 2**21,
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``n_hit`` and ``item_ids`` to each row of ``docs``.

    ``benchmark`` has an ``item_id`` and the columns ``text_cols``, such as a question and an
    answer. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    Matching uses n-grams of ``window`` words; a shorter field is a single n-gram. Each match is a
    contiguous span covered by one item's n-grams, given as half-open word and character ranges in
    the original ``text``. ``n_hit`` counts the words in any match; ``item_ids`` are sorted as
    strings.

    Null and empty texts on either side have no words and produce no matches, nor does an empty
    benchmark. Duplicate items count once; an item with a null id produces matches but is omitted
    from ``item_ids``. Duplicate documents are preserved. Input columns named like the four output
    columns are overwritten.

    An automaton uses about 200 times as much memory as its text. A benchmark larger than
    ``automaton_text_bytes`` is hash-partitioned into shards, with one corpus scan per shard.
    Sharding does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(utf8, text_cols))).alias("text"),
    )
    total_bytes = items.agg(F.sum(length("text") + 1)).first()[0] or 1
    n_shards = math.ceil(total_bytes / automaton_text_bytes)

    scan_col = unique_column_name(docs, "scan")
    docs = docs.withColumns({"n_words": lit(0), "matches": array().cast(MATCHES_TYPE)})
    for shard in range(n_shards):
        shard_items = items.where(pmod(xxhash64("item_id"), lit(n_shards)) == shard)
        matches = sort_array(concat("matches", f"{scan_col}.matches"))
        docs = (
            (checkpoint_as_table(docs) if shard else docs)
            .withColumn(scan_col, _build_match_column(shard_items, window))
            .withColumns({"n_words": col(f"{scan_col}.n_words"), "matches": matches})
            .drop(scan_col)
        )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return docs.withColumns(
        {"n_hit": _count_covered_words(col("matches")), "item_ids": item_ids}
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_contamination`` finds no match."""
    wrapped = docs.select("text", struct("*").alias("row"))
    scanned = find_contamination(wrapped, benchmark, **options)
    return scanned.where(size("matches") == 0).select("row.*")


def _build_match_column(items: DataFrame, window: int) -> Column:
    table = items.toArrow()
    matcher = _Matcher.of(
        table["item_id"].to_pylist(), table["text"].to_pylist(), window
    )
    matcher_broadcast = items.sparkSession.sparkContext.broadcast(vars(matcher))
    return apply_to_texts(
        lambda texts: _Matcher(**matcher_broadcast.value).scan(texts),
        f"struct<n_words:long, matches:{MATCHES_TYPE}>",
        "text",
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the match ranges, which must be sorted by start."""

    def add_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc.reach, match.end_word)
        n_new_words = max_end - greatest(acc.reach, match.first_word)
        return struct((acc.total + n_new_words).alias("total"), max_end.alias("reach"))

    return aggregate(
        matches, expr("named_struct('total', 0L, 'reach', 0L)"), add_match
    ).total


def _encode_words(words: TokenisedTexts, vocabulary: pa.Array) -> str:
    """Encode each word as two symbols from disjoint alphabets, with one code for all unknown words.

    This needs a third of the states of a character-level automaton, with a low branching factor.
    """
    word_ids = (
        pc.index_in(words.strings(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    base = math.isqrt(len(vocabulary)) + 1
    symbols = np.stack([1 + word_ids % base, 1 + base + word_ids // base], axis=1)
    return symbols.astype("<u2").tobytes().decode("utf-16-le")


@dataclass(frozen=True)
class _Matcher:
    """An Aho-Corasick automaton, with each n-gram's word count and the items that contain it."""

    automaton: ahocorasick.Automaton
    vocabulary: pa.Array
    lengths: np.ndarray
    holder_offsets: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(
        cls, item_ids: list[str | None], texts: list[bytes], window: int
    ) -> "_Matcher":
        words = split_words(texts)
        vocabulary = words.strings().unique()
        encoded = _encode_words(words, vocabulary)
        index_by_id = {
            item_id: idx for idx, item_id in enumerate(dict.fromkeys(item_ids))
        }
        items_by_pattern: dict[str, set[int]] = {}
        for item_id, first, end in zip(item_ids, words.firsts, words.firsts[1:]):
            ngram_size = min(window, end - first)
            for start in range(first, end - ngram_size + 1) if ngram_size else ():
                pattern = encoded[2 * start : 2 * (start + ngram_size)]
                items_by_pattern.setdefault(pattern, set()).add(index_by_id[item_id])

        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_idx, pattern in enumerate(items_by_pattern):
            automaton.add_word(pattern, pattern_idx)
        automaton.make_automaton()
        return cls(
            automaton,
            vocabulary,
            np.array([len(pattern) // 2 for pattern in items_by_pattern], np.int64),
            counts_to_offsets(
                np.array([len(items) for items in items_by_pattern.values()], np.int64)
            ),
            np.array(
                [idx for items in items_by_pattern.values() for idx in items], np.int64
            ),
            pa.array(list(index_by_id), pa.string()),
        )

    def scan(self, texts: list[bytes]) -> pa.StructArray:
        words = split_words(texts)
        text_idx, item_idx, first, end = _merge_overlapping_ranges(
            *self._occurrences(words)
        )
        word_offsets = words.firsts[text_idx]
        matches = struct_array(
            first_word=first,
            end_word=end,
            start=words.characters_before(words.starts[word_offsets + first], text_idx),
            end=words.characters_before(words.ends[word_offsets + end - 1], text_idx),
            item_id=self.item_ids.take(item_idx),
        )
        match_counts = np.bincount(text_idx, minlength=len(texts))
        return struct_array(
            n_words=words.counts, matches=list_array(matches, match_counts)
        )

    def _occurrences(self, words: TokenisedTexts) -> tuple[np.ndarray, ...]:
        """Return the text index, item index, first word and end word of every n-gram occurrence."""
        encoded = _encode_words(words, self.vocabulary)
        text_offsets = (2 * words.firsts).tolist()
        hits = (
            (text_idx, last_pos // 2 + 1, pattern_idx)
            for text_idx in range(len(text_offsets) - 1 if len(self.automaton) else 0)
            for last_pos, pattern_idx in self.automaton.iter(
                encoded[text_offsets[text_idx] : text_offsets[text_idx + 1]]
            )
        )
        text_idx, end, pattern_idx = np.fromiter(hits, np.dtype((np.int64, 3))).T
        n_items = (
            self.holder_offsets[pattern_idx + 1] - self.holder_offsets[pattern_idx]
        )
        item_idx = self.holders[
            concat_ranges(self.holder_offsets[pattern_idx], n_items)
        ]
        return (
            text_idx.repeat(n_items),
            item_idx,
            (end - self.lengths[pattern_idx]).repeat(n_items),
            end.repeat(n_items),
        )


def _merge_overlapping_ranges(
    text_idx: np.ndarray, item_idx: np.ndarray, first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each (text, item) group."""
    order = np.lexsort((first, item_idx, text_idx))
    text_idx = text_idx[order]
    item_idx = item_idx[order]
    first = first[order]
    end = end[order]
    group_ids = np.cumsum(
        (np.diff(text_idx, prepend=-1) != 0) | (np.diff(item_idx, prepend=-1) != 0)
    )
    group_offsets = group_ids * (end.max(initial=0) + 1)
    prev_max_end = np.maximum.accumulate(np.append(0, end + group_offsets))[:-1]
    start_idx = np.flatnonzero(first + group_offsets > prev_max_end)
    return (
        text_idx[start_idx],
        item_idx[start_idx],
        first[start_idx],
        np.maximum.reduceat(end, start_idx),
    )
