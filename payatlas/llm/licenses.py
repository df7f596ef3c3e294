"""Detect license text in documents using n-gram matching and diagonal voting.

The corpus's word n-grams are joined to those of the templates. Each match votes for its diagonal,
the word offset at which the template would start. Insertions and deletions shift later votes to a
nearby diagonal, so nearby diagonals are merged. Candidate spans with enough votes are then
verified against the document's words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    lag,
    lit,
    posexplode,
    when,
    xxhash64,
)

from payatlas.literals import create_literal_df
from payatlas.llm.arrays import list_array, concat_ranges, struct_array
from payatlas.llm.batches import apply_to_texts, flat_map_texts
from payatlas.llm.columns import unique_column_name
from payatlas.llm.license_templates import NOTICES, PHRASES
from payatlas.llm.words import TokenisedTexts, rolling_hashes, split_words
from payatlas.operators.joins import join_evenly, join_lookup

_FINDINGS_TYPE = (
    "array<struct<first_word:long, end_word:long, start:long, end:long, template:long, "
    "label:string, score:double>>"
)


class _Template(NamedTuple):
    label: str
    words: list[bytes]
    exact: bool


class _Finding(NamedTuple):
    first: int
    end: int
    template: int
    score: float


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    ngram_size: int = 4,
    max_drift: int = 8,
    min_vote_share: float = 0.25,
    min_score: float = 0.75,
) -> DataFrame:
    """Add ``n_words`` and the license ``findings`` in each row's ``text``, sorted by position.

    Templates are ``(label, text)`` pairs, indexed from 0 with phrases first. Matching ignores ASCII
    case and punctuation. Every exact occurrence of a phrase is reported with score 1. A notice
    matches if at least ``min_vote_share`` of its n-grams lie on diagonals at most ``max_drift``
    apart and the span scores at least ``min_score``. The score is twice the length of the longest
    common subsequence divided by the combined word count of the span and the notice. When notices
    overlap, the highest-scoring one is kept. Each finding has half-open word and character ranges,
    a ``template`` index, a ``label`` and a ``score``.

    Null and empty texts have no words and no findings. All rows are preserved, including duplicates
    and rows with a null ``doc_id``. Existing ``n_words`` and ``findings`` columns are overwritten.
    """
    templates = [
        _Template(
            label, split_words([template_text.encode()]).strings().to_pylist(), exact
        )
        for exact, group in ((True, phrases), (False, notices))
        for label, template_text in group
    ]
    if not templates or not all(template.words for template in templates):
        raise ValueError("There must be templates, and each needs a word")

    row_key = xxhash64("doc_id", "text")
    matches = _match_template_ngrams(
        docs.select(row_key.alias("row"), "text"), templates, ngram_size
    )
    key_col, spans_col, result_col = (
        unique_column_name(docs, prefix) for prefix in ("row", "spans", "result")
    )
    candidates = _spans(matches, max_drift, min_vote_share).toDF(key_col, spans_col)
    verified = apply_to_texts(
        lambda texts, spans: _verify(texts, spans.to_pylist(), templates, min_score),
        f"struct<n_words:long, findings:{_FINDINGS_TYPE}>",
        "text",
        spans_col,
    )
    return (
        join_evenly(docs.withColumn(key_col, row_key), candidates, [key_col], "left")
        .withColumn(result_col, verified)
        .withColumns({name: col(result_col)[name] for name in ("n_words", "findings")})
        .drop(key_col, spans_col, result_col)
    )


def lcs_length(words: Sequence[bytes], template: Sequence[bytes]) -> int:
    """Return the longest common subsequence length (bit-parallel, one bit per template word)."""
    position_masks: dict[bytes, int] = {}
    for position, word in enumerate(template):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(template)) - 1
    for word in words:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(template) - unmatched.bit_count()


def _match_template_ngrams(
    docs: DataFrame, templates: Sequence[_Template], ngram_size: int
) -> DataFrame:
    """Return every n-gram shared by a text and a template, with its position in each.

    Templates shorter than ``ngram_size`` share one smaller size, so at most two sizes are used.
    """
    min_length = min(len(template.words) for template in templates)
    sizes = [
        ngram_size if len(t.words) >= ngram_size else min_length for t in templates
    ]
    distinct_sizes = sorted(set(sizes))

    def hash_ngrams(texts: list[bytes], row_keys: pa.Array) -> dict:
        words = split_words(texts)
        word_hashes, ngram_lists = words.hashes(), []
        for size in distinct_sizes:
            counts = np.maximum(words.counts - size + 1, 0)
            ngram_hashes = rolling_hashes(word_hashes, size)[
                concat_ranges(words.firsts[:-1], counts)
            ]
            ngram_lists.append(list_array(ngram_hashes.view(np.int64), counts))
        return {
            "row": pa.concat_arrays([row_keys] * len(ngram_lists)),
            "grams": pa.concat_arrays(ngram_lists),
        }

    doc_ngrams = flat_map_texts(docs, hash_ngrams, "row long, grams array<long>", "row")
    positions = doc_ngrams.select("row", posexplode("grams").alias("position", "gram"))
    return join_lookup(
        positions, _build_template_ngrams(docs.sparkSession, templates, sizes), ["gram"]
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[_Template], sizes: Sequence[int]
) -> DataFrame:
    rows = []
    for template_idx, (template, size) in enumerate(zip(templates, sizes)):
        word_hashes = split_words([b" ".join(template.words)]).hashes()
        ngrams = rolling_hashes(word_hashes, size).view(np.int64).tolist()
        rows += [
            (g, template_idx, pos, size, len(ngrams), template.exact)
            for pos, g in enumerate(ngrams)
        ]
    schema = "gram long, template int, place int, size int, n_grams int, exact boolean"
    return create_literal_df(spark, rows, schema)


def _spans(matches: DataFrame, max_drift: int, min_vote_share: float) -> DataFrame:
    """Collect spans whose merged diagonals have enough distinct votes, omitting rows with none."""
    group_keys = ["row", "template", "n_grams", "exact"]
    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(diagonal_window)
    min_votes = col("n_grams") * when(col("exact"), 1).otherwise(min_vote_share)
    return (
        matches.groupBy(*group_keys, expr("position - place AS diagonal"))
        .agg(
            collect_set("place").alias("places"),
            F.min("position").alias("first"),
            expr("max(position + size) AS end"),
        )
        .repartition("row")
        .withColumn("opens", col("exact") | coalesce(drift > max_drift, lit(True)))
        .withColumn("band", count_if("opens").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(
            F.size(array_distinct(flatten(collect_set("places")))).alias("votes"),
            F.min("first").alias("first"),
            F.max("end").alias("end"),
        )
        .where(col("votes") >= min_votes)
        .groupBy("row")
        .agg(collect_list(array("first", "end", "template")))
    )


def _verify(
    texts: list[bytes],
    spans: list[list | None],
    templates: Sequence[_Template],
    min_score: float,
) -> pa.StructArray:
    words = split_words(texts)
    finding_rows = [
        (text_idx, *finding)
        for text_idx, text_spans in enumerate(spans)
        for finding in (
            _verify_candidates(words, text_idx, text_spans, templates, min_score)
            if text_spans
            else ()
        )
    ]
    columns = np.array(finding_rows).reshape(-1, 5).T
    text_idx, first, end, template_idx = columns[:4].astype(np.int64)
    findings = struct_array(
        first_word=first,
        end_word=end,
        start=words.characters_before(
            words.starts[words.firsts[text_idx] + first], text_idx
        ),
        end=words.characters_before(
            words.ends[words.firsts[text_idx] + end - 1], text_idx
        ),
        template=template_idx,
        label=pa.array([templates[i].label for i in template_idx], pa.string()),
        score=columns[4],
    )
    finding_counts = np.bincount(text_idx, minlength=len(texts))
    return struct_array(
        n_words=words.counts, findings=list_array(findings, finding_counts)
    )


def _verify_candidates(
    words: TokenisedTexts,
    text_idx: int,
    spans: list,
    templates: Sequence[_Template],
    min_score: float,
) -> list[_Finding]:
    text_start, text_end = words.firsts[text_idx : text_idx + 2]
    phrases, scored_notices, notices = [], [], []
    for first, end, template_idx in spans:
        template = templates[template_idx]
        span = (
            words.between(text_start + first, text_start + end)
            if text_start + end <= text_end
            else []
        )
        if not template.exact:
            score = 2 * lcs_length(span, template.words)
            scored_notices.append(
                _Finding(
                    first, end, template_idx, score / (len(span) + len(template.words))
                )
            )
        elif span == template.words:
            phrases.append(_Finding(first, end, template_idx, 1.0))

    covered = np.zeros(text_end - text_start, bool)
    for finding in sorted(
        scored_notices, key=lambda finding: (-finding.score, finding)
    ):
        if (
            finding.score >= min_score
            and not covered[finding.first : finding.end].any()
        ):
            covered[finding.first : finding.end] = True
            notices.append(finding)
    return sorted(phrases + notices)
