"""Substring and fuzzy text matching using equi-joins instead of all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    length,
    substring,
)

from payatlas.functions.text import character_ngrams
from payatlas.operators.joins import join_lookup
from payatlas.workspace import checkpoint_with_metrics

# Keywords are indexed by a prefix of up to this many code points.
_NGRAM_LENGTH = 4
# Long texts are hashed in chunks of this many code points to avoid quadratic cost.
_CHUNK_LENGTH = 128


def join_on_substring(
    texts: DataFrame, text_col: str, keywords: DataFrame, keyword_col: str
) -> DataFrame:
    """Join each text to every non-empty keyword that it contains.

    Candidates are found by joining the text's n-grams to the keyword's prefix, then verified with
    a full substring check.
    """
    keyword_index, prefix_counts = checkpoint_with_metrics(
        keywords.where(length(keyword_col) > 0).withColumn(
            "_gram", substring(keyword_col, 1, _NGRAM_LENGTH)
        ),
        **{
            f"n{size}": count_if(length("_gram") == size)
            for size in range(1, _NGRAM_LENGTH + 1)
        },
    )
    sizes = [
        size for size in range(1, _NGRAM_LENGTH + 1) if prefix_counts[f"n{size}"]
    ] or [_NGRAM_LENGTH]
    ngrams = concat(*(character_ngrams(col(text_col), size) for size in sizes))
    candidates = join_lookup(
        texts.withColumn("_gram", explode(ngrams)), keyword_index, ["_gram"]
    )
    return candidates.where(col(text_col).contains(col(keyword_col))).drop("_gram")


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct ``(id, text)`` rows at edit distance 1.

    Two texts are one edit apart if deleting a code point from one gives the other, or if deleting
    the same position from both gives the same string. Texts that share such a deletion variant are
    linked to one representative, which gives the same connected components as emitting all pairs.
    Variants are blocked by hash first; only those whose hash is shared with another text are
    materialized and compared.
    """
    hash_window = Window.partitionBy("variant_hash")
    candidates = (
        _deletion_variant_hashes(texts)
        .withColumn(
            "has_company", F.min("id").over(hash_window) < F.max("id").over(hash_window)
        )
        .where("has_company")
    )
    variants = candidates.join(texts, "id").selectExpr(
        "id",
        "position",
        "IF(position = 0, text, overlay(text, '', position, 1)) AS variant",
    )
    full_text_id = expr("min(IF(position = 0, id, NULL))").over(
        Window.partitionBy("variant")
    )
    same_deletion_id = F.min("id").over(Window.partitionBy("variant", "position"))
    edges = variants.select("id", coalesce(full_text_id, same_deletion_id)).toDF(
        "a", "b"
    )
    return edges.where("a <> b")


def _deletion_variant_hashes(texts: DataFrame) -> DataFrame:
    """Hash each text with the code point at ``position`` deleted; position 0 means no deletion.

    Each hash combines the chunk containing the deletion with the text before and after that chunk.
    The unmodified text is hashed once per chunk, so it can match a deletion at any position.
    """
    chunks = texts.selectExpr(
        "id", "text", f"explode(sequence(0, length(text), {_CHUNK_LENGTH})) AS start"
    ).selectExpr(
        "id",
        "start",
        "xxhash64(left(text, start)) AS head",
        f"substr(text, start + 1, {_CHUNK_LENGTH} + 1) AS chunk",
        f"xxhash64(substr(text, start + {_CHUNK_LENGTH} + 1)) AS intact_tail",
        f"xxhash64(substr(text, start + {_CHUNK_LENGTH} + 2)) AS shifted_tail",
    )
    offsets = chunks.selectExpr(
        "*", f"explode(sequence(0, least(length(chunk), {_CHUNK_LENGTH}))) AS at"
    )
    return offsets.selectExpr(
        "id",
        "IF(at = 0, 0, start + at) AS position",
        f"IF(at = 0, xxhash64(head, left(chunk, {_CHUNK_LENGTH}), intact_tail),"
        " xxhash64(head, overlay(chunk, '', at, 1), shifted_tail)) AS variant_hash",
    )
