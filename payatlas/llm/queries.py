"""Predefined corpus jobs. Each applies one operator to a full table and summarises its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from payatlas.llm.batches import utf8
from payatlas.llm.decontamination import find_contamination
from payatlas.llm.inputs import is_held_out, read_corpus_table, read_training_labels
from payatlas.llm.jaccard import jaccard_join
from payatlas.llm.license_templates import BASE_PHRASES
from payatlas.llm.licenses import scan_licenses
from payatlas.llm.neighbours import nearest_neighbours
from payatlas.llm.packing import pack_documents, unpack_pieces
from payatlas.llm.reputation import fit_reputation, classify_urls, label_by_content
from payatlas.llm.sharding import shard_documents
from payatlas.llm.toxicity import score_toxicity, train_toxicity

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def byte_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of nearly equal byte size."""
    return shard_documents(read_corpus_table(spark, sf_dir, "documents"), 8).select(
        "doc_id",
        "size",
        crc32(utf8("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and Jaccard similarity >= 0.9."""
    return jaccard_join(
        read_corpus_table(spark, sf_dir, "documents"), 3, 0.9, count_links=False
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    return find_contamination(
        docs_df, read_corpus_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    sequences_df = pack_documents(read_corpus_table(spark, sf_dir, "documents"))
    return unpack_pieces(sequences_df).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    return score_toxicity(
        docs_df, train_toxicity(docs_df, read_training_labels(spark, sf_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("offending").alias("n_offending_sentences"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the positions of the four base phrases."""

    def join_distinct_labels(findings_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{findings_col}.label")), ",")

    scanned_df = scan_licenses(read_corpus_table(spark, sf_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding.template < len(BASE_PHRASES)
    )
    return scanned_df.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        join_distinct_labels("base").alias("base_labels"),
        join_distinct_labels("findings").alias("labels"),
        coalesce(array_max("findings.score"), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to host reputation."""
    pages_df = read_corpus_table(spark, sf_dir, "pages")
    return classify_urls(
        pages_df, fit_reputation(label_by_content(pages_df)), URL_RULES
    ).select("page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with an id divisible by 50."""
    vectors_df = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors_df.where(col("vec_id") % 50 == 0), vectors_df, 5)
