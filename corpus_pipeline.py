"""Preprocess raw documents into packed training sequences.

The pipeline filters toxic documents, removes near-duplicates, drops documents that overlap with a
benchmark and packs the rest. The first three stages only filter rows and preserve the schema.
Null and empty texts pass all three and are packed as a single EOS token. Duplicate rows containing
at least one word are deduplicated, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payatlas.llm.decontamination import drop_contaminated
from payatlas.llm.inputs import read_corpus_table, read_training_labels
from payatlas.llm.jaccard import drop_near_duplicates
from payatlas.llm.packing import pack_documents, unpack_pieces
from payatlas.llm.toxicity import drop_toxic, train_toxicity
from payatlas.session import build_session
from payatlas.workspace import checkpoint_as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, train_toxicity(training_docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a 2048-token sequence."""
    return unpack_pieces(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args(argv)
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
