"""Exact cosine nearest-neighbour search, as a block matrix join on int8-quantised vectors.

The queries and corpus are partitioned into bounded-size blocks, and each task compares one pair of
blocks. Multiplying int8 tiles estimates every cosine with a guaranteed error bound. Only pairs
whose upper bound could reach a query's top k are rescored in double precision and pushed to that
query's heap. True neighbours are never pruned, so recall is 1.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, row_number, size

from payatlas.operators.joins import join_evenly, materialize_lookup

_TILE_QUERIES, _TILE_ROWS = 256, 4096
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Allows for float32 rounding error when scaling the products and computing the bounds.
_ROUNDING_TOLERANCE = 1e-5


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as int8 ``codes`` times ``scales``, with their L2 ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, block_size: int = 2**20
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    cosine similarity of the original vectors, with ties broken by the smaller id. A query never
    matches its own id, and gets fewer than ``k`` rows if there are too few candidates. Only vectors
    of the same dimension are compared. Rows with a null id are dropped, as are vectors that are
    null, all zero or contain a null or non-finite value. Duplicate ids keep their smallest vector.

    A block holds about ``block_size`` vector components and is replicated once per block of the
    other input, so set it as high as task memory allows, at about 30 bytes per component.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _prepare_vectors(queries)
    corpus = _prepare_vectors(corpus)

    def count_blocks(vectors: DataFrame, axis: str) -> DataFrame:
        n_blocks = ceil(F.sum(col("dimension") + k) / block_size)
        return vectors.groupBy("dimension").agg(n_blocks.alias(f"n_{axis}"))

    grid = materialize_lookup(
        count_blocks(queries, "across").join(count_blocks(corpus, "down"), "dimension")
    )

    def assign_blocks(
        vectors: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        return (
            join_evenly(vectors, grid, ["dimension"])
            .selectExpr(
                "vec_id",
                "embedding",
                "dimension",
                f"pmod(xxhash64(vec_id), n_{hash_axis}) AS {hash_axis}",
                f"explode(sequence(0, n_{replicate_axis} - 1)) AS {replicate_axis}",
            )
            .toDF("vec_id", "embedding", "dimension", hash_axis, replicate_axis)
            .groupBy("dimension", "across", "down")
        )

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_block(query_block, corpus_block, k)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        assign_blocks(queries, "across", "down")
        .cogroup(assign_blocks(corpus, "down", "across"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """L2-normalise each vector and quantise it to 255 levels."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales, axis=1)
    return QuantisedVectors(
        codes, scales[:, 0].astype(np.float32), errors.astype(np.float32)
    )


def cosine_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the cosine similarity of every pair.

    If two unit vectors have quantisation errors ``e`` and ``f``, their dot product changes by at
    most ``e + f + e f``.
    """
    # Float matmul is much faster than integer matmul, and exact while the sums fit the mantissa.
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    estimates = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    estimates *= np.outer(left.scales, right.scales)
    error_bounds = np.outer(1 + left.errors, 1 + right.errors) - (
        1 - _ROUNDING_TOLERANCE
    )
    return estimates - error_bounds, estimates + error_bounds


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return (
        vectors.where(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimension", size("embedding"))
    )


def _block_to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, vectors and norms. Power-of-two scaling avoids overflow and preserves cosines."""
    values = block["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(block), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return block["vec_id"].to_numpy(), vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _search_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    tiles = [
        _block_to_matrix(corpus[i : i + _TILE_ROWS])
        for i in range(0, len(corpus), _TILE_ROWS)
    ]
    quantised_tiles = [quantise(vectors) for _, vectors, _ in tiles]
    batches = []
    for start in range(0, len(queries), _TILE_QUERIES):
        query_ids, query_vectors, query_norms = _block_to_matrix(
            queries[start : start + _TILE_QUERIES]
        )
        quantised_queries, heaps = quantise(query_vectors), [[] for _ in query_ids]
        for (ids, vectors, norms), tile in zip(tiles, quantised_tiles):
            is_candidate = _prune_candidates(
                *cosine_bounds(quantised_queries, tile),
                query_ids[:, None] == ids,
                heaps,
                k,
            )
            for query in np.flatnonzero(is_candidate.any(axis=1)):
                rows = np.flatnonzero(is_candidate[query])
                dot_products = (vectors[rows] * query_vectors[query]).sum(axis=1)
                _update_top_k_heap(
                    heaps[query],
                    dot_products / (norms[rows] * query_norms[query]),
                    ids[rows],
                    k,
                )
        entries = [
            {"query_id": query_id, "vec_id": -negated_id, "score": score}
            for query_id, heap in zip(query_ids.tolist(), heaps)
            for score, negated_id in heap
        ]
        batches.append(pa.RecordBatch.from_pylist(entries, _RESULT_SCHEMA))
    return pa.Table.from_batches(batches, _RESULT_SCHEMA)


def _prune_candidates(
    lower: np.ndarray,
    upper: np.ndarray,
    is_self_match: np.ndarray,
    heaps: list[list],
    k: int,
) -> np.ndarray:
    """Return a mask of pairs that may reach the top ``k``, given the heaps or the tile's bounds."""
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if lower.shape[1] > k and np.isinf(thresholds).any():
        lower[is_self_match] = -np.inf
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    return (upper >= thresholds[:, None]) & ~is_self_match


def _update_top_k_heap(
    heap: list[tuple[float, int]], scores: np.ndarray, ids: np.ndarray, k: int
) -> None:
    """Push candidates onto a min-heap that retains the ``k`` highest scores."""
    top_k = np.lexsort((ids, -scores))[:k]
    for score, vec_id in zip(scores[top_k].tolist(), ids[top_k].tolist()):
        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))
