"""Test the block matrix k-nearest-neighbour join against brute force."""

import math

import numpy as np
import pytest

from payatlas.literals import create_literal_df
from payatlas.llm.neighbours import cosine_bounds, nearest_neighbours, quantise
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_tuples


def make_embeddings_df(spark, rows, element_type="float"):
    return create_literal_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_knn(ids, vectors, query_ids, k):
    vectors = np.asarray(vectors, np.float64)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    expected = []
    for query_id in query_ids:
        query_index = ids.index(query_id)
        scores = (vectors * vectors[query_index]).sum(axis=1) / (
            norms * norms[query_index]
        )
        top_k = sorted((-score, i) for i, score in zip(ids, scores) if i != query_id)[
            :k
        ]
        expected += [
            (query_id, rank, i, pytest.approx(-score, abs=1e-14))
            for rank, (score, i) in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize("block_values", [2**20, 2**13])
def test_recall_is_perfect_despite_quantisation_collisions(spark, block_values):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5_000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::15] = vectors[1] + rng.normal(scale=1e-3, size=vectors[1::15].shape)
    corpus_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        corpus_df.where("vec_id % 17 = 0"), corpus_df, 5, block_values
    )
    assert collect_sorted_tuples(neighbours_df) == brute_force_knn(
        list(range(5_000)), vectors, range(0, 5_000, 17), 5
    )


@pytest.mark.parametrize("dimension", [1, 64, 2_000])
def test_cosine_bounds_are_valid_and_tight(dimension):
    vectors = np.random.default_rng(2).normal(size=(200, dimension))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = quantise(vectors)
    lower, upper = cosine_bounds(quantised, quantised)
    assert quantised.codes.dtype == np.int8
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()
    assert (upper - lower).max() < 0.06


def test_handles_edge_case_vectors_ties_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1e300]), (3, [0.0, 1e-300]), (3, [0.0, 1e-300])]
    rows += [
        (4, [-2.0, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    corpus_df = with_conflicting_columns(
        make_embeddings_df(spark, rows, "double"), "dimension", "score", "across"
    )
    neighbours_df = nearest_neighbours(
        corpus_df.where("vec_id IS NULL OR vec_id NOT IN (2, 4)"), corpus_df, 5
    )
    assert collect_sorted_tuples(neighbours_df) == [
        *[(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)],
        *[(3, 1, 2, 1.0), (3, 2, 1, 0.0), (3, 3, 4, 0.0)],
    ]


def test_handles_empty_input_and_no_candidates(spark):
    single_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert nearest_neighbours(single_df, single_df, 5).collect() == []
    assert nearest_neighbours(empty_df, empty_df, 5).collect() == []
