"""Test the pigeonhole partition filter and Jaccard join against an all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from payatlas.llm import tiles
from payatlas.llm.jaccard import drop_near_duplicates, jaccard_join
from payatlas.llm.pigeonhole import PigeonholePartitioning, allocate_probes
from payatlas.llm.shingles import compute_exact_overlaps, build_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    apply_random_edits,
    random_text,
    shingles,
    with_conflicting_columns,
)


def make_adversarial_corpus(seed):
    """Generate edit chains across bands, a dense cluster, boilerplate and tiny-vocabulary texts."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    for length in (1, 4, 9, 12, 18, 35, 67, 70, 131, 260, 520):
        texts.append(random_text(rng, length))
        for _ in range(9):
            texts.append(apply_random_edits(rng, texts[-1], 1 + length // 60))
        texts += [
            f"{texts[-1]} {random_text(rng, extra)}"
            for extra in (1, length // 9, length // 4)
        ]
    base_text = random_text(rng, 90)
    boilerplate = random_text(rng, 60)
    texts += [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(120)]
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(25))}" for _ in range(80)]
    texts += [random_text(rng, rng.randrange(1, 30), vocabulary=3) for _ in range(80)]
    texts += [base_text.upper(), base_text.replace(" ", "\n\t")] * 10
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_join_matches_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr("payatlas.llm.tiles.PART_BYTES", 50_000)
    rows = make_adversarial_corpus(size)
    joined_df = jaccard_join(documents(spark, rows), size, percent / 100)
    assert sorted(map(tuple, joined_df.collect())) == brute_force_components(
        rows, size, percent
    )


def test_components_are_unchanged_without_link_counts(spark, monkeypatch):
    monkeypatch.setattr("payatlas.llm.tiles.PART_BYTES", 12_000)
    monkeypatch.setattr("payatlas.llm.tiles.FEW_PARTS", 2)
    rows = make_adversarial_corpus(7)
    joined_df = jaccard_join(documents(spark, rows), 3, 0.9, count_links=False)
    expected = [row[:3] for row in brute_force_components(rows, 3, 90)]
    assert sorted(map(tuple, joined_df.collect())) == expected


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(8)
    base_text = random_text(rng, 200)
    rows = [
        (i, f"{apply_random_edits(rng, base_text, 1)} copy{i}") for i in range(1_500)
    ]
    monkeypatch.setattr("payatlas.llm.tiles.PART_BYTES", 75_000)
    verified_counts = []
    original_verify = tiles._verify

    def verify_and_count(*args):
        verified_counts.append(original_verify(*args).count())
        return original_verify(*args)

    monkeypatch.setattr(tiles, "_verify", verify_and_count)
    assert [
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ] == [0]
    # With 60 parts, an all-pairs comparison would replicate each text to 60 tiles.
    assert sum(verified_counts) < 6 * len(rows)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    rng = random.Random(3)
    base_text = random_text(rng, 11)
    other_text = random_text(rng, 10)
    long_text = random_text(rng, 60_000)
    rows = [
        *[
            (1, base_text),
            (2, f"{base_text} nine-of-ten"),
            (3, other_text),
            (4, f"{other_text} eight-of-nine"),
        ],
        *[
            (5, long_text),
            (6, apply_random_edits(rng, long_text, 300)),
            (7, "twice"),
            (7, "twice"),
            (7, "same id"),
        ],
        *[(None, base_text), (None, "no id"), (8, None), (8, None), (9, "")],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "node", "set_key", "text_hash", "first"
    )
    result = Counter(map(tuple, jaccard_join(docs_df, 3, 0.9).collect()))
    assert result == Counter(brute_force_components(rows, 3, 90))
    assert (2, 10, 1, 2) in result and (4, 9, 4, 0) in result


def test_deduplication_keeps_one_unmodified_row_per_component(spark, as_if_large):
    text = random_text(random.Random(4), 80)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (6, "alone"),
    ]
    rows += [(None, "no id"), (None, "no id"), (7, None), (8, None), (9, "")]
    docs_df = with_conflicting_columns(documents(spark, rows), "row", "count", "leads")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (3, f"{text} more"),
        (6, "alone"),
        (None, "no id"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_exact_overlaps_match_reference_shingle_sets():
    texts = [text for _, text in make_adversarial_corpus(5)[:60] if shingles(text, 5)]
    left = np.arange(25)
    right = np.arange(25, len(texts))
    intersection, union = compute_exact_overlaps(
        [text.encode() for text in texts], 5, left, right
    )
    shingle_sets = [shingles(text, 5) for text in texts]
    assert intersection.tolist() == [
        [len(shingle_sets[a] & shingle_sets[b]) for b in right] for a in left
    ]
    assert union.tolist() == [
        [len(shingle_sets[a] | shingle_sets[b]) for b in right] for a in left
    ]


def test_deletion_signatures_match_set_missing_one_token():
    partitioning = PigeonholePartitioning(Fraction(4, 5))
    words = [f"w{i}" for i in range(50)]
    larger, smaller = (
        build_shingle_sets([" ".join(tokens).encode()], 1)
        for tokens in (words, words[1:])
    )
    larger_hashes = set(partitioning.signatures(larger).hashes)
    (changed_hash,) = set(partitioning.signatures(smaller).hashes) - larger_hashes
    assert changed_hash in partitioning.signatures(larger, deletions=True).hashes


def test_probe_allocation_is_optimal_for_increasing_marginal_costs():
    rng = np.random.default_rng(6)
    for n_probes in range(1, 11):
        first_costs = rng.integers(0, 9, 5)
        second_costs = first_costs + rng.integers(0, 9, 5)
        total_costs = np.stack(
            [0 * first_costs, first_costs, first_costs + second_costs]
        )
        plans = [
            plan
            for plan in itertools.product(range(3), repeat=5)
            if sum(plan) == n_probes
        ]
        allocation = allocate_probes(first_costs, second_costs, n_probes)
        assert allocation.sum() == n_probes
        assert total_costs[allocation, range(5)].sum() == min(
            total_costs[plan, range(5)].sum() for plan in plans
        )


def test_probe_allocation_skips_long_posting_lists_by_probing_others_twice():
    assert allocate_probes(
        np.array([900, 0, 800, 1]), np.array([0, 0, 0, 2]), 4
    ).tolist() == [0, 2, 0, 2]
