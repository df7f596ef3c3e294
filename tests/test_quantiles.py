import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payatlas.literals import create_literal_df
from payatlas.operators.joins import BROADCAST_LIMIT_SETTING
from payatlas.operators.outliers import iqr_fences, iqr_trim
from payatlas.operators.quantiles import exact_quantiles, with_running_totals
from payatlas.operators.repeated_trim import iterative_iqr_trim
from payatlas.plans.cleaning import apply_selection
from payatlas.plans.inputs import read_salaries
from payatlas.quality.queries import trim_until_stable
from tests.support import collect_sorted_tuples

QUANTILES = {"least": 0, "p10": 0.1, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1}


def table(spark, rows):
    return create_literal_df(spark, rows, "g string, v bigint")


def group_values(rows):
    groups = defaultdict(list)
    for group, value in rows:
        groups[group] += [] if value is None else [value]
    return groups


def make_skewed_rows():
    rng = random.Random(1)
    rows = [("hot", int(rng.lognormvariate(11, 1))) for _ in range(3000)]
    rows += [("ties", rng.choice([5, 5, 5, 90_000])) for _ in range(200)]
    rows += [(None, rng.randrange(-(2**62), 2**62)) for _ in range(100)]
    return [*rows, ("ties", None), ("nulls", None), ("one", -3)]


def assert_quantiles_match_numpy(result, rows):
    actual = {row.g: row for row in result.collect()}
    assert actual.keys() == group_values(rows).keys()
    for group, values in group_values(rows).items():
        expected = [None] * len(QUANTILES)
        if values:
            expected = pytest.approx(
                np.quantile(values, list(QUANTILES.values())), rel=1e-12
            )
        assert (actual[group].n, list(actual[group][2:])) == (len(values), expected)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.none() | st.integers(-300, 300) | st.integers(-(10**10), 10**10),
        )
    )
)
def test_quantiles_of_arbitrary_rows(spark, rows):
    assert_quantiles_match_numpy(
        exact_quantiles(table(spark, rows), ["g"], "v", QUANTILES), rows
    )


def test_quantiles_without_broadcasts(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("payatlas.operators.joins.HOT_KEY_COUNT", 2)
    rows = make_skewed_rows()
    assert_quantiles_match_numpy(
        exact_quantiles(table(spark, rows), ["g"], "v", QUANTILES), rows
    )


def test_frequency_weights_are_equivalent_to_duplicate_rows(spark):
    rows = make_skewed_rows()
    counts = [(*row, n) for row, n in Counter(rows).items()]
    weighted = create_literal_df(spark, counts, "g string, v bigint, n bigint")
    assert_quantiles_match_numpy(
        exact_quantiles(weighted, ["g"], "v", QUANTILES, "n"), rows
    )


def test_running_totals(spark):
    groups = {
        group: np.array(values)
        for group, values in group_values(make_skewed_rows()).items()
    }
    counts = [
        (g, v, n) for g, values in groups.items() for v, n in Counter(values).items()
    ]
    weighted = create_literal_df(spark, counts, "g string, v bigint, n bigint")
    result = with_running_totals(weighted, ["g"], "v", ["n"]).collect()
    assert len(result) == len(counts)
    for row in result:
        assert (row.n_at_most, row.n_total) == (
            (groups[row.g] <= row.v).sum(),
            len(groups[row.g]),
        )


def test_iqr_fences_use_interpolated_quartiles(spark):
    fences = iqr_fences(table(spark, [("a", v) for v in (1, 2, 3, 10)]), ["g"], "v")
    assert collect_sorted_tuples(fences) == [("a", 4, 1.75, 4.75, -2.75, 9.25, True)]


def test_iqr_trim_keeps_boundary_values_and_small_groups(spark):
    expected = [("edge", v) for v in (10, 11, 12, 13, 16)] + [("flat", 5)] * 4
    expected += [("small", None), ("small", 1), ("small", 10**9)]
    rows = [*expected, ("flat", 6), ("edge", None)]
    assert collect_sorted_tuples(iqr_trim(table(spark, rows), ["g"], "v")) == expected


def brute_force_trimmed_stats(values):
    sizes = [len(values)]
    while len(values) >= 3:
        q1, q3 = np.quantile(values, [0.25, 0.75])
        values = [
            v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)
        ]
        if len(values) == sizes[-1]:
            break
        sizes.append(len(values))
    counts = sizes[0], sizes[:2][-1], sizes[-1], len(sizes) - 1
    return pytest.approx(
        (*counts, min(values), max(values), sum(values) / len(values)), rel=1e-12
    )


def assert_trimmed_stats_match_brute_force(result, rows):
    expected = {
        g: brute_force_trimmed_stats(values)
        for g, values in group_values(rows).items()
        if values
    }
    assert {row[0]: row[1:] for row in result.collect()} == expected


@pytest.mark.parametrize("broadcast_limit", [2**25, 0])
def test_iterative_iqr_trim_with_and_without_broadcasts(
    spark, settings, broadcast_limit
):
    settings(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rows = make_skewed_rows()
    result = iterative_iqr_trim(table(spark, rows), ["g"], "v")
    assert_trimmed_stats_match_brute_force(result, rows)


def test_trim_until_stable_on_sample_tables(spark, small_dir):
    df = apply_selection(read_salaries(spark, small_dir)).select(
        "country", "salary_in_usd"
    )
    assert_trimmed_stats_match_brute_force(
        trim_until_stable(spark, small_dir), df.collect()
    )
