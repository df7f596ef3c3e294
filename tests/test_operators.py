import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, expr

from payatlas.literals import create_literal_df
from payatlas.operators import joins
from payatlas.operators.bursts import find_bursts
from payatlas.operators.joins import join_lookup, materialize_lookup
from payatlas.operators.ordering import last_per_key, with_row_number, page, top_k
from payatlas.operators.rows import exclude_matching, exclude_values, search_rows
from payatlas.operators.sieves import bloom_filter_join
from payatlas.operators.summaries import histogram, with_bin_width, with_share
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(("limit", "hot_rows"), [(10**6, 1), (500, 1), (500, 1000)])
def test_lookup_join_is_null_safe_at_any_size(
    spark, settings, monkeypatch, how, limit, hot_rows
):
    settings(joins.BROADCAST_LIMIT_SETTING, limit)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(joins, "HOT_KEY_COUNT", 3)
    keys = [7] * 40 + [None] * 20 + [99] * 10 + list(range(40))
    df = create_literal_df(spark, enumerate(keys), "id int, k int")
    lookup = create_literal_df(
        spark, [(k, str(k)) for k in [None, 7, *range(30)]], "k int, v string"
    )

    assert materialize_lookup(lookup).is_small == (limit > 500)
    expected = df.join(lookup.toDF("other", "v"), expr("k <=> other"), how).drop(
        "other"
    )
    assert collect_sorted_tuples(
        join_lookup(df, lookup, ["k"], how)
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bloom_filter_join_handles_nulls_duplicates_and_mixed_key_types(
    spark, as_if_large, how
):
    df = create_literal_df(
        spark, enumerate([None, 7, 7, *range(-300, 300)]), "id int, k int"
    )
    keys = [None, 7, *range(-70_000, 70_000, 7)]
    lookup = create_literal_df(spark, [(k, str(k)) for k in keys], "k bigint, v string")

    expected = df.join(lookup.toDF("other", "v"), expr("k <=> other"), how).drop(
        "other"
    )
    assert collect_sorted_tuples(
        bloom_filter_join(df, materialize_lookup(lookup), ["k"], how)
    ) == collect_sorted_tuples(expected)


def test_long_strings_count_toward_broadcast_limit(spark, settings):
    settings(joins.BROADCAST_LIMIT_SETTING, 1000)
    assert not materialize_lookup(
        create_literal_df(spark, [(["x" * 2000],)], "texts array<string>")
    ).is_small


def test_row_numbers_span_partitions_for_skewed_group(spark, as_if_large):
    rows = [("hot", v) for v in range(900)] + [
        (g, v) for g in ("a", None, "z") for v in range(5)
    ]
    random.Random(2).shuffle(rows)
    numbered = with_row_number(
        create_literal_df(spark, rows, "g string, v int"), ["g"], ["v"], "number"
    )
    assert {tuple(row) for row in numbered.collect()} == {
        (g, v, v + 1) for g, v in rows
    }


@pytest.mark.parametrize("offset", [0, 990, 2995, 4000])
def test_pagination_with_small_and_large_offsets(spark, offset):
    rows = page(spark.range(3000), [desc("id")], offset, 10).collect()
    assert (
        rows
        == [(position, 3000 - position) for position in range(1, 3001)][
            offset : offset + 10
        ]
    )


def test_top_k_and_last_per_key(spark):
    df = create_literal_df(
        spark, [("a", 1), ("a", 3), ("a", 2), ("b", None)], "g string, v int"
    )
    assert collect_sorted_tuples(top_k(df, ["v"], 2, ["g"])) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", None, 1),
    ]
    assert collect_sorted_tuples(last_per_key(df, ["g"], ["v"])) == [
        ("a", 3),
        ("b", None),
    ]


def test_exclusions_keep_nulls(spark):
    df = create_literal_df(
        spark, [(None, 1), ("DZ", None), ("DZ", 1), ("dz", 1)], "c string, v int"
    )
    assert collect_sorted_tuples(exclude_values(df, "c", ["DZ"])) == [
        (None, 1),
        ("dz", 1),
    ]
    filtered_df = exclude_matching(df, {"c": "DZ", "v": 1})
    assert collect_sorted_tuples(filtered_df) == [(None, 1), ("DZ", None), ("dz", 1)]


def test_search_is_literal_and_does_not_match_across_columns(spark):
    df = create_literal_df(
        spark, [("A%", 12), ("a1", 2), (None, None)], "`t.x` string, n int"
    )
    assert (
        collect_sorted_tuples(search_rows(df, "a%"))
        == collect_sorted_tuples(search_rows(df, "12"))
        == [("A%", 12)]
    )


@pytest.mark.parametrize(
    ("smallest", "largest", "width"),
    [
        (15_000, 400_000, 10_000),
        (0, 400_000, 10_000),
        (0, 400_001, 20_000),
        (100_000, 100_000, 5000),
        (-100, -100, 5),
        (0, 0, Fraction(1, 20)),
        (3, 7, Fraction(1, 10)),
        (-(2**63), 2**63 - 1, 5 * 10**17),
    ],
)
def test_bin_width(spark, smallest, largest, width):
    ranges = create_literal_df(
        spark, [(smallest, largest)], "smallest bigint, largest bigint"
    )
    actual = with_bin_width(ranges, 40).first()
    assert Fraction(actual.numerator) / Fraction(actual.denominator) == width


def test_bins_and_shares_are_computed_per_group(spark):
    rows = [(1, 0), (1, 400), (None, 3), (None, 7), (3, None)]
    df = create_literal_df(spark, rows, "key int, value bigint")
    assert collect_sorted_tuples(histogram(df, "value", by=["key"])) == [
        (None, 3, 3.1, 1),
        (None, 6.9, 7, 1),
        (1, 0, 10, 1),
        (1, 390, 400, 1),
    ]
    shares = collect_sorted_tuples(with_share(df, "value", ["key"]))
    assert [row[-1] for row in shares] == [0.3, 0.7, 0, 1, None]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 9, 10, 400, None], [(0, 10, 2), (10, 20, 1), (390, 400, 1)]),
        ([-1, 395], [(-10, 0, 1), (390, 400, 1)]),
        ([100_000, 100_000], [(100_000, 105_000, 2)]),
        ([3, 4, 7], [(3, 3.1, 1), (4, 4.1, 1), (6.9, 7, 1)]),
        ([None], []),
    ],
)
def test_histogram(spark, values, bins):
    assert (
        collect_sorted_tuples(
            histogram(create_literal_df(spark, zip(values), "v bigint"), "v")
        )
        == bins
    )


def test_burst_ends_when_gap_exceeds_limit(spark):
    start = datetime(1969, 12, 31, 22, 30)
    hour = timedelta(hours=1)
    microsecond = timedelta.resolution
    times = {
        9: start,
        4: start,
        2: start + hour,
        1: start + 2 * hour,
        3: start + 3 * hour + microsecond,
    }
    rows = [(None, row_id, time) for row_id, time in times.items()] + [("b", 5, None)]
    events = create_literal_df(spark, rows, "k string, id int, t timestamp_ntz")
    assert collect_sorted_tuples(find_bursts(events, ["k"], "t", "id", hour)) == [
        (None, 3, 1, times[3], times[3]),
        (None, 4, 4, start, times[1]),
    ]


def test_bursts_ignore_dst_in_session_time_zone(spark, settings):
    settings("spark.sql.session.timeZone", "Europe/Paris")
    rows = [
        ("a", 1, datetime(2024, 3, 31, 2, 5)),
        ("a", 2, datetime(2024, 3, 31, 3, 55)),
    ]
    events = create_literal_df(spark, rows, "k string, id int, t timestamp_ntz")
    assert collect_sorted_tuples(
        find_bursts(events, ["k"], "t", "id", timedelta(hours=1)).select("n")
    ) == [(1,), (1,)]
