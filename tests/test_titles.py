import itertools
import os
import random
from collections import Counter

from payatlas.literals import create_literal_df
from payatlas.operators.components import connected_components
from payatlas.operators.text_matching import join_on_substring
from payatlas.plans.inputs import read_salaries
from payatlas.titles import queries
from payatlas.titles.spelling import cluster_title_typos
from tests.support import make_salaries_df, collect_sorted_tuples


def is_one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_len = len(os.path.commonprefix([a, b]))
    return (
        a[prefix_len + 1 :] == b[prefix_len + 1 :]
        or a[prefix_len:] == b[prefix_len + 1 :]
        or a[prefix_len + 1 :] == b[prefix_len:]
    )


def brute_force_clusters(titles):
    counts = Counter(title.lower() for title in titles if title is not None)
    clusters = {title: {title} for title in counts}
    for a, b in itertools.combinations(
        [title for title in counts if len(title) >= 8], 2
    ):
        if is_one_edit_apart(a, b):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            title,
            counts[title],
            min(members, key=lambda t: (-counts[t], t)),
            len(members),
        )
        for title, members in clusters.items()
    )


def test_typo_clusters_match_brute_force_on_edge_cases(spark):
    # Synthetic titles with injected typos, including near the chunk boundaries of long strings.
    rng = random.Random(3)
    titles = ["".join(rng.choices("ab🙂", k=rng.randint(7, 9))) for _ in range(900)]
    titles += ["Analyst", "Analysts", "analysts", "Analystz", "Analytss", "", None]
    for length in (127, 128, 129, 256, 257, 5000):
        for position in (0, 126, 127, 128, 129, length - 1, length):
            for insertion, delete_count in (("#", 0), ("#", 1), ("", 1), ("##", 0)):
                text = "".join(rng.choices("cdefgh", k=length))
                titles += [
                    text,
                    text[:position] + insertion + text[position + delete_count :],
                ]
    salaries_df = make_salaries_df(spark, [{"job_title": title} for title in titles])
    assert collect_sorted_tuples(
        cluster_title_typos(salaries_df)
    ) == brute_force_clusters(titles)


def test_typo_clusters_match_brute_force_on_sample_data(spark, small_dir):
    titles = [row.job_title for row in read_salaries(spark, small_dir).collect()]
    assert collect_sorted_tuples(
        queries.title_typo_clusters(spark, small_dir)
    ) == brute_force_clusters(titles)


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(4).sample(range(400), 400)
    edges = [
        *itertools.pairwise(path_nodes),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (-5, -5),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(1, 400), 0) | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )
    assert collect_sorted_tuples(components_df) == sorted(expected.items())


def test_substring_join_matches_each_contained_keyword_once(spark):
    texts = ["banana", "", "a", "x" * 3000 + "needle", "two\nlines", "🙂.*"]
    keywords = [
        "a",
        "an",
        "ana",
        "nana",
        "banana!",
        "xneedle",
        "o\nl",
        "🙂.",
        ".*",
        "",
        None,
    ]
    matches_df = join_on_substring(
        create_literal_df(spark, zip(texts), "t string"),
        "t",
        create_literal_df(spark, zip(keywords), "k string"),
        "k",
    )
    assert collect_sorted_tuples(matches_df) == sorted(
        (t, k) for t in texts for k in keywords if k and k in t
    )
