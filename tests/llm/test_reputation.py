"""Test URL rules and host reputation. All hosts and outcomes are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from payatlas.literals import create_literal_df
from payatlas.llm import urls
from payatlas.llm.queries import URL_RULES
from payatlas.llm.reputation import (
    fit_reputation,
    classify_urls,
    label_by_content,
    estimate_prior_strength,
)
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_tuples


def pages(spark, page_urls):
    return create_literal_df(spark, enumerate(page_urls), "page_id long, url string")


def make_url_outcomes_df(spark, host_counts):
    rows = [
        (f"http://{host}/{i}", i < n_bad)
        for host, (n_bad, n) in host_counts.items()
        for i in range(n)
    ]
    ignored_rows = [(None, True), ("no scheme", True), ("http://unrated.test/", None)]
    return create_literal_df(spark, rows + ignored_rows, "url string, bad boolean")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.ORG/es/x?q=1": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#f": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://com/de/": ("example.org", "", None, "allow"),
        "x://com/de/\n1": ("com", "/de/\n1", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        f"http://a.com/fr/{'x' * 99_999}": (
            "a.com",
            f"/fr/{'x' * 99_999}",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        pages(spark, cases), "host", "bad_rate", "count", "_pages", "name"
    )
    classified_df = classify_urls(
        pages_df.union(pages_df),
        fit_reputation(make_url_outcomes_df(spark, {})),
        URL_RULES,
    )
    rows = classified_df.orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[::2]] == list(
        cases.values()
    )
    assert rows[::2] == rows[1::2]
    assert {(row["count"], row["_pages"], row.name) for row in rows} == {("mine",) * 3}


def test_extracts_registered_domain_and_public_suffix(spark):
    cases = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "me@www.site.test.:8080": ("site.test", "test"),
        "10.0.0.1:80": ("10.0.0.1", ""),
        "[::1]:80": ("[::1]", ""),
        "localhost": ("localhost", "localhost"),
    }
    hosts_df = create_literal_df(spark, [(host,) for host in cases], "host string")
    hostname = urls.host_name(col("host"))
    suffix = urls.public_suffix(hostname)
    rows = hosts_df.select(
        "host", urls.registered_domain(hostname, suffix), suffix
    ).collect()
    assert {row[0]: row[1:] for row in rows} == cases


def test_applies_hierarchical_shrinkage_to_bad_rates(spark, as_if_large):
    host_counts = {
        f"h{h}.good{d}.test": ((h + d) % 4, 30) for d in range(20) for h in range(6)
    }
    host_counts |= {f"h{h}.farm.test": (27 + h % 3, 30) for h in range(6)}
    host_counts |= {"once.good0.test": (1, 1), "hacked.good1.test": (1_900, 2_000)}
    expected = {
        "once.good0.test": "allow",
        "hacked.good1.test": "block",
        "new.good1.test": "allow",
        "h1.farm.test": "block",
        "new.farm.test": "block",
        "elsewhere.invalid": "allow",
    }
    reputation = fit_reputation(make_url_outcomes_df(spark, host_counts))
    page_urls = [f"http://{host}/" for host in expected] + [
        "http://new.farm.test/"
    ] * 30
    classified_rows = classify_urls(pages(spark, page_urls), reputation).collect()
    assert len(classified_rows) == len(page_urls)
    assert {(row.host, row.verdict) for row in classified_rows} == set(expected.items())

    row = next(row for row in classified_rows if row.host == "h1.farm.test")
    concentration = reputation.strengths["name"] + 30
    samples = np.random.default_rng(1).beta(
        row.bad_rate * concentration, (1 - row.bad_rate) * concentration, 10**5
    )
    assert row.bad_rate_bound == pytest.approx(np.quantile(samples, 0.05), abs=0.015)


def test_recovers_prior_strength_from_simulated_hosts(spark):
    rng = np.random.default_rng(2)
    domain_ids = rng.integers(0, 20, 4_000)
    page_counts = rng.integers(1, 80, 4_000)
    prior_mean = 0.1 + domain_ids / 30
    bad_counts = rng.binomial(
        page_counts, rng.beta(12 * prior_mean, 12 * (1 - prior_mean))
    )
    rows = zip(domain_ids.tolist(), page_counts.tolist(), bad_counts.tolist())
    host_counts_df = create_literal_df(spark, rows, "domain long, n double, bad double")
    assert estimate_prior_strength(host_counts_df, ["domain"]) == pytest.approx(
        12, rel=0.1
    )


def test_labels_pages_by_content(spark):
    rows = [
        ("a", "<p>CASINO-win"),
        ("b", "alphabets"),
        ("c", "NO!! " * 10),
        ("d", None),
        ("e", ""),
    ]
    labelled_df = label_by_content(
        create_literal_df(spark, rows, "url string, html string")
    )
    assert [is_bad for _, is_bad in collect_sorted_tuples(labelled_df)] == [
        True,
        False,
        True,
        None,
        False,
    ]


def test_handles_empty_input(spark):
    empty_df = create_literal_df(spark, [], "url string, bad boolean")
    assert classify_urls(pages(spark, []), fit_reputation(empty_df)).collect() == []
