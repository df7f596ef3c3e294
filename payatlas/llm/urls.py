"""Column expressions for parsing URLs and matching them against hand-written rules."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased.

    Returns an empty string for a null URL or one without ``://``.
    """
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return _part(url, 2)


def host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host, as they do not identify the site."""
    return regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")


def public_suffix(
    hostname: Column, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the hostname's longest match in ``compound_suffixes``, or else its last label.

    IP addresses have an empty suffix.
    """
    suffix = substring_index(hostname, ".", -1)
    for n_labels in sorted({entry.count(".") + 1 for entry in compound_suffixes}):
        candidate = substring_index(hostname, ".", -n_labels)
        suffix = when(candidate.isin(*compound_suffixes), candidate).otherwise(suffix)
    return when(hostname.rlike(r"\A(\[|[0-9.]*\z)"), "").otherwise(suffix)


def registered_domain(hostname: Column, suffix: Column) -> Column:
    """Return the public suffix plus one label (eTLD+1). IP addresses are returned unchanged."""
    n_labels = size(split(suffix, r"\.")) + 1
    domain = call_function("substring_index", hostname, lit("."), -n_labels)
    return when(suffix == "", hostname).otherwise(domain)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null if no rule matches.

    A rule such as ``example.org/es/`` matches that host and its subdomains when the path starts
    with ``/es/``. Ties are broken alphabetically.
    """
    best_match = when(lit(False), lit(None).cast("struct<rule:string, verdict:string>"))
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        rule_host = rule.partition("/")[0]
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule.removeprefix(rule_host))
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        best_match = best_match.when(is_match, rule_struct)
    return best_match


def _part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
