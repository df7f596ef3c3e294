import csv
import unicodedata

import pytest
from pyspark.sql.functions import col

from payatlas import rules
from payatlas.functions.csv_fields import (
    FIELD_TYPES,
    narrowest_type,
    split_fields,
    parse_integer,
)
from payatlas.functions.labels import codes_to_labels, labels_to_codes
from payatlas.functions.numbers import format_amount, truncate_or_zero
from payatlas.functions.text import (
    character_ngrams,
    classify_keywords,
    contains_word,
    spelling_key,
    unicode_nfc,
    words,
)
from payatlas.literals import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def check_cases(column_fn, cases, input_type="string"):
        df = create_literal_df(spark, [(value,) for value in cases], f"x {input_type}")
        assert dict(df.select("x", column_fn(col("x"))).collect()) == cases

    return check_cases


def test_classify_keywords_uses_first_rule_with_substring_match(check):
    check(
        lambda title: classify_keywords(
            title, rules.CATEGORY_KEYWORDS, rules.DEFAULT_CATEGORY
        ),
        {
            "Supply Chain Analyst": "AI",
            "Retail Data Engineer": "AI",
            "HTML Developer": "AI",
            "Data Engineering Manager": "Data Engineer",
            "DATA SCIENTIST": "Data Science",
            "Director of Data Science": "Data Science",
            "Product Analyst": "Data Analyst",
            "Cloud Architect": "Data Architect",
            "Product Manager": "Manager",
            "Production Engineer": "Product",
            "Cloud Database Engineer": "Cloud",
            "Director of Engineering": "Director",
            "Data  Engineer": "Engineer",
            "Research Scientist": "Autre",
            "": "Autre",
        },
    )


def test_classify_keywords_returns_default_without_rules(check):
    check(lambda title: classify_keywords(title, [], "other"), {"anything": "other"})


def test_unknown_codes_and_labels_pass_through(check):
    modes = {0: "Présentiel", 50: "Hybride", 100: "Remote", 25: "25", None: None}
    check(lambda code: codes_to_labels(code, rules.WORK_MODE_LABELS), modes, "int")
    levels = {"Senior": "SE", "senior": "senior", "SE": "SE", None: None}
    check(lambda label: labels_to_codes(label, rules.EXPERIENCE_LABELS), levels)


def test_truncate_or_zero_rounds_toward_zero(check):
    check(truncate_or_zero, {1.9: 1, -1.9: -1, None: 0}, "double")


def test_format_amount_rounds_half_away_from_zero(check):
    cases = {
        1234.5: "1,235",
        -2.5: "-3",
        -0.4: "0",
        9999999999.0: "9,999,999,999",
        None: None,
    }
    check(format_amount, cases, "double")


def test_split_fields_matches_python_csv_module(check):
    # Synthetic lines, several of them deliberately malformed.
    lines = [
        "a,b",
        ",,",
        '"a,b",c',
        '"a""b",""',
        'a""b,"c',
        '"a,b',
        '"a"b,c',
        ' "a,b" ',
    ]
    lines += ['"""', "\\", '"' + 'x"",' * 20_000 + '",end']
    expected = {line: next(csv.reader([line])) for line in lines}
    check(split_fields, expected)


def test_parse_integer_accepts_only_plain_integers_in_range(check):
    valid = {"7": 7, "+7": 7, "-007": -7, "85000.0": 85000, "2147483647": 2**31 - 1}
    invalid = [
        "2147483648",
        "7.00",
        "7.",
        "7.5",
        " 7",
        "7\n",
        "1e3",
        "85k",
        "72,500",
        "٧",
        "",
        "-",
    ]
    check(lambda text: parse_integer(text, "int"), valid | dict.fromkeys(invalid))


def test_narrowest_type(check):
    types = {
        "-2147483648": "int",
        "2147483648": "bigint",
        "9" * 22: "double",
        "1.0": "double",
    }
    types |= {
        ".5e-3": "double",
        "NaN": "string",
        "1d": "string",
        " 1": "string",
        ".": "string",
    }
    check(
        narrowest_type, {text: FIELD_TYPES.index(name) for text, name in types.items()}
    )


def test_unicode_nfc_matches_python_normalization(check):
    texts = [
        unicodedata.normalize("NFD", text)
        for text in ("plain", "é", "ậ", "한", "🙂", "")
    ]
    texts += ["\N{ANGSTROM SIGN}", "\N{LATIN SMALL LIGATURE FI}"]
    expected = {text: unicodedata.normalize("NFC", text) for text in texts}
    assert sum(text != normalized for text, normalized in expected.items()) == 4
    check(unicode_nfc, expected | {None: None})


def test_spelling_key(check):
    raw_text = " Data\N{NO-BREAK SPACE}\tE\N{COMBINING ACUTE ACCENT}\r\n"
    check(
        spelling_key,
        {raw_text: "data é", " \t": "", "a\N{EM SPACE}b": "a\N{EM SPACE}b"},
    )


def test_words_and_ngrams_count_code_points(check):
    accented = "e\N{COMBINING ACUTE ACCENT}a"
    check(
        words,
        {
            f"R&D lead, r2 {accented} 数据": ["r", "d", "lead", accented, "数据"],
            "-": [],
        },
    )
    check(
        lambda text: character_ngrams(text, 2),
        {"a🙂\nb": ["a🙂", "🙂\n", "\nb"], "a": []},
    )


def test_contains_word_matches_any_whole_word_occurrence(check):
    check(
        lambda text: contains_word(text, "ai"),
        {"chain": False, "chain ai": True, "éai2": True},
    )
