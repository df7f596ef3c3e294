"""Small input tables of edge-case values. All data, including the malformed CSV, is synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.support import make_csv_line_rows, records

TITLES = [
    *["Data Scientist", "Data Engineer", "Data Analyst", "ML Engineer"] * 4,
    *[
        "data scientist",
        " Data  Scientist\t",
        "Data\N{NO-BREAK SPACE}Scientist",
        "Data Scientst",
    ],
    *[
        "Supply Chain Analyst",
        "Head of AI",
        "Product Manager",
        "Product Owner",
        "Cloud Lead",
    ],
    *[
        "Solutions Architect",
        "Director",
        "C++ Engineer (50%)",
        'The "Boss", really',
        "",
        " ",
    ],
    *[
        "Ingénieur",
        "Inge\N{COMBINING ACUTE ACCENT}nieur",
        "数据工程师",
        "🙂 Statistician",
        "NULL",
        "-",
    ],
    *["BI\\Reporting\\", "#1 Researcher", "pasted text, " * 60 + "analyst", None],
]
COUNTRIES = [
    *["US"] * 8,
    "GB",
    "GB",
    "IN",
    "NA",
    "DZ",
    "DZ",
    "CD",
    "us",
    "US ",
    "XK",
    "",
    None,
]
LEVELS = ["EN", "MI", "SE", "EX"] * 4 + ["XX", "Senior", "", None]
REMARKS = [
    None,
    None,
    None,
    "",
    " padded ",
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\\",
    '"',
]
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1

HEADER = "work_year,experience_level,job_title,salary,salary_in_usd,employee_residence"
GOOD_LINES = ["2023,SE,Data Scientist,1,90000,US", "2024,MI,ML Engineer,2,70000,NA"]
FILES = {
    1: [HEADER, *GOOD_LINES],
    2: [HEADER, *reversed(GOOD_LINES)],
    3: ["\N{BYTE ORDER MARK}" + HEADER, *GOOD_LINES],
    4: [HEADER],
    5: ["job_title,salary", "Analyst,5", "Analyst,x,y"],
    6: [
        f'"remark",{HEADER},remote_ratio,salary,,company_size',
        '"a ""b"", c",2022,EN,"Engineer, Data",85000.0,+85000,GB,50,1.5e3,,S',
        'a""b,2022,EN, Analyst ,-0,"72,500",GB,2147483648,.5,,L,surplus',
        ",2022,,NULL,9223372036854775807,1,NA,0,7.",
        ",2022,EN,Analyst,9223372036854775808,1,GB",
        ',2022,EN,"Engineer, Data Pl',
        ',2022,EN,"",1,1,GB',
        ", 2022,EN,Analyst,1,1,GB",
        ",2022.00,EN,Analyst,85k,51000.75,GB",
        ",٢٠٢٢,EN,Analyst,1,1,GB",
        "",
        " ",
        f'"remark",{HEADER},remote_ratio,salary,,company_size',
        '"' + 'long ""text"", ' * 2000 + '",2021,EX,Director,3,40000,"US',
    ],
    7: [""],
    8: [HEADER, *GOOD_LINES],
    9: [HEADER],
    10: ["job_title,salary", "Analyst,5", "Analyst,x,y"],
    11: [HEADER, *GOOD_LINES, GOOD_LINES[1]],
    12: [HEADER, *GOOD_LINES, GOOD_LINES[1]],
}

SELECTIONS = [
    {},
    {"work_years": [2023, 2023, None, 1999], "drill_category": "AI"},
    {"work_years": []},
    {"countries": [], "drill_category": "Autre"},
    {"countries": ["US", "us", None], "experience_labels": ["Senior", "SE", "XX"]},
    {
        "job_titles": ["Data Analyst", ""],
        "countries": ["GB", "US"],
        "work_years": [2022, 2024],
    },
    {"experience_labels": ["Mid"], "drill_category": "No such category"},
    {"job_titles": [None]},
]
DRAFT_RULES = [
    ("plain", 2, "DATA", "Data"),
    ("plain", 2, "scientist", "Science"),
    ("plain", 1, "data eng", "Autre"),
    ("plain", None, "e", "Has an e"),
    ("plain", 0, "", "Empty keyword"),
    ("plain", 0, "analyst", None),
    ("symbols", 1, "++", "Plus"),
    ("symbols", 1, "g\\", "Backslash"),
    ("symbols", 1, "🙂 s", "Smile"),
    ("symbols", 1, "%", "Percent"),
    ("symbols", 1, ", analyst", "At the very end"),
    ("unusable", 1, None, "No keyword"),
]
RATES = [
    ("USD", 2023, 1.0, date(2023, 12, 31)),
    ("USD", 2023, 1.0, date(2023, 12, 31)),
    ("USD", 2023, float("nan"), date(2024, 1, 5)),
    ("USD", 2022, float("inf"), None),
    ("USD", 2024, 1.0, None),
    ("EUR", 2023, 1.3, None),
    ("EUR", 2023, 1.1, date(2023, 12, 31)),
    ("EUR", 2023, 1.005, date(2023, 12, 31)),
    ("EUR", 2024, 0.0, date(2024, 12, 31)),
    (None, 2023, 2.0, None),
    ("EUR", None, 2.0, None),
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    submissions = [_random_answers(rng) for _ in range(700)]
    for original in submissions[:60]:
        for minutes in rng.sample([0, 0, 1, 59, 60, 61, 120, 121, 1500], 3):
            timestamp = original["submitted_at"]
            submissions.append(
                {
                    **original,
                    "submitted_at": timestamp
                    and timestamp + timedelta(minutes=minutes),
                }
            )
    small_country_amounts = {
        "LU": [None, 2**52],
        "MT": [None],
        "IS": [-700_001],
        "EE": [5, 5, 5, 5, 6],
    }
    for country, amounts in small_country_amounts.items():
        submissions += [
            {"employee_residence": country, "salary_in_usd": usd} for usd in amounts
        ]
    salaries = records(submissions)

    revisions = [
        {
            **rng.choice([salaries[row_id % len(salaries) - 1], _random_answers(rng)]),
            "revision_id": revision_id,
            "row_id": row_id,
            "change_type": rng.choice(
                ["upsert"] * 5 + ["delete", "delete", "UPSERT", None]
            ),
            "revised_at": rng.choice(
                [None, *(datetime(2024, 1, day) for day in range(1, 8))]
            ),
        }
        for revision_id in range(300)
        for row_id in [rng.choice([3, rng.randrange(1, 60), rng.randrange(1, 1100)])]
    ]
    country_codes = {
        "US": "USA",
        "GB": "GBR",
        "NA": "NAM",
        "DZ": "DZA",
        "CD": "COD",
        "MT": "MLT",
    }
    return {
        "salaries": salaries,
        "salary_revisions": revisions + revisions[:20],
        "salary_csv_lines": make_csv_line_rows(FILES),
        "country_codes": _rows_to_dicts("alpha_2 alpha_3", country_codes.items()),
        "exchange_rates": _rows_to_dicts(
            "salary_currency work_year usd_per_unit published_on", RATES
        ),
        "saved_selections": [
            {"selection_id": i, **filters} for i, filters in enumerate(SELECTIONS)
        ],
        "category_rules": _rows_to_dicts(
            "rule_id rule_set rule_order keyword category",
            [(rule_id, *rule) for rule_id, rule in enumerate(DRAFT_RULES)],
        ),
    }


def _random_answers(rng: random.Random) -> dict:
    typical_amount = rng.choice(
        [100_000, rng.randrange(20, 200) * 1000, rng.randrange(200_000)]
    )
    amount = rng.choice(
        [typical_amount] * 30 + [None, 0, -1, 9_999_999_999, LONG_MAX, -LONG_MAX - 1]
    )
    timestamp = datetime(2020, 1, 1) + timedelta(
        microseconds=rng.randrange(19 * 10**13)
    )
    edge_case_timestamps = [None, datetime(1969, 12, 28, 23, 30), datetime(2024, 1, 1)]
    return {
        "work_year": rng.choice(
            [*range(2020, 2026)] * 6 + [2002, INT_MIN, INT_MAX, None]
        ),
        "experience_level": rng.choice(LEVELS),
        "job_title": rng.choice(TITLES),
        "salary": rng.choice([typical_amount] * 20 + [None, LONG_MAX, -5]),
        "salary_currency": rng.choice(["USD", "USD", "USD", "EUR", "usd", None]),
        "salary_in_usd": amount,
        "employee_residence": rng.choice(COUNTRIES),
        "remote_ratio": rng.choice([0, 0, 0, 50, 100, 100, 25, -1, None]),
        "company_size": rng.choice(["S", "M", "M", "L", "Large", "", None]),
        "submitted_at": rng.choice([timestamp] * 20 + edge_case_timestamps),
        "remark": rng.choice(REMARKS),
    }


def _rows_to_dicts(columns: str, rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
