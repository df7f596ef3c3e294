"""Test cleaning and reports on a small synthetic dataset with hand-computed expected results."""

import pytest

from payatlas.plans import kpis, reports
from payatlas.plans.cleaning import clean_salaries
from payatlas.plans.countries import get_iso_country_codes
from payatlas.plans.inputs import read_country_codes
from payatlas.plans.selection import Selection
from payatlas.quality.cleaning_audit import get_rejected_records
from payatlas.sources.csv_files import read_csv
from tests.support import collect_sorted_tuples

SALARIES_CSV = """\
row_id,work_year,experience_level,job_title,salary,salary_in_usd,employee_residence,\
remote_ratio,company_size
1,2023,EN,Data Analyst,1,100000,US,0,S
2,2023,MI,Data Engineer,1,110000,US,50,M
3,2024,SE,Data Scientist,1,120000,US,100,L
4,2024,SE,ML Engineer,1,130000,US,100,M
5,2024,EX,Head of Data,1,160000,US,0,L
6,2024,SE,Data Scientist,1,,US,0,M
7,2023,EN,Data Analyst,1,50000,GB,0,S
8,2023,MI,Data Analyst,1,50000,GB,0,M
9,2023,MI,Product Owner,1,50000,GB,25,XL
10,2024,EX,Research Director,1,500000,GB,100,L
11,2023,SE,Cloud Engineer,1,90000,LU,,
12,2024,XX,Data Architect,1,900000,LU,100,L
13,2024,MI,Product Manager,1,,LU,50,M
14,2023,EN,Data Analyst,1,10000,DZ,0,S
15,2023,EN,Data Analyst,1,11000,DZ,0,S
16,2023,MI,Data Engineer,1,12000,DZ,0,M
17,2024,SE,Data Engineer,1,20000,DZ,50,M
18,2024,SE,Data Scientist,1,100000,DZ,100,L
19,2024,SE,Data Scientist,1,100000,DZ,100,L
20,2024,SE,Data Scientist,1,70000,CD,0,M
21,2024,MI,Analytics Engineer,1,40000,NA,0,M
22,2024,MI,Supply Chain Analyst,1,30000,XK,100,S
23,2024,SE,Data Scientist,1,95004,us,0,M
24,,SE,Data Scientist,1,80000,FR,0,M
25,2024,SE,Data Scientist,,80000,FR,0,M
26,2024,SE,Data Scientist,1,80000,,0,M
27,2024,SE,,1,80000,FR,0,M
28,2024,,Data Scientist,1,80000,FR,0,M
"""


@pytest.fixture(scope="module")
def salaries(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("input") / "records.csv"
    path.write_text(SALARIES_CSV)
    return read_csv(spark, str(path))


@pytest.fixture(scope="module")
def clean(salaries):
    return clean_salaries(salaries)


def ids(df):
    return {row.row_id for row in df.collect()}


def test_records_are_kept_or_rejected_with_expected_reason(salaries, clean):
    reasons = {
        6: "no_amount",
        10: "above_fence",
        18: "excluded_amount",
        19: "excluded_amount",
    }
    reasons |= {20: "excluded_country", 28: "no_experience"}
    reasons |= dict.fromkeys(range(24, 28), "incomplete")
    assert (
        dict(get_rejected_records(salaries).select("row_id", "reason").collect())
        == reasons
    )
    assert ids(clean) == set(range(1, 29)) - reasons.keys()


def test_iqr_fences_are_computed_after_selection(salaries):
    assert ids(clean_salaries(salaries, Selection(years=[2024], countries=["GB"]))) == {
        10
    }


def test_experience_filter_accepts_label_or_raw_code(salaries):
    assert ids(
        clean_salaries(salaries, Selection(experience=["Exec", "XX", None]))
    ) == {5, 10, 12}


def test_selection_rejects_string_instead_of_list():
    with pytest.raises(TypeError, match="countries"):
        Selection(countries="US")


def test_headline_kpis(clean):
    assert collect_sorted_tuples(kpis.headline_kpis(clean)) == [
        (
            116353,
            50000,
            10000,
            900000,
            7,
            11,
            10,
            "116,353",
            "50,000",
            "10,000",
            "900,000",
        )
    ]


def test_empty_selection_returns_zero_kpis(salaries):
    empty_df = clean_salaries(salaries, Selection(titles=[]))
    assert collect_sorted_tuples(kpis.compute_headline_kpis(empty_df)) == [(0,) * 8]


def test_map_ignores_only_country_filter(spark, salaries):
    all_countries_df = reports.clean_for_map(
        salaries, Selection(years=[2024], countries=[])
    )
    assert collect_sorted_tuples(
        reports.mean_by_country(all_countries_df, get_iso_country_codes(spark))
    ) == [
        ("DZ", "DZA", 20000),
        ("GB", "GBR", 500000),
        ("LU", "LUX", 900000),
        ("NA", "NAM", 40000),
        ("US", "USA", 410000 / 3),
        ("us", "USA", 95004),
    ]


def test_built_in_country_codes_match_reference_table(spark, small_dir):
    assert collect_sorted_tuples(get_iso_country_codes(spark)) == collect_sorted_tuples(
        read_country_codes(spark, small_dir)
    )


def test_ordered_reports_are_sorted_for_display(clean):
    assert reports.mean_by_year(clean).collect() == [
        (2023, 483000 / 9, "53,667"),
        (2024, 186875.5, "186,876"),
    ]
    modes = [("Présentiel", 9), ("Remote", 4), ("Hybride", 3), ("25", 1)]
    assert reports.work_mode_shares(clean).collect() == [
        (mode, n, n / 17) for mode, n in modes
    ]


def test_rankings_sort_null_means_last(clean):
    ranking = collect_sorted_tuples(reports.top_categories(clean))
    assert (ranking[0], ranking[-1]) == (
        (1, "Data Architect", 900000),
        (10, "Manager", None),
    )
    assert collect_sorted_tuples(reports.build_category_drilldown(clean, "AI")) == [
        (1, "ML Engineer", 130000, "130,000"),
        (2, "Supply Chain Analyst", 30000, "30,000"),
    ]


def test_rankings_break_ties_by_name(clean):
    tied_df = clean.where("country = 'GB'")
    assert collect_sorted_tuples(reports.top_categories(tied_df, k=1)) == [
        (1, "Data Analyst", 50000)
    ]


def test_histogram_last_bin_includes_upper_bound(clean):
    counts = {start: n for start, _, n in reports.salary_histogram(clean).collect()}
    assert counts == {0: 6, 50000: 5, 100000: 4, 150000: 1, 850000: 1}
