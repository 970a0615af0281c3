"""Edge-case tests for the six KPIs: ties, null grouping keys and window boundaries."""

import datetime

import pytest

from tests.helpers import make_df, make_posting, collect_tuples
from vacantia.plans import kpis, reports


@pytest.fixture
def prepared(spark):
    return lambda rows: reports.prepare_kpi_input(make_df(spark, "postings", rows))


def test_category_rank_counts_all_rows_but_salary_requires_valid_pay(prepared):
    df = prepared(
        [make_posting(pay, job_category="Engineering") for pay in (None, 0, 50)]
        + [make_posting(None, job_category="Legal")] * 2
        + [make_posting(90, job_category="Technology")]
    )
    assert collect_tuples(kpis.top_categories(df)) == [
        ("Engineering", 3, 1),
        ("Legal", 2, 2),
        ("Technology", 1, 3),
    ]
    assert collect_tuples(kpis.salary_of_top_categories(df, 2)) == [
        ("Engineering", 50, 50, 50, 1, 1)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_top_categories_breaks_ties_alphabetically(prepared, partitions):
    df = prepared(
        [make_posting(job_category=name) for name in "LKJIHGFEDCBA"]
    ).repartition(partitions)
    assert (
        "".join(name for name, _, _ in collect_tuples(kpis.top_categories(df)))
        == "ABCDEFGHIJ"
    )


def test_salary_by_category_filters_to_requested_categories(prepared):
    df = prepared(
        [
            make_posting(pay, job_category=name)
            for name, pay in zip("AABC", (1, 3, 5, 9))
        ]
    )
    assert collect_tuples(kpis.salary_by_category(df, ["A", "B", "Z"])) == [
        ("B", 5, 5, 5, 1, 1),
        ("A", 2, 1, 3, 2, 2),
    ]
    top_category_df = kpis.top_categories(df, 1)
    assert collect_tuples(kpis.salary_by_category(df, top_category_df)) == [
        ("A", 2, 1, 3, 2, 1)
    ]
    assert collect_tuples(kpis.salary_by_category(df, [])) == []


def test_degrees_are_ordered_by_pay_and_by_education_level(prepared):
    offers = {"bachelor": 60_500, "masters": 61_500, "phd": 50_000, "": 70_000}
    df = prepared(
        [
            make_posting(pay, minimum_qual_requirements=text)
            for text, pay in offers.items()
        ]
    )
    by_pay = [
        level for (level,) in collect_tuples(kpis.salary_by_degree(df), "degree_level")
    ]
    assert by_pay == ["Unspecified", "Master", "Bachelor", "PhD"]
    assert collect_tuples(
        reports.degree_ladder(df), "degree_level", "premium_over_bachelor"
    ) == [
        ("Bachelor", 0),
        ("Master", 1000),
        ("PhD", -10_500),
        ("Unspecified", 9500),
    ]
    bars_df = (
        reports.report_series(df).filter("chart = 'degree_ladder'").orderBy("rank")
    )
    assert [text for (text,) in collect_tuples(bars_df, "bar_text")] == [
        "$60k",
        "$62k",
        "$50k",
        "$70k",
    ]
    no_bachelor_df = reports.degree_ladder(df.filter("degree_level != 'Bachelor'"))
    assert set(collect_tuples(no_bachelor_df, "premium_over_bachelor")) == {(None,)}


def test_top_posting_returns_one_row_per_agency(prepared):
    offers = [
        ("A", "Clerk", 80),
        ("A", None, 120),
        ("A", "Warden", 120),
        ("A", "Nurse", 120),
        (" ", None, 120),
        ("B", "Cook", 900),
        ("C", "Volunteer", 0),
    ]
    df = prepared(
        [make_posting(pay, agency=a, business_title=title) for a, title, pay in offers]
    )
    assert collect_tuples(kpis.top_posting_per_agency(df)) == [
        ("B", "Cook", 900, 1),
        ("A", "Nurse", 120, 2),
        (None, None, 120, 3),
    ]


def test_lookback_window_is_730_days_from_latest_paid_posting(prepared):
    def make_row(pay, age_days, agency="A"):
        posting_date = datetime.date(2024, 6, 1) - datetime.timedelta(age_days)
        return make_posting(pay, agency=agency, posting_date=posting_date.isoformat())

    rows = [
        make_row(None, -30),
        make_row(10, 0),
        make_row(30, 730),
        make_row(1000, 731),
        make_row(5, 731, "B"),
    ]
    assert collect_tuples(kpis.recent_salary_by_agency(prepared(rows))) == [
        ("A", 20, 2, 1)
    ]
    undated_df = kpis.recent_salary_by_agency(prepared([make_posting(10)]))
    assert (undated_df.count(), len(undated_df.columns)) == (0, 4)


def test_top_paid_skills_counts_repeated_mentions(prepared):
    df = prepared(
        [
            make_posting(10, preferred_skills="Java, java; JAVA • java · rust, sql"),
            make_posting(60, preferred_skills="java"),
            make_posting(0, preferred_skills="rust,rust,rust,rust"),
        ]
    )
    assert collect_tuples(kpis.top_paid_skills(df)) == [("java", 20, 5, 1)]
    assert collect_tuples(kpis.top_paid_skills(df, min_mentions=1), "skill") == [
        ("java",),
        ("rust",),
    ]


def make_dated_posting(posting_date, pay, agency="A", **columns):
    return make_posting(
        pay, job_id="1", posting_date=posting_date, agency=agency, **columns
    )


@pytest.mark.parametrize(
    "rows",
    [
        [
            *[
                make_dated_posting(
                    "2024-06-01", 10, job_category="Care", preferred_skills="java"
                )
            ]
            * 5,
            make_dated_posting("2022-06-02", 40, minimum_qual_requirements="masters"),
            make_dated_posting("2022-06-01", 1000),
            make_dated_posting("2022-06-01", 5, "Only old"),
            make_dated_posting("2023-01-01", 7, None),
            make_dated_posting(
                "2023-01-01", -3, "Unpaid", minimum_qual_requirements="phd"
            ),
            make_dated_posting("2030-01-01", 0, job_category="Unpaid"),
            make_dated_posting("soon", 9),
            {},
        ],
        [make_dated_posting(None, 10), make_dated_posting("2024-06-01", None)],
        [],
    ],
)
def test_kpi_tables_match_individually_computed_kpis(prepared, rows):
    postings_df = prepared(rows)
    for name, df in kpis.kpi_tables(postings_df).items():
        expected_df = getattr(kpis, name)(postings_df)
        assert (df.dtypes, collect_tuples(df)) == (
            expected_df.dtypes,
            collect_tuples(expected_df),
        )
