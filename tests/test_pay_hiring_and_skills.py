"""Test the pay, hiring and skills analyses against hand-computed results."""

import math
from datetime import date

import pytest

from tests.helpers import assert_same_rows, make_df, make_posting, collect_tuples
from vacantia.plans import hiring, pay, skills


@pytest.fixture
def run(spark):
    return lambda job, rows: collect_tuples(job(make_df(spark, "postings", rows)))


def test_percentiles_interpolate_between_repeated_values(run):
    rows = [
        make_posting(amount, job_category="A") for amount in (10, 20, 20, 50, 0)
    ] + [make_posting(7)]
    assert_same_rows(
        run(pay.salary_percentiles, rows),
        [
            ("A", 4, 13.0, 17.5, 20.0, 27.5, 41.0, math.sqrt(300)),
            ("Unspecified", 1, 7.0, 7.0, 7.0, 7.0, 7.0, None),
        ],
    )


def test_tied_pay_shares_a_rank_and_leaves_a_gap(run):
    samples = [("A", 30), ("B", 30), ("A", 30), ("A", 10), ("B", -1)]
    actual = run(
        pay.posting_pay_rank,
        [make_posting(amount, job_category=c) for c, amount in samples],
    )
    assert sorted(row[1:] for row in actual) == [
        ("A", 10, 3, 4, 0.25),
        ("A", 30, 1, 1, 1),
        ("A", 30, 1, 1, 1),
        ("B", 30, 1, 1, 1),
    ]


def test_correlations_use_average_ranks_and_require_two_degree_levels(run):
    def make_row(category, degree, amount):
        return make_posting(
            amount, job_category=category, minimum_qual_requirements=degree
        )

    rows = [
        make_row("A", "high school", 10),
        make_row("A", "high school", 20),
        make_row("A", "bachelor", 60),
    ]
    rows += [make_row("B", "bachelor", 20), make_row("B", None, 99)]
    # Degree vs. pay ranks: (1.5, 1.5, 3) vs. (1, 2, 3) in category A,
    # and (1.5, 1.5, 3.5, 3.5) vs. (1, 2.5, 4, 2.5) overall.
    assert_same_rows(
        run(pay.degree_salary_correlation, rows),
        [
            ("A", 3, 60 / math.sqrt(8 / 3 * 1400), math.sqrt(3) / 2),
            ("B", 1, None, None),
            (None, 4, 50 / math.sqrt(4 * 1475), 3 / math.sqrt(4 * 4.5)),
        ],
    )


def test_band_lower_bounds_are_inclusive_and_full_time_share_ignores_unknowns(run):
    schedule_by_pay = {-5: "F", 39_999: "f", 40_000: "P", 150_000: " F", None: "F"}
    rows = [
        make_posting(p, agency="A", full_time_part_time_indicator=schedule_by_pay[p])
        for p in schedule_by_pay
    ]
    assert_same_rows(
        run(pay.salary_band_mix, [*rows, make_posting(100_000, agency=" ")]),
        [("A", 5, 2, 1, 0, 0, 1, 1, 0.75), (None, 1, 0, 0, 0, 1, 0, 0, None)],
    )


def test_cube_distinguishes_null_groups_from_totals(run):
    rows = [
        make_posting(10, agency="A", posting_date="2024-01-01", num_of_positions="3")
    ]
    cube = run(pay.pay_cube, [*rows, make_posting(30, agency="A"), make_posting(0)])
    assert len(cube) == 16
    assert_same_rows(
        [row for row in cube if row[0] in ("total", "agency,posting_year")],
        [
            ("total", None, None, None, 3, 3, 2, 20.0, 10.0, 30.0),
            ("agency,posting_year", "A", None, 2024, 1, 3, 1, 10.0, 10.0, 10.0),
            ("agency,posting_year", "A", None, None, 1, 0, 1, 30.0, 30.0, 30.0),
            ("agency,posting_year", None, None, None, 1, 0, 0, None, None, None),
        ],
    )


def test_rolling_window_includes_day_730_and_excludes_day_731(run):
    pay_by_date = {
        "2021-03-30": 90,
        "2021-03-31": 40,
        "2023-03-01": 10,
        "2023-03-31": 10,
    }
    rows = [
        make_posting(amount, posting_date=day) for day, amount in pay_by_date.items()
    ]
    rows.append(make_posting(0, posting_date="2023-04-01"))
    assert sorted(row[1:] for row in run(pay.rolling_agency_salary, rows)) == [
        (date(2021, 3, 31), 2, 65, 90),
        (date(2023, 3, 31), 3, 20, 40),
    ]


def test_prior_year_lags_twelve_months_and_ytd_resets_in_january(run):
    samples = [
        ("2022-03-01", 5),
        ("2023-02-01", 10),
        ("2023-02-28", 0),
        ("2024-02-29", None),
    ]
    rows = [make_posting(amount, posting_date=day) for day, amount in samples]
    rows += [
        make_posting(30, posting_date="2024-03-09", num_of_positions="4"),
        make_posting(1),
    ]
    assert sorted(row[1:] for row in run(hiring.monthly_hiring_trend, rows)) == [
        (date(2022, 3, 1), 1, 0, 5, 0, None, 1),
        (date(2023, 2, 1), 2, 0, 10, 0, None, 2),
        (date(2024, 2, 1), 1, 0, None, 2, 10, 1),
        (date(2024, 3, 1), 1, 4, 30, 0, None, 2),
    ]


def test_posting_end_date_is_inclusive_and_unbounded_when_missing(run):
    def make_row(start_day, end_day, positions):
        dates = {
            "posting_date": f"2024-01-{start_day}",
            "post_until": f"2024-01-{end_day}",
        }
        return make_posting(num_of_positions=positions, **dates)

    rows = [
        make_row(1, 5, "2"),
        make_row(5, "filled", "10"),
        make_row(6, 6, None),
        make_row(9, 8, "99"),
    ]
    assert sorted(row[1:] for row in run(hiring.open_positions_timeline, rows)) == [
        (date(2024, 1, 1), 1, 2),
        (date(2024, 1, 5), 2, 12),
        (date(2024, 1, 6), 2, 10),
    ]


def test_internal_external_gap_uses_earliest_date_and_max_pay_per_type(run):
    def make_row(job_id, posting_type, day=None, amount=None):
        return make_posting(
            amount,
            job_id=job_id,
            posting_type=posting_type,
            posting_date=f"2024-01-{day}",
        )

    rows = [make_row("1", "Internal", 1, 50), make_row("1", " Internal", 5, 100)]
    rows += [
        make_row("1", "External", 11, 150),
        make_row("2", "Internal", 5, 0),
        make_row("2", "External", 1, 70),
    ]
    rows += [
        make_row("3", "External"),
        make_row("3", "internal"),
        make_row(None, "Internal"),
    ]
    assert run(hiring.internal_external_gap, rows) == [(None, 0, 1, 2, 3, 1.5)]


def test_top_skills_require_five_postings_ignoring_duplicate_mentions(run):
    rows = [make_posting(30, preferred_skills="Rust; java, cobol, cobol")] * 4
    rows += [
        make_posting(30, preferred_skills="JAVA,rust"),
        make_posting(0, preferred_skills="cobol"),
    ]
    actual = run(skills.top_skills_by_category, rows + [make_posting(10)] * 5)
    assert sorted(row[1:] for row in actual) == [
        ("java", 1, 5, 30, 1.5),
        ("rust", 2, 5, 30, 1.5),
    ]


def test_recent_demand_includes_day_730_and_shares_count_rows_without_skills(run):
    rows = [make_posting(posting_date="2021-03-31", preferred_skills="java,rust")] * 5
    rows += [
        make_posting(posting_date="2021-03-30", preferred_skills="java,java,perl")
    ] * 2
    rows += [make_posting(posting_date="2023-03-31")] * 15 + [
        make_posting(preferred_skills="perl")
    ] * 9
    assert sorted(run(skills.skill_demand_shift, rows)) == [
        ("java", 5, 2, 0.25, date(2021, 3, 30)),
        ("rust", 5, 0, None, date(2021, 3, 31)),
    ]
