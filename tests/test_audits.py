"""Test the data-quality audits against hand-computed results."""

from tests.helpers import assert_same_rows, make_df, make_posting, collect_tuples
from vacantia.plans import quality


def test_parse_audit_separates_failures_from_missing_and_breaks_ties_lexicographically(
    spark,
):
    values = [None, "", "  ", "$1,000", "-5", "TBD", "TBD", "50K", "50K", " TBD", "\t"]
    postings_df = make_df(
        spark, "postings", [{"salary_range_from": value} for value in values]
    )
    audit = {
        row[0]: row[1:]
        for row in collect_tuples(quality.audit_parse_failures(postings_df))
    }
    assert audit.pop("salary_range_from") == (3, 2, 6, "50K", 2)
    assert list(audit.values()) == [(11, 0, 0, None, 0)] * 7


def test_duplicate_audit_distinguishes_empty_strings_and_uses_max_positions_per_job(
    spark,
):
    row = make_posting(agency="A", job_id="1", num_of_positions="2")
    rows = [
        row,
        row,
        row | {"to_apply": ""},
        row | {"agency": " A", "num_of_positions": "5 posts"},
    ]
    rows += [row | {"job_id": None}, row | {"agency": " ", "num_of_positions": "n/a"}]
    assert_same_rows(
        collect_tuples(quality.audit_duplicates(make_df(spark, "postings", rows))),
        [("A", 5, 4, 1, 13, 5), (None, 1, 1, 1, 0, 0)],
    )


def test_degree_rule_audit_reports_recall_and_precision_for_valid_labels(spark):
    labelled = [("a master's degree", "Master")] * 3 + [
        ("an undergraduate degree", "Bachelor")
    ]
    labelled += [(None, "Master")] * 2 + [
        ("a doctorate", "unsure"),
        ("a doctorate", None),
    ]
    rows = [
        dict(zip(("minimum_qual_requirements", "reviewed_level"), row))
        for row in labelled
    ]
    assert_same_rows(
        collect_tuples(
            quality.audit_degree_rules(make_df(spark, "degree_reviews", rows))
        ),
        [
            ("Master", "Master", 3, 0.6, 0.75),
            ("Master", "Unspecified", 2, 0.4, 1.0),
            ("Bachelor", "Master", 1, 1.0, 0.25),
        ],
    )


def test_outliers_exclude_exactly_three_times_median_and_titles_with_few_postings(
    spark,
):
    salaries = {
        "Clerk": [9, 10, 20, 40, 90, 91, 0],
        "Few": [1, 1, 1, 99, None],
        None: [1] * 5 + [99],
    }
    rows = [
        make_posting(amount, civil_service_title=title)
        for title in salaries
        for amount in salaries[title]
    ]
    outliers_df = quality.find_salary_outliers(make_df(spark, "postings", rows))
    columns = ("civil_service_title", "salary_mid_annual", "title_median", "direction")
    assert sorted(collect_tuples(outliers_df, *columns)) == [
        ("Clerk", 9, 30, "low"),
        ("Clerk", 91, 30, "high"),
    ]
