"""Tests for posting versions and nightly snapshots, with hand-computed expected results."""

from datetime import date, datetime

from tests.helpers import (
    assert_same_rows,
    change,
    make_df,
    make_posting,
    collect_tuples,
)
from vacantia.plans import snapshots, versions


def listed(day, job_id="1", pay=None, **overrides):
    """Build a snapshot row for an internal posting on the given day of July 2025."""
    key = {"job_id": job_id, "posting_type": "Internal"}
    return make_posting(pay, process_date=f"2025-07-{day}", **key | overrides)


def july_date(day):
    return date(2025, 7, day)


def test_keeps_latest_row_and_breaks_ties_by_pay_then_title(spark):
    def make_row(updated, pay, title, posting_type="Internal"):
        labels = {"posting_type": posting_type, "business_title": title}
        return make_posting(pay, job_id="1", posting_updated=updated, **labels)

    rows = [
        make_row("2024-01-01", 99, "Old"),
        make_row(None, 99, "Undated"),
        make_row("2024-01-02", None, "A"),
    ]
    rows += [
        make_row("2024-01-02", 20, title, " Internal")
        for title in ("b", "Z", None, "Z")
    ]
    rows += [
        make_row("2024-01-02", 10, "A"),
        make_row(None, None, None, "internal"),
        make_row(None, 1, "x", " "),
    ]
    assert_same_rows(
        collect_tuples(versions.get_latest_postings(make_df(spark, "postings", rows))),
        [
            ("1", "Internal", date(2024, 1, 2), 20.0, "Z", None, "Unspecified", 8),
            ("1", "internal", None, None, None, None, "Unspecified", 1),
        ],
    )


def test_relisting_after_withdrawal_starts_new_version_even_if_unchanged(spark):
    def make_timestamp(hour):
        return datetime(2025, 7, 1, hour)

    changes = [
        change(1, "new", 0, pay=10),
        change(2, "edit", 1, pay="$10"),
        change(3, "withdraw", 2),
    ]
    changes += [change(5, "edit", 3, pay=20), change(4, "new", 3, pay=10), changes[1]]
    history_df = versions.posting_history(make_df(spark, "posting_changes", changes))
    columns = (
        "version_no",
        "salary_mid_annual",
        "valid_from",
        "valid_to",
        "change_count",
    )
    assert sorted(collect_tuples(history_df, *columns)) == [
        (1, 10, make_timestamp(0), make_timestamp(2), 2),
        (2, 10, make_timestamp(3), make_timestamp(3), 1),
        (3, 20, make_timestamp(3), None, 1),
    ]


def test_drift_uses_previous_available_snapshot_and_separates_null_from_literal_missing(
    spark,
):
    agencies_by_day = {
        18: ["A", "A", "B", None],
        20: [" A", "missing", "", "  "],
        99: ["C"],
    }
    rows = [
        listed(day, agency=agency)
        for day, agencies in agencies_by_day.items()
        for agency in agencies
    ]
    drift_df = snapshots.compute_snapshot_drift(
        make_df(spark, "posting_snapshots", rows)
    )
    # The shares of A and B each fall by 0.25; those of null and the literal "missing" rise by 0.25.
    assert sorted(collect_tuples(drift_df.filter("column_name = 'agency'"))) == [
        (july_date(18), "agency", 4, 0.25, None, None),
        (july_date(20), "agency", 4, 0.5, 0.5, 1),
    ]


def test_diff_ignores_formatting_but_detects_duplicate_key_with_lower_pay(spark):
    rows = [
        listed(18, "same", 1000),
        listed(20, "same", "$1,000"),
        listed(20, "same", 1000),
    ]
    rows += [listed(18, "twice", 50), listed(20, "twice", 50), listed(20, "twice", 40)]
    rows += [listed(18, "gone", 7), listed(20, "new")]
    diff_df = snapshots.diff_snapshots(make_df(spark, "posting_snapshots", rows))
    assert sorted(collect_tuples(diff_df.drop("posting_type"))) == [
        (july_date(20), "gone", "removed", 7, None),
        (july_date(20), "new", "added", None, None),
        (july_date(20), "twice", "changed", 50, 50),
    ]


def test_listing_interval_spans_missing_snapshot_but_ends_when_posting_is_absent(spark):
    rows = [listed(18), listed(20), listed(20), listed(21, job_id=None), listed(22)]
    intervals_df = snapshots.find_listing_intervals(
        make_df(spark, "posting_snapshots", rows)
    )
    assert sorted(collect_tuples(intervals_df.drop("job_id", "posting_type"))) == [
        (1, july_date(18), july_date(20), 2, False),
        (2, july_date(22), july_date(22), 1, True),
    ]


def test_midnight_change_is_reconciled_from_next_snapshot(spark):
    snapshot_rows = [
        listed(1, pay=10),
        listed(1, pay=11),
        listed(2, pay=10),
        listed(4),
        listed(4, "2"),
    ]
    changes = [
        change(1, "new", 0, pay=10),
        change(2, "edit", 24, pay=20),
        change(3, "withdraw", 50),
    ]
    changes.append(change(4, "new", 47.9, job_id="2"))
    mismatches_df = snapshots.reconcile_change_feed(
        make_df(spark, "posting_snapshots", [*snapshot_rows, listed(1, "unknown")]),
        make_df(spark, "posting_changes", changes),
    )
    assert sorted(collect_tuples(mismatches_df.drop("posting_type"))) == [
        (july_date(2), "1", "pay_differs", 2),
        (july_date(2), "2", "missing", 4),
        (july_date(4), "1", "stale", 3),
    ]
