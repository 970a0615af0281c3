"""Test cleaning, feature engineering and profiling on tables with missing or unusual columns."""

import datetime
from fractions import Fraction

import pytest

from tests.helpers import make_df, make_posting, collect_tuples
from vacantia.operators import cleaning, features, profiling
from vacantia.plans.preparation import build_analysis_tables
from vacantia.plans.profiles import drop_sparse_columns, profile_export
from vacantia.schema import DERIVED_COLUMNS, POSTING_COLUMNS, HeaderError
from vacantia.sources.tables import read_postings


def test_pay_rates_convert_to_annual_midpoints(spark):
    rates = [
        (50000, 70000, "Annual"),
        (20, 30, "Hourly"),
        (100, 200, "Daily"),
        (100, 200, None),
        (100, None, "Annual"),
        (1e308, -1e308, "Hourly"),
    ]
    schema = "salary_range_from double, salary_range_to double, salary_frequency string"
    annual_df = features.add_annual_salary(make_df(spark, schema, rates))
    midpoints = [pay for (pay,) in collect_tuples(annual_df, "salary_mid_annual")]
    assert midpoints == [60_000, 52_000, 39_000, 150, None, None]


def test_parse_dates_accepts_additional_formats(spark):
    df = make_df(
        spark, "posting_date string", [("2024-3-4",), ("03/04/2024",), ("soon",)]
    )
    expected_date = datetime.date(2024, 3, 4)
    parsed_df = cleaning.parse_dates(df, other_formats=["MM/dd/yyyy"])
    assert collect_tuples(parsed_df) == [(expected_date,), (expected_date,), (None,)]


def test_clean_labels_is_idempotent(spark, data_dir):
    cleaned_df = cleaning.clean_labels(read_postings(spark, data_dir))
    assert cleaning.clean_labels(cleaned_df).exceptAll(cleaned_df).isEmpty()


def test_preparation_appends_all_features_in_order(spark):
    prepared_df = features.prepare_postings(make_df(spark, "postings", [{}]))
    assert prepared_df.columns == [*POSTING_COLUMNS, *DERIVED_COLUMNS]
    non_null_values = {
        name: value
        for name, value in prepared_df.first().asDict().items()
        if value is not None
    }
    assert non_null_values == {
        "job_category": "Unspecified",
        "degree_level": "Unspecified",
        "salary_band": "Unknown",
    }


def test_optional_columns_may_be_absent(spark):
    optional_columns = (
        "post_until",
        "process_date",
        "full_time_part_time_indicator",
        "to_apply",
    )
    raw_df = make_df(spark, "postings", [{"posting_date": "2024-11-05"}]).drop(
        *optional_columns
    )
    prepared_df = cleaning.drop_columns(features.prepare_postings(raw_df))
    assert not set(optional_columns) & set(prepared_df.columns)
    assert "hours_shift" in prepared_df.columns
    assert collect_tuples(prepared_df, "posting_quarter", "is_full_time") == [
        ("Q4", None)
    ]
    assert dict(prepared_df.dtypes)["is_full_time"] == "int"


def test_posting_age_is_relative_to_latest_posting_even_without_valid_salary(spark):
    rows = [
        make_posting(0.5, posting_date="2024-01-01"),
        make_posting(0, posting_date="2024-01-11"),
    ]
    raw_df = make_df(spark, "postings", [*rows, make_posting(-1), make_posting(None)])
    tables = build_analysis_tables(raw_df)
    assert tables.all_rows.count() == 4
    assert collect_tuples(
        tables.paid_rows, "salary_mid_annual", "days_since_posted"
    ) == [(0.5, 10)]
    as_of_df = features.prepare_postings(
        raw_df, "days_since_posted", as_of=datetime.date(2024, 2, 1)
    )
    assert collect_tuples(as_of_df) == [(31,), (21,), (None,), (None,)]


@pytest.mark.parametrize("names", [("a b", "A/B"), ("fine", "???")])
def test_sanitize_names_rejects_empty_or_colliding_names(spark, names):
    with pytest.raises(HeaderError, match="empty or clash"):
        cleaning.sanitize_names(make_df(spark, "x string, y string", []).toDF(*names))


def test_profile_handles_arbitrary_column_names_and_types(spark):
    rows = [
        ("a", 1.0),
        ("a", None),
        ("", float("nan")),
        (" ", 2.0),
        (None, 2.0),
        ("\t", 2.0),
    ]
    df = make_df(spark, "x string, y double", rows).toDF("it's a.`b`", "rows")
    assert collect_tuples(profiling.profile(df, ["it's a.`b`"])) == [
        ("it's a.`b`", 1, "string", 6, 2, 3, 5),
        ("rows", 2, "double", 6, 2, 1, None),
    ]
    assert profile_export(df).preview.count() == 5


def test_column_at_sparsity_threshold_is_retained(spark, tmp_path):
    rows = [(" " if n < 4 else "x", None if n < 3 else " y", str(n)) for n in range(10)]
    df = make_df(spark, "a string, b string, c string", rows).toDF(
        "over", "at.limit", "full"
    )
    assert collect_tuples(drop_sparse_columns(df, str(tmp_path / "dense"))) == [
        ("over", 0.4, True, None),
        ("at.limit", 0.3, False, 1),
        ("full", 0.0, False, 2),
    ]
    assert set(collect_tuples(spark.read.parquet(str(tmp_path / "dense")))) == {
        row[1:] for row in rows
    }
    strict_report = drop_sparse_columns(df, str(tmp_path / "strict"), Fraction(0))
    assert collect_tuples(strict_report, "dropped") == [(True,), (True,), (False,)]
