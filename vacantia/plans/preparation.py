"""Queries for inspecting each cleaning and feature engineering step on the full export."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vacantia.functions.pay import PAY_COLUMN
from vacantia.operators import cleaning
from vacantia.operators.features import prepare_postings
from vacantia.schema import (
    ANNUAL_COLUMNS,
    CALENDAR_COLUMNS,
    DATE_COLUMNS,
    EXPORT_HEADER,
    FEATURE_COLUMNS,
    LABEL_COLUMNS,
    SALARY_BOUNDS,
    SCHEDULE_COLUMN,
)
from vacantia.sources.tables import read_postings, read_postings_with_inferred_schema

ANALYSIS_COLUMNS = (
    "job_id",
    "agency",
    "posting_type",
    "business_title",
    "job_category",
    "salary_frequency",
    "preferred_skills",
    "posting_date",
    *FEATURE_COLUMNS,
)


class AnalysisTables(NamedTuple):
    """Analysis inputs: ``all_rows`` for demand metrics and ``paid_rows`` for pay metrics."""

    all_rows: DataFrame
    paid_rows: DataFrame


def build_analysis_tables(postings: DataFrame) -> AnalysisTables:
    """Return cleaned postings with all features and skills text, before and after the pay filter.

    Posting age is relative to the latest posting overall, even if it has no valid pay.
    """
    all_rows = prepare_postings(postings, *ANALYSIS_COLUMNS)
    return AnalysisTables(all_rows, cleaning.filter_valid_pay(all_rows))


def _prepared(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return prepare_postings(read_postings(spark, data_dir), "job_id", *columns)


def analysis_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input for salary analyses: postings with valid pay and all features."""
    return build_analysis_tables(read_postings(spark, data_dir)).paid_rows


def clean_strings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the label columns and convert blanks to null, without filling missing values."""
    return cleaning.clean_strings(
        read_postings(spark, data_dir).select("job_id", *LABEL_COLUMNS)
    )


def fill_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's category, defaulting to ``Unspecified``."""
    return _prepared(spark, data_dir, "job_category")


def clean_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label columns as used in all analyses: trimmed, with missing categories filled."""
    return _prepared(spark, data_dir, *LABEL_COLUMNS)


def parse_money_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both salary bounds as numbers without annualizing them."""
    return _prepared(spark, data_dir, *SALARY_BOUNDS)


def parse_dates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse whichever of the four date columns are present in the export."""
    parsed = cleaning.parse_dates(read_postings_with_inferred_schema(spark, data_dir))
    return parsed.select(
        "job_id", *(column for column in DATE_COLUMNS if column in parsed.columns)
    )


def parse_positions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed vacancy count with its source column."""
    return _prepared(spark, data_dir, "num_of_positions", "num_positions")


def employment_flag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-time flag with the schedule code it is derived from."""
    return _prepared(spark, data_dir, SCHEDULE_COLUMN, "is_full_time")


def positions_and_schedule_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric vacancy count and full-time flag with their source columns."""
    columns = ("num_of_positions", "num_positions", SCHEDULE_COLUMN, "is_full_time")
    return _prepared(spark, data_dir, *columns)


def annual_salary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and annualized salary range, with its midpoint and band."""
    return _prepared(spark, data_dir, *SALARY_BOUNDS, *ANNUAL_COLUMNS, "salary_band")


def salary_band_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's annual pay and salary band."""
    return _prepared(spark, data_dir, PAY_COLUMN, "salary_band")


def valid_salary_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings included in pay metrics, with their annual pay."""
    return cleaning.filter_valid_pay(_prepared(spark, data_dir, PAY_COLUMN))


def degree_levels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's required education level."""
    return _prepared(spark, data_dir, "degree_level")


def temporal_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's year, month, quarter and age as of the latest posting date."""
    return _prepared(
        spark, data_dir, "posting_date", *CALENDAR_COLUMNS, "days_since_posted"
    )


def all_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pay, education, calendar and schedule features for each posting."""
    return _prepared(spark, data_dir, *FEATURE_COLUMNS)


def drop_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export without the nine columns that are never published."""
    return cleaning.drop_columns(read_postings_with_inferred_schema(spark, data_dir))


def sanitize_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export with sanitized CSV header names."""
    return cleaning.sanitize_names(read_postings(spark, data_dir).toDF(*EXPORT_HEADER))
