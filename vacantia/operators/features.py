"""Feature engineering for cleaned postings, and the preprocessing shared by every analysis."""

import datetime
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    datediff,
    lit,
    month,
    nanvl,
    quarter,
    year,
)

from vacantia.functions.degrees import DEGREE_PHRASES, Phrases, degree_level
from vacantia.functions.parsing import to_date, to_full_time
from vacantia.functions.pay import (
    BAND_LIMITS,
    PAY_COLUMN,
    PERIODS_PER_YEAR,
    pay_band,
    periods_per_year,
)
from vacantia.operators.cleaning import (
    clean_labels,
    parse_dates,
    parse_money,
    parse_positions,
)
from vacantia.schema import (
    ANNUAL_COLUMNS,
    CALENDAR_COLUMNS,
    DATE_COLUMNS,
    DERIVED_COLUMNS,
    FEATURE_COLUMNS,
    LABEL_COLUMNS,
    POSTING_COLUMNS,
    SALARY_BOUNDS,
    SCHEDULE_COLUMN,
)


class ExportStats(NamedTuple):
    """The row count and latest posting date of an export."""

    rows: int
    newest: datetime.date | None


def compute_export_stats(raw_df: DataFrame) -> ExportStats:
    """Compute the row count and latest posting date in one pass to avoid repeated scans."""
    return ExportStats(*raw_df.agg(count("*"), F.max(to_date("posting_date"))).first())


def add_annual_salary(
    rows: DataFrame, periods: Mapping[str, float] = PERIODS_PER_YEAR
) -> DataFrame:
    """Annualize both parsed salary bounds and add them along with their midpoint."""
    factor = periods_per_year("salary_frequency", periods)
    lower, upper = (col(bound) * factor for bound in SALARY_BOUNDS)
    midpoint = nanvl((lower + upper) / 2, lit(None))
    return rows.withColumns(dict(zip(ANNUAL_COLUMNS, (lower, upper, midpoint))))


def add_degree_level(rows: DataFrame, phrases: Phrases = DEGREE_PHRASES) -> DataFrame:
    """Add the highest education level mentioned in the qualification text."""
    return rows.withColumn(
        "degree_level", degree_level("minimum_qual_requirements", phrases)
    )


def add_calendar(rows: DataFrame) -> DataFrame:
    """Add the year, month and quarter (``Q1`` to ``Q4``) of the parsed posting date."""
    date = col("posting_date")
    date_parts = (year(date), month(date), concat(lit("Q"), quarter(date)))
    return rows.withColumns(dict(zip(CALENDAR_COLUMNS, date_parts)))


def max_subquery(rows: DataFrame, column: str = "posting_date") -> Column:
    """Return a column's maximum as a scalar subquery that reads only that column."""
    return rows.agg(F.max(column)).scalar()


def add_age(
    rows: DataFrame, column: str = "posting_date", as_of: datetime.date | None = None
) -> DataFrame:
    """Add ``days_since_posted``, relative to ``as_of`` or, by default, the latest posting date.

    Using the latest date in the data instead of the current date keeps reruns deterministic.
    """
    end_date = max_subquery(rows, column) if as_of is None else lit(as_of)
    return rows.withColumn("days_since_posted", datediff(end_date, column))


def add_salary_band(
    rows: DataFrame, limits: Mapping[str, float] = BAND_LIMITS
) -> DataFrame:
    """Add ``salary_band`` by bucketing the annual pay."""
    return rows.withColumn("salary_band", pay_band(col(PAY_COLUMN), limits))


def add_full_time_flag(rows: DataFrame) -> DataFrame:
    """Add ``is_full_time``, which is null for all rows if the input has no schedule column."""
    schedule = (
        SCHEDULE_COLUMN if SCHEDULE_COLUMN in rows.columns else lit(None).cast("string")
    )
    return rows.withColumn("is_full_time", to_full_time(schedule))


def add_features(
    cleaned_df: DataFrame,
    features: Collection[str] = FEATURE_COLUMNS,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Apply the transformations that produce ``features`` (all by default) to parsed postings."""
    transforms = (
        (ANNUAL_COLUMNS, add_annual_salary),
        (["degree_level"], add_degree_level),
        (CALENDAR_COLUMNS, add_calendar),
        (["days_since_posted"], lambda df: add_age(df, as_of=as_of)),
        (["salary_band"], add_salary_band),
        (["is_full_time"], add_full_time_flag),
    )
    for output_columns, transform in transforms:
        if any(column in features for column in output_columns):
            cleaned_df = transform(cleaned_df)
    return cleaned_df


def prepare_postings(
    raw_df: DataFrame,
    *columns: str,
    age: bool = True,
    as_of: datetime.date | None = None
) -> DataFrame:
    """Clean and parse raw postings and derive their features, keeping every row.

    If ``columns`` is given, only those columns are returned and only the transformations they
    need are planned. Otherwise, all input columns are kept and all features are appended.
    ``age=False`` omits ``days_since_posted``, the only feature that depends on other rows.
    """
    required = set(columns or (*POSTING_COLUMNS, *DERIVED_COLUMNS))
    if not age:
        required.discard("days_since_posted")
    if "salary_band" in required:
        required.add(PAY_COLUMN)
    if required & {*ANNUAL_COLUMNS}:
        required.update(SALARY_BOUNDS)
    if required & {*CALENDAR_COLUMNS, "days_since_posted"}:
        required.add("posting_date")

    df = clean_labels(
        raw_df, [column for column in LABEL_COLUMNS if column in required]
    )
    df = parse_money(df, [column for column in SALARY_BOUNDS if column in required])
    df = parse_dates(df, [column for column in DATE_COLUMNS if column in required])
    if "num_positions" in required:
        df = parse_positions(df)
    df = add_features(df, required, as_of)
    return df.select(*columns) if columns else df
