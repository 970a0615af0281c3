"""Cleaning transformations. Each is a single lazy projection, and only the filters drop rows."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit, when

from vacantia.functions.degrees import UNSPECIFIED
from vacantia.functions.names import named, safe_name
from vacantia.functions.parsing import to_count, to_date, to_money
from vacantia.functions.pay import PAY_COLUMN
from vacantia.functions.text import clean
from vacantia.schema import (
    DATE_COLUMNS,
    DROPPED_COLUMNS,
    LABEL_COLUMNS,
    SALARY_BOUNDS,
    validate_column_names,
)


def _transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    transformed = {column: transform(named(column)) for column in columns}
    return df.withColumns(transformed) if transformed else df


def clean_strings(df: DataFrame, columns: Iterable[str] = LABEL_COLUMNS) -> DataFrame:
    """Trim string columns and convert blank values to null."""
    return _transform_columns(df, columns, clean)


def fill_category(df: DataFrame, default: str = UNSPECIFIED) -> DataFrame:
    """Clean the job category and fill missing values with ``default``."""
    return df.withColumn("job_category", coalesce(clean("job_category"), lit(default)))


def clean_labels(df: DataFrame, columns: Iterable[str] = LABEL_COLUMNS) -> DataFrame:
    """Clean label columns, filling the job category if it is among them."""
    columns = list(columns)
    df = clean_strings(df, [column for column in columns if column != "job_category"])
    return fill_category(df) if "job_category" in columns else df


def parse_money(df: DataFrame, columns: Iterable[str] = SALARY_BOUNDS) -> DataFrame:
    """Parse amounts such as ``$52,000.00`` as doubles; unparseable values become null."""
    return _transform_columns(df, columns, to_money)


def parse_dates(
    df: DataFrame,
    columns: Iterable[str] = DATE_COLUMNS,
    other_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse date or timestamp strings as dates, skipping columns missing from the input."""
    existing_columns = [column for column in columns if column in df.columns]
    return _transform_columns(
        df, existing_columns, lambda text: to_date(text, other_formats)
    )


def parse_positions(df: DataFrame) -> DataFrame:
    """Parse the vacancy count into ``num_positions``, keeping the source column."""
    return df.withColumn("num_positions", to_count("num_of_positions"))


def drop_columns(df: DataFrame, columns: Iterable[str] = DROPPED_COLUMNS) -> DataFrame:
    """Drop the columns excluded from the published output, if present."""
    return df.drop(*columns)


def sanitize_names(
    df: DataFrame, rename: Callable[[str], str] = safe_name
) -> DataFrame:
    """Sanitize all column names; raise ``HeaderError`` if any would be empty or duplicated."""
    new_names = [rename(name) for name in df.columns]
    validate_column_names(df.columns, new_names)
    return df.toDF(*new_names)


def _filter_without_pushdown(
    df: DataFrame, column: str, condition: Column
) -> DataFrame:
    """Filter on a parsed column without parsing it again.

    Predicate pushdown would move a plain filter below the projection and repeat the parsing.
    Exploding a single-element array, or null for rejected rows, is not pushed down.
    """
    return df.withColumn(column, explode(when(condition, array(column))))


def filter_valid_pay(df: DataFrame) -> DataFrame:
    """Keep rows with positive annual pay."""
    return _filter_without_pushdown(df, PAY_COLUMN, col(PAY_COLUMN) > 0)


def filter_valid_dates(df: DataFrame, column: str = "posting_date") -> DataFrame:
    """Keep rows where the parsed date is not null."""
    return _filter_without_pushdown(df, column, isnotnull(column))
