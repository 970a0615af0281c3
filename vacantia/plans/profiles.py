"""Data profiling of the raw export before cleaning."""

import logging
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, nullifzero

from vacantia.functions.names import named
from vacantia.operators import profiling
from vacantia.schema import SALARY_BOUNDS, SCHEDULE_COLUMN
from vacantia.sources.parquet import write_table
from vacantia.sources.scratch import checkpoint, new_scratch_path
from vacantia.sources.tables import read_postings, read_postings_with_inferred_schema

log = logging.getLogger(__name__)

# Columns used for distinct counts and for previews, respectively.
CATEGORICAL_COLUMNS = (
    "posting_type",
    "salary_frequency",
    SCHEDULE_COLUMN,
    "job_category",
)
PREVIEW_COLUMNS = (
    "job_id",
    "agency",
    "job_category",
    *SALARY_BOUNDS,
    "salary_frequency",
    "posting_date",
)

# A column is too sparse to keep when more than this share of its values is missing.
MAX_MISSING_SHARE = Fraction(30, 100)


class ExportProfile(NamedTuple):
    """Column statistics (one row per column) and a five-row preview of the export."""

    columns: DataFrame
    preview: DataFrame


def profile_export(postings: DataFrame) -> ExportProfile:
    """Profile a raw export's shape, missing values and distinct counts, with a preview."""
    return ExportProfile(
        profiling.profile(postings, CATEGORICAL_COLUMNS),
        profiling.preview(postings, PREVIEW_COLUMNS),
    )


def drop_sparse_columns(
    df: DataFrame, output_path: str, max_missing_share: Fraction = MAX_MISSING_SHARE
) -> DataFrame:
    """Write ``df`` without its sparse columns and report whether each column was dropped.

    Parquet requires at least one column, so nothing is written if all columns are too sparse.
    """
    profile = checkpoint(profiling.profile(df))
    column_stats = sorted(profile.collect(), key=lambda stats: stats.column_position)
    row_count = column_stats[0].row_count
    retained_columns = [
        stats.column_name
        for stats in column_stats
        if stats.missing_count <= max_missing_share * row_count
    ]
    if retained_columns:
        write_table(
            df.select(*map(named, retained_columns)),
            output_path,
            expected_rows=row_count,
        )
    output_position = array_position(
        lit(retained_columns).cast("array<string>"), col("column_name")
    ).cast("int")
    return profile.select(
        "column_name",
        expr("missing_count / greatest(row_count, 1)").alias("missing_share"),
        (output_position == 0).alias("dropped"),
        nullifzero(output_position).alias("output_position"),
    )


def profile_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return types, missing counts and distinct counts for the raw columns, and log a preview."""
    profile = profile_export(read_postings_with_inferred_schema(spark, data_dir))
    log.info("Preview: %s", profile.preview.collect())
    return profile.columns


def preview_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five raw postings with their agency, category, pay and date."""
    return profiling.preview(
        read_postings_with_inferred_schema(spark, data_dir), PREVIEW_COLUMNS
    )


def table_shape_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's row and column counts."""
    return profiling.shape(read_postings_with_inferred_schema(spark, data_dir))


def null_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or blank values in each raw column."""
    return profiling.count_missing_values(
        read_postings_with_inferred_schema(spark, data_dir)
    )


def distinct_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct raw values in each categorical column."""
    return profiling.distinct_counts(
        read_postings(spark, data_dir), CATEGORICAL_COLUMNS
    )


def salary_frequencies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw pay frequencies, for checking against the annualization rules."""
    return profiling.distinct_values(read_postings(spark, data_dir), "salary_frequency")


def drop_sparse_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export without columns that are over 30% missing and report which were dropped."""
    postings = read_postings_with_inferred_schema(spark, data_dir)
    return drop_sparse_columns(postings, new_scratch_path(spark, "dense-postings"))
