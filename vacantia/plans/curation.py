"""Build the curated table of cleaned, typed and enriched postings and publish it as Parquet."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from vacantia.functions.pay import pay_statistics
from vacantia.operators import profiling
from vacantia.operators.cleaning import drop_columns, sanitize_names
from vacantia.operators.features import add_age, compute_export_stats, prepare_postings
from vacantia.schema import (
    COLUMN_TO_CURATED_NAME,
    DERIVED_COLUMNS,
    SCHEDULE_COLUMN,
    passthrough_name,
)
from vacantia.sources import folders
from vacantia.sources.csv_export import read_export
from vacantia.sources.parquet import (
    check_row_count,
    read_back,
    write_counted,
    write_table,
)
from vacantia.sources.scratch import new_scratch_path, stage_with_metrics
from vacantia.sources.tables import read_postings_with_inferred_schema

# String columns that are published as is, without trimming whitespace.
_VERBATIM_COLUMNS = (
    "job_id",
    "num_of_positions",
    "title_code",
    SCHEDULE_COLUMN,
    "hours_shift",
)


def _get_output_name(column: str) -> str:
    if column in DERIVED_COLUMNS:
        return column
    return COLUMN_TO_CURATED_NAME.get(column) or passthrough_name(column)


def published(prepared_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Map prepared postings to the curated table's schema.

    Empty strings become null, as they do in a CSV file. Unknown columns pass through with
    sanitized names, and ``keep_cols`` retain their original names.
    """
    verbatim_cols = [
        column for column in _VERBATIM_COLUMNS if column in prepared_df.columns
    ]
    df = prepared_df.withColumns(
        {column: nullif(column, lit("")) for column in verbatim_cols}
    )
    return sanitize_names(
        drop_columns(df),
        lambda name: name if name in keep_cols else _get_output_name(name),
    )


def curate(
    postings: DataFrame, age: bool = True, as_of: datetime.date | None = None
) -> DataFrame:
    """Curate raw postings without dropping rows. See ``prepare_postings`` for the age options."""
    return published(prepare_postings(postings, age=age, as_of=as_of))


def publish_curated(
    postings: DataFrame,
    output_folder: str,
    files: int | None = None,
    by_year: bool = False,
) -> DataFrame:
    """Overwrite the curated table, validate its row count against the input and read it back.

    Input stats are computed first, so unreadable input fails before the existing table is changed.
    ``by_year`` partitions the output by posting year, with a separate partition for undated rows.
    """
    row_count, latest_date = compute_export_stats(postings)
    return write_table(
        curate(postings, as_of=latest_date),
        output_folder,
        files=files,
        partition_by=["posting_year"] if by_year else [],
        expected_rows=row_count,
    )


def curate_export(
    spark: SparkSession, input_folder: str, output_folder: str, files: int | None = None
) -> DataFrame:
    """Curate a folder of CSV files, write the result as Parquet and return the written table.

    The files are parsed once into a staging table before the existing output is changed. The
    latest posting date is only known after staging, so ages are computed during the final write.
    """
    folders.check_input_outside_output(spark, input_folder, output_folder)
    date_col = COLUMN_TO_CURATED_NAME["posting_date"]
    staged_df, metrics = stage_with_metrics(
        curate(read_export(spark, input_folder), as_of=datetime.date.max),
        rows=count("*"),
        newest=F.max(date_col),
    )
    curated_df = add_age(staged_df, date_col, metrics["newest"])
    return write_table(
        curated_df, output_folder, files=files, expected_rows=metrics["rows"]
    )


def rebuild_year(postings: DataFrame, table_folder: str, year: int) -> DataFrame:
    """Overwrite one partition of a year-partitioned table and read the full table back.

    Other partitions are unchanged. Ages remain relative to the latest posting across all years.
    """
    year_filter = col("posting_year") == year
    year_df = curate(postings).filter(year_filter)
    rows_written = write_counted(
        year_df, table_folder, ["posting_year"], partitionOverwriteMode="dynamic"
    )
    partition_folder = f"{table_folder}/posting_year={year}"
    if not rows_written and folders.exists(postings.sparkSession, partition_folder):
        # Dynamic overwrite only replaces partitions that receive rows, so clear this one directly.
        write_counted(year_df.drop("posting_year").limit(0), partition_folder)
    stored_df = read_back(year_df, table_folder)
    check_row_count(
        partition_folder, stored_df.filter(year_filter).count(), rows_written
    )
    return stored_df


def summarize_by_year(curated_df: DataFrame) -> DataFrame:
    """Compute row count, pay statistics and minimum age per year to validate a published table."""
    yearly_stats = curated_df.groupBy("posting_year").agg(
        count("*").alias("row_count"),
        *pay_statistics(),
        F.min("days_since_posted").alias("min_days_since_posted"),
    )
    return yearly_stats.drop("min_salary", "max_salary")


def curated_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table without writing it."""
    return curate(read_postings_with_inferred_schema(spark, data_dir))


def parquet_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table as Parquet and read it back."""
    return publish_curated(
        read_postings_with_inferred_schema(spark, data_dir),
        new_scratch_path(spark, "curated"),
    )


def parquet_read_back_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table as Parquet and return the output's row and column counts."""
    return profiling.shape(parquet_sink_query(spark, data_dir))


def publish_by_year_query(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Publish the curated table partitioned by year, rebuild one year and summarise the result."""
    postings = read_postings_with_inferred_schema(spark, data_dir)
    output_folder = new_scratch_path(spark, "curated-by-year")
    publish_curated(postings, output_folder, by_year=True)
    return summarize_by_year(rebuild_year(postings, output_folder, year))
