"""Schemas and readers for the five input tables, each stored as ``<data_dir>/<name>.parquet``."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, octet_length, spark_partition_id

from vacantia.schema import POSTING_COLUMNS


def _text(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    "postings": _text(POSTING_COLUMNS),
    "posting_changes": (
        "change_id bigint, change_kind string, changed_at timestamp_ntz, "
        f"published_at timestamp_ntz, {_text(POSTING_COLUMNS)}"
    ),
    "posting_snapshots": (
        "job_id string, posting_type string, process_date string, agency string, "
        "business_title string, job_category string, num_of_positions string, "
        "salary_range_from string, salary_range_to string, salary_frequency string"
    ),
    "posting_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, csv_text string",
    "degree_reviews": (
        "review_id bigint, job_id string, minimum_qual_requirements string, "
        "reviewed_level string, reviewed_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known columns of the raw export."""
    return read_table(spark, data_dir, "postings")


def read_postings_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export with an inferred schema, to profile or pass through all columns."""
    return spark.read.parquet(f"{data_dir}/postings.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Stream a table's Parquet files as they arrive in a folder.

    ``options``, such as ``maxFilesPerTrigger``, are passed to Spark's file source.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    return reader.options(**options).parquet(folder)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if most would be idle, ahead of expensive work.

    Large inputs already have enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )


def repartition_by_size(df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Like :func:`ensure_parallelism`, but limit each task to about ``bytes_per_task`` of text.

    A compressed split can expand to many times its size, so partition sizes are measured first.
    """
    row_bytes = octet_length(concat_ws(" ", *df.columns))
    partition_sizes_df = df.groupBy(spark_partition_id()).agg(
        F.sum(row_bytes).alias("bytes")
    )
    total_bytes, max_bytes = partition_sizes_df.agg(
        F.sum("bytes"), F.max("bytes")
    ).first()
    if (max_bytes or 0) <= bytes_per_task:
        return ensure_parallelism(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        parallelism * math.ceil(total_bytes / bytes_per_task / parallelism)
    )
