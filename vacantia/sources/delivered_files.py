"""Parse CSV files stored one per row, each using its own header.

The input has ``file_id`` and ``csv_text`` columns. Files are split into records in the scan task.
Only records from large files are shuffled, so that they can be parsed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    array_remove,
    array_sort,
    col,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from vacantia.functions import csv_text
from vacantia.functions.names import safe_name_of
from vacantia.schema import (
    HEADER_TO_COLUMN,
    DROPPED_HEADERS,
    EXPORT_HEADER,
    REQUIRED_HEADERS,
)

LARGE_FILE_BYTES = 2**20


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a landing folder's UTF-8 files into the ``posting_files`` schema.

    ``file_id`` is a hash of the path and modification time, so a file name can be redelivered.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        col("content").cast("string").alias("csv_text"),
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the file's raw column names; null if the file has no records."""
    return files.withColumn("header", csv_text.header("csv_text"))


def _normalize_output_names(header: Column | str) -> Column:
    output_names = F.filter(header, lambda name: ~name.isin(*DROPPED_HEADERS))
    return transform(output_names, lambda name: lower(safe_name_of(name)))


def is_valid_header(header: Column | str) -> Column:
    """Check that a header has all required columns and non-empty, unique sanitized names."""
    names = _normalize_output_names(header)
    has_required = size(array_except(lit(list(REQUIRED_HEADERS)), header)) == 0
    return has_required & (size(array_except(names, lit([""]))) == size(names))


def unknown_columns(header: Column | str) -> Column:
    """Return the sanitized ``name`` and 0-based index (``place``) of each non-standard column."""
    column_info = transform(
        header,
        lambda name, index: when(
            ~name.isin(*EXPORT_HEADER),
            struct(safe_name_of(name).alias("name"), index.alias("place")),
        ),
    )
    return array_sort(array_compact(column_info))


def describe_header_columns(files: DataFrame) -> DataFrame:
    """Return one row per header field: its sanitized name, ``dropped`` flag and any ``problem``."""
    headers_df = with_header(files).select(
        "file_id", "header", _normalize_output_names("header").alias("keys")
    )
    columns_df = headers_df.select(
        "file_id", "keys", posexplode("header").alias("place", "raw_name")
    )
    columns_df = columns_df.withColumns(
        {
            "safe_name": safe_name_of("raw_name"),
            "dropped": col("raw_name").isin(*DROPPED_HEADERS),
        }
    )
    name_count = size("keys") - size(array_remove("keys", lower("safe_name")))
    problem = when(col("safe_name") == "", "empty").when(name_count > 1, "clash")
    return columns_df.select(
        "file_id",
        (col("place") + 1).alias("column_position"),
        "raw_name",
        "safe_name",
        "dropped",
        when(~col("dropped"), problem).alias("problem"),
    )


def _extract_raw_records(
    files: DataFrame, headers: Sequence[str], large_bytes: int
) -> DataFrame:
    """Return each record's raw text with its file's column count and column positions."""
    indices = transform(
        lit(list(headers)), lambda name: array_position("header", name) - 1
    )
    layouts_df = with_header(files).select(
        "file_id",
        "csv_text",
        size("header").alias("width"),
        indices.cast("array<int>").alias("places"),
        unknown_columns("header").alias("unknown"),
    )
    exploded = posexplode(csv_text.split_records("csv_text")).alias(
        "record_no", "record"
    )
    is_large = octet_length("csv_text") > large_bytes
    small_df, large_df = (
        layouts_df.filter(condition).select("*", exploded).drop("csv_text")
        for condition in (~is_large, is_large)
    )
    return small_df.unionByName(large_df.repartition("file_id", "record_no")).filter(
        "record_no > 0"
    )


def read_records(
    files: DataFrame,
    headers: Sequence[str] = EXPORT_HEADER,
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Return one row per record after the header, numbered from 1 within each file.

    A record is ``well_formed`` if its field count matches the header. It then has a string column
    for each of ``headers`` (null if empty or missing), with non-empty unknown fields in
    ``extra_fields``. A malformed record has only its ``rejected_text``.
    """
    records_df = (
        _extract_raw_records(files, headers, large_bytes)
        .withColumn("fields", csv_text.split_raw_fields("record"))
        .withColumn("well_formed", size("fields") == col("width"))
    )

    def get_field_value(index: Column) -> Column:
        field = when(col("well_formed"), get("fields", index))
        return when(~field.isin("", '"', '""'), csv_text.unquote(field))

    extra_fields = transform(
        "unknown",
        lambda column: struct(
            column["name"].alias("name"),
            get_field_value(column["place"]).alias("value"),
        ),
    )
    records_df = records_df.withColumns(
        {
            "values": transform("places", get_field_value),
            "extra_fields": F.filter(
                extra_fields, lambda field: field["value"].isNotNull()
            ),
        }
    )
    return records_df.selectExpr(
        "file_id",
        "record_no",
        "well_formed",
        *(
            f"values[{index}] AS {HEADER_TO_COLUMN[name]}"
            for index, name in enumerate(headers)
        ),
        "extra_fields",
        "if(well_formed, null, record) AS rejected_text",
    )
