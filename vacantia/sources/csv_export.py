"""Reader for the CSV export, a folder of files with the same header."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    min_by,
    monotonically_increasing_id,
    when,
)

from vacantia.schema import REQUIRED_HEADERS, HeaderError, validate_header, library_name
from vacantia.sources.csv_parts import write_parts
from vacantia.sources.splits import first_row_per_task, one_split_per_task

# Descriptions contain line breaks and doubled quotes, where Spark's defaults would split records.
DIALECT = {"multiLine": "true", "escape": '"'}

# Each file is parsed by a single task, so files above this size in bytes are split first.
LARGEST_FILE = 2**27

_FILE_OPTIONS = {
    "pathglobfilter",
    "recursivefilelookup",
    "modifiedbefore",
    "modifiedafter",
}


def normalize_column_names(export_df: DataFrame) -> DataFrame:
    """Rename export headers, such as ``Job ID``, to the library's column names."""
    return export_df.toDF(*map(library_name, export_df.columns))


def _collect_file_groups(first_lines: DataFrame) -> list[Row]:
    line_end = "CASE WHEN holds_cr THEN '\r' WHEN ends_in_cr THEN '\r\n' ELSE '\n' END AS line_end"
    groups = first_lines.groupBy(
        "start", F.expr(line_end), when(col("goes_on"), col("file"))
    )
    groups_df = groups.agg(
        collect_list("file").alias("files"), F.max("size").alias("size")
    )
    return groups_df.select("files", "line_end", "size").collect()


def _group_files_by_header(
    spark: SparkSession, folder: str, options: dict[str, str]
) -> list[Row]:
    """Group ``files`` by their first line and its ``line_end``, skipping empty files.

    Executors stop reading after that line and compare it by hash. A file whose header may span
    multiple lines gets its own group. ``size`` is the size of the group's largest file.
    """
    lines_df = spark.read.options(**options).option("lineSep", "\n").text(folder)
    quote_count = """octet_length(value) - octet_length(replace(value, '"'))"""
    exprs = {
        "start": "xxhash64(value)",
        "goes_on": f"({quote_count}) % 2 = 1",
        "ends_in_cr": "endswith(value, '\r')",
        "holds_cr": "contains(rtrim('\r', value), '\r')",
        "size": "_metadata.file_size",
    }
    # Don't filter out a file's later splits yet, so their tasks also stop after one row.
    line_info_df = lines_df.filter(
        "_metadata.file_block_start > 0 OR trim('\r ', value) != ''"
    ).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        *(F.expr(expr).alias(name) for name, expr in exprs.items()),
    )
    with one_split_per_task(spark):
        groups = _collect_file_groups(
            first_row_per_task(line_info_df).filter("block = 0")
        )
    seen_files = [file for group in groups for file in group.files]
    if len(seen_files) == len(lines_df.inputFiles()):
        return groups

    # The remaining files are blank, or shared a task because the number of tasks is capped.
    remaining_df = line_info_df.filter("block = 0").filter(
        ~col("file").isin(seen_files)
    )
    by_file = remaining_df.withColumn("line", monotonically_increasing_id()).groupBy(
        "file"
    )
    return groups + _collect_file_groups(
        by_file.agg(*(min_by(name, "line").alias(name) for name in exprs))
    )


def _get_common_header(
    spark: SparkSession,
    files: Sequence[str],
    required: Sequence[str],
    options: dict[str, str],
) -> list[str]:
    common_header: list[str] = []
    for file in files:
        first_record = spark.read.options(**options).csv(unquote(file)).head()
        header = [name or "" for name in first_record or ()]
        validate_header(header, required)
        if common_header and header != common_header:
            hint = "ingest them as separate deliveries"
            raise HeaderError(f"{files[0]} and {file} do not share one header; {hint}.")
        common_header = header
    validate_header(common_header, required)
    return common_header


def read_export(
    spark: SparkSession,
    folder: str,
    required: Sequence[str] = REQUIRED_HEADERS,
    **options: str,
) -> DataFrame:
    """Read an export as string columns with normalized names; empty fields become null.

    Unknown columns and quoted line breaks are preserved. Every file's header is validated first:
    one that is invalid, or differs from the others even in case or column order, raises
    :class:`HeaderError`. Files larger than ``LARGEST_FILE`` bytes are split across tasks.

    ``options`` are passed to Spark's CSV reader. Options other than file selection could change
    record boundaries, so they disable splitting and each file is read by a single task.
    """
    can_split = set(map(str.lower, options)) <= _FILE_OPTIONS
    options = DIALECT | options
    groups = _group_files_by_header(spark, folder, options)
    header = _get_common_header(
        spark, sorted(min(files) for files, *_ in groups), required, options
    )
    files_by_line_end = defaultdict(list)
    for files, line_end, _ in groups:
        files_by_line_end[line_end] += files
    line_ends_to_split = {
        line_end for _, line_end, size in groups if can_split and size > LARGEST_FILE
    }

    # Unpublished columns may have duplicate names, so read columns by position.
    positional_cols = [f"c{index}" for index in range(len(header))]
    schema = ", ".join(f"{column} string" for column in positional_cols)

    def filter_by_line_end(line_end: str, df: DataFrame) -> DataFrame:
        if len(files_by_line_end) > 1:
            df = df.filter(col("_metadata.file_path").isin(files_by_line_end[line_end]))
        return df

    def read_csv(
        path: str, line_end: str, options: dict[str, str], header: bool
    ) -> DataFrame:
        """Read CSV with an explicit ``lineSep``, so Spark doesn't rewrite quoted line endings."""
        reader = (
            spark.read.schema(schema).option("lineSep", line_end).options(**options)
        )
        return reader.csv(path, header=header)

    def read_records(line_end: str) -> DataFrame:
        df = filter_by_line_end(
            line_end, read_csv(folder, line_end, options, header=True)
        )
        if line_end not in line_ends_to_split:
            return df
        is_large = col("_metadata.file_size") > LARGEST_FILE
        lines_df = spark.read.options(**options).text(folder, lineSep=line_end)
        parts_folder = write_parts(
            filter_by_line_end(line_end, lines_df).filter(is_large), line_end
        )
        return df.filter(~is_large).union(
            read_csv(parts_folder, line_end, DIALECT, header=False)
        )

    unique_names = list(dict.fromkeys(header))
    selected_cols = (positional_cols[header.index(name)] for name in unique_names)
    export_df = reduce(DataFrame.union, map(read_records, sorted(files_by_line_end)))
    return normalize_column_names(export_df.select(*selected_cols).toDF(*unique_names))
