"""Parquet sink with read-after-write verification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from vacantia.sources.folders import check_safe_to_overwrite


class VerificationError(RuntimeError):
    """Raised when a written table does not contain the expected rows."""


def check_row_count(table: str, actual: int, expected: int) -> None:
    """Raise if a table's row count differs from the expected count."""
    if actual != expected:
        raise VerificationError(f"{table} holds {actual} rows instead of {expected}")


def write_counted(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> int:
    """Overwrite a Parquet table and return the row count observed during the write."""
    check_safe_to_overwrite(rows.sparkSession, folder)
    observation = Observation()
    writer = rows.observe(observation, count("*").alias("rows")).write
    writer.option("partitionOverwriteMode", "static").options(**options).parquet(
        folder, mode="overwrite", partitionBy=list(partition_by)
    )
    return observation.get["rows"]


def read_back(rows: DataFrame, folder: str) -> DataFrame:
    """Read a written table with the schema of ``rows``, preserving types even if it is empty."""
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_table(
    rows: DataFrame,
    folder: str,
    *,
    files: int | None = None,
    partition_by: Sequence[str] = (),
    expected_rows: int | None = None,
) -> DataFrame:
    """Overwrite a Parquet table, verify its row count and return the written table.

    By default, each task writes its own file. Setting ``files`` repartitions the output, which
    adds a shuffle but preserves upstream parallelism. The count is checked against
    ``expected_rows`` if given, otherwise against the count observed during the write.
    """
    row_count = write_counted(
        rows.repartition(files) if files else rows, folder, partition_by
    )
    table_df = read_back(rows, folder)
    check_row_count(
        folder, table_df.count(), row_count if expected_rows is None else expected_rows
    )
    return table_df
