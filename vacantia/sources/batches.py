"""Parquet tables written in numbered batches, so that any step can be retried safely.

A batch is committed once Spark writes a ``_SUCCESS`` marker to its folder. A partial batch is
invisible to readers and is overwritten on retry; a committed batch is never rewritten.
Each table supports a single writer at a time.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from vacantia.operators.ranking import get_latest_per_key
from vacantia.sources import folders

BATCH_COLUMN = "batch"

# Overwrite the entire batch and write a _SUCCESS marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class BatchLog:
    """An append-only table that stores each batch in ``<folder>/batch=<batch_id>``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._schema = schema

    def folder_of(self, batch_id: int | str) -> str:
        """Return the path of a batch's folder."""
        return f"{self.folder}/{BATCH_COLUMN}={batch_id}"

    def finished(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = folders.glob_paths(self.spark, f"{self.folder_of('*')}/_SUCCESS")
        return sorted(
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return folders.exists(self.spark, f"{self.folder_of(batch_id)}/_SUCCESS")

    def write(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch even if committed, for tables whose commits another table tracks."""
        writer = df.write.options(**_WRITE_OPTIONS)
        writer.parquet(
            self.folder_of(batch_id), mode="overwrite", partitionBy=list(partition_by)
        )
        self._schema = df.schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            self.write(batch_id, df)

    def read_numbered(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        paths = [
            self.folder_of(n)
            for n in (self.finished() if batch_ids is None else batch_ids)
        ]
        if not paths:
            raise FileNotFoundError(f"No finished batch in {self.folder}")
        if self._schema is None:
            self._schema = self.spark.read.parquet(paths[-1]).schema
        schema = StructType([*self._schema, StructField(BATCH_COLUMN, LongType())])
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed)."""
        return self.read_numbered(batch_ids).drop(BATCH_COLUMN)

    def read_last(self) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        return self.read(self.finished()[-1:])


class UpsertTable:
    """A merge-on-read table that keeps the latest row per key, according to ``order``.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table.
    Every ``compact_after`` batches, the table is compacted into a snapshot that later reads
    start from. By default, rows are ordered by batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        order: Sequence[str] = (BATCH_COLUMN,),
        compact_after: int = 16,
    ):
        self.key = key
        self.order = order
        self.compact_after = compact_after
        self._updates = BatchLog(spark, f"{folder}/updates")
        self._merged = BatchLog(spark, f"{folder}/merged")

    def finished(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._updates.finished()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch idempotently. New batch IDs must be increasing."""
        committed_ids = self.finished()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {committed_ids[-1]}"
            )
        self._updates.write(batch_id, df)
        if len(self._layers(batch_id)[1]) >= self.compact_after:
            self._merged.write(batch_id, self.read(batch_id))

    def read(self, as_of_batch: int | None = None) -> DataFrame:
        """Read the current table, or its state as of ``as_of_batch`` (inclusive)."""
        base_ids, update_ids = self._layers(as_of_batch)
        if not update_ids:
            return self._merged.read(base_ids)
        df = self._updates.read_numbered(update_ids)
        if base_ids:
            df = df.unionByName(self._merged.read_numbered(base_ids))
        return self._winners(df)

    def read_updates(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the latest row per key from the given batches only."""
        return self._winners(self._updates.read_numbered(batch_ids))

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.key, self.order).drop(BATCH_COLUMN)

    def _layers(self, as_of_batch: int | None) -> tuple[list[int], list[int]]:
        def filter_as_of(batch_ids: list[int]) -> list[int]:
            return [n for n in batch_ids if as_of_batch is None or n <= as_of_batch]

        base_ids = filter_as_of(self._merged.finished())[-1:]
        return base_ids, [
            n for n in filter_as_of(self.finished()) if not base_ids or n > base_ids[0]
        ]
