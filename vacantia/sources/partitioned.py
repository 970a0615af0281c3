"""A Parquet table that a stream appends to in micro-batches and reads by partition."""

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vacantia.sources import folders

PARTITION_COLUMN = "part"

_SEGMENT_PATTERN = re.compile(
    rf"/{PARTITION_COLUMN}=(-?\d+)/batch=(\d+)/whole=(true|false)$"
)


class PartitionedLog:
    """A log partitioned by integer ``part``, in ``<folder>/part=<p>/batch=<n>/whole=<true|false>``.

    A ``whole=true`` segment is a snapshot of its partition as of that batch, so reads start at the
    latest snapshot. A partition is compacted into a snapshot at ``compact_after`` segments.
    A batch is committed once its marker file exists; a retry overwrites only its own segments.
    Batch IDs must be increasing, and each table supports a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        compact_after: int = 8,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.compact_after = compact_after

    def read(
        self, partitions: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all), optionally as they were ``before`` a batch."""
        segments = self._segments(
            partitions, self._next_batch() if before is None else before
        )
        return self._load([path for paths in segments.values() for path in paths])

    def read_appended(self, partitions: Iterable[int], batch_id: int) -> DataFrame:
        """Read the rows that one batch appended to the given partitions."""
        return self._load(self._matching(partitions, f"batch={batch_id}/whole=false"))

    def append(self, batch_id: int, df: DataFrame, partitions: Iterable[int]) -> None:
        """Append rows to the given partitions, unless the batch is already committed."""
        if folders.exists(self.spark, self._marker(batch_id)):
            return
        self._write(batch_id, df, whole=False)
        segments = self._segments(partitions, batch_id)
        to_compact = [
            part for part, paths in segments.items() if len(paths) >= self.compact_after
        ]
        if to_compact:
            merged_df = self.read(to_compact, batch_id).unionByName(
                self.read_appended(to_compact, batch_id)
            )
            self._write(batch_id, merged_df, whole=True)
        folders.touch(self.spark, self._marker(batch_id))

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Replace the partitions present in ``df``, unless the batch is already committed."""
        if not folders.exists(self.spark, self._marker(batch_id)):
            self._write(batch_id, df, whole=True)
            folders.touch(self.spark, self._marker(batch_id))

    def _write(self, batch_id: int, df: DataFrame, whole: bool) -> None:
        segment_cols = {"batch": lit(batch_id), "whole": lit(whole)}
        segment_df = df.hint("rebalance", PARTITION_COLUMN).withColumns(segment_cols)
        writer = segment_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.folder,
            mode="overwrite",
            partitionBy=[PARTITION_COLUMN, "batch", "whole"],
        )

    def _marker(self, batch_id: int | str) -> str:
        return f"{self.folder}/_finished/{batch_id}"

    def _next_batch(self) -> int:
        markers = folders.glob_paths(self.spark, self._marker("*"))
        return max(
            (int(marker.rpartition("/")[2]) + 1 for marker in markers), default=0
        )

    def _matching(self, partitions: Iterable[int] | None, pattern: str) -> list[str]:
        partition_glob = (
            "*" if partitions is None else ",".join(map(str, sorted(partitions)))
        )
        return folders.glob_paths(
            self.spark,
            f"{self.folder}/{PARTITION_COLUMN}={{{partition_glob}}}/{pattern}",
        )

    def _segments(
        self, partitions: Iterable[int] | None, before: int
    ) -> dict[int, list[str]]:
        """Return each partition's segment paths, starting from its latest snapshot."""
        matches = (
            _SEGMENT_PATTERN.search(path)
            for path in self._matching(partitions, "batch=*/whole=*")
        )
        active_segments = defaultdict(list)
        for segment in sorted(
            matches, key=lambda segment: (int(segment[2]), segment[3])
        ):
            if int(segment[2]) < before:
                previous_paths = (
                    [] if segment[3] == "true" else active_segments[int(segment[1])]
                )
                active_segments[int(segment[1])] = [*previous_paths, segment.string]
        return active_segments

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if paths:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*paths).select(*self.schema.names)
