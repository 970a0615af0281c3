"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vacantia.sources.batches import UpsertTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count while a query starts and clones the session."""
    with _STREAM_START_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


class StreamingJob(ABC):
    """Base class for jobs whose checkpoint and output table share a folder on durable storage.

    Spark replays an uncommitted micro-batch on restart, and every sink is idempotent, skipping
    batches it has already committed. Restarting a job with the same folder therefore preserves
    exactly-once output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return a writer for the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to Spark; by default it runs until stopped.

        Spark keeps one state store per shuffle partition, and the count is fixed on the first run.
        ``partitions`` sets it for this job, overriding the session's setting for batch workloads.
        """
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _override_shuffle_partitions(self.spark, partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, partitions, availableNow=True).awaitTermination()


def build_upsert_writer(
    aggregated_df: DataFrame,
    table: UpsertTable,
    then: Callable[[int], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated aggregates into ``table``.

    If provided, ``then`` is called with the batch ID after each batch, including replays.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.finished():
            # The rows are already committed, but the batch must still run to update the state store.
            updates_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_id, updates_df)
        if then:
            then(batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
