"""Streaming jobs for the change feed, which can deliver duplicate and late events.

Lateness is unbounded, so no watermark could safely expire these jobs' state. The state is stored
in narrow Parquet tables instead of the executors' state stores, where it would grow without
bound. The tables are partitioned by day or by posting key, and each micro-batch reads only the
affected partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    pmod,
    struct,
    to_date,
    unix_date,
    window,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from vacantia.functions.pay import PAY_COLUMN
from vacantia.operators.cleaning import filter_valid_pay
from vacantia.operators.features import prepare_postings
from vacantia.operators.joins import filter_by_keys
from vacantia.operators.keys import (
    CHANGE_ORDER,
    prepare_keyed_postings,
    prepare_keyed_changes,
)
from vacantia.operators.ordered import ROWS_PER_TASK, Ordering, apply_ordered
from vacantia.operators.ranking import get_latest_per_key
from vacantia.schema import POSTING_KEY
from vacantia.sources.batches import BatchLog, UpsertTable
from vacantia.sources.partitioned import PARTITION_COLUMN, PartitionedLog
from vacantia.sources.scratch import stage
from vacantia.streaming.job import StreamingJob


def _assign_partitions(
    df: DataFrame, partition_expr: Column
) -> tuple[DataFrame, list[int]]:
    """Add the partition column and collect its distinct values (a small set of days or buckets)."""
    partitioned_df = df.withColumn(PARTITION_COLUMN, partition_expr.cast("int"))
    return partitioned_df, [
        value
        for (value,) in partitioned_df.select(PARTITION_COLUMN).distinct().collect()
    ]


def _union_with_prior_changes(
    changes_df: DataFrame, prior_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Union new changes with prior changes for the same keys, adding an ``is_new`` flag."""
    matched_df = filter_by_keys(prior_df, changes_df, join_keys).withColumn(
        "is_new", lit(False)
    )
    return changes_df.withColumn("is_new", lit(True)).unionByName(matched_df)


def _change_epoch_day() -> Column:
    return unix_date(to_date("changed_at"))


class ChangeDeduplicator:
    """Deduplicate changes across micro-batches using a partitioned log.

    The partition is derived from the row's content, so duplicates always share a partition.
    """

    def __init__(self, spark: SparkSession, folder: str, partition_expr: Column):
        self.spark = spark
        self.folder = folder
        self.part = partition_expr

    def add(
        self, batch_id: int, changes_df: DataFrame, margin: int = 0
    ) -> tuple[DataFrame, DataFrame]:
        """Store a batch and return its new changes and the prior changes in the affected partitions.

        ``margin`` includes prior changes from that many adjacent partitions on each side. Files in
        other partitions are never listed.
        """
        changes_df, partitions = _assign_partitions(changes_df, self.part)
        log = PartitionedLog(self.spark, self.folder, changes_df.schema)
        new_df = changes_df.distinct().join(
            log.read(partitions, batch_id), "change_id", "left_anti"
        )
        log.append(batch_id, new_df, partitions)
        lookup_partitions = {
            partition + offset
            for partition in partitions
            for offset in range(-margin, margin + 1)
        }
        return log.read_appended(partitions, batch_id), log.read(
            lookup_partitions, batch_id
        )


class CurrentPostings(StreamingJob):
    """Maintain the latest state of each posting, even when changes arrive out of order."""

    CONTENT = ("agency", "business_title", "job_category", PAY_COLUMN, "degree_level")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._postings = UpsertTable(
            spark, f"{folder}/postings", POSTING_KEY, CHANGE_ORDER
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        updates_df = prepare_keyed_changes(stream_df, *self.CONTENT).selectExpr(
            *POSTING_KEY,
            "NOT withdrawn AS is_listed",
            "change_id",
            "changed_at",
            *(f"if(withdrawn, null, {column}) AS {column}" for column in self.CONTENT),
        )
        return updates_df.writeStream.foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        return self._postings.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self._postings.upsert(
            batch_id, get_latest_per_key(updates_df, POSTING_KEY, CHANGE_ORDER)
        )


class WeeklyActivity(StreamingJob):
    """Count each agency's changes by kind in seven-day sliding windows that start every midnight."""

    COUNTS = {
        "change_count": "count(*)",
        "new_count": "count_if(change_kind = 'new')",
        "edit_count": "count_if(change_kind = 'edit')",
        "withdraw_count": "count_if(change_kind = 'withdraw')",
        "late_count": "count_if(late)",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_ddl = ", ".join(f"{name} bigint" for name in self.COUNTS)
        schema = StructType.fromDDL(
            f"agency string, window_start date, {counts_ddl}, {PARTITION_COLUMN} int"
        )
        self._seen = ChangeDeduplicator(spark, f"{folder}/seen", _change_epoch_day())
        self._windows = PartitionedLog(spark, f"{folder}/windows", schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        flagged_df = stream_df.withColumn(
            "late", expr("published_at > changed_at + INTERVAL 24 HOURS")
        )
        changes_df = prepare_postings(
            flagged_df, *CHANGE_ORDER, "agency", "change_kind", "late"
        )
        return changes_df.writeStream.foreachBatch(self._take_in)

    def read(self) -> DataFrame:
        return self._windows.read().drop(PARTITION_COLUMN)

    def _take_in(self, changes_df: DataFrame, batch_id: int) -> None:
        new_df, _ = self._seen.add(batch_id, changes_df)
        weekly_df = (
            new_df.groupBy("agency", window("changed_at", "7 days", "1 day"))
            .agg(
                *(
                    expr(count_expr).alias(name)
                    for name, count_expr in self.COUNTS.items()
                )
            )
            .select(
                "agency", to_date("window.start").alias("window_start"), *self.COUNTS
            )
        )
        weekly_df, partitions = _assign_partitions(weekly_df, unix_date("window_start"))
        combined_df = weekly_df.unionByName(self._windows.read(partitions, batch_id))
        totals_df = combined_df.groupBy("agency", "window_start", PARTITION_COLUMN).agg(
            *(F.sum(name).alias(name) for name in self.COUNTS)
        )
        self._windows.replace(batch_id, totals_df)


class PayChangeAlerts(StreamingJob):
    """Alert when a posting's annual pay changes by more than ``1 / parts`` of its previous value.

    All changes with valid pay are retained. A late change is inserted in event order and the next
    change is re-evaluated, which can raise a new alert or retract an existing one. The history is
    hash-partitioned by posting key; do not change ``num_buckets`` after the job's first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parts: int = 10,
        rows_per_task: int = ROWS_PER_TASK,
        num_buckets: int = 64,
    ):
        super().__init__(spark, folder)
        self.parts = parts
        self.rows_per_task = rows_per_task
        bucket_expr = pmod(xxhash64(*POSTING_KEY), lit(num_buckets))
        self._priced = ChangeDeduplicator(
            spark, f"{folder}/priced-changes", bucket_expr
        )
        self._alerts = UpsertTable(spark, f"{folder}/alerts", ["change_id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = filter_valid_pay(
            prepare_keyed_changes(stream_df, PAY_COLUMN).filter("NOT withdrawn")
        ).drop("withdrawn")
        return valid_df.writeStream.foreachBatch(self._take_in)

    def read(self) -> DataFrame:
        return self._alerts.read().filter("stands").drop("stands")

    def _take_in(self, changes_df: DataFrame, batch_id: int) -> None:
        history_df = stage(
            _union_with_prior_changes(
                *self._priced.add(batch_id, changes_df), POSTING_KEY
            )
        )
        alerts_df = apply_ordered(
            history_df,
            POSTING_KEY,
            CHANGE_ORDER,
            self._assessed,
            self.rows_per_task,
            distinct=False,
        )
        self._alerts.upsert(batch_id, alerts_df)

    def _assessed(self, history_df: DataFrame, ordering: Ordering) -> DataFrame:
        """Compute alerts for new changes and re-evaluate stored changes that directly follow one."""
        lagged_df = ordering.previous(
            history_df, struct("change_id", PAY_COLUMN, "is_new")
        )
        exceeds_threshold = f"{self.parts} * abs({PAY_COLUMN} - previous.{PAY_COLUMN}) > previous.{PAY_COLUMN}"
        return lagged_df.filter(
            f"if(is_new, {exceeds_threshold}, previous.is_new)"
        ).selectExpr(
            "change_id",
            *POSTING_KEY,
            "changed_at",
            "previous.change_id AS previous_change_id",
            f"previous.{PAY_COLUMN} AS old_salary",
            f"{PAY_COLUMN} AS new_salary",
            f"{exceeds_threshold} AS stands",
        )


class InternalToExternal(StreamingJob):
    """Join each internal listing to the same job's external listings within the next ``days`` days.

    A pair is appended once both of its changes have arrived. The range join is binned into
    periods of ``days`` days and matches only the same or the next period, which limits the cost
    of frequently relisted jobs.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 14):
        super().__init__(spark, folder)
        self.days = days
        self._listings = ChangeDeduplicator(
            spark, f"{folder}/listings", _change_epoch_day()
        )
        self._pairs = BatchLog(spark, f"{folder}/pairs")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        listings_df = prepare_keyed_postings(
            stream_df.filter("change_kind = 'new'"), *CHANGE_ORDER
        )
        listings_df = listings_df.filter("posting_type IN ('Internal', 'External')")
        return listings_df.writeStream.foreachBatch(self._take_in)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _take_in(self, listings_df: DataFrame, batch_id: int) -> None:
        new_df, prior_df = self._listings.add(batch_id, listings_df, margin=self.days)
        candidates_df = _union_with_prior_changes(new_df, prior_df, ["job_id"])
        candidates_df = candidates_df.withColumn(
            "period", floor(col(PARTITION_COLUMN) / self.days)
        )

        def build_join_side(posting_type: str, periods_sql: str) -> DataFrame:
            return candidates_df.filter(
                col("posting_type") == posting_type.capitalize()
            ).selectExpr(
                "job_id",
                f"explode(array({periods_sql})) AS period",
                f"change_id AS {posting_type}_change_id",
                f"changed_at AS {posting_type}_at",
                f"is_new AS {posting_type}_is_new",
            )

        pairs_df = (
            build_join_side("internal", "period, period + 1")
            .join(build_join_side("external", "period"), ["job_id", "period"])
            .filter("internal_is_new OR external_is_new")
            .filter(
                f"external_at BETWEEN internal_at AND internal_at + INTERVAL {self.days} DAYS"
            )
        )
        id_columns = ("internal_change_id", "external_change_id", "job_id")
        self._pairs.append(
            batch_id, pairs_df.select(*id_columns, "internal_at", "external_at")
        )
