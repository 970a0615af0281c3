"""Incrementally update curated postings and category statistics from change batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, struct, when

from vacantia.functions.pay import PAY_COLUMN, valid_pay
from vacantia.functions.times import epoch_micros
from vacantia.operators.cleaning import drop_columns
from vacantia.operators.features import add_age, prepare_postings
from vacantia.operators.joins import filter_by_keys, join_summary
from vacantia.operators.keys import CHANGE_ORDER, has_posting_key, mark_withdrawals
from vacantia.operators.ranking import get_latest_per_key
from vacantia.plans.curation import published
from vacantia.schema import POSTING_KEY
from vacantia.sources.batches import BatchLog, UpsertTable
from vacantia.sources.scratch import new_scratch_path
from vacantia.sources.tables import read_postings, read_table

_CHANGE_COLUMNS = (*CHANGE_ORDER, "withdrawn")


class PostingTable:
    """A merge-on-read table of prepared postings, updated by change batches.

    The base export is written once. The latest change per posting is stored separately and
    overrides that posting's base rows, so merge cost scales with the batch size and the base
    is never rewritten. Withdrawals are kept as tombstones so late updates cannot undo them.
    ``columns`` restricts the table to the given prepared columns plus the posting key.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str] = ()):
        self._columns = (*POSTING_KEY, *columns) if columns else ()
        self._export = BatchLog(spark, f"{path}/export")
        self._changes = UpsertTable(spark, f"{path}/changes", POSTING_KEY, CHANGE_ORDER)
        self._quarantine = BatchLog(spark, f"{path}/quarantine")

    def create(self, postings: DataFrame) -> None:
        """Write the base table if it does not already exist."""
        self._export.append(0, self._prepared(postings))

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a change batch. Batch IDs start at 1, and replaying a batch is a no-op."""
        updates = mark_withdrawals(changes.filter(has_posting_key())).drop(
            "change_kind", "published_at"
        )
        updates = self._prepared(updates, *_CHANGE_COLUMNS)
        self._changes.upsert(
            batch_id, get_latest_per_key(updates, POSTING_KEY, CHANGE_ORDER)
        )
        self._quarantine.append(batch_id, changes.filter(~has_posting_key()))

    def deliveries(self) -> list[int]:
        """Return the IDs of the batches applied so far."""
        return self._changes.finished()

    def exported(self) -> DataFrame:
        """Return the base table with no changes applied."""
        return self._export.read()

    def quarantine(self) -> DataFrame:
        """Return the changes rejected for lacking a posting key."""
        return self._quarantine.read()

    def read(self) -> DataFrame:
        """Return the current rows with their source ``change_id``, which is null for base rows."""
        base = self.exported()
        if not self.deliveries():
            return base.withColumn("change_id", lit(None).cast("bigint"))
        changes = self._changes.read()
        unchanged = join_summary(
            base, changes.select(*POSTING_KEY), POSTING_KEY, "left_anti"
        )
        upserts = changes.filter("NOT withdrawn").drop("changed_at", "withdrawn")
        return unchanged.unionByName(upserts, allowMissingColumns=True)

    def aged(self) -> DataFrame:
        """Return the current rows with ``days_since_posted`` as of the latest posting date."""
        snapshot = self.read()
        # Run a separate job because Spark does not split a skewed join inside a subquery.
        return add_age(snapshot, as_of=snapshot.agg(F.max("posting_date")).first()[0])

    def curated(self) -> DataFrame:
        """Return the current rows in the curated schema."""
        return published(self.aged())

    def difference(self, after_batch: int, through_batch: int) -> DataFrame:
        """Return the rows added (``sign`` 1) and removed (``sign`` -1) by a range of batches."""
        base = self.exported()
        applied_ids = self.deliveries()

        def to_change_struct(changes: DataFrame, alias: str) -> DataFrame:
            sort_key = struct(*CHANGE_ORDER).alias("order")
            change = struct(sort_key, "withdrawn", struct(*base.columns).alias("row"))
            return changes.select(*POSTING_KEY, change.alias(alias))

        batch_ids = [
            batch_id
            for batch_id in applied_ids
            if after_batch < batch_id <= through_batch
        ]
        change_pairs = to_change_struct(self._changes.read_updates(batch_ids), "new")
        if applied_ids[0] <= after_batch:
            change_pairs = change_pairs.join(
                to_change_struct(self._changes.read(after_batch), "old"),
                POSTING_KEY,
                "left",
            )
        else:
            change_pairs = change_pairs.withColumn("old", when(lit(False), col("new")))
        signed_changes = change_pairs.filter(
            "old IS NULL OR new.order > old.order"
        ).selectExpr("stack(2, new, 1, old, -1) AS (change, sign)")
        superseded = filter_by_keys(
            base, change_pairs.filter("old IS NULL"), POSTING_KEY
        )
        deltas = signed_changes.filter("NOT change.withdrawn").select(
            "change.row.*", "sign"
        )
        return deltas.unionByName(superseded.withColumn("sign", lit(-1)))

    def _prepared(self, raw: DataFrame, *extra_columns: str) -> DataFrame:
        if self._columns:
            return prepare_postings(raw, *self._columns, *extra_columns)
        return drop_columns(prepare_postings(raw, age=False))


class CategoryStats:
    """Incrementally maintained counts and pay statistics per category of a :class:`PostingTable`.

    The summary stores row counts per category and pay value. Storing only the minimum and
    maximum would not allow recomputing them when the posting that set one is withdrawn.
    """

    def __init__(self, spark: SparkSession, path: str, table: PostingTable):
        self._summaries = BatchLog(spark, path)
        self._table = table

    def refresh(self) -> None:
        """Apply new batches. Summaries are versioned by last batch ID to avoid double counting."""
        if not self._summaries.has(0):
            base = self._table.exported().withColumns(
                {"rows": lit(1), "gained": lit(0)}
            )
            self._summaries.append(0, self._summed(base))
        summary_version = self._summaries.finished()[-1]
        table_version = max(self._table.deliveries(), default=0)
        if table_version > summary_version:
            deltas = self._table.difference(summary_version, table_version)
            deltas = deltas.selectExpr(
                "job_category", PAY_COLUMN, "sign AS rows", "sign AS gained"
            )
            summary = self._summaries.read([summary_version]).unionByName(deltas)
            self._summaries.append(table_version, self._summed(summary))

    def read(self) -> DataFrame:
        """Return statistics per non-empty category, with ``count_change`` since the base export."""
        pay_expr = f"if(rows > 0, {PAY_COLUMN}, null)"
        valid_count_expr = f"sum(if({PAY_COLUMN} IS NULL, 0, rows))"
        by_category = self._summaries.read_last().groupBy("job_category")
        return by_category.agg(
            expr("sum(rows) AS posting_count"),
            expr(f"{valid_count_expr} AS valid_pay_rows"),
            expr(
                f"try_divide(sum({pay_expr} * rows), {valid_count_expr}) AS avg_salary"
            ),
            expr(f"min({pay_expr}) AS min_salary"),
            expr(f"max({pay_expr}) AS max_salary"),
            expr("sum(gained) AS count_change"),
        ).filter("posting_count > 0")

    @staticmethod
    def _summed(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("job_category", valid_pay().alias(PAY_COLUMN))
        totals = grouped.agg(
            F.sum("rows").alias("rows"), F.sum("gained").alias("gained")
        )
        return totals.filter("rows != 0 OR gained != 0")


def split_into_batches(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split changes into ``num_batches`` batches covering equal ``published_at`` intervals."""
    publish_ts = epoch_micros("published_at")
    min_ts, max_ts = (
        bound or 0
        for bound in changes.agg(F.min(publish_ts), F.max(publish_ts)).first()
    )
    batch_index = least(
        floor((publish_ts - min_ts) / (max_ts - min_ts + 1) * num_batches),
        lit(num_batches - 1),
    )
    return [changes.filter(batch_index == i) for i in range(num_batches)]


def _read_change_batches(spark: SparkSession, data_dir: str, num_batches: int):
    return enumerate(
        split_into_batches(read_table(spark, data_dir, "posting_changes"), num_batches),
        1,
    )


def merge_daily_changes_query(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Write the curated export, merge the change feed in batches and return the current rows."""
    table = PostingTable(spark, new_scratch_path(spark, "current-postings"))
    table.create(read_postings(spark, data_dir))
    for batch_id, changes in _read_change_batches(spark, data_dir, num_batches):
        table.merge(batch_id, changes)
    labels = ("agency", "business_title", "job_category")
    features = (
        PAY_COLUMN,
        "salary_band",
        "degree_level",
        "posting_date",
        "days_since_posted",
    )
    return table.aged().select(*POSTING_KEY, *labels, *features, "change_id")


def incremental_category_stats_query(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Write the export's category statistics and refresh them after each change batch."""
    path = new_scratch_path(spark, "category-stats")
    table = PostingTable(spark, f"{path}/postings", ["job_category", PAY_COLUMN])
    stats = CategoryStats(spark, f"{path}/summary", table)
    table.create(read_postings(spark, data_dir))
    stats.refresh()
    for batch_id, changes in _read_change_batches(spark, data_dir, num_batches):
        table.merge(batch_id, changes)
        stats.refresh()
    return stats.read()
