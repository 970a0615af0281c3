"""Streaming jobs for raw postings.

These jobs set no watermark because old and undated postings must still be included. State is
keyed by category, or by agency and day, so it does not grow with the number of postings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr
from pyspark.sql.streaming import DataStreamWriter

from vacantia.functions.pay import PAY_COLUMN
from vacantia.operators.features import max_subquery, prepare_postings
from vacantia.operators.ranking import rank_rows
from vacantia.plans import kpis
from vacantia.plans.curation import curate
from vacantia.sources.batches import BatchLog, UpsertTable
from vacantia.streaming.job import StreamingJob, build_upsert_writer


class Curation(StreamingJob):
    """Append each posting to the curated table exactly once, omitting age as it would go stale."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        curated_df = curate(stream_df, age=False)
        return curated_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/curated"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/curated")


class CategoryPay(StreamingJob):
    """Maintain posting counts and pay statistics by category, upserting only updated categories."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._summary = UpsertTable(spark, f"{folder}/summary", ["job_category"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return build_upsert_writer(
            kpis.summarize_by_category(
                prepare_postings(stream_df, "job_category", PAY_COLUMN)
            ),
            self._summary,
        )

    def read(self) -> DataFrame:
        summary_df = self._summary.read()
        ranked_df = rank_rows(summary_df, col("posting_count"), "job_category")
        return ranked_df.select("job_category", "rank", *summary_df.columns[1:])


class AgencyBoard(StreamingJob):
    """Track each agency's all-time highest-paid posting and mean pay over the last ``days`` days.

    The stream maintains daily aggregates, and the leaderboard is recomputed from them after each
    batch. A newer posting date therefore advances the window for all agencies, and a late posting
    still counts toward its own posting date.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = kpis.RECENT_DAYS):
        super().__init__(spark, folder)
        self.days = days
        self._daily = UpsertTable(spark, f"{folder}/daily", ["agency", "posting_date"])
        self._boards = BatchLog(spark, f"{folder}/board")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        prepared_df = prepare_postings(
            stream_df, "agency", "business_title", "posting_date", PAY_COLUMN
        )
        daily_df = kpis.aggregate_daily_agency_pay(
            prepared_df, kpis.max_pay_with_title().alias("best")
        )
        return build_upsert_writer(daily_df, self._daily, then=self._draw_board)

    def read(self) -> DataFrame:
        return self._boards.read_last()

    def _draw_board(self, batch_id: int) -> None:
        daily_df = self._daily.read(batch_id)
        is_recent = datediff(max_subquery(daily_df), "posting_date") <= self.days
        agency_stats_df = (
            daily_df.select(
                "agency", "best.*", "rows", "pay_sum", is_recent.alias("recent")
            )
            .groupBy("agency")
            .agg(
                kpis.max_pay_with_title().alias("best"),
                expr("sum(if(recent, rows, 0)) AS recent_count"),
                expr("sum(if(recent, pay_sum, 0)) AS recent_pay"),
            )
        )
        leaderboard_df = agency_stats_df.selectExpr(
            "agency",
            "best.business_title AS top_title",
            f"best.{PAY_COLUMN} AS top_salary",
            "recent_count",
            "try_divide(recent_pay, recent_count) AS recent_avg_salary",
        )
        self._boards.append(batch_id, leaderboard_df)
