"""Report tables built from the six KPIs: a combined listing, leaderboards and chart data."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lit

from vacantia.functions.degrees import degree_rank
from vacantia.functions.pay import PAY_COLUMN, valid_pay
from vacantia.operators.features import prepare_postings
from vacantia.operators.joins import enable_exchange_reuse
from vacantia.operators.ranking import rank_rows, rank_in_single_partition
from vacantia.plans import kpis
from vacantia.sources.csv_export import read_export
from vacantia.sources.scratch import stage_with_metrics
from vacantia.sources.tables import read_postings

log = logging.getLogger(__name__)

# The number of agencies on a leaderboard or chart.
LEADERBOARD_SIZE = 15

_KPI_REQUIRED_HEADERS = (
    "Agency",
    "Business Title",
    "Job Category",
    "Salary Range From",
    "Salary Range To",
    "Salary Frequency",
    "Minimum Qual Requirements",
    "Posting Date",
)

# Select expressions that map each KPI's columns to the common report schema.
_REPORT_COLUMNS = {
    "top_categories": ("job_category AS label", "posting_count AS item_count"),
    "salary_of_top_categories": (
        "job_category AS label",
        "posting_count AS item_count",
        "avg_salary AS salary",
        "min_salary",
        "max_salary",
    ),
    "salary_by_degree": (
        "degree_level AS label",
        "posting_count AS item_count",
        "avg_salary AS salary",
    ),
    "top_posting_per_agency": (
        "agency AS label",
        "business_title",
        f"{PAY_COLUMN} AS salary",
    ),
    "recent_salary_by_agency": (
        "agency AS label",
        "posting_count AS item_count",
        "avg_salary AS salary",
    ),
    "top_paid_skills": (
        "skill AS label",
        "mention_count AS item_count",
        "avg_salary AS salary",
    ),
}


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


@dataclass(frozen=True)
class KpiReport:
    """The six KPI tables keyed by name, and the number of input rows with valid pay."""

    tables: dict[str, DataFrame]
    valid_pay_rows: int

    def listing(self) -> DataFrame:
        """Union the six KPI tables, with a ``kpi`` column identifying each row's source."""
        projections = (
            table.selectExpr(f"'{name}' AS kpi", "rank", *_REPORT_COLUMNS[name])
            for name, table in self.tables.items()
        )
        metric_columns = ("item_count", "salary", "min_salary", "max_salary")
        return union_tables(projections).select(
            "kpi", "rank", "label", "business_title", *metric_columns
        )


def prepare_kpi_input(postings: DataFrame, *extra_columns: str) -> DataFrame:
    """Prepare the seven KPI input columns, plus any ``extra_columns``.

    ``preferred_skills`` is optional in an export and defaults to null.
    """
    if "preferred_skills" not in postings.columns:
        postings = postings.withColumn("preferred_skills", lit(None).cast("string"))
    return prepare_postings(postings, *kpis.KPI_COLUMNS, *extra_columns)


def build_kpi_report(spark: SparkSession, input_folder: str) -> KpiReport:
    """Compute all six KPIs from a CSV export, parsing and cleaning it only once."""
    prepared = prepare_kpi_input(
        read_export(spark, input_folder, _KPI_REQUIRED_HEADERS)
    )
    prepared, metrics = stage_with_metrics(
        prepared, paid=count(valid_pay()), newest_paid=kpis.latest_valid_pay_date()
    )
    log.info("Rows with valid pay: %d", metrics["paid"])
    return KpiReport(kpis.kpi_tables(prepared, metrics["newest_paid"]), metrics["paid"])


def _compute_degree_premiums(pay_by_degree: DataFrame) -> DataFrame:
    bachelor_pay = expr("max(if(degree_level = 'Bachelor', avg_salary, null))")
    premium = col("avg_salary") - bachelor_pay.over(Window.partitionBy())
    return rank_in_single_partition(
        pay_by_degree, -degree_rank(col("degree_level")), "degree_level"
    ).select(
        "degree_level",
        "rank",
        "avg_salary",
        "posting_count",
        premium.alias("premium_over_bachelor"),
    )


def degree_ladder(prepared: DataFrame) -> DataFrame:
    """Return mean pay and the premium over a bachelor's degree, ranked by degree level."""
    return _compute_degree_premiums(kpis.compute_mean_pay(prepared, "degree_level"))


def agency_leaderboards(prepared: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Rank the top agencies by highest-paid posting and by recent mean pay, in one scan."""
    daily_pay = enable_exchange_reuse(
        kpis.aggregate_daily_agency_pay(
            prepared, kpis.max_pay_with_title().alias("best")
        )
    )
    top_postings = kpis.top_posting_per_agency(
        daily_pay.select("agency", "best.*"), limit=size
    ).selectExpr(
        "'best_posting' AS board",
        "rank",
        "agency",
        f"{PAY_COLUMN} AS salary",
        "business_title",
    )
    recent_pay = kpis.rank_recent_pay(daily_pay, kpis.RECENT_DAYS, size).selectExpr(
        "'recent_mean' AS board",
        "rank",
        "agency",
        "avg_salary AS salary",
        "posting_count",
    )
    return union_tables([top_postings, recent_pay])


def report_series(prepared: DataFrame) -> DataFrame:
    """Return one row per bar of the five report charts, ready for any plotting tool.

    Pay is in thousands. ``bar_text`` holds the data labels for the count and education charts.
    The postings are scanned once for the skills and once for all other charts.
    """

    def build_chart_rows(
        chart: str,
        table: DataFrame,
        label_column: str,
        series: dict,
        text_sql: str = "string(null)",
    ):
        stack_args = ", ".join(
            f"'{name}', double({value})" for name, value in series.items()
        )
        return table.selectExpr(
            f"'{chart}' AS chart",
            "rank",
            f"{label_column} AS label",
            f"{text_sql} AS bar_text",
            f"stack({len(series)}, {stack_args}) AS (series, value)",
        )

    mean_series = {"avg": "avg_salary / 1000"}
    range_series = {
        "min": "min_salary / 1000",
        **mean_series,
        "max": "max_salary / 1000",
    }
    count_series = {"count": "posting_count"}
    count_text = "string(posting_count)"
    pay_text = "format_string('$%.0fk', rint(avg_salary / 1000))"
    category_summary, degree_summary, daily_summary = kpis.build_pay_summaries(
        prepared, ["job_category"], ["degree_level"], ["agency", "posting_date"]
    )
    top_categories = rank_rows(
        category_summary, col("posting_count"), "job_category", kpis.TOP_CATEGORIES
    )
    degree_premiums = _compute_degree_premiums(
        degree_summary.filter("valid_pay_rows > 0")
    )
    daily_pay = daily_summary.filter("valid_pay_rows > 0").withColumnRenamed(
        "valid_pay_rows", "rows"
    )
    agency_pay = kpis.rank_recent_pay(daily_pay, kpis.RECENT_DAYS, LEADERBOARD_SIZE)
    charts = [
        build_chart_rows(
            "top_categories", top_categories, "job_category", count_series, count_text
        ),
        build_chart_rows(
            "salary_of_top_categories",
            kpis.rank_top_categories_by_pay(category_summary),
            "job_category",
            range_series,
        ),
        build_chart_rows(
            "degree_ladder", degree_premiums, "degree_level", mean_series, pay_text
        ),
        build_chart_rows("recent_salary_by_agency", agency_pay, "agency", mean_series),
        build_chart_rows(
            "top_paid_skills", kpis.top_paid_skills(prepared), "skill", mean_series
        ),
    ]
    return union_tables(charts).select(
        "chart", "rank", "series", "label", "value", "bar_text"
    )


def degree_ladder_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean pay from high school to doctorate, with the premium over a bachelor's degree."""
    return degree_ladder(
        prepare_postings(read_postings(spark, data_dir), "degree_level", PAY_COLUMN)
    )


def agency_leaderboards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 agencies by highest-paid posting and by recent mean pay."""
    postings = read_postings(spark, data_dir)
    return agency_leaderboards(
        prepare_postings(
            postings, "agency", "business_title", "posting_date", PAY_COLUMN
        )
    )


def report_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values and labels for every bar in the report charts."""
    return report_series(prepare_kpi_input(read_postings(spark, data_dir)))
