"""Daily pipeline: profile, analyse and curate one export, then publish the results atomically.

Each run for a date writes a new version alongside the previous one. The manifest is committed only
after every table has been read back and validated, and readers use the latest manifest. They
therefore see either all eight tables of a run or none, even if the run is interrupted.
"""

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from vacantia.functions.names import named
from vacantia.functions.pay import PAY_COLUMN
from vacantia.functions.text import is_missing
from vacantia.operators.features import compute_export_stats
from vacantia.plans.curation import curate
from vacantia.plans.kpis import kpi_tables, latest_valid_pay_date
from vacantia.plans.profiles import profile_export
from vacantia.plans.reports import prepare_kpi_input, union_tables
from vacantia.schema import DROPPED_COLUMNS
from vacantia.sources.batches import BatchLog
from vacantia.sources.csv_export import read_export
from vacantia.sources.parquet import check_row_count, read_back, write_counted
from vacantia.sources.scratch import checkpoint, stage_with_metrics

CURATED_TABLE = "curate_postings"

# Maps each published table to the column summed for its control total in the manifest.
CONTROL_COLUMNS = {
    "profile_report": "missing_count",
    CURATED_TABLE: PAY_COLUMN,
    "top_categories": "posting_count",
    "salary_of_top_categories": "avg_salary",
    "salary_by_degree": "avg_salary",
    "top_posting_per_agency": PAY_COLUMN,
    "recent_salary_by_agency": "avg_salary",
    "top_paid_skills": "avg_salary",
}

_PROFILE_ONLY_COLUMNS = set(DROPPED_COLUMNS) - {
    "minimum_qual_requirements",
    "preferred_skills",
}

# Staged only once, since their raw and prepared values give the same profile and curated output.
_SHARED_COLUMNS = {"agency", "business_title", "preferred_skills"}


class Publication:
    """The versioned output tables for one run date."""

    def __init__(
        self, spark: SparkSession, output_folder: str, run_date: datetime.date
    ):
        self.spark, self.run_date = spark, run_date
        self._folder = f"{output_folder}/{run_date.isoformat()}"
        self._manifests = BatchLog(spark, f"{self._folder}/manifest")

    def manifest(self) -> DataFrame:
        """Return each table's row count and control total from the latest committed run."""
        return self._manifests.read_last()

    def table(self, name: str) -> DataFrame:
        """Read a table from the latest committed run."""
        versions = self._manifests.finished()
        if not versions:
            raise FileNotFoundError(f"No finished run in {self._folder}")
        return self.spark.read.parquet(self._table_folder(versions[-1], name))

    def publish(self, tables: dict[str, DataFrame], input_count: int) -> None:
        """Write the tables as a new version, validate row counts and then commit the manifest."""
        version = max(self._manifests.finished(), default=0) + 1

        # Most tables are small, so write them concurrently with the large one.
        @inheritable_thread_target(self.spark)
        def write_output(name: str) -> int:
            return write_counted(tables[name], self._table_folder(version, name))

        with ThreadPoolExecutor(len(tables)) as pool:
            expected_counts = dict(zip(tables, pool.map(write_output, tables))) | {
                CURATED_TABLE: input_count
            }

        entries = (self._entry(version, name, df) for name, df in tables.items())
        manifest = checkpoint(union_tables(entries).repartition(1))
        for entry in manifest.collect():
            check_row_count(
                entry.output_name, entry.row_count, expected_counts[entry.output_name]
            )
        self._manifests.append(version, manifest)

    def _table_folder(self, version: int, name: str) -> str:
        return f"{self._folder}/version-{version}/{name}"

    def _entry(self, version: int, name: str, rows: DataFrame) -> DataFrame:
        return read_back(rows, self._table_folder(version, name)).selectExpr(
            f"'{name}' AS output_name",
            f"DATE '{self.run_date.isoformat()}' AS run_date",
            "count(*) AS row_count",
            f"double(coalesce(sum({CONTROL_COLUMNS[name]}), 0)) AS control_total",
        )


def _build_raw_aliases(export_df: DataFrame) -> dict[str, str]:
    """Map raw columns to aliases that do not collide with existing or prepared columns."""
    prefix = "raw_"
    while any(column.lower().startswith(prefix) for column in export_df.columns):
        prefix = f"_{prefix}"
    columns = (column for column in export_df.columns if column not in _SHARED_COLUMNS)
    return {column: f"{prefix}{i}" for i, column in enumerate(columns)}


def _stage_export(export_df: DataFrame) -> tuple[DataFrame, DataFrame, str | None]:
    """Parse the CSV export once and stage it as Parquet.

    Returns the raw postings, the prepared postings and the latest posting date with valid pay.
    The KPI input is prepared before staging to avoid parsing pay again for each KPI. Free-text
    columns that are only profiled are reduced to a presence marker.
    """

    def build_raw_column(column: str) -> Column:
        text = named(column)
        return (
            when(~is_missing(text), "filled")
            if column in _PROFILE_ONLY_COLUMNS
            else text
        )

    aliases = _build_raw_aliases(export_df)
    raw_cols = {alias: build_raw_column(column) for column, alias in aliases.items()}
    combined_df = prepare_kpi_input(export_df.withColumns(raw_cols), *raw_cols)
    staged_df, metrics = stage_with_metrics(
        combined_df, newest_paid=latest_valid_pay_date()
    )
    postings = staged_df.select(
        *(aliases.get(column, column) for column in export_df.columns)
    )
    return (
        postings.toDF(*export_df.columns),
        staged_df.drop(*raw_cols),
        metrics["newest_paid"],
    )


def run_daily_pipeline(
    spark: SparkSession, input_folder: str, output_folder: str, run_date: datetime.date
) -> DataFrame:
    """Publish the profile, the curated table and the six KPI tables; return the manifest."""
    postings, prepared_df, latest_pay_date = _stage_export(
        read_export(spark, input_folder)
    )
    input_count, latest_date = compute_export_stats(postings)
    tables = {
        CURATED_TABLE: curate(postings, as_of=latest_date),
        "profile_report": profile_export(postings).columns,
        **kpi_tables(prepared_df, latest_pay_date),
    }
    publication = Publication(spark, output_folder, run_date)
    publication.publish(tables, input_count)
    return publication.manifest()
