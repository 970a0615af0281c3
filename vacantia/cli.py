"""Command-line interface with one subcommand per schedulable job."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vacantia.catalog import discover_batch_queries
from vacantia.plans import (
    curation,
    daily,
    incremental,
    ingestion,
    profiles,
    quality,
    reports,
)
from vacantia.schema import HeaderError
from vacantia.session import create_session
from vacantia.sources import folders
from vacantia.sources.csv_export import read_export
from vacantia.sources.delivered_files import read_files
from vacantia.sources.parquet import VerificationError
from vacantia.sources.tables import SCHEMAS, stream_table
from vacantia.streaming import changes, postings

# Maps each streaming job name to its job class and source table.
STREAMS = {
    "curate": (postings.Curation, "postings"),
    "category-pay": (postings.CategoryPay, "postings"),
    "agency-board": (postings.AgencyBoard, "postings"),
    "current-postings": (changes.CurrentPostings, "posting_changes"),
    "weekly-activity": (changes.WeeklyActivity, "posting_changes"),
    "pay-change-alerts": (changes.PayChangeAlerts, "posting_changes"),
    "internal-to-external": (changes.InternalToExternal, "posting_changes"),
}


def _show(title: str, df: DataFrame, n_rows: int = 20) -> None:
    print(title)
    df.show(n_rows, truncate=45)


def profile(spark: SparkSession, export_folder: str) -> None:
    """Print the shape, missing-value statistics and a preview of a CSV export."""
    export_df = read_export(spark, export_folder, required=())
    result = profiles.profile_export(export_df)
    _show("Columns", result.columns, len(export_df.columns))
    _show("Preview", result.preview)


def kpis(spark: SparkSession, export_folder: str) -> None:
    """Print the six hiring and pay KPIs for a CSV export."""
    report = reports.build_kpi_report(spark, export_folder)
    for name, df in report.tables.items():
        _show(name, df)


def curate(
    spark: SparkSession, export_folder: str, output_folder: str, files: int | None
) -> None:
    """Curate a CSV export and overwrite the curated Parquet table."""
    curated_df = curation.curate_export(spark, export_folder, output_folder, files)
    _show(f"Rows written and read back: {curated_df.count()}", curated_df, 3)


def validate(spark: SparkSession, export_folder: str, output_folder: str) -> None:
    """Split a CSV export into accepted and quarantined rows."""
    folders.check_input_outside_output(spark, export_folder, output_folder)
    result = quality.validate_postings(read_export(spark, export_folder), output_folder)
    _show(
        "Quarantined", result.quarantined.select("agency", "business_title", "reasons")
    )


def daily_run(
    spark: SparkSession, export_folder: str, output_folder: str, run_date: datetime.date
) -> None:
    """Profile, analyse and curate a CSV export, and publish all eight tables together."""
    _show(
        "Published",
        daily.run_daily_pipeline(spark, export_folder, output_folder, run_date),
    )


def ingest(spark: SparkSession, landing_folder: str, output_folder: str) -> None:
    """Ingest CSV files from a landing folder, skipping those already in the ledger."""
    ledger_df = ingestion.FileIngestion(spark, output_folder).ingest(
        read_files(spark, landing_folder)
    )
    _show("Files so far", ledger_df.groupBy("status").count())


def merge(
    spark: SparkSession,
    export_folder: str,
    changes_folder: str,
    output_folder: str,
    delivery: int,
) -> None:
    """Merge a Parquet batch of changes into the postings table, bootstrapped from a CSV export."""
    table = incremental.PostingTable(spark, f"{output_folder}/postings")
    stats = incremental.CategoryStats(spark, f"{output_folder}/categories", table)
    table.create(read_export(spark, export_folder))
    table.merge(
        delivery, spark.read.schema(SCHEMAS["posting_changes"]).parquet(changes_folder)
    )
    stats.refresh()
    _show("Categories", stats.read().orderBy("posting_count", ascending=False))


def stream(
    spark: SparkSession,
    job: str,
    landing_folder: str,
    output_folder: str,
    every: str | None,
    partitions: int | None,
) -> None:
    """Run a streaming job on the unprocessed Parquet files in a landing folder."""
    job_class, table = STREAMS[job]
    streaming_job = job_class(spark, output_folder)
    source_df = stream_table(spark, landing_folder, table)
    if every:
        streaming_job.start(
            source_df, partitions, processingTime=every
        ).awaitTermination()
    else:
        streaming_job.catch_up(source_df, partitions)


def query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a batch query on the Parquet tables in a folder."""
    result_df = discover_batch_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        _show(name, result_df)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one argument per parameter."""
    queries = discover_batch_queries()
    argument_options = {
        "run_date": {"type": datetime.date.fromisoformat, "help": "such as 2025-06-30"},
        "delivery": {"type": int, "help": "its number, ascending from 1"},
        "job": {"choices": STREAMS},
        "name": {"choices": queries, "metavar": "name"},
        "--files": {"type": int, "help": "the number of files to write"},
        "--every": {
            "help": "keep running, with a batch at this interval, such as '5 minutes'"
        },
        "--partitions": {
            "type": int,
            "help": "the number of state stores, fixed at first start",
        },
        "--output": {
            "help": "a new folder for the whole result, instead of printing its start"
        },
    }
    parser = argparse.ArgumentParser(prog="vacantia")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True)
    for command in (
        profile,
        kpis,
        curate,
        validate,
        daily_run,
        ingest,
        merge,
        stream,
        query,
    ):
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            flag = (
                f"--{parameter}" if f"--{parameter}" in argument_options else parameter
            )
            subparser.add_argument(flag, **argument_options.get(flag, {}))
    query_help = (
        f"{name}\n    {function.__doc__}" for name, function in queries.items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_help)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On invalid input or failed verification, print the error and return 1."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    master = arguments.pop("master")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("vacantia").setLevel(logging.INFO)
    try:
        command(create_session(master), **arguments)
    except (HeaderError, VerificationError, folders.UnsafeOutputError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
