"""The latest version of each posting and its version history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, unix_date, when

from vacantia.functions.pay import PAY_COLUMN
from vacantia.operators.keys import (
    CHANGE_ORDER,
    prepare_keyed_postings,
    prepare_keyed_changes,
)
from vacantia.operators.ordered import ROWS_PER_TASK, Ordering, apply_ordered
from vacantia.operators.ranking import nulls_last_sort_key
from vacantia.schema import POSTING_KEY
from vacantia.sources.parquet import write_table
from vacantia.sources.scratch import new_scratch_path
from vacantia.sources.tables import read_postings, read_table


def get_latest_postings(postings: DataFrame) -> DataFrame:
    """Return the latest revision of each posting, with its input row count in ``source_rows``.

    Ties on the update date are broken by highest pay, then by the label columns.
    """
    label_columns = ("business_title", "agency", "job_category")
    value_columns = ("posting_updated", PAY_COLUMN, *label_columns)
    sort_key = nulls_last_sort_key(
        -unix_date("posting_updated"), -col(PAY_COLUMN), *map(col, label_columns)
    )
    return (
        prepare_keyed_postings(postings, *value_columns)
        .groupBy(*POSTING_KEY)
        .agg(
            min_by(struct(*value_columns), sort_key).alias("kept"),
            count("*").alias("rows"),
        )
        .selectExpr(*POSTING_KEY, "kept.*", "rows AS source_rows")
    )


def _build_version_history(changes: DataFrame, timeline: Ordering) -> DataFrame:
    content = when(~col("withdrawn"), struct("business_title", PAY_COLUMN))
    transitions = timeline.previous(
        changes.withColumn("content", content), col("content")
    )
    transitions = transitions.withColumn("differs", expr("NOT content <=> previous"))
    transitions = timeline.running_totals(
        transitions, versions=expr("int(differs AND NOT withdrawn)")
    )

    # Every change except a withdrawal belongs to the latest version. A change that differs from
    # the previous change also closes that change's version.
    version_events = transitions.selectExpr(
        *POSTING_KEY,
        """stack(2,
            if(withdrawn, null, running_versions), content, changed_at, null,
            if(differs AND previous IS NOT NULL, running_versions - int(NOT withdrawn), null),
                null, null, changed_at
        ) AS (version_no, content, held_at, ended_at)""",
    )
    return (
        version_events.filter("version_no IS NOT NULL")
        .groupBy(*POSTING_KEY, col("version_no").cast("int").alias("version_no"))
        .agg(
            F.max("content.business_title").alias("business_title"),
            F.max(f"content.{PAY_COLUMN}").alias(PAY_COLUMN),
            F.min("held_at").alias("valid_from"),
            F.max("ended_at").alias("valid_to"),
            count("held_at").alias("change_count"),
        )
    )


def posting_history(
    changes: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history of each posting's title and pay from the change feed.

    A withdrawal closes a version, so a relisted posting starts a new one. The open version
    has a null ``valid_to``. Redelivered changes are deduplicated.
    """
    prepared = prepare_keyed_changes(changes, "business_title", PAY_COLUMN)
    return apply_ordered(
        prepared, POSTING_KEY, CHANGE_ORDER, _build_version_history, rows_per_task
    )


def latest_postings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export, keeping the latest revision of each posting."""
    return get_latest_postings(read_postings(spark, data_dir))


def posting_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the title and pay history of every changed posting and return the stored table."""
    history = posting_history(read_table(spark, data_dir, "posting_changes"))
    return write_table(history, new_scratch_path(spark, "posting-history"))
