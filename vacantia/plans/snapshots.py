"""Drift, diffs, listing intervals and reconciliation for nightly snapshots of the job board.

Only dates with at least one row count as snapshots, so a missed export is skipped rather than
treated as an empty board. To compare consecutive snapshots, each row is emitted under its own
snapshot date and the next, and then aggregated. This avoids a self-join, which a hot posting
key could skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    isnotnull,
    lead,
    lit,
    nullifzero,
    row_number,
    to_date,
    when,
)

from vacantia.functions.pay import PAY_COLUMN
from vacantia.functions.text import fingerprint
from vacantia.operators.cleaning import clean_strings, filter_valid_dates, parse_dates
from vacantia.operators.keys import (
    CHANGE_ORDER,
    prepare_keyed_postings,
    prepare_keyed_changes,
)
from vacantia.operators.ranking import get_latest_per_key
from vacantia.schema import POSTING_KEY
from vacantia.sources.scratch import stage
from vacantia.sources.tables import read_table

SNAPSHOT_DATE = "process_date"
DRIFT_COLUMNS = ("agency", "posting_type", "job_category", "salary_frequency")


def _get_snapshot_dates(snapshots: DataFrame) -> DataFrame:
    return filter_valid_dates(
        parse_dates(snapshots.select(SNAPSHOT_DATE)), SNAPSHOT_DATE
    ).distinct()


def nights(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot date with its 1-based ``night_no`` and ``next_night`` (null for the last).

    There is at most one row per calendar day regardless of export size, so the dates are
    sorted in a single task and broadcast.
    """
    date_window = Window.orderBy(SNAPSHOT_DATE)
    numbered = _get_snapshot_dates(snapshots).withColumns(
        {
            "night_no": row_number().over(date_window),
            "next_night": lead(SNAPSHOT_DATE).over(date_window),
        }
    )
    return broadcast(numbered)


def _align_consecutive_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Emit each dated row under its own snapshot date (``now`` true) and the next (``now`` false)."""
    other_columns = [column for column in df.columns if column != SNAPSHOT_DATE]
    stacked = df.join(nights(snapshots), SNAPSHOT_DATE).selectExpr(
        *other_columns,
        f"""stack(2, {SNAPSHOT_DATE}, true, night_no = 1, next_night, false, false)
            AS ({SNAPSHOT_DATE}, now, first_night)""",
    )
    return stacked.filter(isnotnull(SNAPSHOT_DATE))


def compute_snapshot_drift(
    snapshots: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the missing-value rate and distribution drift per snapshot and column.

    ``distance`` is the total variation distance from the previous snapshot: 0 for identical
    distributions and 1 for disjoint ones. ``new_values`` counts values absent from that snapshot.
    """
    cleaned = clean_strings(parse_dates(snapshots, [SNAPSHOT_DATE]), columns)
    values = cleaned.unpivot(SNAPSHOT_DATE, list(columns), "column_name", "value")
    values = stage(values.groupBy(*values.columns).count())
    group_keys = [SNAPSHOT_DATE, "column_name"]
    counts = (
        _align_consecutive_snapshots(values, values)
        .groupBy(*group_keys, "value")
        .agg(
            expr("sum(if(now, count, 0)) AS now"),
            expr("sum(if(now, 0, count)) AS before"),
        )
    )
    totals = counts.groupBy(*group_keys).agg(
        F.sum("now").alias("row_count"),
        nullifzero(F.sum("before")).alias("rows_before"),
    )
    is_new = expr("int(before = 0 AND value IS NOT NULL)")
    return (
        counts.join(broadcast(totals), group_keys)
        .groupBy(*group_keys, "row_count")
        .agg(
            expr("sum(if(value IS NULL, now, 0)) / row_count AS missing_share"),
            expr("sum(abs(now / row_count - before / rows_before)) / 2 AS distance"),
            F.sum(when(isnotnull("rows_before"), is_new)).alias("new_values"),
        )
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find postings added, removed or changed in each snapshot, with their old and new maximum pay.

    Cleaned labels and annual pay are compared, so padding and currency formatting are ignored.
    """
    label_columns = ("agency", "business_title", "job_category")
    fingerprinted = prepare_keyed_postings(
        snapshots, SNAPSHOT_DATE, *label_columns, PAY_COLUMN
    ).select(
        SNAPSHOT_DATE,
        *POSTING_KEY,
        PAY_COLUMN,
        fingerprint(*label_columns).alias("labels"),
    )
    presence_flags = (
        _align_consecutive_snapshots(fingerprinted, snapshots)
        .filter("NOT first_night")
        .groupBy(*fingerprinted.columns)
        .agg(expr("bool_or(now) AS now"), expr("bool_or(NOT now) AS before"))
    )
    change_kind_sql = """CASE WHEN NOT bool_or(before) THEN 'added'
                   WHEN NOT bool_or(now) THEN 'removed'
                   WHEN bool_or(now != before) THEN 'changed' END"""
    compared = presence_flags.groupBy(SNAPSHOT_DATE, *POSTING_KEY).agg(
        expr(f"{change_kind_sql} AS change_kind"),
        expr(f"max(if(before, {PAY_COLUMN}, null)) AS old_salary"),
        expr(f"max(if(now, {PAY_COLUMN}, null)) AS new_salary"),
    )
    return compared.filter("change_kind IS NOT NULL")


def find_listing_intervals(snapshots: DataFrame) -> DataFrame:
    """Find each run of consecutive snapshots in which a posting appears (gaps and islands).

    Rows are deduplicated first, so a posting's window has at most one row per snapshot.
    """
    listed = (
        prepare_keyed_postings(snapshots, SNAPSHOT_DATE)
        .distinct()
        .join(nights(snapshots), SNAPSHOT_DATE)
    )
    posting_window = Window.partitionBy(*POSTING_KEY)
    missed_snapshots = col("night_no") - row_number().over(
        posting_window.orderBy("night_no")
    )
    intervals = (
        listed.withColumn("nights_missed", missed_snapshots)
        .groupBy(*POSTING_KEY, "nights_missed")
        .agg(
            F.min(SNAPSHOT_DATE).alias("first_seen"),
            F.max(SNAPSHOT_DATE).alias("last_seen"),
            expr("int(count(*)) AS nights_listed"),
            expr("bool_or(next_night IS NULL) AS still_listed"),
        )
    )
    interval_number = (
        row_number().over(posting_window.orderBy("nights_missed")).alias("spell_no")
    )
    return intervals.select(
        *POSTING_KEY,
        interval_number,
        "first_seen",
        "last_seen",
        "nights_listed",
        "still_listed",
    )


def _get_states_as_of_snapshots(changes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each changed posting's latest change as of the end of each snapshot date."""
    dated_changes = prepare_keyed_changes(changes, PAY_COLUMN).withColumn(
        "day", to_date("changed_at")
    )
    latest_per_day = get_latest_per_key(
        dated_changes, [*POSTING_KEY, "day"], CHANGE_ORDER
    )
    next_change_date = lead("day").over(Window.partitionBy(*POSTING_KEY).orderBy("day"))
    snapshot_dates = (
        _get_snapshot_dates(snapshots).agg(collect_list(SNAPSHOT_DATE)).scalar()
    )
    effective_dates_sql = (
        "filter(nights, night -> night >= day AND coalesce(night < next_day, true))"
    )
    return latest_per_day.withColumns(
        {"next_day": next_change_date, "nights": snapshot_dates}
    ).selectExpr(
        f"explode({effective_dates_sql}) AS {SNAPSHOT_DATE}",
        *POSTING_KEY,
        PAY_COLUMN,
        "change_id",
        "withdrawn",
    )


def reconcile_change_feed(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Find postings whose snapshot state differs from the state implied by the change feed.

    A posting is ``stale`` if it is withdrawn but still listed, ``missing`` if it is active but
    not listed, and ``pay_differs`` if none of its rows matches the pay of its latest change.
    """
    listed = prepare_keyed_postings(snapshots, SNAPSHOT_DATE, PAY_COLUMN).withColumn(
        "listed", lit(True)
    )
    aggregates = (
        expr("bool_or(listed <=> true) AS listed"),
        F.max("change_id").alias("change_id"),
        F.max("withdrawn").alias("withdrawn"),
    )
    compared = (
        listed.unionByName(
            _get_states_as_of_snapshots(changes, snapshots), allowMissingColumns=True
        )
        .groupBy(SNAPSHOT_DATE, *POSTING_KEY, PAY_COLUMN)
        .agg(*aggregates)
        .groupBy(SNAPSHOT_DATE, *POSTING_KEY)
        .agg(
            *aggregates, expr("bool_or(listed AND change_id IS NOT NULL) AS pay_agrees")
        )
    )
    mismatch_sql = """CASE WHEN change_id IS NULL THEN null
                      WHEN withdrawn THEN if(listed, 'stale', null)
                      WHEN NOT listed THEN 'missing'
                      WHEN NOT pay_agrees THEN 'pay_differs' END"""
    classified = compared.selectExpr(
        SNAPSHOT_DATE, *POSTING_KEY, f"{mismatch_sql} AS problem", "change_id"
    )
    return classified.filter("problem IS NOT NULL")


def snapshot_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the categorical columns between consecutive snapshots."""
    return compute_snapshot_drift(read_table(spark, data_dir, "posting_snapshots"))


def snapshot_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings added, removed or changed between consecutive snapshots."""
    return diff_snapshots(read_table(spark, data_dir, "posting_snapshots"))


def listing_spells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each posting was listed, including relistings."""
    return find_listing_intervals(read_table(spark, data_dir, "posting_snapshots"))


def feed_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the nightly snapshots and the change feed."""
    snapshots = read_table(spark, data_dir, "posting_snapshots")
    return reconcile_change_feed(
        snapshots, read_table(spark, data_dir, "posting_changes")
    )
