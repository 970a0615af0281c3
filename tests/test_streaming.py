"""Streaming jobs produce the same result regardless of batching, input order or restarts."""

import datetime
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    change,
    make_df,
    make_posting,
    collect_tuples,
)
from vacantia.cli import STREAMS
from vacantia.plans import curation, kpis, reports
from vacantia.sources import folders
from vacantia.sources.partitioned import PartitionedLog
from vacantia.sources.tables import read_postings, stream_table
from vacantia.streaming import changes, postings


class StreamHarness:
    """Write input files to a landing directory and restart the streaming job for each one."""

    def __init__(self, spark, base_dir, table, kind, **options):
        self.spark = spark
        self.folder = base_dir
        self.table = table
        self.new_job = lambda: kind(spark, str(base_dir / "job"), **options)
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir(parents=True)

    def deliver(self, *rows):
        file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), self.inbox / file_name)
        job = self.new_job()
        job.catch_up(
            stream_table(self.spark, str(self.inbox), self.table), partitions=2
        )
        return job.read()

    def forget_last_commit(self):
        """Simulate a crash after the sink write but before the checkpoint commit."""
        commits_dir = self.folder / "job" / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        for file in (last_commit, *commits_dir.glob(f".{last_commit.name}.crc")):
            file.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_order_batching_and_replay(
    spark, tmp_path, awkward_dir, name
):
    job_class, table = STREAMS[name]
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
    expected = collect_tuples(
        StreamHarness(spark, tmp_path / "whole", table, job_class).deliver(*rows)
    )
    random.Random(1).shuffle(rows)
    harness = StreamHarness(spark, tmp_path / "parts", table, job_class)
    harness.deliver(*rows[:100])
    harness.deliver(*rows[100:200])
    harness.forget_last_commit()
    assert expected
    assert_same_rows(collect_tuples(harness.deliver(*rows[200:])), expected)


def test_streaming_results_match_batch_results(spark, tmp_path, awkward_dir):
    rows = pq.read_table(f"{awkward_dir}/postings.parquet").to_pylist()
    export_df = read_postings(spark, awkward_dir)
    curated_df = StreamHarness(
        spark, tmp_path / "a", "postings", postings.Curation
    ).deliver(*rows)
    assert_same_rows(
        collect_tuples(curated_df),
        collect_tuples(curation.curate(export_df).drop("days_since_posted")),
    )
    summary_df = StreamHarness(
        spark, tmp_path / "b", "postings", postings.CategoryPay
    ).deliver(*rows)
    top_categories_df = kpis.top_categories(reports.prepare_kpi_input(export_df))
    assert collect_tuples(summary_df, *top_categories_df.columns)[
        :10
    ] == collect_tuples(top_categories_df)


def test_newer_posting_advances_window_for_all_agencies(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "postings", postings.AgencyBoard)
    old_posting = make_posting(
        90, agency="A", business_title="Chief", posting_date="2020-01-01"
    )
    assert collect_tuples(harness.deliver(old_posting)) == [("A", "Chief", 90, 1, 90)]
    leaderboard_df = harness.deliver(make_posting(10, posting_date="2024-01-01"))
    assert_same_rows(
        collect_tuples(leaderboard_df),
        [("A", "Chief", 90.0, 0, None), (None, None, 10.0, 1, 10.0)],
    )


def test_late_edit_does_not_relist_withdrawn_posting(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "posting_changes", changes.CurrentPostings)
    harness.deliver(change(2, "withdraw", 5, agency="A"))
    current_df = harness.deliver(
        change(1, "edit", 5, pay=10), change(3, "edit", 4, pay=20)
    )
    assert collect_tuples(current_df, "is_listed", "change_id", "agency") == [
        (False, 2, None)
    ]


def test_late_changes_retract_and_emit_alerts(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "posting_changes", changes.PayChangeAlerts, rows_per_task=3
    )
    columns = ("previous_change_id", "change_id")
    first_batch = [
        change(n, "edit", n - 1, pay=pay) for n, pay in {1: 100, 3: 120, 5: 121}.items()
    ]
    assert collect_tuples(harness.deliver(*first_batch), *columns) == [(1, 3)]
    alerts_df = harness.deliver(
        change(2, "edit", 1, pay=110), change(4, "edit", 3, pay=109), first_batch[1]
    )
    assert collect_tuples(alerts_df, *columns) == [(4, 5)]


def test_listings_join_within_two_weeks_regardless_of_arrival_order(spark, tmp_path):
    def make_external(change_id, hour):
        return change(change_id, "new", hour, posting_type=" External")

    harness = StreamHarness(
        spark, tmp_path, "posting_changes", changes.InternalToExternal
    )
    assert harness.deliver(
        make_external(1, 9), make_external(2, 10), make_external(3, 10 + 14 * 24)
    ).isEmpty()
    harness.deliver(change(9, "new", 10))
    pairs_df = harness.deliver(
        change(9, "new", 10), make_external(2, 10), make_external(4, 11 + 14 * 24)
    )
    assert sorted(
        collect_tuples(pairs_df, "internal_change_id", "external_change_id")
    ) == [(9, 2), (9, 3)]


def test_change_counts_once_per_sliding_window_regardless_of_lateness(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "posting_changes", changes.WeeklyActivity)
    harness.deliver(change(1, "new", 0, late_hours=25), change(2, "edit", 600 * 24))
    weekly_df = harness.deliver(
        change(1, "new", 0, late_hours=25), change(3, "edit", 23.9, late_hours=24)
    )
    july_df = weekly_df.filter("window_start <= '2025-07-01'")
    window_starts = [
        datetime.date(2025, 6, 25) + datetime.timedelta(day) for day in range(7)
    ]
    assert sorted(
        collect_tuples(
            july_df, "window_start", "change_count", "new_count", "late_count"
        )
    ) == [(start, 2, 1, 1) for start in window_starts]


def test_deduplicator_reads_only_affected_compacted_partition(spark, tmp_path):
    def make_batch(*rows):
        return make_df(spark, "change_id bigint, day int", rows).coalesce(1)

    deduplicator = changes.ChangeDeduplicator(spark, str(tmp_path), col("day"))
    for batch_id in range(30):
        deduplicator.add(
            batch_id, make_batch((batch_id, -1), (100 + batch_id, batch_id))
        )
    new_df, history_df = deduplicator.add(30, make_batch((5, -1), (999, -1)))
    assert collect_tuples(new_df, "change_id") == [(999,)]
    assert sorted(collect_tuples(history_df, "change_id")) == [
        (change_id,) for change_id in range(30)
    ]
    assert len(history_df.inputFiles()) <= 8 and all(
        "part=-1/" in f for f in history_df.inputFiles()
    )


@pytest.mark.parametrize(
    "kind, most_parts",
    [
        (changes.PayChangeAlerts, 1),
        (changes.WeeklyActivity, 8),
        (changes.InternalToExternal, 3),
    ],
)
def test_single_change_reads_only_relevant_history_partitions(
    spark, tmp_path, monkeypatch, kind, most_parts
):
    harness = StreamHarness(spark, tmp_path, "posting_changes", kind)
    loaded_paths = []
    original_load = PartitionedLog._load
    harness.deliver(
        *(change(n, "new", n * 240, job_id=str(n), pay=9) for n in range(12))
    )
    monkeypatch.setattr(
        PartitionedLog,
        "_load",
        lambda log, paths: loaded_paths.extend(paths) or original_load(log, paths),
    )
    monkeypatch.setattr(kind, "read", lambda job: None)
    harness.deliver(change(99, "new", 5 * 240, job_id="5", pay=99))
    assert (
        0 < len({re.sub("/batch=.*", "", path) for path in loaded_paths}) <= most_parts
    )


def test_uncommitted_batch_is_not_visible_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    first_df, second_df = (
        make_df(spark, "value bigint, part int", [(value, 0)]) for value in (1, 2)
    )
    log = PartitionedLog(spark, str(tmp_path), first_df.schema, compact_after=1)
    log.append(0, first_df, [0])
    with monkeypatch.context() as patch:
        patch.setattr(folders, "touch", lambda *_: None)
        log.append(1, second_df, [0])
    assert collect_tuples(log.read()) == [(1, 0)]
    for _ in range(2):
        log.append(1, second_df, [0])
    assert sorted(collect_tuples(log.read())) == [(1, 0), (2, 0)]
