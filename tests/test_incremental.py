"""Tests for incremental tables with replayed, late, out-of-order and interrupted batches."""

import pytest

from tests.helpers import (
    assert_same_rows,
    change,
    make_df,
    make_posting,
    collect_tuples,
)
from vacantia.plans.curation import curate
from vacantia.plans.incremental import CategoryStats, PostingTable, split_into_batches
from vacantia.sources.batches import BatchLog, UpsertTable

EXPORT = [
    make_posting(10, job_id="1", posting_type="Internal", job_category="Care"),
    make_posting(90, job_id="1", posting_type=" Internal", job_category="Care"),
    make_posting(20, job_id="2", posting_type="Internal", job_category="Care"),
    make_posting(30, job_id="3", posting_type="Internal", job_category="Law"),
    make_posting(40, job_id=None, posting_type="Internal", job_category="Care"),
]
CHANGE_BATCHES = [
    [
        change(2, "edit", 5, pay=50, job_category="Trades"),
        change(3, "withdraw", 5, job_id="3"),
    ],
    [
        change(1, "edit", 5, pay=99, job_category="Care"),
        change(9, "new", 1, job_id=None),
    ],
    [
        change(4, "edit", 4, job_id="3", pay=1),
        change(5, "new", 0, job_id="4", job_category="Trades"),
    ],
]
FINAL_STATS = [
    ("Care", 2, 2, 30.0, 20.0, 40.0, -2),
    ("Trades", 2, 1, 50.0, 50.0, 50.0, 2),
]


def open_tables(spark, folder):
    table = PostingTable(
        spark, f"{folder}/postings", ["job_category", "salary_mid_annual"]
    )
    table.create(make_df(spark, "postings", EXPORT))
    return table, CategoryStats(spark, f"{folder}/stats", table)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    for batch_id, batch_idx in enumerate(order, 1):
        table, stats = open_tables(spark, tmp_path)
        for _ in range(2):
            table.merge(
                batch_id, make_df(spark, "posting_changes", CHANGE_BATCHES[batch_idx])
            )
            stats.refresh()
    assert_same_rows(
        collect_tuples(table.read(), "job_id", "salary_mid_annual", "change_id"),
        [("1", 50.0, 2), ("2", 20.0, None), ("4", None, 5), (None, 40.0, None)],
    )
    assert_same_rows(collect_tuples(stats.read()), FINAL_STATS)
    assert set(collect_tuples(table.quarantine(), "change_id")) == {(9,)}


def test_stats_refresh_processes_all_pending_batches(spark, tmp_path):
    table, stats = open_tables(spark, tmp_path)
    assert table.read().filter("change_id IS NULL").count() == len(EXPORT)
    for batch_id, changes in enumerate(CHANGE_BATCHES, 1):
        table.merge(batch_id, make_df(spark, "posting_changes", changes))
    stats.refresh()
    assert_same_rows(collect_tuples(stats.read()), FINAL_STATS)


def test_incremental_merge_matches_full_rebuild(spark, tmp_path):
    export = [make_posting(10, job_id="2", agency=" Parks", posting_date="2025-06-01")]
    changes = [
        change(
            1, "new", 0, pay="$20", salary_frequency="Daily", posting_date="2025-07-01"
        )
    ]
    table = PostingTable(spark, str(tmp_path))
    table.create(make_df(spark, "postings", export))
    table.merge(1, make_df(spark, "posting_changes", changes))
    rebuilt = curate(make_df(spark, "postings", export + changes))
    assert_same_rows(
        collect_tuples(table.curated(), *rebuilt.columns), collect_tuples(rebuilt)
    )


def test_backlog_is_split_into_batches_by_publication_time(spark):
    backlog = make_df(
        spark, "posting_changes", [change(hour, "new", hour) for hour in (0, 1, 4, 9)]
    )
    batches = [
        sorted(collect_tuples(df, "change_id")) for df in split_into_batches(backlog, 3)
    ]
    assert batches == [[(0,), (1,)], [(4,)], [(9,)]]


def test_batch_without_success_marker_is_ignored_and_rewritten(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(1, spark.range(1))
    log.append(2, spark.range(10))
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert (log.finished(), log.read().count()) == ([1], 1)
    log.append(1, spark.range(1000))
    log.append(2, spark.range(100))
    assert BatchLog(spark, str(tmp_path)).read().count() == 101


def test_compaction_reduces_files_read_and_preserves_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_after=2)
    snapshots, state = [], {}
    for batch_id in range(5):
        updates = {
            None if batch_id % 2 else "a": batch_id,
            f"only {batch_id}": batch_id,
        }
        table.upsert(
            batch_id, make_df(spark, "key string, value bigint", list(updates.items()))
        )
        snapshots.append(state := state | updates)
    assert [
        dict(collect_tuples(table.read(batch_id))) for batch_id in range(5)
    ] == snapshots
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }
    with pytest.raises(ValueError, match="cannot follow"):
        table.upsert(-1, table.read())
