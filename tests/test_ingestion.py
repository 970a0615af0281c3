"""Tests for file ingestion, using synthetic files, some deliberately malformed."""

import datetime

import pytest

from tests.helpers import (
    BASE_TIMESTAMP,
    assert_same_rows,
    make_df,
    make_posting,
    collect_tuples,
)
from vacantia.plans import ingestion, quality
from vacantia.schema import REQUIRED_HEADERS
from vacantia.sources.batches import BatchLog
from vacantia.sources.delivered_files import read_files, read_records
from vacantia.sources.tables import read_table

HEADER = ",".join(REQUIRED_HEADERS)
EMPTY_FIELDS = "," * (len(REQUIRED_HEADERS) - 1)
SAMPLE_CSV = f"{HEADER}\nParks{EMPTY_FIELDS}\ncut,off\nWater{EMPTY_FIELDS}\n"


def files(spark, *file_specs):
    rows = [
        (n, "a.csv", BASE_TIMESTAMP + datetime.timedelta(day), text)
        for n, day, text in file_specs
    ]
    return make_df(spark, "posting_files", rows)


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    records_df = ingestion.scan_files(files(spark, (1, 0, SAMPLE_CSV)), str(tmp_path))
    assert collect_tuples(records_df, "record_no", "well_formed", "agency") == [
        (1, True, "Parks"),
        (2, False, None),
        (3, True, "Water"),
    ]
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == [(1, 2, "cut,off")]


def test_parallel_parsing_of_large_files_preserves_records(spark, awkward_dir):
    files_df = read_table(spark, awkward_dir, "posting_files")
    parallel_df = read_records(files_df, large_bytes=1000)
    assert_same_rows(
        collect_tuples(parallel_df), collect_tuples(read_records(files_df))
    )


def test_files_are_loaded_exactly_once_across_reruns_and_failures(
    spark, tmp_path, monkeypatch
):
    first = [
        (1, 5, SAMPLE_CSV),
        (2, 4, SAMPLE_CSV),
        (3, 0, ""),
        (4, 0, "Agency\nParks"),
    ]
    later = [
        (5, 0, SAMPLE_CSV),
        (6, 9, f"{HEADER}\nFire{EMPTY_FIELDS}"),
        (7, 9, HEADER),
        (8, 9, ""),
    ]
    ingestion.FileIngestion(spark, str(tmp_path)).ingest(files(spark, *first))

    def fail_append(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLog, "append", fail_append)
        ingestion.FileIngestion(spark, str(tmp_path)).ingest(
            files(spark, *first, *later)
        )
    store = ingestion.FileIngestion(spark, str(tmp_path))
    assert store.raw().count() == 2

    for _ in range(2):
        assert sorted(collect_tuples(store.ingest(files(spark, *first, *later)))) == [
            (1, "duplicate", 2, 0, 0),
            (2, "loaded", None, 2, 1),
            (3, "empty", None, 0, 0),
            (4, "rejected", None, 0, 0),
            (5, "duplicate", 2, 0, 0),
            (6, "loaded", None, 1, 0),
            (7, "loaded", None, 0, 0),
            (8, "empty", None, 0, 0),
        ]
    expected_rows = [(2, "Parks"), (2, "Water"), (6, "Fire")]
    assert_same_rows(collect_tuples(store.raw(), "file_id", "agency"), expected_rows)
    assert_same_rows(
        collect_tuples(store.quarantine()),
        [(2, 2, "cut,off"), (4, None, "Agency\nParks")],
    )


def test_ingests_landing_folder(spark, tmp_path):
    (tmp_path / "landing" / "monday").mkdir(parents=True)
    (tmp_path / "landing" / "monday" / "a.csv").write_text(SAMPLE_CSV)
    (tmp_path / "landing" / "a.csv").write_text(SAMPLE_CSV)
    store = ingestion.FileIngestion(spark, str(tmp_path / "store"))
    ledger_df = store.ingest(read_files(spark, str(tmp_path / "landing")))
    assert sorted(collect_tuples(ledger_df, "status", "loaded_rows")) == [
        ("duplicate", 0),
        ("loaded", 2),
    ]


def test_schema_drift_merges_unknown_columns_into_one_table(spark, tmp_path):
    files_df = files(
        spark,
        (1, 0, f"Zone #,{HEADER},Bonus\n 4,Parks{EMPTY_FIELDS},yes"),
        (
            2,
            0,
            f"BONUS,Salary Band,{HEADER}\nno,B,Water{EMPTY_FIELDS}\n,,Fire{EMPTY_FIELDS}",
        ),
    )
    curated_df = ingestion.curate_drifting_exports(files_df, str(tmp_path))
    assert_same_rows(
        collect_tuples(
            curated_df, "Agency", "BONUS", "Zone_num", "Salary_Band_", "extra_columns"
        ),
        [
            ("Parks", "yes", " 4", None, "Bonus=yes|Zone_num= 4"),
            ("Water", "no", None, "B", "BONUS=no|Salary_Band=B"),
            ("Fire", None, None, None, None),
        ],
    )


def test_wide_schema_preserves_all_unknown_columns(spark, tmp_path):
    names = [f"extra{i}" for i in range(503)]
    files_df = files(
        spark,
        (1, 0, f"{HEADER},{','.join(names)}\nParks{EMPTY_FIELDS},{','.join(names)}"),
    )
    assert collect_tuples(
        ingestion.curate_drifting_exports(files_df, str(tmp_path)), *names
    ) == [tuple(names)]


def test_accepted_and_quarantined_rows_reconcile_with_input(spark, tmp_path):
    valid_row = make_posting(
        "$5",
        job_id="1",
        agency=" Parks",
        salary_frequency="Daily",
        posting_date="2024-01-02",
        num_of_positions="1",
    )
    invalid_row = valid_row | {"post_until": "2024-01-01", "num_of_positions": "0"}
    postings_df = make_df(spark, "postings", [valid_row, valid_row, invalid_row])
    result = quality.validate_postings(postings_df, str(tmp_path))
    assert collect_tuples(result.quarantined, "reasons") == [
        ("closes_before_posted,bad_positions",)
    ]
    combined_df = result.accepted.union(result.quarantined.drop("reasons"))
    assert_same_rows(collect_tuples(combined_df), collect_tuples(postings_df))
    expected_failures = {"closes_before_posted": 1, "bad_positions": 1}
    assert result.failures == dict.fromkeys(quality.CHECKS, 0) | expected_failures
