"""Tests for CSV files too large for a single task, using synthetic postings."""

import csv
import datetime
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import assert_same_rows, collect_tuples
from vacantia.plans import curation, daily, reports
from vacantia.schema import EXPORT_HEADER
from vacantia.sources import csv_export, csv_parts
from vacantia.sources.csv_export import read_export

N_POSTINGS = 2000


@pytest.fixture
def shrink_limits(monkeypatch, setting):
    """Return a function that lowers the file, partition and chunk size limits to test scale."""

    def set_limits(chunk_bytes):
        monkeypatch.setattr(csv_export, "LARGEST_FILE", 2000)
        monkeypatch.setattr(csv_parts, "CHUNK_BYTES", chunk_bytes)
        setting("spark.sql.files.maxPartitionBytes", "20000")
        setting("spark.sql.files.openCostInBytes", "100")

    return set_limits


@pytest.fixture
def one_large_file(tmp_path, shrink_limits):
    common_fields = {
        "Job Category": "Care",
        "Job Description": 'Says "hello",\n1,looks,like,a,record\n',
        "Salary Range From": "100",
        "Salary Range To": "100",
        "Preferred Skills": "java\npython",
    }
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in" / "a.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, EXPORT_HEADER)
        writer.writeheader()
        writer.writerows(
            {"Job ID": job_id} | common_fields for job_id in range(N_POSTINGS)
        )
    shrink_limits(300)
    return str(tmp_path / "in")


def test_curation_splits_large_file_across_partitions(spark, tmp_path, one_large_file):
    partition_counts_df = (
        read_export(spark, one_large_file).groupBy(spark_partition_id()).count()
    )
    assert (
        max(count for _, count in collect_tuples(partition_counts_df)) < N_POSTINGS / 4
    )
    curated_df = curation.curate_export(spark, one_large_file, str(tmp_path / "out"))
    expected = [(str(job_id), 100.0) for job_id in range(N_POSTINGS)]
    assert_same_rows(
        collect_tuples(curated_df, "Job_ID", "salary_mid_annual"), expected
    )


def capture_export_reads(job_module, monkeypatch):
    """Patch the module's `read_export` and return a list that captures each DataFrame read."""
    exports = []

    def spy_read_export(*args):
        exports.append(read_export(*args))
        return exports[-1]

    monkeypatch.setattr(job_module, "read_export", spy_read_export)
    return exports


def max_partition_rows(df):
    return max(
        count for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
    )


def test_daily_run_splits_large_file_across_partitions(
    spark, tmp_path, monkeypatch, one_large_file
):
    exports = capture_export_reads(daily, monkeypatch)
    run_date = datetime.date(2025, 6, 30)
    manifest = daily.run_daily_pipeline(
        spark, one_large_file, str(tmp_path / "out"), run_date
    )
    assert (
        daily.CURATED_TABLE,
        run_date,
        N_POSTINGS,
        100.0 * N_POSTINGS,
    ) in collect_tuples(manifest)
    assert max_partition_rows(*exports) < N_POSTINGS / 4


def test_report_splits_large_file_across_partitions(spark, monkeypatch, one_large_file):
    exports = capture_export_reads(reports, monkeypatch)
    report = reports.build_kpi_report(spark, one_large_file)
    assert report.valid_pay_rows == N_POSTINGS
    skills = collect_tuples(report.tables["top_paid_skills"], "skill", "mention_count")
    assert_same_rows(skills, [("java", N_POSTINGS), ("python", N_POSTINGS)])
    assert max_partition_rows(*exports) < N_POSTINGS / 4


@pytest.mark.parametrize("chunk_bytes", [1, 200])
def test_splitting_files_preserves_rows(spark, tmp_path, shrink_limits, chunk_bytes):
    # Synthetic, deliberately malformed input: stray and unclosed quotes, and invalid UTF-8.
    rng = random.Random(chunk_bytes)
    tokens = [
        *map(str.encode, '""",,,\n\r \\#aé\ufeff\uffff😀'),
        b"\r\n",
        b"word",
        b"\xc3",
    ]
    for eol_idx, eol in enumerate([b"\n", b"\r\n", b"\r"]):
        bodies = [
            *(
                b"".join(rng.choices(tokens, k=size)) + eol
                for size in (50, 2000, 2001, 16_000)
            ),
            (b"no,quotes,here" + eol) * 200 + b'cut,"off' + eol + b"here",
            b'long,"' + (b"one,field" + eol) * 300 + b'",x' + eol + b'left,"open' + eol,
        ]
        for body_idx, body in enumerate(bodies):
            prefix = [b"", "\ufeff".encode(), eol * 2][(eol_idx + body_idx) % 3]
            (tmp_path / f"{eol_idx} {body_idx}.csv").write_bytes(
                prefix + b"A,B,C" + eol + body
            )
    unsplit_rows = collect_tuples(read_export(spark, str(tmp_path), required=()))
    shrink_limits(chunk_bytes)
    split_df = read_export(spark, str(tmp_path), required=(), pathGlobFilter="*.csv")
    assert any("/parts-" in file for file in split_df.inputFiles())
    assert sorted(collect_tuples(split_df), key=repr) == sorted(unsplit_rows, key=repr)


def test_custom_dialect_is_not_split_with_default_dialect_rules(
    spark, tmp_path, shrink_limits
):
    (tmp_path / "a.csv").write_text("A;B\n" + '1;"two\nlines"\n' * 500)
    shrink_limits(100)
    export_df = read_export(spark, str(tmp_path), required=(), sep=";")
    assert collect_tuples(export_df) == [("1", "two\nlines")] * 500
