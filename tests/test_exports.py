"""Tests for the jobs that read CSV exports, using synthetic postings."""

import csv
import datetime
import gzip

import pytest

from tests.helpers import assert_same_rows, make_df, make_posting, collect_tuples
from vacantia.plans import curation, daily, kpis, reports
from vacantia.schema import EXPORT_HEADER, HeaderError
from vacantia.sources.csv_export import read_export
from vacantia.sources.folders import UnsafeOutputError
from vacantia.sources.parquet import VerificationError, write_table

RUN_DATE = datetime.date(2025, 6, 30)
MULTILINE_DESCRIPTION = 'Runs the "night" desk, then\nreports\r\nto a\\b.\r\n'
RECORDS = [
    {
        "Job ID": " 007",
        "Agency": " Parks ",
        "Job Description": MULTILINE_DESCRIPTION,
        "Salary Range From": "$50,000",
        "Salary Range To": "70000",
        "Posting Date": "2024-03-04T00:00:00.000",
        "Preferred Skills": "java\njava\njava\njava\njava",
    },
    {
        "Job ID": "8",
        "Agency": "Water",
        "Salary Range From": "TBD",
        "Posting Date": "2024-03-14",
    },
]


def write_export(
    folder, name="a.csv", header=EXPORT_HEADER, encoding="utf-8", line_end="\n"
):
    folder.mkdir(parents=True, exist_ok=True)
    with open(folder / name, "w", encoding=encoding, newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(header)
        for record in RECORDS:
            writer.writerow(
                record.get(c, "" if c in EXPORT_HEADER else " extra") for c in header
            )
    return str(folder)


@pytest.mark.parametrize(
    "dialect", [{}, {"encoding": "utf-8-sig"}, {"line_end": "\r\n"}]
)
def test_quoted_fields_preserve_commas_quotes_and_line_breaks(spark, tmp_path, dialect):
    export_df = read_export(spark, write_export(tmp_path, **dialect))
    assert collect_tuples(
        export_df, "job_id", "job_description", "salary_range_to"
    ) == [
        (" 007", MULTILINE_DESCRIPTION, "70000"),
        ("8", None, None),
    ]


def test_curation_overwrites_table_and_respects_file_count(spark, tmp_path):
    write_export(tmp_path / "in", "b.csv")
    paths = (write_export(tmp_path / "in"), str(tmp_path / "out"))
    initial_rows = collect_tuples(curation.curate_export(spark, *paths))
    rerun_df = curation.curate_export(spark, *paths, files=1)
    assert_same_rows(collect_tuples(rerun_df), initial_rows)
    assert len(list((tmp_path / "out").glob("*.parquet"))) == 1
    assert_same_rows(
        collect_tuples(
            rerun_df, "Job_ID", "Agency", "salary_mid_annual", "days_since_posted"
        ),
        [(" 007", "Parks", 60_000.0, 10), ("8", "Water", None, 0)] * 2,
    )


def test_unknown_columns_pass_through_despite_name_collisions(spark, tmp_path):
    unknown = (
        "Bonus (Est.) $",
        "a.`b`",
        "Salary Band",
        "job_description",
        "Post  Until",
    )
    header = [name for name in EXPORT_HEADER if name != "Post Until"] + [
        "To Apply",
        *unknown,
    ]
    input_dir = write_export(tmp_path / "in", header=header)
    row = (
        curation.curate_export(spark, input_dir, str(tmp_path / "out")).first().asDict()
    )
    extra_cols = [name for name, value in row.items() if value == " extra"]
    assert extra_cols == [
        "Bonus_Est",
        "a_b",
        "Salary_Band_",
        "job_description_",
        "Post_Until_",
    ]
    assert row["salary_band"] == "Mid Level"


@pytest.mark.parametrize(
    "header",
    [
        EXPORT_HEADER[2:],
        *((*EXPORT_HEADER, name) for name in ("Agency", "job/id", "???", "")),
    ],
)
def test_invalid_header_fails_before_writing_output(spark, tmp_path, header):
    input_dir = write_export(tmp_path / "in", header=header)
    output_dir = tmp_path / "out"
    with pytest.raises(HeaderError):
        curation.curate_export(spark, input_dir, str(output_dir))
    with pytest.raises(HeaderError):
        daily.run_daily_pipeline(spark, input_dir, str(output_dir), RUN_DATE)
    assert not output_dir.exists()


def test_header_mismatch_preserves_existing_table(spark, tmp_path):
    paths = (write_export(tmp_path / "in"), str(tmp_path / "out"))
    curation.curate_export(spark, *paths)
    write_export(tmp_path / "in", "b.csv", header=EXPORT_HEADER[::-1])
    with pytest.raises(HeaderError, match="do not share one header"):
        curation.curate_export(spark, *paths)
    assert spark.read.parquet(paths[1]).count() == 2


@pytest.mark.parametrize(
    "first, second",
    [
        (
            (*EXPORT_HEADER, "To Apply"),
            ("Agency", "Job ID", *EXPORT_HEADER[2:], "To Apply"),
        ),
        (EXPORT_HEADER, ("Job ID", "AGENCY", *EXPORT_HEADER[2:])),
        (EXPORT_HEADER, ("JOB ID", *EXPORT_HEADER[1:])),
        (("Two\nlines", *EXPORT_HEADER), ("Two\nlines", *EXPORT_HEADER[::-1])),
    ],
)
def test_headers_must_match_exactly_across_files(spark, tmp_path, first, second):
    write_export(tmp_path, "b.csv", header=second)
    with pytest.raises(HeaderError):
        read_export(spark, write_export(tmp_path, header=first))


def test_accepts_mixed_line_endings_boms_special_filenames_and_empty_files(
    spark, tmp_path
):
    header = sorted(EXPORT_HEADER, key=lambda name: name == "Job Description")
    write_export(tmp_path, "b 1, 100%.csv", header, "utf-8-sig", line_end="\r\n")
    (tmp_path / "c.csv").touch()
    export_df = read_export(spark, write_export(tmp_path, header=header))
    actual = collect_tuples(export_df, "job_id", "job_description")
    assert_same_rows(actual, [(" 007", MULTILINE_DESCRIPTION), ("8", None)] * 2)


def test_header_validation_avoids_full_file_scans(spark, tmp_path, setting):
    def get_bytes_read():
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    setting("spark.sql.files.maxPartitionBytes", "6m")
    setting("spark.sql.files.openCostInBytes", "1")
    for file_idx, n_records in enumerate([100_000] + [10_000] * 16):
        (tmp_path / f"{file_idx}.csv").write_text(
            "A,B\n" + f"1,{'x' * 97}\n" * n_records
        )
    assert read_export(spark, str(tmp_path), required=()).count() == 260_000
    baseline = get_bytes_read()
    read_export(spark, str(tmp_path), required=())
    assert (
        get_bytes_read() - baseline
        < sum(file.stat().st_size for file in tmp_path.iterdir()) / 4
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "1"


@pytest.fixture(params=[1, 1000])
def most_tasks(spark, request):
    """Set the scan partition limit to read all files in one task, then allow one task per file."""
    spark.conf.set("spark.sql.files.maxPartitionNum", request.param)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionNum")


def test_validates_every_header_regardless_of_partitioning(spark, tmp_path, most_tasks):
    (tmp_path / "blank.csv").write_bytes(b" \r\n" * 100)
    (tmp_path / "empty.csv").touch()
    (tmp_path / "no rows.csv").write_bytes(b"A,B")
    (tmp_path / "late.csv").write_bytes(b"\n" * 50 + b"A,B\n1,\n1,\n,\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'A,B\r\n2,"x\r\ny"\r\n'))
    actual = collect_tuples(read_export(spark, str(tmp_path), required=()))
    assert_same_rows(actual, [("1", None), ("1", None), (None, None), ("2", "x\r\ny")])
    (tmp_path / "swapped.csv").write_bytes(b"\nB,A\n")
    with pytest.raises(HeaderError, match="do not share one header"):
        read_export(spark, str(tmp_path), required=())


def test_accepts_carriage_return_line_endings(spark, tmp_path):
    export_df = read_export(spark, write_export(tmp_path, line_end="\r"))
    assert collect_tuples(export_df, "job_id", "agency") == [
        (" 007", " Parks "),
        ("8", "Water"),
    ]


def test_curation_parses_the_files_once(spark, tmp_path, monkeypatch):
    rows_parsed = spark.sparkContext.accumulator(0)

    def spy_read_export(*args):
        def count_rows(batches):
            for batch in batches:
                rows_parsed.add(len(batch))
                yield batch

        export_df = read_export(*args)
        return export_df.mapInArrow(count_rows, export_df.schema)

    monkeypatch.setattr(curation, "read_export", spy_read_export)
    curation.curate_export(
        spark, write_export(tmp_path / "in"), str(tmp_path / "out")
    ).collect()
    assert rows_parsed.value == len(RECORDS)


def test_input_is_never_overwritten(spark, tmp_path):
    with pytest.raises(UnsafeOutputError):
        curation.curate_export(spark, write_export(tmp_path / "in"), str(tmp_path))


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_table_refuses_to_overwrite_non_parquet_data(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(UnsafeOutputError):
        write_table(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_table_raises_on_row_count_mismatch(spark, tmp_path):
    with pytest.raises(VerificationError, match="3 rows instead of 4"):
        write_table(spark.range(3), str(tmp_path / "out"), expected_rows=4)


def test_rebuild_year_overwrites_only_target_partition(spark, tmp_path):
    def make_export(*pay_by_date):
        rows = [make_posting(pay, posting_date=day) for day, pay in pay_by_date]
        return make_df(spark, "postings", rows)

    def get_other_partition_mtimes():
        files = (
            file for file in tmp_path.rglob("*.parquet") if "=2024" not in str(file)
        )
        return {file: file.stat().st_mtime_ns for file in files}

    original_df = make_export(("2024-12-31", 1), ("2025-01-10", 2), (None, 3))
    curation.publish_curated(original_df, str(tmp_path), by_year=True)
    mtimes_before = get_other_partition_mtimes()
    columns = ("posting_year", "salary_mid_annual", "days_since_posted")
    unchanged_rows = [(2025, 2.0, 0), (None, 3.0, None)]

    revised_df = make_export(("2024-12-31", 9), ("2025-01-10", 9))
    rebuilt_df = curation.rebuild_year(revised_df, str(tmp_path), 2024)
    assert_same_rows(
        collect_tuples(rebuilt_df, *columns), [(2024, 9.0, 10), *unchanged_rows]
    )
    rebuilt_df = curation.rebuild_year(
        make_export(("2025-01-10", 9)), str(tmp_path), 2024
    )
    assert_same_rows(collect_tuples(rebuilt_df, *columns), unchanged_rows)
    assert get_other_partition_mtimes() == mtimes_before


def test_report_computes_all_kpis_from_one_export(spark, tmp_path):
    report = reports.build_kpi_report(spark, write_export(tmp_path))
    assert report.valid_pay_rows == 1
    assert_same_rows(
        collect_tuples(
            report.listing(), "kpi", "rank", "label", "item_count", "salary"
        ),
        [
            ("top_categories", 1, "Unspecified", 2, None),
            ("salary_of_top_categories", 1, "Unspecified", 1, 60_000.0),
            ("salary_by_degree", 1, "Unspecified", 1, 60_000.0),
            ("top_posting_per_agency", 1, "Parks", None, 60_000.0),
            ("recent_salary_by_agency", 1, "Parks", 1, 60_000.0),
            ("top_paid_skills", 1, "java", 5, 60_000.0),
        ],
    )


@pytest.mark.parametrize("job", ["report", "daily run"])
def test_six_kpis_share_three_scans(spark, tmp_path, monkeypatch, job):
    rows_read = spark.sparkContext.accumulator(0)
    kpi_tables = kpis.kpi_tables

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_kpi_tables(prepared_df, *args):
        return kpi_tables(prepared_df.mapInArrow(count_rows, prepared_df.schema), *args)

    input_dir = write_export(tmp_path / "in")
    if job == "report":
        monkeypatch.setattr(kpis, "kpi_tables", spy_kpi_tables)
        reports.build_kpi_report(spark, input_dir).listing().collect()
    else:
        monkeypatch.setattr(daily, "kpi_tables", spy_kpi_tables)
        daily.run_daily_pipeline(spark, input_dir, str(tmp_path / "out"), RUN_DATE)
    assert rows_read.value == 3 * len(RECORDS)


def test_interrupted_daily_run_publishes_nothing_and_retry_succeeds(
    spark, tmp_path, monkeypatch
):
    args = (write_export(tmp_path / "in"), str(tmp_path / "out"), RUN_DATE)
    publication = daily.Publication(spark, *args[1:])
    write_counted = daily.write_counted

    def fail_on_skills_write(df, folder):
        if folder.endswith("top_paid_skills"):
            raise InterruptedError
        return write_counted(df, folder)

    def run_interrupted_pipeline():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(daily, "write_counted", fail_on_skills_write)
            daily.run_daily_pipeline(spark, *args)

    run_interrupted_pipeline()
    with pytest.raises(FileNotFoundError):
        publication.table(daily.CURATED_TABLE)
    manifest = collect_tuples(daily.run_daily_pipeline(spark, *args))
    assert {name for name, *_ in manifest} == set(daily.CONTROL_COLUMNS)
    assert (daily.CURATED_TABLE, RUN_DATE, 2, 60_000.0) in manifest
    assert ("profile_report", RUN_DATE, 27, 2 * 27 - 11) in manifest

    write_export(tmp_path / "in", "b.csv")
    run_interrupted_pipeline()
    assert_same_rows(collect_tuples(publication.manifest()), manifest)
    assert publication.table(daily.CURATED_TABLE).count() == 2
    daily.run_daily_pipeline(spark, *args)
    assert publication.table(daily.CURATED_TABLE).count() == 4
