"""Test the tables published by the daily pipeline and their reuse of intermediate results."""

import csv
import datetime

import pytest

from tests.helpers import assert_same_rows, collect_tuples
from vacantia.plans import curation, daily, kpis, profiles, reports
from vacantia.schema import EXPORT_HEADER, REQUIRED_HEADERS
from vacantia.sources.csv_export import read_export

RUN_DATE = datetime.date(2025, 6, 30)
UNKNOWN_HEADERS = (
    "raw_0",
    "_RAW_1",
    "raw 2",
    "a.`b`",
    "Salary Band",
    "preferred_skills",
)

# Synthetic postings, including duplicate, empty, blank and unparseable records.
RECORD_WITH_SALARY = {
    "Job ID": " 1",
    "Agency": " Parks ",
    "Business Title": "Ranger",
    "Job Category": "Care ",
    "Salary Range From": "$20",
    "Salary Range To": "30.5",
    "Salary Frequency": "Hourly",
    "Minimum Qual Requirements": "A bachelor's degree",
    "Preferred Skills": "java, Java\njava",
    "Posting Date": "2024-03-04T00:00:00.000",
} | {name: f"value of {name}" for name in UNKNOWN_HEADERS}
RECORDS = [
    RECORD_WITH_SALARY,
    RECORD_WITH_SALARY,
    RECORD_WITH_SALARY
    | {"Agency": "", "Job Category": "Care", "Posting Date": "2021-01-01"},
    {
        "Job ID": " 1",
        "Salary Range From": "TBD",
        "Post Until": "\t",
        "Posting Date": "2027-3-1",
    },
    {"Salary Range From": "0", "Salary Range To": "0", "Posting Date": "soon"},
    dict.fromkeys((*EXPORT_HEADER, *UNKNOWN_HEADERS), "  "),
    {},
]


def write_export(directory, header=EXPORT_HEADER, records=RECORDS):
    directory.mkdir()
    with open(directory / "a.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, header, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(records)
    return str(directory)


def test_kpi_queries_do_not_reparse_postings(spark, tmp_path, monkeypatch):
    plans, write_counted = {}, daily.write_counted

    def capture_plan_and_write(df, output_dir):
        plans[output_dir.rpartition("/")[2]] = (
            df._jdf.queryExecution().optimizedPlan().toJSON()
        )
        return write_counted(df, output_dir)

    monkeypatch.setattr(daily, "write_counted", capture_plan_and_write)
    daily.run_daily_pipeline(
        spark, write_export(tmp_path / "in"), str(tmp_path / "out"), RUN_DATE
    )
    assert plans.keys() == daily.CONTROL_COLUMNS.keys()
    assert [name for name, plan in plans.items() if "RegExpExtract" in plan] == [
        daily.CURATED_TABLE
    ]


@pytest.mark.parametrize(
    "header, records",
    [
        ((*UNKNOWN_HEADERS, *EXPORT_HEADER), RECORDS),
        ((*REQUIRED_HEADERS[::-1], "preferred_skills"), RECORDS),
        (EXPORT_HEADER, []),
    ],
)
def test_published_tables_match_standalone_job_outputs(
    spark, tmp_path, header, records
):
    paths = (write_export(tmp_path / "in", header, records), str(tmp_path / "out"))
    daily.run_daily_pipeline(spark, *paths, RUN_DATE)
    export_df = read_export(spark, paths[0])
    expected = {
        daily.CURATED_TABLE: curation.curate(export_df),
        "profile_report": profiles.profile_export(export_df).columns,
    }
    for name in daily.CONTROL_COLUMNS.keys() - expected.keys():
        expected[name] = getattr(kpis, name)(reports.prepare_kpi_input(export_df))
    for name, expected_df in expected.items():
        published_df = daily.Publication(spark, paths[1], RUN_DATE).table(name)
        assert published_df.dtypes == expected_df.dtypes
        assert_same_rows(collect_tuples(published_df), collect_tuples(expected_df))
