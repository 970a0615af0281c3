"""Test that each command runs its job and invalid input exits with a message, not a traceback."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table, change, collect_tuples
from tests.test_exports import write_export
from vacantia import cli
from vacantia.streaming.changes import CurrentPostings


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    changes = make_arrow_table(
        "posting_changes", [change(1, "new", 0, job_category="Trades")]
    )
    pq.write_table(changes, tmp_path / "feed" / "first.parquet")
    return tmp_path / "feed"


@pytest.mark.parametrize(
    "command, expected",
    [("curate", "Rows written and read back: 2"), ("validate", "no_valid_pay")],
)
def test_write_commands_succeed_and_print_summary(run, tmp_path, command, expected):
    exit_code, output = run(command, write_export(tmp_path / "in"), tmp_path / "out")
    assert exit_code == 0 and expected in output


def test_missing_required_columns_allow_profile_but_fail_kpis(run, tmp_path):
    export_path = write_export(tmp_path, header=["Job ID", "Remark"])
    exit_code, output = run("profile", export_path)
    assert exit_code == 0 and "Remark" in output
    exit_code, output = run("kpis", export_path)
    assert exit_code == 1 and "lacks required columns" in output


def test_merge_applies_change_batch_to_export(run, tmp_path, feed):
    exit_code, output = run(
        "merge", write_export(tmp_path / "in"), feed, tmp_path / "out", 1
    )
    assert exit_code == 0 and "Trades" in output and "Unspecified" in output


def test_stream_processes_available_data_and_stops(run, spark, tmp_path, feed):
    assert (
        run("stream", "current-postings", feed, tmp_path / "out", "--partitions", 2)[0]
        == 0
    )
    assert collect_tuples(
        CurrentPostings(spark, str(tmp_path / "out")).read(), "job_id"
    ) == [("1",)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_query_writes_full_result(run, spark, tmp_path, data_dir):
    assert (
        run("query", "top_categories", data_dir, "--output", tmp_path / "out")[0] == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
