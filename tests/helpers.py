"""Helpers for building small test tables and comparing results against DuckDB queries."""

import datetime
import functools
import math

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from vacantia.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime.datetime(2025, 7, 1)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    columns = (column.split() for column in SCHEMAS.get(schema, schema).split(","))
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_posting(pay=None, **columns):
    """Build a raw posting record. ``pay`` sets both salary bounds."""
    salary = None if pay is None else str(pay)
    return {"salary_range_from": salary, "salary_range_to": salary} | columns


def change(change_id, kind, offset_hours, job_id="1", late_hours=0, **columns):
    """Build a change event ``offset_hours`` into July 2025, for an internal posting by default."""
    changed_at = BASE_TIMESTAMP + datetime.timedelta(hours=offset_hours)
    return {
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": changed_at,
        "published_at": changed_at + datetime.timedelta(hours=late_hours),
        "job_id": job_id,
        "posting_type": "Internal",
    } | make_posting(**columns)


def collect_tuples(df, *columns):
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found, expected):
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    found = sorted(found, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(found, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


@functools.cache
def database(data_dir):
    """Return an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(columns, rows, sql, data_dir):
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    expected = database(data_dir).sql(sql).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert columns == [(field.name, field.dataType.simpleString()) for field in schema]
    assert_same_rows(rows, [tuple(row.values()) for row in expected.to_pylist()])
