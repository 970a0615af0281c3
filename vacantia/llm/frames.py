"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    lit,
    pmod,
    transform,
    xxhash64,
)

from vacantia.sources.scratch import stage_with_metrics

# About 50 MB of executor memory, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(column, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def bounded_sample(df: DataFrame, key: str, n_rows: int, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of ``n_rows`` rows by hashing ``key``."""
    hash_fraction = pmod(xxhash64(key), lit(2**53)) / 2**53
    return (
        df.filter(hash_fraction * n_rows < 1.5 * max_rows)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def stage_lookup_table(df: DataFrame) -> DataFrame:
    """Stage a narrow numeric lookup table for joining with documents.

    Rows are counted during staging. Tables of up to ``MAX_BROADCAST_ROWS`` rows are broadcast to
    avoid shuffling the documents; larger tables use a regular join.
    """
    staged_df, metrics = stage_with_metrics(df, rows=count("*"))
    return broadcast(staged_df) if metrics["rows"] <= MAX_BROADCAST_ROWS else staged_df
