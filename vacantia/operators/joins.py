"""Skew-tolerant joins that allow a hot key to be split across tasks.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and nothing downstream relies on its output partitioning. Aggregating by the join key before or
after the join prevents this: Spark reuses the partitioning and sends the whole hot key to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def reset_partitioning(rows: DataFrame) -> DataFrame:
    """Rebuild the rows unchanged so that the next keyed operation gets its own shuffle."""
    return rows.select(inline(array(struct("*"))))


def enable_exchange_reuse(summary: DataFrame) -> DataFrame:
    """Let every query branch that reads an aggregate reuse its scan and shuffle.

    Spark reuses an exchange only if the plans below it are identical. Rebuilding the rows stops
    each branch's predicate pushdown and column pruning from changing that plan.
    """
    return reset_partitioning(summary)


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows with an aggregate grouped by the join key.

    Spark broadcasts the aggregate if it is within the broadcast threshold, and otherwise
    replicates the matching partition to each split of a skewed partition.
    """
    return rows.join(reset_partitioning(summary), key, how)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: list[str]) -> DataFrame:
    """Keep rows whose key occurs in ``keys_df``. The key may be skewed on both sides."""
    return reset_partitioning(
        join_summary(rows, keys_df.select(*key).distinct(), key, "left_semi")
    )
