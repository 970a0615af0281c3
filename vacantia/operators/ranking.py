"""Ranking and top-row selection. Ties are always broken, so partitioning never affects results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
)

from vacantia.operators.ordered import Ordering, log_scale_block


def _ranking_order(metric: Column, label_col: str) -> list[Column]:
    return [desc(metric), asc_nulls_last(label_col)]


def rank_in_single_partition(
    df: DataFrame, metric: Column, label_col: str
) -> DataFrame:
    """Rank like :func:`rank_rows` in one partition, for input bounded by a limit or a rule list."""
    rank = row_number().over(Window.orderBy(*_ranking_order(metric, label_col)))
    return df.withColumn("rank", rank).orderBy("rank")


def rank_rows(
    df: DataFrame, metric: Column, label_col: str, limit: int | None = None
) -> DataFrame:
    """Sort by metric descending, then by label with nulls last, and add a 1-based ``rank``.

    With a limit, each partition emits only its local top N rows. Without one, ranks are computed
    in parallel over blocks of similar metric values. The metric must be non-negative.
    """
    sort_order = _ranking_order(metric, label_col)
    if limit is not None:
        return rank_in_single_partition(
            df.orderBy(*sort_order).limit(limit), metric, label_col
        )
    numbered_df = Ordering([], sort_order, -log_scale_block(metric)).running_totals(
        df, place=lit(1)
    )
    rank = col("running_place").cast("int").alias("rank")
    return numbered_df.select(*df.columns, rank).orderBy("rank")


def nulls_last_sort_key(*keys: Column) -> Column:
    """Build a composite sort key that orders by each key ascending, with nulls last."""
    fields = [field for key in keys for field in (isnull(key), key)]
    return struct(*(field.alias(f"key_{i}") for i, field in enumerate(fields)))


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    payload = struct(*(column for column in df.columns if column not in key_cols))
    latest_df = df.groupBy(*key_cols).agg(
        max_by(payload, struct(*order_cols)).alias("last")
    )
    return latest_df.select(*key_cols, "last.*")
