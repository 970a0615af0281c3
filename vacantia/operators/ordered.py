"""Running totals and lagged values over groups too large for one task.

A window function sends each group to a single task. This module can instead split a group into
blocks of consecutive rows. Each block is aggregated to one row, a window over those aggregates
computes the state carried over from preceding blocks, and that state is prepended to the block as
a seed row. No window partition then holds more than one block, or one group's block aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    first,
    floor,
    isnull,
    lag,
    lit,
    log2,
    max_by,
    spark_partition_id,
    struct,
)

from vacantia.operators.joins import reset_partitioning
from vacantia.sources.scratch import stage, stage_with_metrics

# Groups of up to this many rows are sorted within one task.
ROWS_PER_TASK = 10_000

_MAX_BROADCAST_KEYS = 100_000
_BLOCKS_PER_DOUBLING = 128
# Sentinel for log2(0), just below the exponent of the smallest positive double, 2**-1074.
_LOG_OF_ZERO = -1075


def log_scale_block(amount: Column | str) -> Column:
    """Bucket amounts into log-scale blocks about 0.5% wide.

    All doubles fit in under 270,000 blocks. Zero gets its own block, below all positive amounts.
    """
    return floor(coalesce(log2(amount), lit(_LOG_OF_ZERO)) * _BLOCKS_PER_DOUBLING)


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``by`` and sorted by ``order``, which must have no ties.

    ``block`` must be non-decreasing in that order. If it is omitted, plain windows are used.
    """

    by: Sequence[str]
    order: Sequence[Column | str]
    block: Column | None = None

    def running_totals(self, rows: DataFrame, /, **weights: Column) -> DataFrame:
        """Add each weight's inclusive cumulative sum, ``running_<name>``, and ``total_<name>``."""
        if self.block is None:
            cumulative, full = _build_window_specs(self.by, self.order)
            return rows.withColumns(
                {
                    f"running_{name}": F.sum(col).over(cumulative)
                    for name, col in weights.items()
                }
                | {
                    f"total_{name}": F.sum(col).over(full)
                    for name, col in weights.items()
                }
            )

        running_cols = [f"running_{name}" for name in weights]
        total_cols = [f"total_{name}" for name in weights]
        rows = rows.withColumns(
            {"_block": self.block, **dict(zip(running_cols, weights.values()))}
        )
        blocks = rows.groupBy(*self.by, "_block").agg(
            *(F.sum(c).alias(c) for c in running_cols)
        )
        cumulative, full = _build_window_specs(self.by, ["_block"])
        preceding = cumulative.rowsBetween(Window.unboundedPreceding, -1)
        seeds = blocks.withColumns(
            {name: F.sum(name).over(preceding) for name in running_cols}
            | {
                total: F.sum(name).over(full)
                for total, name in zip(total_cols, running_cols)
            }
        )
        return self._after_seeds(
            rows,
            seeds,
            lambda window: {name: F.sum(name).over(window) for name in running_cols}
            | {total: first(total).over(window) for total in total_cols},
        )

    def previous(self, rows: DataFrame, value: Column) -> DataFrame:
        """Add ``previous``, the value lagged by one row; null for a group's first row."""
        if self.block is None:
            window = Window.partitionBy(*self.by).orderBy(*self.order)
            return rows.withColumn("previous", lag(value).over(window))

        rows = rows.withColumns({"_block": self.block, "previous": value})
        last_value = max_by("previous", struct(*self.order)).alias("previous")
        blocks = rows.groupBy(*self.by, "_block").agg(last_value)
        seeds = replace(self, order=["_block"], block=None).previous(
            blocks, F.col("previous")
        )
        return self._after_seeds(
            rows, seeds, lambda window: {"previous": lag("previous").over(window)}
        )

    def _after_seeds(
        self,
        rows: DataFrame,
        seeds: DataFrame,
        build_cols: Callable[[WindowSpec], dict],
    ) -> DataFrame:
        seeded = rows.unionByName(
            seeds.withColumn("_seed", lit(True)), allowMissingColumns=True
        )
        window = Window.partitionBy(*self.by, "_block").orderBy(
            isnull("_seed"), *self.order
        )
        return (
            seeded.withColumns(build_cols(window))
            .filter(isnull("_seed"))
            .drop("_seed", "_block")
        )


def _build_window_specs(
    by: Sequence[str], order: Sequence[Column | str]
) -> tuple[WindowSpec, WindowSpec]:
    window = Window.partitionBy(*by).orderBy(*order)
    return (
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def apply_ordered(
    rows: DataFrame,
    by: list[str],
    order: list[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
    distinct: bool = True,
) -> DataFrame:
    """Apply ``transform`` to each group, splitting only oversized groups into blocks.

    This suits data with many small groups, whose block aggregates would be as large as the input.
    The blocks are range partitions of roughly equal size, staged so that their boundaries cannot
    change. Keys must not be null, and ``transform`` must keep all columns until it has used the
    ordering. Rows are deduplicated first; pass ``distinct=False`` if they are already unique.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.distinct() if distinct else df

    def apply_without_blocks(df: DataFrame) -> DataFrame:
        return transform(deduplicate(df.repartition(*by)), Ordering(by, order))

    oversized = (
        rows.groupBy(*by).count().filter(F.col("count") > rows_per_task).select(*by)
    )
    if oversized.isEmpty():
        return apply_without_blocks(rows)
    hot_keys, metrics = stage_with_metrics(oversized, keys=count("*"))
    hot_keys = (
        broadcast(hot_keys) if metrics["keys"] <= _MAX_BROADCAST_KEYS else hot_keys
    )
    skewed_df, regular_df = (
        reset_partitioning(rows.join(hot_keys, by, how))
        for how in ("left_semi", "left_anti")
    )
    partitioned_df = deduplicate(skewed_df).repartitionByRange(*by, *order)
    partitioned_df = stage(partitioned_df.withColumn("range", spark_partition_id()))
    skewed_result = transform(partitioned_df, Ordering(by, order, F.col("range")))
    return apply_without_blocks(regular_df).unionByName(skewed_result)
