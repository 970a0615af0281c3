"""Exact quantiles of positive values, without collecting a group into a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from vacantia.operators.ordered import Ordering, log_scale_block
from vacantia.sources.scratch import stage

# Maximum number of entries (24 bytes each) in the index of a cumulative histogram.
INDEX_SIZE = 2**18


def build_histogram(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with its frequency in the ``rows`` column."""
    return rows.groupBy(*group_cols, value_col).agg(count("*").alias("rows"))


def add_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, **weights: Column
) -> DataFrame:
    """Add ``running_rows`` and ``total_rows`` to a histogram, plus the same pair per weight."""
    ordering = Ordering(group_cols, [value_col], log_scale_block(value_col))
    return ordering.running_totals(histogram, rows=col("rows"), **weights)


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a cumulative histogram to a quantile using linear interpolation."""
    position = f"{probability}D * (total_rows - 1)"
    lower, upper = (
        expr(
            f"max(if(running_rows - rows <= {round_func}({position}), {value_col}, null))"
        )
        for round_func in ("floor", "ceil")
    )
    weight = expr(f"max({position} - floor({position}))")
    return least(greatest(lower * (1 - weight) + upper * weight, lower), upper)


class QuantileIndex:
    """Sparse index for repeated lookups of exact ranks and order statistics on one column.

    The cumulative histogram stays on the cluster, split into at most ``index_size`` equal pages.
    The driver holds only the last entry of each page, and a lookup fetches the pages it needs.
    """

    def __init__(self, rows: DataFrame, value_col: str, index_size: int = INDEX_SIZE):
        histogram = add_cumulative_counts(
            build_histogram(rows, [], value_col), [], value_col, entries=lit(1)
        )
        page_size = f"ceil(total_entries / {index_size})"
        self._entries = stage(
            histogram.selectExpr(
                f"{value_col} AS amount",
                "running_rows - rows AS below",
                "running_rows AS through",
                f"(running_entries - 1) div {page_size} AS page",
                f"running_entries % {page_size} = 0 OR running_entries = total_entries AS indexed",
            )
        )
        self._index = self._fetch(col("indexed"))
        self.rows = int(self._index["through"].max(initial=0))

    def rows_below(self, values: np.ndarray) -> np.ndarray:
        """Return the number of rows strictly less than each value."""
        entries = self._around("amount", values)
        return np.append(entries["below"], self.rows)[
            entries["amount"].searchsorted(values)
        ]

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given ranks, where rank 1 is the smallest value."""
        entries = self._around("through", ranks)
        return entries["amount"][entries["through"].searchsorted(ranks)]

    def _around(self, column: str, targets: np.ndarray) -> dict[str, np.ndarray]:
        index = self._index
        if (index["through"] - index["below"]).sum() == self.rows:
            return index
        return self._fetch(
            col("page").isin(index[column].searchsorted(targets).tolist())
        )

    def _fetch(self, predicate: Column) -> dict[str, np.ndarray]:
        entries = self._entries.filter(predicate).toArrow().sort_by("amount")
        return {
            name: entries[name].to_numpy() for name in ("amount", "below", "through")
        }
