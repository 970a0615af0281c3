"""Exact Pearson and Spearman correlation between an ordinal score and a positive amount.

Ranking rows would require a full sort of each group. A cumulative histogram of the amounts, with
one count per ordinal level (``step``), is enough to derive every mean and every average rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from vacantia.operators.quantiles import add_cumulative_counts

# Correlations closer to zero than this are treated as floating-point error.
_EPSILON = 1e-9


def _build_step_histogram(df: DataFrame, by: Sequence[str], steps: range) -> DataFrame:
    """Build a cumulative histogram of ``amount``, with each step's row count in ``step_<n>``."""
    step_cols = [f"step_{step}" for step in steps]
    counts = df.groupBy(*by, "amount").agg(
        *(
            expr(f"count_if(step = {step})").alias(name)
            for step, name in zip(steps, step_cols)
        )
    )
    counts = counts.withColumn("rows", expr(" + ".join(step_cols))).filter("rows > 0")
    weights = {name: col(name) for name in step_cols}
    return add_cumulative_counts(
        counts, by, "amount", sum=expr("rows * amount"), **weights
    )


def _compute_deviations(
    histogram: DataFrame, by: Sequence[str], steps: range
) -> DataFrame:
    """Return the value and rank deviations from the group mean for each (amount, step) pair."""

    def build_stack_args(step: int) -> str:
        rows_below = "".join(
            f"total_step_{lower} + " for lower in range(steps.start, step)
        )
        return (
            f"{step}, step_{step}, {rows_below}total_step_{step} / 2 - total_rows / 2"
        )

    step_sum = " + ".join(f"{step} * total_step_{step}" for step in steps)
    deviations = histogram.selectExpr(
        *by,
        "amount",
        "amount - total_sum / total_rows AS amount_gap",
        "running_rows - rows / 2 - total_rows / 2 AS amount_rank_gap",
        f"({step_sum}) / total_rows AS mean_step",
        f"stack({len(steps)}, {', '.join(map(build_stack_args, steps))}) AS (step, rows, step_rank_gap)",
    )
    return deviations.filter("rows > 0").withColumn(
        "step_gap", expr("step - mean_step")
    )


def _correlation(x: str, y: str) -> Column:
    """Return the correlation of two deviation columns, weighted by ``rows``."""
    denominator = f"sqrt(sum(rows * {x} * {x})) * sqrt(sum(rows * {y} * {y}))"
    corr = expr(
        f"greatest(least(try_divide(sum(rows * {x} * {y}), {denominator}), 1), -1)"
    )
    has_variance = expr("min(step) < max(step) AND min(amount) < max(amount)")
    return when(has_variance, when(F.abs(corr) < _EPSILON, 0.0).otherwise(corr))


def compute_ordinal_correlations(
    df: DataFrame, by: Sequence[str], steps: range
) -> DataFrame:
    """Correlate ``step`` with ``amount`` per group; return ``rows``, ``pearson`` and ``spearman``.

    Rows whose step is not in ``steps`` are excluded, and ties receive their average rank.
    Both correlations are null if either variable is constant.
    """
    deviations = _compute_deviations(_build_step_histogram(df, by, steps), by, steps)
    return deviations.groupBy(*by).agg(
        F.sum("rows").alias("rows"),
        _correlation("step_gap", "amount_gap").alias("pearson"),
        _correlation("step_rank_gap", "amount_rank_gap").alias("spearman"),
    )
