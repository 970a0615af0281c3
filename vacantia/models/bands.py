"""Fit pay bands to posted salaries using one-dimensional k-medians."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vacantia.functions.pay import BAND_LIMITS, PAY_COLUMN
from vacantia.operators.cleaning import filter_valid_pay
from vacantia.operators.features import prepare_postings
from vacantia.operators.quantiles import INDEX_SIZE, QuantileIndex
from vacantia.sources.tables import read_postings


def _band_index_ranges(
    pay_index: QuantileIndex, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last pay rank (1-based) of each non-empty band."""
    boundaries = np.unique([0, *pay_index.rows_below(edges), pay_index.rows])
    return boundaries[:-1] + 1, boundaries[1:]


def fit_salary_bands(
    postings: DataFrame,
    initial_edges: Sequence[float] = tuple(BAND_LIMITS.values()),
    max_iterations: int = 20,
    index_size: int = INDEX_SIZE,
) -> DataFrame:
    """Fit bands by moving each edge to the midpoint of adjacent lower medians until convergence.

    Pay equal to an edge falls in the higher band, and empty bands are dropped. The postings are
    read once into a cumulative histogram, so each iteration only needs a few rank lookups.
    """
    pay_index = QuantileIndex(
        filter_valid_pay(prepare_postings(postings, PAY_COLUMN)), PAY_COLUMN, index_size
    )
    edges = np.array(initial_edges, dtype=float)
    for _ in range(max_iterations):
        first_rank, last_rank = _band_index_ranges(pay_index, edges)
        medians = pay_index.at((first_rank + last_rank) // 2)
        edges, prev_edges = (medians[:-1] + medians[1:]) / 2, edges
        if np.array_equal(edges, prev_edges):
            break

    first_rank, last_rank = _band_index_ranges(pay_index, edges)
    bands = {
        "band_no": np.arange(1, len(first_rank) + 1, dtype=np.int32),
        "posting_count": last_rank - first_rank + 1,
        "min_salary": pay_index.at(first_rank),
        "median_salary": pay_index.at((first_rank + last_rank) // 2),
        "max_salary": pay_index.at(last_rank),
    }
    return postings.sparkSession.createDataFrame(pa.table(bands))


def fitted_salary_bands_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the five standard pay bands to the postings."""
    return fit_salary_bands(read_postings(spark, data_dir))
