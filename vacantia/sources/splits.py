"""Helpers for reading the start of each file on executors without a full scan."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_CONF_LOCK = threading.Lock()


@contextmanager
def one_split_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the file open cost to a full partition, so Spark doesn't bin-pack splits."""
    with _CONF_LOCK:
        original_cost = spark.conf.get(_OPEN_COST_KEY)
        spark.conf.set(
            _OPEN_COST_KEY, spark.conf.get("spark.sql.files.maxPartitionBytes")
        )
        try:
            yield
        finally:
            spark.conf.set(_OPEN_COST_KEY, original_cost)


def first_row_per_task(df: DataFrame) -> DataFrame:
    """Return each task's first row without reading the rest of its partition.

    Spark plans a limit as a LocalLimit under a GlobalLimit, but has no API for a LocalLimit alone.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)
