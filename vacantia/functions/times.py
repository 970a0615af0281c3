"""Arithmetic on ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_diff

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` value to microseconds since the Unix epoch."""
    return timestamp_diff("MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp)
