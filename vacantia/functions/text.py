"""String cleaning, missing-value checks and fingerprints."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    isnull,
    lit,
    nullif,
    struct,
    trim,
    xxhash64,
)


def clean(text: Column | str) -> Column:
    """Trim spaces and convert blank strings to null. Tabs and non-breaking spaces are preserved."""
    return nullif(trim(text), lit(""))


def is_missing(value: Column) -> Column:
    """Check whether a value is null, empty or only spaces. The result is never null."""
    return coalesce(trim(value.cast("string")) == "", lit(True))


def fingerprint(*values: Column | str) -> Column:
    """Compute a 128-bit hash of the values to avoid shuffling long strings.

    Spark's hash skips nulls, so a null mask is hashed along with the values.
    """
    null_mask = array(*(isnull(value) for value in values))
    content = struct(*values, null_mask)
    return struct(
        xxhash64(lit(1), content).alias("high"),
        xxhash64(lit(2), content).alias("low"),
    )
