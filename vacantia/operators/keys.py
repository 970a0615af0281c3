"""Helpers for the posting key and the ordering of change events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from vacantia.operators.features import prepare_postings
from vacantia.schema import POSTING_KEY

CHANGE_ORDER = ["changed_at", "change_id"]


def has_posting_key() -> Column:
    """Return whether a raw or prepared row has a complete posting key; never null."""
    return expr(
        "job_id IS NOT NULL AND posting_type IS NOT NULL AND trim(posting_type) != ''"
    )


def prepare_keyed_postings(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the posting key and prepared ``columns``, dropping rows without a key."""
    return prepare_postings(raw_df.filter(has_posting_key()), *POSTING_KEY, *columns)


def mark_withdrawals(changes: DataFrame) -> DataFrame:
    """Add the ``withdrawn`` flag. All other change types carry the posting's full new state."""
    return changes.withColumn("withdrawn", expr("change_kind <=> 'withdraw'"))


def prepare_keyed_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the key, ordering columns, ``withdrawn`` and prepared ``columns`` of keyed changes."""
    return prepare_keyed_postings(
        mark_withdrawals(changes), *CHANGE_ORDER, "withdrawn", *columns
    )
