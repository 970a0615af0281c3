"""Parse typed values from raw strings. Invalid input returns null regardless of ANSI mode."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    try_element_at,
    try_to_date,
    upper,
)

_DECIMAL = r"^\s*([+-]?(?>\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
_LEADING_DATE = r"^ *((?!0000)\d{4}-\d\d?-\d\d?)"


def to_money(text: Column | str) -> Column:
    """Parse a finite decimal number, ignoring dollar signs, commas and surrounding whitespace."""
    stripped = replace(replace(text, lit("$")), lit(","))
    amount = regexp_extract(stripped, _DECIMAL, 1).try_cast("double")
    # Modulo infinity returns the amount itself, or NaN if it overflowed. Unlike a comparison, it
    # references the amount only once, so the text is parsed only once.
    return nanvl(amount % math.inf, lit(None))


def to_date(text: Column | str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a leading year-month-day date, ignoring any trailing time or text.

    Falls back to ``other_formats``, such as ``MM/dd/yyyy``, in order.
    """
    leading_date = regexp_extract(text, _LEADING_DATE, 1).try_cast("date")
    return coalesce(
        leading_date, *(try_to_date(text, pattern) for pattern in other_formats)
    )


def to_count(text: Column | str) -> Column:
    """Strip non-digits and parse an integer: ``3 posts`` becomes 3, but ``1.5`` becomes 15."""
    return nullif(regexp_replace(text, r"\D+", ""), lit("")).try_cast("int")


def to_full_time(code: Column | str) -> Column:
    """Map ``F`` to 1 and ``P`` to 0, ignoring case. Other codes, even padded ones, become null."""
    flags = create_map(lit("F"), lit(1), lit("P"), lit(0))
    return try_element_at(flags, upper(code))
