"""Sanitise column names for use in any storage format or SQL dialect."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, regexp_replace, replace

_SEPARATOR_PATTERN = "[^A-Za-z0-9]+"


def safe_name(name: str) -> str:
    """Replace ``#`` with ``num`` and join the runs of ASCII letters and digits with underscores."""
    return "_".join(re.sub(_SEPARATOR_PATTERN, " ", name.replace("#", "num")).split())


def safe_name_of(name: Column | str) -> Column:
    """Apply the :func:`safe_name` rules to column values, such as input file headers."""
    replaced = replace(name, lit("#"), lit("num"))
    return btrim(regexp_replace(replaced, _SEPARATOR_PATTERN, "_"), lit("_"))


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
