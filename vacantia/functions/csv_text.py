"""Parse CSV text stored in a column, where each value has its own header.

Spark's CSV reader requires one schema for all files and does not report a record's field count,
so files with schema drift are parsed with regular expressions instead. The patterns never
backtrack, which keeps matching linear and avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    startswith,
    transform,
    when,
)

_QUOTED_TEXT = '(?>[^"]*)(?:""[^"]*)*+'
_FIELD = f'(?>(?:"{_QUOTED_TEXT}"?)?[^,\\r\\n]*)'
_RECORD = rf"(?:\A\ufeff)?+(?=[^\r\n])({_FIELD}(?:,{_FIELD})*+)"
_QUOTED_FIELD = f'(?s)^"({_QUOTED_TEXT})"?(.*)'


def split_records(csv_text: Column | str) -> Column:
    """Split CSV text into records, including the header. Skip empty lines and a byte-order mark."""
    return regexp_extract_all(csv_text, lit(_RECORD), 1)


def header(csv_text: Column | str) -> Column:
    """Return the fields of the first record, or null if there are no records."""
    return fields(nullif(regexp_extract(csv_text, _RECORD, 1), lit("")))


def fields(record: Column | str) -> Column:
    """Parse a record into unquoted field values."""
    return transform(split_raw_fields(record), unquote)


def split_raw_fields(record: Column | str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Unquote a field. An unclosed quote extends to the end; text after a closing quote is kept."""
    quote = lit('"')
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), quote)
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(startswith(field, quote), concat(content, suffix)).otherwise(field)
