"""Extract the required education level from qualification text."""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, contains, lit, lower, when

UNSPECIFIED = "Unspecified"

# Lowercase phrases that indicate each level, highest level first. They match as substrings
# ("managed" contains "ged"), so the rules are audited against manually labelled data.
DEGREE_PHRASES = {
    "PhD": ("phd", "ph.d", "doctorate", "doctoral"),
    "Master": ("masters", "master's", "master\\s", "m.b.a", "m.s.", "graduate degree"),
    "Bachelor": (
        "baccalaureate",
        "bachelor",
        re.compile("four.?year college"),
        "college degree",
    ),
    "Associate": ("associate", "60 semester credit"),
    "High School": ("high school", "hs.", "h.s.", "ged", "equivalent"),
}

# Education levels in ascending order. DEGREE_LEVELS appends the fallback level.
EDUCATION_LEVELS = tuple(reversed(DEGREE_PHRASES))
DEGREE_LEVELS = (*EDUCATION_LEVELS, UNSPECIFIED)

Phrases = Mapping[str, Sequence[str | re.Pattern]]


def degree_level(text: Column | str, phrases: Phrases = DEGREE_PHRASES) -> Column:
    """Return the first level with a case-insensitive phrase match, or ``Unspecified``."""
    lowercase_text = lower(text)

    def contains_phrase(phrase: str | re.Pattern) -> Column:
        if isinstance(phrase, re.Pattern):
            return lowercase_text.rlike(phrase.pattern)
        return contains(lowercase_text, lit(phrase))

    levels = [
        when(reduce(operator.or_, map(contains_phrase, level_phrases)), level)
        for level, level_phrases in phrases.items()
    ]
    return coalesce(*levels, lit(UNSPECIFIED))


def degree_rank(level: Column) -> Column:
    """Return the position in ``DEGREE_LEVELS``, from 1 (High School) to 6 (Unspecified)."""
    return array_position(lit(list(DEGREE_LEVELS)), level)
