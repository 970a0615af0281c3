"""Split free-text skill lists into skills."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, length, lower, split, transform, trim

# Skill delimiters: comma, semicolon, bullet, middle dot and line breaks.
SEPARATORS = "[,;•·\n\r]"

# Shorter tokens are treated as noise and longer ones as sentences.
MIN_SKILL_LENGTH = 4
MAX_SKILL_LENGTH = 60

# Minimum number of occurrences for a skill or skill pair to be reported.
MIN_SUPPORT = 5


def pieces(skill_list: Column | str) -> Column:
    """Split a skill list into lowercase, untrimmed tokens."""
    return split(lower(skill_list), SEPARATORS)


def is_skill(piece: Column | str) -> Column:
    """Check whether a trimmed token is within the skill length limits."""
    return length(piece).between(MIN_SKILL_LENGTH, MAX_SKILL_LENGTH)


def distinct_skills(skill_list: Column | str = "preferred_skills") -> Column:
    """Return the distinct skills in a list, or null if the list is null."""
    trimmed = transform(pieces(skill_list), lambda piece: trim(piece))
    return array_distinct(F.filter(trimmed, is_skill))
