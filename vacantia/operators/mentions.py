"""Explode postings into one row per skill mention."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, trim

from vacantia.functions.skills import distinct_skills, is_skill, pieces


def explode_skills(postings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``skill`` in ``preferred_skills``, with ``columns``; keep duplicates."""
    exploded = postings.select(
        *columns, explode(pieces("preferred_skills")).alias("skill")
    )
    return exploded.withColumn("skill", trim("skill")).filter(is_skill("skill"))


def listed_skills(postings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct skill in each posting, with ``columns``."""
    return postings.select(*columns, explode(distinct_skills()).alias("skill"))
