"""Group synonymous skill phrases so that a skill's pay is not split across its variants.

Phrases are merged in three steps, each requiring more evidence from the data:

* Formatting and wording: phrases match if they have the same words, ignoring whitespace, bullets,
  word order, plurals and stop words such as "experience with".
* Versions: a trailing number is stripped if it is dotted, or if the base name also occurs on its
  own. So "ledgerpro 4.2" merges into "ledgerpro", while "iso 9001" and "iso 14001" stay separate.
* Spelling: a long phrase merges into one that is a single edit away, far more frequent, and
  mentioned in the same job categories.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    when,
)

from vacantia.functions.pay import PAY_COLUMN, round_mean, valid_pay
from vacantia.functions.skills import MIN_SUPPORT
from vacantia.operators.features import prepare_postings
from vacantia.operators.joins import join_summary
from vacantia.operators.mentions import explode_skills
from vacantia.operators.ranking import rank_rows
from vacantia.operators.spelling import find_spelling_corrections
from vacantia.plans.kpis import TOP_SKILLS
from vacantia.sources.scratch import stage
from vacantia.sources.tables import read_postings

# Filler words that do not change which skill a phrase refers to.
STOP_WORDS = (
    "a ability able an and excellent experience good in knowledge of proficiency skill skills "
    "strong the to with"
).split()

# Thresholds for correcting a misspelling: its length, how much more frequent the correction is,
# and the cosine similarity of the two phrases' mention counts per category.
MIN_MISSPELLING_LENGTH = 10
MIN_FREQUENCY_RATIO = 10
MIN_CONTEXT_SIMILARITY = 0.5

# Surrounding whitespace, punctuation and list markers, including a mis-decoded (mojibake) bullet.
_EDGE_PUNCTUATION_PATTERN = r"^(?:[\s\h*-]|â€¢)++|[\s\h.!:]++$"
_VERSION_SUFFIX_PATTERN = r"\h+v?\d+(\.\d+)*$"


def _default_if_empty(text: Column, fallback: Column | str) -> Column:
    return coalesce(nullif(text, lit("")), fallback)


def _normalize_phrase(phrase: Column | str) -> Column:
    """Remove stop words, then singularize and sort the rest; keep the phrase if none remain."""
    words = regexp_extract_all(phrase, lit(r"[^\s\h/&-]+"), 0)
    keywords = array_except(words, lit(STOP_WORDS))
    stems = transform(
        keywords, lambda word: regexp_replace(word, r"(?<=\p{L}{3}[^s])s$", "")
    )
    return _default_if_empty(array_join(sort_array(stems), " "), phrase)


def _strip_versions(phrases: DataFrame) -> DataFrame:
    """Add each skill's cleaned text (``tidy``), unversioned ``name`` and normalized ``form``."""
    cleaned = _default_if_empty(
        regexp_replace("skill", _EDGE_PUNCTUATION_PATTERN, ""), "skill"
    )
    phrases = phrases.withColumn("tidy", cleaned)
    phrases = phrases.withColumn(
        "stem", regexp_replace("tidy", _VERSION_SUFFIX_PATTERN, "")
    )
    base_names = (
        phrases.filter("tidy = stem")
        .groupBy("stem")
        .agg(lit(True).alias("stands_alone"))
    )
    should_strip = col("stands_alone") | col("tidy").rlike(r"\d\.\d+$")
    unversioned = join_summary(phrases, base_names, "stem", "left").withColumn(
        "name", when(should_strip, col("stem")).otherwise(col("tidy"))
    )
    return unversioned.withColumn("form", _normalize_phrase("name"))


def _find_misspellings(skill_stats: DataFrame) -> DataFrame:
    """Map each misspelled ``form`` to its ``intended`` spelling."""
    counts = skill_stats.groupBy("form", "job_category").agg(
        F.sum("mentions").alias("mentions")
    )
    forms = stage(
        counts.groupBy("form").agg(
            F.sum("mentions").alias("count"),
            expr("sqrt(sum(pow(mentions, 2))) AS norm"),
        )
    )
    long_forms = forms.filter(length("form") >= MIN_MISSPELLING_LENGTH)
    candidates = (
        find_spelling_corrections(long_forms.selectExpr("form AS text", "count"))
        .filter(f"neighbour_count >= {MIN_FREQUENCY_RATIO} * count")
        .selectExpr("text AS form", "neighbour AS intended")
    )
    vectors = counts.join(forms, "form").selectExpr(
        "form", "job_category", "mentions / norm AS own"
    )
    return (
        candidates.join(vectors, "form")
        .join(
            vectors.toDF("intended", "job_category", "other"),
            ["intended", "job_category"],
        )
        .groupBy("form", "intended")
        .agg(expr("sum(own * other) AS cosine"))
        .filter(col("cosine") >= MIN_CONTEXT_SIMILARITY)
    )


def _group_phrases(postings: DataFrame) -> DataFrame:
    """Return one row per distinct phrase, with its totals and synonym group key, ``meaning``."""
    pay = valid_pay()
    df = prepare_postings(postings, "job_category", "preferred_skills", PAY_COLUMN)
    skill_stats = (
        explode_skills(df, "job_category", PAY_COLUMN)
        .groupBy("skill", "job_category")
        .agg(
            count("*").alias("mentions"),
            count(pay).alias("paid"),
            F.sum(pay).alias("pay"),
        )
    )
    skill_stats = stage(_strip_versions(stage(skill_stats)))
    totals = (F.sum(name).alias(name) for name in ("mentions", "paid", "pay"))
    phrases = skill_stats.groupBy("skill", "tidy", "name", "form").agg(*totals)
    corrected = phrases.join(_find_misspellings(skill_stats), "form", "left")
    return corrected.withColumn("meaning", coalesce("intended", "form"))


def _groups(phrases: DataFrame) -> DataFrame:
    """Aggregate each synonym group, taking the canonical name from its most frequent phrase."""
    return phrases.groupBy("meaning").agg(
        expr("min_by(name, (-mentions, name)) AS canonical_skill"),
        count("*").alias("phrase_count"),
        F.sum("mentions").alias("group_mentions"),
        F.sum("paid").alias("group_paid"),
        expr("try_divide(sum(pay), sum(paid)) AS group_avg_salary"),
    )


def find_skill_synonyms(postings: DataFrame) -> DataFrame:
    """Map every skill phrase to a canonical skill and classify how the two differ.

    Includes the mention count and mean pay of both the phrase and its synonym group.
    """
    phrases = stage(_group_phrases(postings))
    return join_summary(phrases, _groups(phrases), "meaning").selectExpr(
        "skill",
        "canonical_skill",
        """CASE WHEN skill = canonical_skill THEN 'same'
                WHEN tidy = canonical_skill THEN 'formatting'
                WHEN name = canonical_skill THEN 'version'
                WHEN intended IS NULL THEN 'wording'
                ELSE 'spelling' END AS relation""",
        "mentions AS mention_count",
        "try_divide(pay, paid) AS avg_salary",
        "group_mentions",
        "group_avg_salary",
    )


def rank_skill_groups_by_pay(
    postings: DataFrame, min_mentions: int = MIN_SUPPORT, limit: int = TOP_SKILLS
) -> DataFrame:
    """Return the highest-paid skills after merging synonymous phrases."""
    groups = _groups(_group_phrases(postings)).selectExpr(
        "canonical_skill AS skill",
        "group_avg_salary AS avg_salary",
        "group_paid AS mention_count",
        "phrase_count",
    )
    frequent_groups = groups.filter(col("mention_count") >= min_mentions)
    return rank_rows(frequent_groups, round_mean(), "skill", limit)


def skill_synonyms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every skill phrase with its canonical skill."""
    return find_skill_synonyms(read_postings(spark, data_dir))


def top_paid_skill_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty highest-paid skills, with version and wording variants merged."""
    return rank_skill_groups_by_pay(read_postings(spark, data_dir))
