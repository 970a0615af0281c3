"""Skill analytics: pay, co-occurrence, demand and job similarity.

In this module, a posting counts once for each distinct skill that it lists.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    expr,
    lower,
    row_number,
    sort_array,
    try_divide,
)

from vacantia.functions.pay import PAY_COLUMN, round_mean, valid_pay
from vacantia.functions.skills import MIN_SUPPORT, distinct_skills
from vacantia.operators.cleaning import filter_valid_pay
from vacantia.operators.cooccurrence import find_frequent_pairs
from vacantia.operators.features import max_subquery, prepare_postings
from vacantia.operators.graphs import page_rank
from vacantia.operators.mentions import listed_skills, explode_skills
from vacantia.operators.phrase_search import find_phrases
from vacantia.operators.set_similarity import match_across_groups
from vacantia.plans.kpis import RECENT_DAYS, TOP_SKILLS, posting_count
from vacantia.sources.scratch import stage
from vacantia.sources.tables import read_postings, ensure_parallelism

# Minimum skill count per job and minimum Jaccard similarity for two jobs to be comparable.
MIN_COMPARABLE_SKILLS = 4
MIN_SIMILARITY = Fraction(3, 5)


def top_skills_by_category(
    postings: DataFrame, min_postings: int = MIN_SUPPORT, limit: int = TOP_SKILLS
) -> DataFrame:
    """Rank each category's highest-paid skills, with the ratio of their mean pay to the category's.

    Spark also applies the limit before the shuffle, so even a large category shuffles few rows.
    """
    with_valid_pay = filter_valid_pay(
        prepare_postings(postings, "job_category", "preferred_skills", PAY_COLUMN)
    )
    skill_stats = (
        listed_skills(with_valid_pay, "job_category", PAY_COLUMN)
        .groupBy("job_category", "skill")
        .agg(posting_count(), avg(PAY_COLUMN).alias("avg_salary"))
        .filter(col("posting_count") >= min_postings)
    )
    rank_window = Window.partitionBy("job_category").orderBy(
        desc(round_mean()), "skill"
    )
    top_skills = skill_stats.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= limit
    )
    category_means = with_valid_pay.groupBy("job_category").agg(
        avg(PAY_COLUMN).alias("category_mean")
    )
    return top_skills.join(category_means, "job_category").selectExpr(
        "job_category",
        "skill",
        "rank",
        "posting_count",
        "avg_salary",
        "avg_salary / category_mean AS pay_ratio",
    )


def _build_skill_baskets(postings: DataFrame, *aggregates: Column) -> DataFrame:
    """Build one basket per distinct non-empty skill set, weighted by its posting count."""
    by_skill_set = postings.groupBy(sort_array(distinct_skills()).alias("items"))
    return stage(by_skill_set.agg(count("*").alias("weight"), *aggregates)).filter(
        "size(items) > 0"
    )


def find_skill_pairs(postings: DataFrame, min_postings: int = MIN_SUPPORT) -> DataFrame:
    """Find co-occurring skill pairs, with the mean pay of the postings that list both.

    ``lift`` is the ratio of the observed pair count to the count expected under independence.
    """
    pay = valid_pay()
    prepared = prepare_postings(postings, "preferred_skills", PAY_COLUMN)
    baskets = _build_skill_baskets(
        prepared, count(pay).alias("paid"), F.sum(pay).alias("pay_sum")
    )
    total_weight = baskets.agg(F.sum("weight")).scalar()
    return find_frequent_pairs(baskets, min_postings, sums=["paid", "pay_sum"]).select(
        col("a.item").alias("skill_a"),
        col("b.item").alias("skill_b"),
        col("weight").alias("pair_count"),
        (expr("weight / a.weight / b.weight") * total_weight).alias("lift"),
        try_divide("pay_sum", "paid").alias("avg_salary"),
    )


def skill_centrality(postings: DataFrame, min_postings: int = MIN_SUPPORT) -> DataFrame:
    """Compute each skill's PageRank in the co-occurrence graph, weighting edges by posting count."""
    pairs = find_frequent_pairs(_build_skill_baskets(postings), min_postings)
    scores = page_rank(pairs.select("a.item", "b.item", "weight"))
    return scores.toDF("skill", "neighbour_count", "score")


def skill_demand_shift(
    postings: DataFrame, days: int = RECENT_DAYS, min_postings: int = MIN_SUPPORT
) -> DataFrame:
    """Return each skill's recent and earlier posting counts and its first-seen date.

    A posting is recent if it is within ``days`` of the latest posting date. ``share_ratio``
    divides the skill's share of recent postings by its share of earlier ones to control for
    overall growth; it is null for new skills.
    """
    prepared = prepare_postings(postings, "posting_date", "preferred_skills")
    daily_counts = stage(prepared.groupBy("posting_date").count())
    is_recent = datediff(max_subquery(daily_counts), "posting_date") <= days
    prepared, daily_counts = (
        df.withColumn("recent", is_recent) for df in (prepared, daily_counts)
    )
    earlier_to_recent_ratio = daily_counts.selectExpr(
        "try_divide(sum(if(NOT recent, count, 0)), sum(if(recent, count, 0)))"
    )
    skill_stats = (
        listed_skills(prepared, "posting_date", "recent")
        .groupBy("skill")
        .agg(
            expr("count_if(recent) AS recent_count"),
            expr("count_if(NOT recent) AS earlier_count"),
            F.min("posting_date").alias("first_seen"),
        )
        .filter(f"recent_count + earlier_count >= {min_postings}")
    )
    share_ratio = (
        try_divide("recent_count", "earlier_count") * earlier_to_recent_ratio.scalar()
    )
    return skill_stats.select(
        "skill",
        "recent_count",
        "earlier_count",
        share_ratio.alias("share_ratio"),
        "first_seen",
    )


def count_skills_in_descriptions(
    postings: DataFrame, min_postings: int = MIN_SUPPORT
) -> DataFrame:
    """Count the postings whose description mentions each frequently listed skill.

    ``unlisted_count`` measures demand missing from ``preferred_skills``: postings that mention
    the skill without listing it.
    """
    frequent_skills = stage(
        listed_skills(postings)
        .groupBy("skill")
        .agg(count("*").alias("listed_count"))
        .filter(col("listed_count") >= min_postings)
    )
    descriptions = ensure_parallelism(
        postings.select("job_description", "preferred_skills")
    ).select(lower("job_description").alias("text"), distinct_skills().alias("listed"))
    mention_counts = (
        find_phrases(descriptions, frequent_skills.selectExpr("skill AS phrase"))
        .groupBy(col("phrase").alias("skill"))
        .agg(
            count("*").alias("mentioned_count"),
            expr(
                "count_if(array_contains(listed, phrase) IS NOT TRUE) AS unlisted_count"
            ),
        )
    )
    return frequent_skills.join(mention_counts, "skill", "left").fillna(0)


def find_similar_jobs_by_skills(
    postings: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Match each job to one with similar skills at another agency, omitting unmatched jobs.

    The highest valid pay of both jobs is included as a benchmark. For large skill sets, the
    false negative probability is at most 1%.
    """
    job_key = ["job_id", "agency"]
    prepared = prepare_postings(
        postings, *job_key, "preferred_skills", PAY_COLUMN
    ).dropna(subset=job_key)
    job_skills = explode_skills(prepared, *job_key).withColumnRenamed(
        "skill", "element"
    )
    matches = match_across_groups(
        job_skills, job_key, "agency", threshold, MIN_COMPARABLE_SKILLS
    )
    job_pay = stage(prepared.groupBy(*job_key).agg(F.max(valid_pay()).alias("salary")))
    match_pay = job_pay.toDF(*(f"match_{column}" for column in job_pay.columns))
    return (
        matches.selectExpr(
            *job_key, *(f"match.{key} AS match_{key}" for key in job_key), "similarity"
        )
        .join(match_pay, [f"match_{key}" for key in job_key])
        .join(job_pay, job_key)
        .select(*job_pay.columns, *match_pay.columns, "similarity")
    )


def top_skills_by_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-paid skills in each job category."""
    return top_skills_by_category(read_postings(spark, data_dir))


def skill_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the skill pairs that co-occur in at least five postings."""
    return find_skill_pairs(read_postings(spark, data_dir))


def skill_centrality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's centrality in the co-occurrence graph."""
    return skill_centrality(read_postings(spark, data_dir))


def skill_demand_shift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand for each skill in the last two years with earlier demand."""
    return skill_demand_shift(read_postings(spark, data_dir))


def skills_in_descriptions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the job descriptions that mention each frequently listed skill."""
    return count_skills_in_descriptions(read_postings(spark, data_dir))


def similar_jobs_by_skills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each job to a comparable job at another agency, where one exists."""
    return find_similar_jobs_by_skills(read_postings(spark, data_dir))
