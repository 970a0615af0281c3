"""Hiring trends: monthly demand, open positions, internal vs. external listings and reposts.

Window functions run over daily or monthly aggregates, so the date range bounds partition size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lower,
    trunc,
    when,
    year,
    zeroifnull,
)

from vacantia.functions.pay import PAY_COLUMN, valid_pay
from vacantia.functions.text import clean, fingerprint
from vacantia.operators.cleaning import filter_valid_dates
from vacantia.operators.features import prepare_postings
from vacantia.operators.graphs import connected_components
from vacantia.operators.joins import join_summary
from vacantia.plans.kpis import posting_count
from vacantia.sources.tables import read_postings

# Shorter descriptions are placeholders shared by unrelated jobs.
MIN_DESCRIPTION_LENGTH = 100


def monthly_hiring_trend(postings: DataFrame) -> DataFrame:
    """Compute postings, positions and mean pay per category and month, with prior-year values."""
    monthly_stats = (
        filter_valid_dates(
            prepare_postings(
                postings, "job_category", "posting_date", "num_positions", PAY_COLUMN
            )
        )
        .groupBy("job_category", trunc("posting_date", "month").alias("month_start"))
        .agg(
            posting_count(),
            expr("coalesce(sum(num_positions), 0) AS total_positions"),
            avg(valid_pay()).alias("avg_salary"),
        )
    )
    month_index = expr("12 * year(month_start) + month(month_start)")
    prior_year_window = (
        Window.partitionBy("job_category").orderBy(month_index).rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("job_category", year("month_start")).orderBy(
        "month_start"
    )
    return monthly_stats.withColumns(
        {
            "prior_year_count": zeroifnull(
                F.max("posting_count").over(prior_year_window)
            ),
            "prior_year_salary": F.max("avg_salary").over(prior_year_window),
            "year_to_date_count": F.sum("posting_count").over(ytd_window),
        }
    )


def open_positions_timeline(postings: DataFrame) -> DataFrame:
    """Count each agency's open postings and positions on every date a posting opens or closes.

    The closing date is inclusive. Postings without one stay open indefinitely.
    """
    prepared_df = prepare_postings(
        postings, "agency", "posting_date", "post_until", "num_positions"
    )
    events = prepared_df.selectExpr(
        "agency",
        "coalesce(num_positions, 0) AS positions",
        """posexplode(if(posting_date <= coalesce(post_until, posting_date),
                         array(posting_date, post_until), null)) AS (closes, on_date)""",
    )
    weights = {"postings": "1", "positions": "positions"}
    daily_deltas = (
        events.filter("on_date IS NOT NULL")
        .groupBy("agency", "on_date")
        .agg(
            *(
                expr(f"sum((1 - 2 * closes) * {weight}) AS net_{name}")
                for name, weight in weights.items()
            ),
            *(
                expr(f"sum(closes * {weight}) AS closing_{name}")
                for name, weight in weights.items()
            ),
        )
    )
    running_window = Window.partitionBy("agency").orderBy("on_date")
    open_counts = (
        (F.sum(f"net_{name}").over(running_window) + col(f"closing_{name}")).alias(
            f"open_{name}"
        )
        for name in weights
    )
    return daily_deltas.select("agency", "on_date", *open_counts)


def internal_external_gap(postings: DataFrame) -> DataFrame:
    """Compare each agency's internal and external listings by job count, lead time and pay."""
    listings = postings.filter("job_id IS NOT NULL")
    listings = listings.filter("trim(posting_type) IN ('Internal', 'External')")
    prepared_df = prepare_postings(
        listings, "agency", "job_id", "posting_type", "posting_date", PAY_COLUMN
    )
    agg_exprs = []
    for posting_type in ("internal", "external"):
        type_filter = f"posting_type = '{posting_type.capitalize()}'"
        agg_exprs += [
            expr(f"bool_or({type_filter}) AS {posting_type}"),
            expr(f"min(if({type_filter}, posting_date, null)) AS {posting_type}_date"),
            expr(
                f"max(if({type_filter} AND {PAY_COLUMN} > 0, {PAY_COLUMN}, null)) AS {posting_type}_pay"
            ),
        ]
    jobs = prepared_df.groupBy("agency", "job_id").agg(*agg_exprs)
    return jobs.groupBy("agency").agg(
        expr("count_if(NOT external) AS internal_only"),
        expr("count_if(NOT internal) AS external_only"),
        expr("count_if(internal AND external) AS listed_both"),
        expr("avg(datediff(external_date, internal_date)) AS avg_lead_days"),
        expr("avg(external_pay / internal_pay) AS avg_pay_ratio"),
    )


def _build_repost_edges(postings: DataFrame) -> DataFrame:
    """Link each job to the lowest job ID with the same match key, avoiding all-pairs edges."""
    text_cols = ("agency", "business_title", "division_work_unit", "job_description")
    cleaned_df = postings.select(
        "job_id", *(lower(clean(column)).alias(column) for column in text_cols)
    )
    title_unit_key = when(
        expr("business_title IS NOT NULL AND division_work_unit IS NOT NULL"),
        fingerprint("agency", "business_title", "division_work_unit"),
    )
    description_key = when(
        length("job_description") >= MIN_DESCRIPTION_LENGTH,
        fingerprint("agency", "job_description"),
    )
    match_keys = explode(
        when(isnotnull("agency"), array(title_unit_key, description_key))
    )
    job_keys = (
        cleaned_df.select("job_id", match_keys.alias("mark"))
        .filter("mark IS NOT NULL")
        .distinct()
    )
    key_stats = job_keys.groupBy("mark").agg(
        F.min("job_id").alias("lowest"), count("*").alias("jobs")
    )
    return join_summary(job_keys, key_stats.filter("jobs > 1"), "mark").select(
        "job_id", "lowest"
    )


def repost_families(postings: DataFrame) -> DataFrame:
    """Group jobs reposted under new IDs into families using connected components.

    Within an agency, jobs are linked by the same title and unit or by the same description,
    ignoring case. The family ID is the lexicographically smallest job ID in the component.
    """
    postings = postings.filter("job_id IS NOT NULL")
    reposts = connected_components(_build_repost_edges(postings)).toDF(
        "job_id", "family_id"
    )
    family_sizes = reposts.groupBy("family_id").agg(
        (count("*") + 1).alias("family_size")
    )
    jobs = (
        postings.select("job_id")
        .distinct()
        .join(reposts, "job_id", "left")
        .withColumn("family_id", coalesce("family_id", "job_id"))
    )
    return join_summary(jobs, family_sizes, "family_id", "left").selectExpr(
        "job_id", "family_id", "coalesce(family_size, 1) AS family_size"
    )


def monthly_hiring_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and pay per category and month, with a year-over-year comparison."""
    return monthly_hiring_trend(read_postings(spark, data_dir))


def open_positions_timeline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's open postings and positions over time."""
    return open_positions_timeline(read_postings(spark, data_dir))


def internal_external_gap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's internal and external listings."""
    return internal_external_gap(read_postings(spark, data_dir))


def repost_families_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every job with the ID and size of its repost family."""
    return repost_families(read_postings(spark, data_dir))
