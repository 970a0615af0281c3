"""Approximate aggregations with known error bounds, computed from fixed-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from vacantia.functions.pay import PAY_COLUMN
from vacantia.operators.cleaning import filter_valid_dates, filter_valid_pay
from vacantia.operators.features import prepare_postings
from vacantia.operators.mentions import explode_skills
from vacantia.operators.profiling import (
    SKETCH_PRECISION,
    approx_cardinality,
    merge_group,
)
from vacantia.plans.kpis import posting_count
from vacantia.sources.parquet import write_table
from vacantia.sources.scratch import new_scratch_path
from vacantia.sources.tables import read_postings, read_postings_with_inferred_schema

PERCENTILES = (25, 50, 75, 95)


def approx_salary_quantiles(
    postings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each agency's pay quartiles and 95th percentile within a relative ``rank_error``."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx(
        PAY_COLUMN, fractions, math.ceil(1 / rank_error)
    ).alias("pay")
    with_valid_pay = filter_valid_pay(prepare_postings(postings, "agency", PAY_COLUMN))
    columns = (
        f"pay[{index}] AS p{percentile}" for index, percentile in enumerate(PERCENTILES)
    )
    agency_stats = with_valid_pay.groupBy("agency").agg(posting_count(), estimates)
    return agency_stats.selectExpr("agency", "posting_count", *columns)


def approx_frequent_skills(postings: DataFrame, error: float = 0.001) -> DataFrame:
    """Estimate the most frequent skills in one pass, without shuffling the long tail.

    With N total mentions, counts are off by less than half of ``error * N``. Every skill with at
    least ``2 * error * N`` mentions is therefore reported, and none with fewer than ``error * N``.
    """
    # A frequent-items sketch with k counters has an error of at most 3.5 / k of the stream length.
    num_counters = math.ceil(8 / error)
    top_k = math.ceil(1 / error)
    sketches = (
        explode_skills(postings)
        .groupBy(merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(skill, {num_counters}) AS sketch"),
            count("*").alias("mentions"),
        )
    )
    # Combining zero sketches raises an error, so group by a constant to return no rows instead.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("mentions").alias("total_mentions"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (skill, approx_mentions)",
        "total_mentions",
    )
    return estimates.filter(
        col("approx_mentions") >= 1.5 * error * col("total_mentions")
    )


def build_monthly_job_sketches(postings: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of job IDs per agency and month."""
    prepared = prepare_postings(
        postings.filter("job_id IS NOT NULL"), "agency", "job_id", "posting_date"
    )
    month = trunc("posting_date", "month").alias("month_start")
    by_agency_month = filter_valid_dates(prepared).groupBy("agency", month)
    return by_agency_month.agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("job_id"), SKETCH_PRECISION).alias("jobs"),
    )


def approx_distinct_jobs(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct jobs per agency by month, by year and overall (``all``)."""
    periods_sql = (
        "array(left(string(month_start), 7), left(string(month_start), 4), 'all')"
    )
    return (
        sketches.withColumn("period", expr(f"explode({periods_sql})"))
        .groupBy("agency", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("jobs")).alias("approx_jobs"),
        )
    )


def approx_column_cardinality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column to help identify the categorical ones."""
    return approx_cardinality(read_postings_with_inferred_schema(spark, data_dir))


def approx_salary_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's pay quartiles and 95th percentile."""
    return approx_salary_quantiles(read_postings(spark, data_dir))


def approx_frequent_skills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the skills estimated to account for at least 0.15% of all mentions."""
    return approx_frequent_skills(read_postings(spark, data_dir))


def approx_distinct_jobs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly job sketches per agency and roll them up to estimate longer periods."""
    sketches = build_monthly_job_sketches(read_postings(spark, data_dir))
    return approx_distinct_jobs(
        write_table(sketches, new_scratch_path(spark, "job-sketches"))
    )
