"""Data quality checks and audits for parse failures, duplicates and outliers in an export."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from vacantia.functions.degrees import DEGREE_LEVELS, degree_level
from vacantia.functions.parsing import to_count, to_date, to_full_time, to_money
from vacantia.functions.pay import PAY_COLUMN, PERIODS_PER_YEAR
from vacantia.functions.text import clean, fingerprint, is_missing
from vacantia.operators.cleaning import filter_valid_pay
from vacantia.operators.features import prepare_postings
from vacantia.operators.quantiles import (
    add_cumulative_counts,
    build_histogram,
    quantile,
)
from vacantia.operators.spelling import find_spelling_corrections
from vacantia.schema import (
    DATE_COLUMNS,
    POSTING_COLUMNS,
    SALARY_BOUNDS,
    SCHEDULE_COLUMN,
)
from vacantia.sources.parquet import write_table
from vacantia.sources.scratch import new_scratch_path, stage
from vacantia.sources.tables import read_postings, read_table

log = logging.getLogger(__name__)

_KNOWN_FREQUENCIES = "|".join(["annual", *PERIODS_PER_YEAR])

# Maps each check name to a SQL predicate that is true when a prepared posting fails it.
CHECKS = {
    "missing_job_id": "coalesce(trim(job_id), '') = ''",
    "missing_agency": "agency IS NULL",
    "no_valid_pay": f"coalesce({PAY_COLUMN}, 0) <= 0",
    "reversed_range": "salary_range_from > salary_range_to",
    "unknown_frequency": f"lower(coalesce(salary_frequency, '')) NOT RLIKE '{_KNOWN_FREQUENCIES}'",
    "bad_posting_date": "posting_date IS NULL",
    "closes_before_posted": "post_until < posting_date",
    "bad_positions": "coalesce(num_positions, 0) = 0",
}
_CHECKED_COLUMNS = (
    "job_id",
    "agency",
    *SALARY_BOUNDS,
    "salary_frequency",
    PAY_COLUMN,
    "posting_date",
    "post_until",
    "num_positions",
)

# Maps each parser that can return null for invalid text to the columns it is applied to.
CONVERSIONS = {
    to_money: SALARY_BOUNDS,
    to_date: DATE_COLUMNS,
    to_count: ("num_of_positions",),
    to_full_time: (SCHEDULE_COLUMN,),
}


class Validation(NamedTuple):
    """The stored accepted and quarantined rows, and the failure count per check."""

    accepted: DataFrame
    quarantined: DataFrame
    failures: dict[str, int]


def add_failure_reasons(postings: DataFrame) -> DataFrame:
    """Add ``reasons`` to the raw rows: the comma-separated failed checks, or null if none."""
    checked = prepare_postings(
        postings.withColumn("raw", struct("*")), "raw", *_CHECKED_COLUMNS
    )
    reasons_sql = ", ".join(
        f"if({condition}, '{name}', null)" for name, condition in CHECKS.items()
    )
    return checked.selectExpr(
        "raw.*", f"nullif(concat_ws(',', {reasons_sql}), '') AS reasons"
    )


def count_failures_per_check(checked: DataFrame) -> DataFrame:
    """Count the rows that list each check in ``reasons``, including checks with no failures."""
    counts_sql = ", ".join(
        f"'{name}', count_if(find_in_set('{name}', reasons) > 0)" for name in CHECKS
    )
    totals = checked.selectExpr(f"map({counts_sql}) AS failures")
    return totals.selectExpr("explode(failures) AS (check_name, failed_rows)")


def validate_postings(postings: DataFrame, output_folder: str) -> Validation:
    """Validate an export and write its accepted and quarantined partitions in one pass."""
    outcome = expr("if(reasons IS NULL, 'accepted', 'quarantined')")
    checked = add_failure_reasons(postings).withColumn("outcome", outcome)
    stored = write_table(checked, output_folder, partition_by=["outcome"])
    quarantined = stored.filter("outcome = 'quarantined'").drop("outcome")
    accepted = stored.filter("outcome = 'accepted'").drop("outcome", "reasons")
    failures = dict(count_failures_per_check(quarantined).collect())
    log.info("Failures per check: %s", failures)
    return Validation(accepted, quarantined, failures)


def audit_parse_failures(postings: DataFrame) -> DataFrame:
    """Count missing, parsed and unparseable values per column, and report the top failing value.

    Values are aggregated first so that each distinct string is parsed only once.
    """
    columns = [column for group in CONVERSIONS.values() for column in group]
    values = postings.unpivot([], columns, "column_name", "value")
    value_counts = values.groupBy("column_name", "value").count()
    zero_counts = postings.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name"), lit(0).alias("count")
    )
    is_parsed = coalesce(
        *(
            when(col("column_name").isin(*group), isnotnull(convert("value")))
            for convert, group in CONVERSIONS.items()
        )
    )
    outcome = (
        when(is_missing(col("value")), "missing")
        .when(is_parsed, "parsed")
        .otherwise("lost")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("outcome", outcome)
        .groupBy("column_name")
        .agg(
            *(
                expr(f"sum(if(outcome = '{name}', count, 0)) AS {name}_count")
                for name in ("missing", "parsed", "lost")
            ),
            expr(
                "min_by(value, if(outcome = 'lost', (-count, value), null)) AS top_lost_value"
            ),
            expr("max(if(outcome = 'lost', count, 0)) AS top_lost_count"),
        )
    )


def audit_duplicates(postings: DataFrame) -> DataFrame:
    """Count each agency's rows and positions before and after deduplicating rows and job IDs.

    Rows are compared by fingerprint to avoid shuffling the long text columns.
    """
    fingerprinted = postings.withColumn("content", fingerprint(*POSTING_COLUMNS))
    prepared = prepare_postings(
        fingerprinted, "agency", "job_id", "num_positions", "content"
    )
    jobs = (
        prepared.groupBy(*prepared.columns)
        .count()
        .groupBy("agency", "job_id")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("versions"),
            expr("sum(count * num_positions) AS listed"),
            F.max("num_positions").alias("positions"),
        )
    )
    return jobs.groupBy("agency").agg(
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("distinct_rows"),
        F.count("job_id").alias("distinct_jobs"),
        expr("coalesce(sum(listed), 0) AS listed_positions"),
        expr(
            "coalesce(sum(if(job_id IS NULL, 0, positions)), 0) AS distinct_positions"
        ),
    )


def audit_degree_rules(reviews: DataFrame) -> DataFrame:
    """Build the confusion matrix of the degree rules against manual labels.

    On the diagonal, ``share_of_reviewed`` is the recall and ``share_of_rule`` is the precision.
    """
    confusion_matrix = (
        reviews.filter(col("reviewed_level").isin(*DEGREE_LEVELS))
        .select(
            "reviewed_level",
            degree_level("minimum_qual_requirements").alias("rule_level"),
        )
        .groupBy("reviewed_level", "rule_level")
        .agg(F.count("*").alias("review_count"))
    )
    count = col("review_count")
    return confusion_matrix.withColumns(
        {
            f"share_of_{source}": count
            / F.sum(count).over(Window.partitionBy(f"{source}_level"))
            for source in ("reviewed", "rule")
        }
    )


def find_salary_outliers(
    postings: DataFrame, factor: float = 3, min_rows: int = 5
) -> DataFrame:
    """Find postings paying over ``factor`` times more or less than their civil service title's median.

    Titles with fewer than ``min_rows`` postings with valid pay are skipped. The medians are
    staged, so the postings are shuffled only if there are too many titles to broadcast.
    """
    title_column = "civil_service_title"
    columns = ("job_id", "agency", title_column, "salary_frequency", PAY_COLUMN)
    with_valid_pay = filter_valid_pay(
        prepare_postings(postings, *columns).filter(isnotnull(title_column))
    )
    histogram = add_cumulative_counts(
        build_histogram(with_valid_pay, [title_column], PAY_COLUMN),
        [title_column],
        PAY_COLUMN,
    )
    eligible = histogram.filter(col("total_rows") >= min_rows)
    medians = stage(
        eligible.groupBy(title_column).agg(
            quantile(PAY_COLUMN, 0.5).alias("title_median")
        )
    )
    pay = col(PAY_COLUMN)
    median = col("title_median")
    direction = when(pay > factor * median, "high").when(factor * pay < median, "low")
    compared = with_valid_pay.join(medians, title_column).select(
        *columns, median, direction.alias("direction")
    )
    return compared.filter("direction IS NOT NULL")


def find_title_spelling_variants(postings: DataFrame) -> DataFrame:
    """Suggest a correction for each business title one typo away from a more frequent title."""
    titles = postings.select(lower(clean("business_title")).alias("text")).dropna()
    suggestions = find_spelling_corrections(titles.groupBy("text").count())
    return suggestions.toDF(
        "title", "suggested_title", "title_count", "suggested_count"
    )


def validate_postings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write postings partitioned by outcome and return the quarantined ones with their reasons."""
    result = validate_postings(
        read_postings(spark, data_dir), new_scratch_path(spark, "validated")
    )
    return result.quarantined.select("job_id", "posting_type", "agency", "reasons")


def check_failures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that fail each check, without writing any output."""
    return count_failures_per_check(add_failure_reasons(read_postings(spark, data_dir)))


def parse_loss_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-missing values that fail to parse in each converted column."""
    return audit_parse_failures(read_postings(spark, data_dir))


def duplicate_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows and repeated job IDs inflate each agency's counts."""
    return audit_duplicates(read_postings(spark, data_dir))


def degree_rule_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the degree rules agree with the manual labels."""
    return audit_degree_rules(read_table(spark, data_dir, "degree_reviews"))


def salary_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings paying over three times, or under a third of, their civil service title's median."""
    return find_salary_outliers(read_postings(spark, data_dir))


def title_spelling_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled business titles."""
    return find_title_spelling_variants(read_postings(spark, data_dir))
