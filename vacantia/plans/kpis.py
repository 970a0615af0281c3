"""The six hiring and pay KPIs.

Each KPI takes prepared postings (see ``prepare_postings``) and returns a sorted, ranked table.
Demand metrics count every row; pay metrics use rows with positive annual pay. All KPIs aggregate
before shuffling, so skew in agency, category or skill does not overload a single task.

The category, degree and recent pay KPIs also accept aggregates from
:func:`build_pay_summaries` instead of postings, which lets them share one scan.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    grouping,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from vacantia.functions.pay import PAY_COLUMN, round_mean, pay_statistics, valid_pay
from vacantia.functions.skills import MIN_SUPPORT
from vacantia.operators.cleaning import filter_valid_pay
from vacantia.operators.features import prepare_postings
from vacantia.operators.mentions import explode_skills
from vacantia.operators.ranking import (
    nulls_last_sort_key,
    rank_rows,
    rank_in_single_partition,
)
from vacantia.sources.scratch import checkpoint, stage
from vacantia.sources.tables import read_postings

# Limits for the two top-N rankings, and the two-year lookback window in days.
TOP_CATEGORIES = 10
TOP_SKILLS = 20
RECENT_DAYS = 730

KPI_COLUMNS = (
    "agency",
    "business_title",
    "job_category",
    "degree_level",
    "posting_date",
    "preferred_skills",
    PAY_COLUMN,
)

_METRIC_COLUMNS = (
    "posting_count",
    "valid_pay_rows",
    "avg_salary",
    "min_salary",
    "max_salary",
    "pay_sum",
)


def posting_count() -> Column:
    """Return the ``posting_count`` aggregate, which counts rows including duplicates."""
    return count("*").alias("posting_count")


def latest_valid_pay_date() -> Column:
    """Aggregate the latest date with valid pay, as a string for a lossless Python round trip."""
    return F.max(when(isnotnull(valid_pay()), col("posting_date"))).cast("string")


def build_pay_summaries(
    prepared: DataFrame,
    *grouping_sets: list[str],
    store: Callable[[DataFrame], DataFrame] = stage
) -> list[DataFrame]:
    """Materialize posting counts and pay statistics for disjoint grouping sets in one scan."""
    keys = [key for grouping_set in grouping_sets for key in grouping_set]
    grouping_label = coalesce(
        *(when(grouping(first_key) == 0, first_key) for first_key, *_ in grouping_sets)
    )
    metrics = (posting_count(), *pay_statistics(), F.sum(valid_pay()).alias("pay_sum"))
    summary = store(
        prepared.groupingSets(grouping_sets, *keys).agg(
            grouping_label.alias("by"), *metrics
        )
    )
    return [
        summary.filter(col("by") == group_keys[0]).select(*group_keys, *_METRIC_COLUMNS)
        for group_keys in grouping_sets
    ]


def _is_summary(rows: DataFrame, *group_keys: str) -> bool:
    """Check whether ``rows`` has the :func:`build_pay_summaries` columns for exactly these keys."""
    return rows.columns == [*group_keys, *_METRIC_COLUMNS]


def top_categories(prepared: DataFrame, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top job categories by posting count, including postings without valid pay."""
    if _is_summary(prepared, "job_category"):
        counts = prepared.select("job_category", "posting_count")
    else:
        counts = prepared.groupBy("job_category").agg(posting_count())
    return rank_rows(counts, col("posting_count"), "job_category", limit)


def summarize_by_category(prepared: DataFrame) -> DataFrame:
    """Return the posting count and valid pay statistics for each category."""
    if _is_summary(prepared, "job_category"):
        return prepared.drop("pay_sum")
    return prepared.groupBy("job_category").agg(posting_count(), *pay_statistics())


def _rank_category_pay(summary: DataFrame, limit: int | None) -> DataFrame:
    category_pay = summary.filter("valid_pay_rows > 0").selectExpr(
        "job_category",
        "avg_salary",
        "min_salary",
        "max_salary",
        "valid_pay_rows AS posting_count",
    )
    return rank_rows(category_pay, round_mean(), "job_category", limit)


def salary_by_category(
    prepared: DataFrame, categories: Iterable[str] | DataFrame | None = None
) -> DataFrame:
    """Return mean, minimum and maximum pay per category, sorted by descending mean.

    ``categories`` filters the result to a list of names, or to the ``job_category`` values of
    another DataFrame.
    """
    summary = summarize_by_category(prepared)
    if categories is None:
        return _rank_category_pay(checkpoint(summary), None)
    if isinstance(categories, DataFrame):
        filtered = summary.join(categories, "job_category", "left_semi")
        return _rank_category_pay(checkpoint(filtered), None)
    names = list(categories)
    return _rank_category_pay(
        summary.filter(col("job_category").isin(names)), len(names)
    )


def rank_top_categories_by_pay(
    summary: DataFrame, limit: int = TOP_CATEGORIES
) -> DataFrame:
    """Take the top :func:`summarize_by_category` rows by posting count and rank them by pay."""
    top_by_count = summary.orderBy(desc("posting_count"), "job_category").limit(limit)
    return _rank_category_pay(top_by_count, limit)


def salary_of_top_categories(
    prepared: DataFrame, limit: int = TOP_CATEGORIES
) -> DataFrame:
    """Return pay statistics for the top categories by posting count, using one aggregation."""
    return rank_top_categories_by_pay(summarize_by_category(prepared), limit)


def compute_mean_pay(prepared: DataFrame, *group_keys: str) -> DataFrame:
    """Compute ``avg_salary`` and ``posting_count`` per group over rows with valid pay."""
    if _is_summary(prepared, *group_keys):
        valid_count = col("valid_pay_rows")
        return prepared.filter(valid_count > 0).select(
            *group_keys, "avg_salary", valid_count.alias("posting_count")
        )
    valid_pay_df = filter_valid_pay(prepared)
    return valid_pay_df.groupBy(*group_keys).agg(
        avg(PAY_COLUMN).alias("avg_salary"), posting_count()
    )


def salary_by_degree(prepared: DataFrame) -> DataFrame:
    """Return mean pay per education level in descending order."""
    return rank_in_single_partition(
        compute_mean_pay(prepared, "degree_level"), round_mean(), "degree_level"
    )


def max_pay_with_title() -> Column:
    """Aggregate the maximum pay and its title, breaking ties by ascending title."""
    sort_key = nulls_last_sort_key(-col(PAY_COLUMN), col("business_title"))
    return min_by(struct("business_title", PAY_COLUMN), sort_key)


def top_posting_per_agency(prepared: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each agency's highest-paid posting, sorted by descending pay."""
    top_postings = (
        filter_valid_pay(prepared)
        .groupBy("agency")
        .agg(max_pay_with_title().alias("best"))
    )
    return rank_rows(
        top_postings.select("agency", "best.*"), col(PAY_COLUMN), "agency", limit
    )


def aggregate_daily_agency_pay(prepared: DataFrame, *extra_exprs: Column) -> DataFrame:
    """Count (``rows``) and sum (``pay_sum``) valid pay values per agency and posting date."""
    group_keys = ("agency", "posting_date")
    if _is_summary(prepared, *group_keys):
        valid_count = col("valid_pay_rows")
        return prepared.filter(valid_count > 0).select(
            *group_keys, valid_count.alias("rows"), "pay_sum", *extra_exprs
        )
    grouped = filter_valid_pay(prepared).groupBy(*group_keys)
    return grouped.agg(
        count("*").alias("rows"), F.sum(PAY_COLUMN).alias("pay_sum"), *extra_exprs
    )


def rank_recent_pay(
    daily: DataFrame, days: int, limit: int | None, newest: Column | None = None
) -> DataFrame:
    """Rank agencies from :func:`aggregate_daily_agency_pay` by mean pay over the last ``days``.

    ``newest`` is the reference date and defaults to the latest date in ``daily``.
    """
    if newest is None:
        # Including the metrics in the struct lets the subquery reuse the main scan and shuffle.
        latest_row = F.max(struct("posting_date", "rows", "pay_sum"))
        newest = daily.agg(latest_row["posting_date"]).scalar()
    is_recent = datediff(newest, "posting_date") <= days
    row_count, pay_sum = (
        F.sum(when(is_recent, col(name))) for name in ("rows", "pay_sum")
    )
    agency_pay = daily.groupBy("agency").agg(
        (pay_sum / row_count).alias("avg_salary"), row_count.alias("posting_count")
    )
    return rank_rows(
        agency_pay.filter("posting_count > 0"), round_mean(), "agency", limit
    )


def recent_salary_by_agency(
    prepared: DataFrame,
    days: int = RECENT_DAYS,
    limit: int | None = None,
    newest: Column | None = None,
) -> DataFrame:
    """Return each agency's mean pay over the ``days`` up to the latest posting with valid pay."""
    return rank_recent_pay(aggregate_daily_agency_pay(prepared), days, limit, newest)


def top_paid_skills(
    prepared: DataFrame, min_mentions: int = MIN_SUPPORT, limit: int = TOP_SKILLS
) -> DataFrame:
    """Return the top skills by mean pay. Repeated mentions in one posting count separately."""
    skill_stats = (
        explode_skills(filter_valid_pay(prepared), PAY_COLUMN)
        .groupBy("skill")
        .agg(avg(PAY_COLUMN).alias("avg_salary"), count("*").alias("mention_count"))
    )
    frequent_skills = skill_stats.filter(col("mention_count") >= min_mentions)
    return rank_rows(frequent_skills, round_mean(), "skill", limit)


def kpi_tables(
    prepared: DataFrame, newest_paid: str | None = None
) -> dict[str, DataFrame]:
    """Return all six KPI tables by name using three scans. The shared scan runs eagerly.

    A fourth scan computes :func:`latest_valid_pay_date` unless ``newest_paid`` is provided.
    """
    latest_date = lit(
        newest_paid or prepared.agg(latest_valid_pay_date()).first()[0]
    ).cast("date")
    # Recent dates are treated alike, so bucket them: two groups per agency instead of one per day.
    date_bucket = when(
        datediff(latest_date, "posting_date") <= RECENT_DAYS, latest_date
    )
    category_summary, degree_summary, agency_summary = build_pay_summaries(
        prepared.withColumn("posting_date", date_bucket),
        ["job_category"],
        ["degree_level"],
        ["agency", "posting_date"],
        store=checkpoint,
    )
    return {
        "top_categories": top_categories(category_summary),
        "salary_of_top_categories": salary_of_top_categories(category_summary),
        "salary_by_degree": salary_by_degree(degree_summary),
        "top_posting_per_agency": top_posting_per_agency(prepared),
        "recent_salary_by_agency": recent_salary_by_agency(
            agency_summary, newest=latest_date
        ),
        "top_paid_skills": top_paid_skills(prepared),
    }


def top_categories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten job categories by posting count."""
    return top_categories(
        prepare_postings(read_postings(spark, data_dir), "job_category")
    )


def salary_by_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay range and mean for each job category."""
    return salary_by_category(
        prepare_postings(read_postings(spark, data_dir), "job_category", PAY_COLUMN)
    )


def salary_of_top_categories_query(
    spark: SparkSession, data_dir: str, categories: Iterable[str] | None = None
) -> DataFrame:
    """Return the pay range and mean for ``categories``, by default the top ten by posting count."""
    prepared = prepare_postings(
        read_postings(spark, data_dir), "job_category", PAY_COLUMN
    )
    if categories is None:
        return salary_of_top_categories(prepared)
    return salary_by_category(prepared, categories)


def salary_by_degree_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean pay by required education level."""
    return salary_by_degree(
        prepare_postings(read_postings(spark, data_dir), "degree_level", PAY_COLUMN)
    )


def top_posting_per_agency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid posting for each agency."""
    postings = read_postings(spark, data_dir)
    return top_posting_per_agency(
        prepare_postings(postings, "agency", "business_title", PAY_COLUMN)
    )


def recent_salary_by_agency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's mean pay over the last two years of data."""
    postings = read_postings(spark, data_dir)
    return recent_salary_by_agency(
        prepare_postings(postings, "agency", "posting_date", PAY_COLUMN)
    )


def top_paid_skills_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty highest-paid skills with at least five mentions."""
    return top_paid_skills(
        prepare_postings(read_postings(spark, data_dir), "preferred_skills", PAY_COLUMN)
    )
