"""Pay distribution: percentiles, ranks, bands, subtotals and correlation with education."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    date_add,
    expr,
    last_day,
    months_between,
    trunc,
)

from vacantia.functions.degrees import EDUCATION_LEVELS, degree_rank
from vacantia.functions.pay import (
    BAND_LIMITS,
    PAY_COLUMN,
    TOP_BAND,
    UNKNOWN_BAND,
    pay_statistics,
)
from vacantia.operators.cleaning import filter_valid_pay
from vacantia.operators.correlation import compute_ordinal_correlations
from vacantia.operators.features import prepare_postings
from vacantia.operators.quantiles import (
    add_cumulative_counts,
    build_histogram,
    quantile,
)
from vacantia.plans.kpis import RECENT_DAYS, posting_count
from vacantia.sources.scratch import stage
from vacantia.sources.tables import read_postings

PERCENTILES = (10, 25, 50, 75, 90)
CUBE_DIMENSIONS = ("agency", "job_category", "posting_year")


def salary_percentiles(postings: DataFrame) -> DataFrame:
    """Compute exact percentiles and the sample standard deviation of valid pay per category."""
    group_keys = ["job_category"]
    histogram = build_histogram(
        filter_valid_pay(prepare_postings(postings, *group_keys, PAY_COLUMN)),
        group_keys,
        PAY_COLUMN,
    )
    sum_of_squares = f"sum(rows * pow({PAY_COLUMN} - total_pay / total_rows, 2))"
    variance = f"try_divide(if(count(*) = 1, 0, {sum_of_squares}), sum(rows) - 1)"
    return (
        add_cumulative_counts(
            histogram, group_keys, PAY_COLUMN, pay=expr(f"rows * {PAY_COLUMN}")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("posting_count"),
            *(
                quantile(PAY_COLUMN, percent / 100).alias(f"p{percent}")
                for percent in PERCENTILES
            ),
            expr(f"sqrt({variance}) AS stddev_salary"),
        )
    )


def _add_overall_group(df: DataFrame) -> DataFrame:
    """Duplicate each row under a null category that represents the overall group."""
    return df.withColumn("job_category", expr("explode(array(job_category, null))"))


def posting_pay_rank(postings: DataFrame) -> DataFrame:
    """Compute exact category rank, overall rank and overall percentile for postings with valid pay.

    Only distinct pay values are ranked, then joined back to the postings. Left joins ensure
    that Spark can broadcast only the staged ranks, never the postings.
    """
    valid_pay_df = filter_valid_pay(
        prepare_postings(postings, "job_id", "job_category", PAY_COLUMN)
    )
    histogram = _add_overall_group(
        build_histogram(valid_pay_df, ["job_category"], PAY_COLUMN)
    )
    counts = histogram.groupBy("job_category", PAY_COLUMN).agg(
        F.sum("rows").alias("rows")
    )
    ranks = stage(
        add_cumulative_counts(counts, ["job_category"], PAY_COLUMN).selectExpr(
            "job_category",
            PAY_COLUMN,
            "total_rows - running_rows + 1 AS rank",
            "running_rows / total_rows AS percentile",
        )
    )
    category_ranks = ranks.selectExpr(
        "job_category", PAY_COLUMN, "rank AS category_rank"
    )
    market_ranks = ranks.filter("job_category IS NULL").selectExpr(
        PAY_COLUMN, "rank AS market_rank", "percentile AS market_percentile"
    )
    ranked = valid_pay_df.join(
        category_ranks, ["job_category", PAY_COLUMN], "left"
    ).join(market_ranks, PAY_COLUMN, "left")
    return ranked.select(
        *valid_pay_df.columns, "category_rank", "market_rank", "market_percentile"
    )


def degree_salary_correlation(postings: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of education with pay, per category and overall.

    Education is encoded from 1 (high school) to 5 (doctorate); postings without a level are
    excluded. The null category holds the overall result. Ties receive their average rank.
    """
    encoded = filter_valid_pay(
        prepare_postings(postings, "job_category", "degree_level", PAY_COLUMN)
    ).select(
        "job_category",
        degree_rank(col("degree_level")).alias("step"),
        col(PAY_COLUMN).alias("amount"),
    )
    levels = range(1, len(EDUCATION_LEVELS) + 1)
    correlations = compute_ordinal_correlations(
        _add_overall_group(encoded), ["job_category"], levels
    )
    return correlations.withColumnRenamed("rows", "posting_count")


def salary_band_mix(postings: DataFrame) -> DataFrame:
    """Return each agency's posting count per pay band and full-time share of known schedules."""
    band_columns = {
        band: band.lower().replace(" ", "_") for band in (*BAND_LIMITS, TOP_BAND)
    }
    band_columns[UNKNOWN_BAND] = "unknown_band"
    by_agency = prepare_postings(
        postings, "agency", "salary_band", "is_full_time"
    ).groupBy("agency")
    return by_agency.agg(
        posting_count(),
        *(
            count_if(col("salary_band") == band).alias(name)
            for band, name in band_columns.items()
        ),
        avg("is_full_time").alias("full_time_share"),
    )


def pay_cube(postings: DataFrame) -> DataFrame:
    """Build a cube of posting counts, vacancies and pay over agency, category and year.

    ``grouped_by`` names the grouping set, distinguishing subtotals from a null agency or year.
    Pre-aggregating at the finest grain avoids expanding every posting into eight rows.
    """
    base_aggregates = (
        prepare_postings(postings, *CUBE_DIMENSIONS, "num_positions", PAY_COLUMN)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            posting_count(),
            F.sum("num_positions").alias("positions"),
            *pay_statistics(),
        )
    )
    grouping_exprs = ", ".join(
        f"if(grouping({name}) = 0, '{name}', null)" for name in CUBE_DIMENSIONS
    )
    cube = base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        expr(f"concat_ws(',', {grouping_exprs}) AS subset"),
        expr("sum(posting_count) AS posting_count"),
        expr("coalesce(sum(positions), 0) AS total_positions"),
        expr("sum(valid_pay_rows) AS valid_pay_rows"),
        expr(
            "try_divide(sum(avg_salary * valid_pay_rows), sum(valid_pay_rows)) AS avg_salary"
        ),
        expr("min(min_salary) AS min_salary"),
        expr("max(max_salary) AS max_salary"),
    )
    return cube.selectExpr("if(subset = '', 'total', subset) AS grouped_by", "*").drop(
        "subset"
    )


def rolling_agency_salary(postings: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Compute each agency's pay over the trailing ``days`` at the end of each month it posted in.

    A posting contributes from its own month to the last month that ends within ``days`` of it.
    Postings are pre-aggregated by month range, so only the aggregates are exploded per month.
    """
    valid_pay_df = filter_valid_pay(
        prepare_postings(postings, "agency", "posting_date", PAY_COLUMN)
    )
    first_month = trunc("posting_date", "month")
    expiry_month = trunc(date_add("posting_date", days + 1), "month")
    num_months = months_between(expiry_month, first_month).cast("int").alias("months")
    range_totals = valid_pay_df.groupBy(
        "agency", first_month.alias("first_month"), num_months
    ).agg(
        count("*").alias("rows"),
        F.sum(PAY_COLUMN).alias("pay_sum"),
        F.max(PAY_COLUMN).alias("highest"),
    )
    windows = (
        range_totals.withColumn(
            "age", expr("explode(array_remove(sequence(0, months), months))")
        )
        .groupBy(
            "agency", last_day(add_months("first_month", "age")).alias("month_end")
        )
        .agg(
            expr("bool_or(age = 0) AS posted"),
            F.sum("rows").alias("posting_count"),
            expr("sum(pay_sum) / sum(rows) AS avg_salary"),
            F.max("highest").alias("max_salary"),
        )
    )
    return windows.filter("posted").drop("posted")


def salary_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay distribution for each job category."""
    return salary_percentiles(read_postings(spark, data_dir))


def posting_pay_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's pay rank within its category and overall."""
    return posting_pay_rank(read_postings(spark, data_dir))


def degree_salary_correlation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between required education level and pay."""
    return degree_salary_correlation(read_postings(spark, data_dir))


def salary_band_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each agency's postings across pay bands."""
    return salary_band_mix(read_postings(spark, data_dir))


def pay_cube_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting counts, vacancies and pay by agency, category and year, with all subtotals."""
    return pay_cube(read_postings(spark, data_dir))


def rolling_agency_salary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's rolling two-year mean pay as of each month end."""
    return rolling_agency_salary(read_postings(spark, data_dir))
