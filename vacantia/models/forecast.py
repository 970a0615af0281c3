"""Forecast monthly postings per category and backtest the forecast against actual counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, expr, months_between, trunc

from vacantia.operators.cleaning import filter_valid_dates
from vacantia.operators.features import max_subquery, prepare_postings
from vacantia.sources.scratch import checkpoint
from vacantia.sources.tables import read_postings

HORIZON = 6

# Half-life, in months, of the exponential decay that weights the training data.
HALF_LIFE = 12


def _fit_market_trend(train_df: DataFrame, weight_expr: str) -> DataFrame:
    """Fit a weighted least-squares trend to the monthly totals.

    Returns one row with the weighted posting count, slope and intercept. Months without postings
    count as zero, starting from the first month that has any.
    """
    weighted_sums = train_df.selectExpr(
        f"sum({weight_expr} * count) AS postings",
        f"sum({weight_expr} * count * step) AS moment",
        "sequence(min(step), 0) AS steps",
    )
    sum_w, sum_wx, sum_wxx = (
        f"aggregate(steps, 0d, (total, step) -> total + {weight_expr} * pow(step, {power}))"
        for power in range(3)
    )
    mean_x = f"({sum_wx} / {sum_w})"
    slope = f"coalesce(try_divide(moment - postings * {mean_x}, {sum_wxx} - {sum_wx} * {mean_x}), 0)"
    return weighted_sums.selectExpr(
        f"(postings, {slope} AS slope, postings / {sum_w} - {slope} * {mean_x} AS level)"
    )


def forecast_hiring(
    postings: DataFrame, horizon: int = HORIZON, half_life: float = HALF_LIFE
) -> DataFrame:
    """Forecast the data's last ``horizon`` months from all earlier months, weighted by recency.

    Individual categories are too noisy to fit separately, so each gets its weighted share of the
    market's linear trend. Expected counts below ln 2 are forecast as zero, since under a Poisson
    model the category then most likely has no postings. ``baseline_count`` is the seasonal naive
    baseline: the count for the same month a year earlier.
    """
    monthly = checkpoint(
        filter_valid_dates(prepare_postings(postings, "job_category", "posting_date"))
        .groupBy("job_category", trunc("posting_date", "month").alias("month"))
        .count()
    )
    monthly = monthly.withColumn(
        "origin", add_months(max_subquery(monthly, "month"), -horizon)
    )
    monthly = monthly.withColumn("step", months_between("month", "origin").cast("int"))
    weight_expr = f"pow(2, step / {half_life})"

    def count_at(step: int) -> str:
        return f"sum(if(step = {step}, count, 0))"

    outcome_structs = ", ".join(
        f"({step} AS ahead, {count_at(step)} AS actual, {count_at(step - 12)} AS baseline)"
        for step in range(1, horizon + 1)
    )
    category_stats = monthly.groupBy("job_category", "origin").agg(
        F.min("step").alias("first_step"),
        expr(f"sum(if(step <= 0, {weight_expr} * count, 0)) AS known"),
        expr(f"array({outcome_structs}) AS outcomes"),
    )
    expected_count = "(market.level + market.slope * ahead) * known / market.postings"
    return (
        category_stats.filter("first_step <= 0")
        .withColumn(
            "market",
            _fit_market_trend(monthly.filter("step <= 0"), weight_expr).scalar(),
        )
        .selectExpr("*", "inline(outcomes)")
        .selectExpr(
            "job_category",
            "add_months(origin, ahead) AS month_start",
            "actual AS actual_count",
            "baseline AS baseline_count",
            f"if({expected_count} > ln(2), {expected_count}, 0) AS forecast_count",
        )
    )


def hiring_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, actual and prior-year counts per category for the last six months."""
    return forecast_hiring(read_postings(spark, data_dir))
