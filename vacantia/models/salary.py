"""Predict annual pay from a posting's other features, including postings with no stated pay."""

import logging
import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    exp,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
)

from vacantia.functions.pay import PAY_COLUMN
from vacantia.functions.vectors import hashed_word_counts
from vacantia.models import text
from vacantia.operators.features import compute_export_stats, prepare_postings
from vacantia.sources.scratch import checkpoint
from vacantia.sources.tables import read_postings

log = logging.getLogger(__name__)

CATEGORICAL_FEATURES = (
    "civil_service_title",
    "agency",
    "job_category",
    "salary_frequency",
    "degree_level",
    "is_full_time",
    "posting_year",
)
_NUM_FEATURES = 2**14
_RIDGE_PENALTY = 0.02

# Pay outside these quantiles is usually reported in the wrong unit.
WINSORIZE_QUANTILES = (0.03, 0.99)

# Larger values would overflow a double when exponentiated.
_MAX_LOG_VALUE = 709.0


def _clip(value: Column | str, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _build_features() -> Column:
    """Hash the categorical ``name=value`` tokens and the words of both titles into a vector."""
    tokens = (
        expr(f"replace('{name}=' || {name}, ' ', '_')") for name in CATEGORICAL_FEATURES
    )
    document = concat_ws(" ", *tokens, "business_title", "civil_service_title")
    return hashed_word_counts(document, _NUM_FEATURES).alias("features")


def fit_salary_model(
    postings: DataFrame, clip_quantiles: tuple[float, float] = WINSORIZE_QUANTILES
) -> text.Predictions:
    """Fit a ridge regression on log pay, holding out the last year, and score every posting.

    Training pay is winsorized at ``clip_quantiles`` before fitting; ``(0, 1)`` disables this.
    Predictions may fall outside these bounds.

    The test result contains the median absolute log error of the model and of a baseline that
    always predicts the median pay. If there is no training data, every prediction is 1.
    """
    columns = (
        "job_id",
        "posting_date",
        "days_since_posted",
        "business_title",
        PAY_COLUMN,
    )
    df = prepare_postings(
        postings,
        *columns,
        *CATEGORICAL_FEATURES,
        as_of=compute_export_stats(postings).newest,
    )
    is_recent = col("days_since_posted") < text.HOLDOUT_DAYS
    df = df.withColumn("split", text.split(col(PAY_COLUMN) > 0, is_recent, "unpriced"))
    output_columns = ("job_id", "posting_date", "split", PAY_COLUMN)
    df = checkpoint(df.select(*output_columns, _build_features()))

    train = df.filter("split = 'train'")
    quantiles = train.approxQuantile(
        PAY_COLUMN, [clip_quantiles[0], 0.5, clip_quantiles[1]], 0.001
    )
    lower, median, upper = map(math.log, quantiles or [1, 1, 1])
    if lower < upper:
        examples = train.select(
            "features", _clip(F.log(PAY_COLUMN), lower, upper).alias("label")
        )
        regression = LinearRegression(
            solver="l-bfgs", regParam=_RIDGE_PENALTY, maxIter=20
        )
        df = regression.fit(examples).transform(df)
    else:
        df = df.withColumn("prediction", lit(median))
    predicted_salary = exp(_clip("prediction", -_MAX_LOG_VALUE, _MAX_LOG_VALUE))
    predictions = df.select(*output_columns, predicted_salary.alias("predicted_salary"))

    metrics = text.compute_test_metrics(
        predictions,
        median_error=percentile_approx(
            F.abs(F.log("predicted_salary") - F.log(PAY_COLUMN)), 0.5
        ),
        baseline_error=percentile_approx(F.abs(median - F.log(PAY_COLUMN)), 0.5),
    )
    log.info("Salary model: %s", metrics.asDict())
    return text.Predictions(predictions, metrics)


def salary_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and stated annual pay for every posting."""
    return fit_salary_model(read_postings(spark, data_dir)).rows
