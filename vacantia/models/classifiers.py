"""Text classifiers for job category and required education, where rules are insufficient."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from vacantia.functions.degrees import DEGREE_LEVELS, UNSPECIFIED, degree_level
from vacantia.functions.times import MICROS_PER_DAY, epoch_micros
from vacantia.functions.vectors import hashed_word_counts
from vacantia.models import text
from vacantia.operators.features import compute_export_stats, prepare_postings
from vacantia.sources.scratch import checkpoint
from vacantia.sources.tables import read_postings, read_table, ensure_parallelism

log = logging.getLogger(__name__)


def predict_categories(postings: DataFrame) -> text.Predictions:
    """Predict a category for every posting from its title, description and skills."""
    columns = (
        "job_id",
        "job_category",
        "days_since_posted",
        *text.POSTING_TEXT_COLUMNS,
    )
    is_labelled = col("job_category") != UNSPECIFIED
    is_holdout = col("days_since_posted") < text.HOLDOUT_DAYS
    df = prepare_postings(
        postings, *columns, as_of=compute_export_stats(postings).newest
    )
    df = df.withColumn("split", text.split(is_labelled, is_holdout, "unlabelled"))
    features = text.vectorize_posting(text.NUM_HASH_FEATURES).alias("features")
    vectors = ensure_parallelism(df).select("job_id", "split", "job_category", features)
    predictions = checkpoint(
        text.classify(vectors, "job_category").selectExpr(
            "job_id", "split", "job_category", "predicted AS predicted_category"
        )
    )
    accuracy = text.accuracy("predicted_category", "job_category")
    metrics = text.compute_test_metrics(predictions, accuracy=accuracy)
    log.info("Category classifier: %s", metrics.asDict())
    return text.Predictions(predictions, metrics)


def _qualification_vector() -> Column:
    """Return hashed bigram counts of the qualification text, upweighting the leading bigrams.

    The requirement comes first, whereas degrees mentioned later are mostly alternatives. A
    sentinel token is appended so that empty text gets its own feature.
    """
    terminated_text = concat_ws(" ", "minimum_qual_requirements", lit("end"))
    return hashed_word_counts(
        terminated_text, text.NUM_HASH_FEATURES, pairs=True, opening=8
    )


def predict_degrees(reviews: DataFrame) -> text.Predictions:
    """Predict the education level of every labelled text, alongside the rule-based baseline."""
    review_micros = epoch_micros("reviewed_at")
    latest_micros = reviews.agg(F.max(review_micros)).first()[0] or 0
    is_holdout = latest_micros - review_micros < text.HOLDOUT_DAYS * MICROS_PER_DAY
    is_labelled = col("reviewed_level").isin(*DEGREE_LEVELS)
    vectors = ensure_parallelism(reviews).select(
        "review_id",
        text.split(is_labelled, is_holdout, "unlabelled").alias("split"),
        "reviewed_level",
        degree_level("minimum_qual_requirements").alias("rule_level"),
        _qualification_vector().alias("features"),
    )
    classified = text.classify(vectors, "reviewed_level").drop("features")
    predictions = checkpoint(
        classified.withColumnRenamed("predicted", "predicted_level")
    )
    metrics = text.compute_test_metrics(
        predictions,
        accuracy=text.accuracy("predicted_level", "reviewed_level"),
        rule_accuracy=text.accuracy("rule_level", "reviewed_level"),
    )
    log.info("Degree classifier: %s", metrics.asDict())
    return text.Predictions(predictions, metrics)


def category_classifier_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted category for every posting, including ``Unspecified`` ones."""
    return predict_categories(read_postings(spark, data_dir)).rows


def degree_classifier_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and rule-based education levels of every hand-labelled text."""
    return predict_degrees(read_table(spark, data_dir, "degree_reviews")).rows
