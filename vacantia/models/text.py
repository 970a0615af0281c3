"""Shared text model utilities: vectorization, a time-based train/test split and a classifier."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from vacantia.functions.vectors import predict_class, hashed_word_counts
from vacantia.sources.scratch import stage

# Models are tested on the last year of data and trained on everything before it.
HOLDOUT_DAYS = 365

POSTING_TEXT_COLUMNS = ("business_title", "job_description", "preferred_skills")

# A model stores one weight per class and hashed term, so these limits cap its size at about 32 MB.
# Additional classes are handled by training more models sequentially.
NUM_HASH_FEATURES = 2**14
CLASSES_PER_MODEL = 256

# Most hashed terms never occur in a class, so the default of 1 would over-smooth small classes.
SMOOTHING = 0.03


class Predictions(NamedTuple):
    """Every input row with its prediction, and the model's test metrics."""

    rows: DataFrame
    test_result: Row


def split(has_label: Column, is_recent: Column, default: str) -> Column:
    """Assign labelled rows to ``test`` if recent, otherwise to ``train``, even if undated."""
    return (
        when(has_label & is_recent, "test").when(has_label, "train").otherwise(default)
    )


def vectorize_posting(num_features: int) -> Column:
    """Return hashed word counts of the three text columns, giving the title triple weight."""
    text = concat_ws(" ", "business_title", "business_title", *POSTING_TEXT_COLUMNS)
    return hashed_word_counts(text, num_features)


def _update_best_predictions(
    df: DataFrame, train_df: DataFrame, label_col: str
) -> DataFrame:
    """Fit a model on ``train_df`` and update ``best`` wherever its prediction scores higher."""
    class_counts = dict(sorted(train_df.groupBy(label_col).count().collect()))
    if not class_counts:
        return df
    classes = lit(list(class_counts))
    class_index = (array_position(classes, col(label_col)) - 1).alias("label")
    model = NaiveBayes(smoothing=SMOOTHING).fit(
        train_df.select("features", class_index)
    )
    term_weights = np.ascontiguousarray(model.theta.toArray().T)
    broadcast_weights = df.sparkSession.sparkContext.broadcast(term_weights)
    scored = df.withColumn(
        "top", predict_class("features", broadcast_weights, model.pi.toArray())
    )

    # Priors are relative to each model's training set; rescale to counts to compare across models.
    log_prior_offset = math.log(
        sum(class_counts.values()) + SMOOTHING * len(class_counts)
    )
    prediction = struct(
        (col("top.score") + log_prior_offset).alias("score"),
        get(classes, col("top.class_no")).alias("label"),
    )
    return scored.withColumn("best", greatest("best", prediction)).select(*df.columns)


def classify(
    df: DataFrame, label_col: str, classes_per_model: int = CLASSES_PER_MODEL
) -> DataFrame:
    """Learn ``label_col`` from the training rows' ``features`` and add ``predicted`` to all rows.

    Every label is included, however rare. Multinomial naive Bayes estimates each class
    independently, so fitting classes in batches bounds memory without changing the result.
    ``predicted`` is null only if there are no training rows.
    """
    null_prediction = lit(None).cast("struct<score: double, label: string>")
    scored = stage(df.withColumn("best", null_prediction))
    train_df = scored.filter("split = 'train'")
    num_batches = math.ceil(
        train_df.select(label_col).distinct().count() / classes_per_model
    )
    for batch in range(num_batches):
        batch_df = train_df.filter(pmod(xxhash64(label_col), lit(num_batches)) == batch)
        scored = _update_best_predictions(
            stage(scored) if batch else scored, batch_df, label_col
        )
    return scored.select(*df.columns, col("best.label").alias("predicted"))


def accuracy(prediction_col: str, label_col: str) -> Column:
    """Return an aggregate for the fraction of rows where the prediction matches the label."""
    return avg((col(prediction_col) == col(label_col)).cast("int"))


def compute_test_metrics(df: DataFrame, **metrics: Column) -> Row:
    """Compute the row count and the given metrics over the test split."""
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return (
        df.filter("split = 'test'")
        .agg(count("*").alias("test_rows"), *aggregates)
        .first()
    )
