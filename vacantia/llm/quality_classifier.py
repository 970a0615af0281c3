"""A positive-unlabelled (PU) quality classifier trained on trusted documents and a corpus.

There are no negative labels. With P the trusted documents, U the unlabelled corpus and ``prior``
its fraction of positives, the non-negative risk of Kiryo et al. (2017) is

    prior * loss(P as positive) + max(0, loss(U as negative) - prior * loss(P as negative)).

With logistic loss and a linear model this is the maximum of two convex functions, so Newton's
method converges to its unique minimum. Each step aggregates over the full corpus in Spark.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    zip_with,
)

from vacantia.llm.arrays import sigmoid
from vacantia.llm.frames import bounded_sample
from vacantia.llm.style_features import N_FEATURES, style_features
from vacantia.operators.joins import join_summary
from vacantia.sources.scratch import stage_with_metrics

_MAX_PRIOR = 0.995
_MAX_STEPS = 100
_TOLERANCE = 1e-5
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """Style feature weights and the estimated fraction of high-quality documents in the corpus."""

    weights: tuple[float, ...]
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        return _probability(style_features(text), self.weights)


def _probability(features: Column, weights: tuple[float, ...]) -> Column:
    products = zip_with(
        features, lit(list(weights)), lambda value, weight: value * weight
    )
    return 1 / (
        1 + exp(-aggregate(products, lit(0.0), lambda total, term: total + term))
    )


@dataclass(frozen=True)
class _Risks:
    """The two convex risks: the positive-only risk and the unbiased PU risk."""

    prior: float
    n_trusted: int
    n_unlabelled: int

    def terms(self, batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
        """Return a batch's contribution to each risk's value, gradient and Hessian, flattened."""
        features = (
            batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES).astype(float)
        )
        pos_weight = np.asarray(batch["trusted"]) * self.prior / self.n_trusted
        unlabelled_weight = np.asarray(batch["unlabelled"]) / self.n_unlabelled
        logits = features @ weights
        probs = sigmoid(logits)

        def pack_terms(
            losses: np.ndarray, grads: np.ndarray, row_weight: np.ndarray
        ) -> np.ndarray:
            hessian = (features.T * (row_weight * probs * (1 - probs))) @ features
            return np.concatenate([[losses.sum()], grads @ features, hessian.ravel()])

        pos_loss = np.logaddexp(0, -logits)
        neg_loss = np.logaddexp(0, logits)
        unbiased = unlabelled_weight * neg_loss + pos_weight * (pos_loss - neg_loss)
        return np.array(
            [
                pack_terms(pos_weight * pos_loss, pos_weight * (probs - 1), pos_weight),
                pack_terms(
                    unbiased, unlabelled_weight * probs - pos_weight, unlabelled_weight
                ),
            ]
        )

    def total(self, df: DataFrame, weights: np.ndarray) -> np.ndarray:
        """Sum :meth:`terms` over a DataFrame."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if terms := [self.terms(batch, weights) for batch in batches]:
                yield pa.record_batch({"terms": [sum(terms).ravel()]})

        partial_sums = df.mapInArrow(sum_partition, "terms array<double>")
        (summed,) = partial_sums.agg(Summarizer.sum(array_to_vector("terms"))).first()
        return summed.toArray().reshape(2, -1)


def _newton_step(
    risks: np.ndarray, weights: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Return the step minimising the maximum of both quadratic models, and its predicted decrease.

    This is the Newton step for the convex combination of the risks at which their quadratic models
    are equal, found by bisection.
    """
    values = risks[:, 0]
    gradients = risks[:, 1 : N_FEATURES + 1] + ridge * weights
    hessians = risks[:, N_FEATURES + 1 :].reshape(2, N_FEATURES, -1) + ridge * np.eye(
        N_FEATURES
    )
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        coefficients = np.array([middle, 1 - middle])
        step = -np.linalg.solve(
            np.tensordot(coefficients, hessians, 1), coefficients @ gradients
        )
        predicted = values + gradients @ step + hessians @ step @ step / 2
        low, high = (middle, high) if predicted[0] > predicted[1] else (low, middle)
    return step, values.max() - predicted.max()


def _minimise(
    risk_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimise the non-negative risk by Newton's method, halving steps that fail to reduce it."""
    best_objective = math.inf
    step = np.zeros_like(weights)
    for _ in range(_MAX_STEPS):
        candidate = weights + step
        risks = risk_fn(candidate)
        objective = risks[:, 0].max() + ridge * (candidate @ candidate) / 2
        if objective >= best_objective:
            step /= 2
            continue
        weights, best_objective = candidate, objective
        step, predicted_decrease = _newton_step(risks, weights, ridge)
        if predicted_decrease < _TOLERANCE:
            return weights + step
    raise ArithmeticError(f"The quality model did not converge in {_MAX_STEPS} steps")


def _estimate_prior(df: DataFrame, weights: np.ndarray) -> float:
    """Estimate the class prior using best-bin estimation (Garg et al., 2021).

    Above a threshold that only positives reach, the fraction of the corpus equals the prior times
    the fraction of trusted documents. The threshold with the lowest upper confidence bound on that
    ratio is used. The margin is doubled because the scores were fitted on the same documents.
    """
    score = _probability(col("features"), tuple(weights.tolist()))
    bins = df.groupBy(floor(score * _SCORE_BINS)).agg(count_if("trusted"), count("*"))
    _, trusted, corpus = np.array(sorted(bins.collect(), reverse=True)).cumsum(axis=0).T
    margin = 2 * sum(
        math.sqrt(math.log(40) / (2 * counts[-1])) for counts in (trusted, corpus)
    )
    trusted, corpus = (counts[trusted > 0] / counts[-1] for counts in (trusted, corpus))
    best_bin = np.argmin((corpus + margin) / trusted)
    return min(float(corpus[best_bin] / trusted[best_bin]), _MAX_PRIOR)


def fit(
    documents: DataFrame,
    trusted: DataFrame,
    penalty: float = 0.1,
    warm_up_rows: int = 20_000,
) -> QualityModel:
    """Fit a model on ``documents`` (``doc_id``, ``text``) and ``trusted`` positives (``doc_id``).

    The trusted documents must be a representative sample of the positives. A first fit with a
    prior of 0.5 ranks the corpus to estimate the prior, which a second fit then uses. ``penalty``
    is the L2 regularisation strength relative to one trusted document's loss. Each fit is
    warm-started on up to ``warm_up_rows`` trusted rows and as many unlabelled rows, which saves
    full passes without changing the minimum.

    Null texts are treated as empty, long texts are not truncated, and rows are not deduplicated. A
    null id is never trusted. With no documents or no trusted documents, every text scores 0.5.
    """
    trusted_flags = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    features = documents.select("doc_id", style_features("text").alias("features"))
    train = join_summary(features, trusted_flags, "doc_id", "left").selectExpr(
        "features", "trusted IS NOT NULL AS trusted", "true AS unlabelled"
    )
    train, counts = stage_with_metrics(
        train, n_trusted=count_if("trusted"), n_unlabelled=count("*")
    )
    if not counts["n_trusted"]:
        return QualityModel((0.0,) * N_FEATURES, 0.5)

    ridge = penalty / counts["n_trusted"]
    positives = train.filter("trusted").withColumn("unlabelled", lit(False))
    corpus = train.withColumn("trusted", lit(False))
    samples = [
        bounded_sample(
            positives, "features", counts["n_trusted"], warm_up_rows
        ).toArrow(),
        bounded_sample(
            corpus, "features", counts["n_unlabelled"], warm_up_rows
        ).toArrow(),
    ]
    batches = [batch for sample in samples for batch in sample.to_batches()]

    def fit_weights(prior: float) -> np.ndarray:
        approx = _Risks(prior, *map(len, samples))
        exact = _Risks(prior, **counts)
        w0 = np.zeros(N_FEATURES)
        if all(map(len, samples)):
            w0 = _minimise(
                lambda w: sum(approx.terms(batch, w) for batch in batches), w0, ridge
            )
        return _minimise(lambda w: exact.total(train, w), w0, ridge)

    prior = _estimate_prior(train, fit_weights(0.5))
    return QualityModel(tuple(fit_weights(prior).tolist()), prior)


def filter_by_quality(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Fit a model on the documents and return those scoring at least 0.5, columns unchanged."""
    return documents.filter(fit(documents, trusted).score("text") >= 0.5)
