"""Test the quality classifier against held-out labels, a known class prior and its objective."""

import random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose, stored
from vacantia.llm import quality_classifier, queries
from vacantia.llm.style_features import style_features

N_GOOD, N_BAD, N_TRUSTED = 420, 180, 150


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    generators = [prose] * N_GOOD + [junk] * N_BAD
    return documents(
        spark, [generate(rng, rng.randint(20, 200)) for generate in generators]
    )


@pytest.fixture(scope="module")
def trusted(spark):
    return spark.range(N_TRUSTED).toDF("doc_id")


@pytest.fixture(scope="module")
def model(corpus, trusted):
    return quality_classifier.fit(corpus, trusted)


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    result_df = queries.quality_scores_query(spark, data_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    predictions = dict(
        collect_tuples(result_df.filter("held_out"), "doc_id", "predicted")
    )
    test_labels = [
        row
        for row in stored(data_dir, "labels", "doc_id", "quality")
        if row[0] in predictions
    ]
    for label in (0, 1):
        correct = [
            predictions[doc_id] == label
            for doc_id, true_label in test_labels
            if true_label == label
        ]
        assert np.mean(correct) > 0.9


def test_detects_junk_and_estimates_prior_without_negative_labels(corpus, model):
    assert model.prior == pytest.approx(N_GOOD / (N_GOOD + N_BAD), abs=0.03)
    scores = collect_tuples(corpus, "doc_id", model.score("text"))
    assert all((score >= 0.5) == (doc_id < N_GOOD) for doc_id, score in scores)


def test_weights_minimise_non_negative_risk(corpus, model):
    feature_rows = sorted(collect_tuples(corpus, "doc_id", style_features("text")))
    features = np.array([row for _, row in feature_rows])

    def compute_risk(weights):
        positive_loss, negative_loss = (
            np.logaddexp(0, sign * features @ weights) for sign in (-1, 1)
        )
        negative_risk = (
            negative_loss.mean() - model.prior * negative_loss[:N_TRUSTED].mean()
        )
        penalty = 0.1 / N_TRUSTED * (weights @ weights) / 2
        return (
            model.prior * positive_loss[:N_TRUSTED].mean()
            + max(negative_risk, 0)
            + penalty
        )

    weights = np.array(model.weights)
    perturbations = np.random.default_rng(0).normal(0, 0.05, (200, len(weights)))
    assert all(
        compute_risk(weights + delta) > compute_risk(weights) - 1e-6
        for delta in perturbations
    )


def test_fit_is_insensitive_to_warm_up_sample_size(corpus, trusted, model):
    other_model = quality_classifier.fit(corpus, trusted, warm_up_rows=100)
    assert other_model.prior == pytest.approx(model.prior, abs=0.005)
    assert other_model.weights == pytest.approx(model.weights, abs=0.1)


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model, rng):
    df = documents(
        spark,
        [*EDGE_CASE_TEXTS, prose(rng, 200_000), prose(rng, 9) + junk(rng, 200_000)],
    )
    scores = dict(collect_tuples(df, "doc_id", model.score("text")))
    assert all(0 <= score <= 1 for score in scores.values()) and scores[0] == scores[1]
    assert scores[len(EDGE_CASE_TEXTS)] > 0.5 > scores[len(EDGE_CASE_TEXTS) + 1]


def test_filter_preserves_all_rows_without_trusted_documents(spark):
    rows = [(None, None, 0.1, "x"), (1, "$$$", None, None), (1, "$$$", None, None)]
    df = make_df(
        spark, "doc_id bigint, text string, score double, trusted string", rows
    )
    filtered_df = quality_classifier.filter_by_quality(
        df, make_df(spark, "doc_id bigint", [(None,), (7,)])
    )
    assert_same_rows(collect_tuples(filtered_df), rows)


def test_filter_retains_entire_clean_corpus(corpus, trusted):
    clean_df = corpus.filter(f"doc_id < {N_GOOD}")
    assert (
        quality_classifier.filter_by_quality(clean_df, trusted.limit(30)).count()
        == N_GOOD
    )
