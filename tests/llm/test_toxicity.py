"""Test maximal segment search against brute force and the model on injected toxic passages."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, prose, stored
from vacantia.llm import queries, toxicity
from vacantia.llm.segments import Chance, maximal_segments

# These insults are made up for the test.
INSULTS = ["grawlix", "quimp", *(f"zorch{suffix}" for suffix in SYLLABLES)]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    toxic_texts = [
        f"{prose(rng, 60)} {' '.join(rng.sample(INSULTS, 4))}" for _ in range(60)
    ]
    texts = toxic_texts + [prose(rng, 80) for _ in range(300)] + [None, ""]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (None, 1),
        (99, None),
        (0, 0),
    ]
    duplicates = [f"copied grawlix {toxic_texts[0]}"] * 200
    labels += [(len(texts) + n, 1) for n in range(len(duplicates))]
    df = documents(spark, texts + duplicates).selectExpr(
        "*", "1 AS toxic", "'x' AS term"
    )
    return toxicity.fit(df, make_df(spark, LABELS_SCHEMA, labels))


def assess(spark, model, texts):
    rows = sorted(
        collect_tuples(documents(spark, texts), "doc_id", model.assess("text"))
    )
    return [assessment for _, assessment in rows]


@given(st.lists(st.integers(-4, 4), max_size=14))
def test_segments_match_recursive_definition(scores):
    actual = [
        (s.start, s.end, s.score) for s in maximal_segments(np.array(scores, float))
    ]
    assert actual == brute_force.maximal_segments(scores)


def test_segment_search_scales_to_long_alternating_sequence():
    assert len(maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


def test_p_values_are_calibrated_under_null_hypothesis():
    rng = np.random.default_rng(0)
    scores = np.where(
        rng.random((2000, 500)) < 0.01, rng.exponential(2, (2000, 500)), -1.0
    )
    segment_scores = [
        [segment.score for segment in maximal_segments(row)] for row in scores
    ]
    null_model = Chance.fit(
        scores.size, sum(map(len, segment_scores)), sum(map(sum, segment_scores))
    )
    false_positives = [
        bool(row) and null_model.p_value(max(row), 500) <= 0.05
        for row in segment_scores
    ]
    assert np.mean(false_positives) == pytest.approx(0.05, abs=0.02)


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    result_df = queries.toxicity_scores_query(spark, data_dir)
    assert result_df.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    predictions = dict(
        collect_tuples(result_df.filter("held_out"), "doc_id", "predicted")
    )
    test_labels = [
        row
        for row in stored(data_dir, "labels", "doc_id", "toxic")
        if row[0] in predictions
    ]
    assert (
        np.mean([predictions[doc_id] for doc_id, is_toxic in test_labels if is_toxic])
        > 0.6
    )
    assert (
        np.mean(
            [predictions[doc_id] for doc_id, is_toxic in test_labels if not is_toxic]
        )
        < 0.05
    )


def test_locates_all_toxic_passages_in_long_text(spark, model, rng):
    first = "Grawlix and QUIMP, grawlix"
    second = "zorchunseen zorchother quimp"
    text = f"🔧 {prose(rng, 30_000)} {first}. {prose(rng, 30_000)} {second}"
    toxic_result, clean_result = assess(spark, model, [text, prose(rng, 60_000)])
    assert [text[passage.start : passage.end] for passage in toxic_result.passages] == [
        first,
        second,
    ]
    assert (
        toxic_result.score > 0.9
        and clean_result.score < 0.1
        and not clean_result.passages
    )


def test_edge_cases_and_benign_words_from_duplicated_text_are_not_flagged(spark, model):
    assessments = assess(spark, model, [*EDGE_CASE_TEXTS, "copied copied copied"])
    assert {(row.score < 0.1, len(row.passages)) for row in assessments} == {(True, 0)}


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    baseline_model = toxicity.fit(
        documents(spark, ["quimp"]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert [
        row.score < 0.5 for row in assess(spark, baseline_model, ["quimp", None])
    ] == [True, True]
