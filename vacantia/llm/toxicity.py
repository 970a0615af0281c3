"""Detect toxic passages and use them to score documents.

1. Learn per-word log-odds from labelled documents (:mod:`vacantia.llm.toxic_lexicon`).
2. Find all maximal-scoring passages with a linear scan over a text's log-odds.
3. Compute each passage's surprise (negative log E-value) under an extreme-value distribution fitted
   on clean documents. This adjusts for length, so long texts are neither diluted nor penalised.
4. Aggregate the surprise values into a document evidence score, and calibrate it to a probability
   with logistic regression.

Steps 3 and 4 are fitted on leave-one-out scores, which exclude each example's own word counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count
from pyspark.sql.pandas.types import from_arrow_type

from vacantia.llm.arrays import sigmoid
from vacantia.llm.frames import bounded_sample, stage_lookup_table, text_or_empty
from vacantia.llm.segments import Chance, maximal_segments
from vacantia.llm.toxic_lexicon import WORD_PATTERN, Lexicon, learn_lexicon
from vacantia.sources.scratch import stage, stage_with_metrics

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


def _evidence(null_model: Chance, n_words: int, scores: list[float]) -> float:
    """Return the log-scaled total passage surprise; chance-level passages contribute little."""
    return math.log1p(
        sum(np.logaddexp(0, null_model.surprise(score, n_words)) for score in scores)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A log-odds lexicon, a null model of passage scores and logistic calibration coefficients."""

    lexicon: Lexicon
    chance: Chance
    intercept: float
    slope: float

    def assess(self, text: Column | str, significance: float = 0.05) -> Column:
        """Return a struct of the text's overall ``score`` in [0, 1] and significant ``passages``.

        A passage spans code points [``start``, ``end``). Its ``p_value`` is the probability of
        ``log_odds`` at least as high anywhere in a clean text of the same length. Null and empty
        texts have no passages and the lowest score.
        """

        def assess_text(text: str, log_odds: np.ndarray) -> dict:
            n_words = len(log_odds)
            segments = maximal_segments(log_odds)
            candidates = (
                (seg, self.chance.p_value(seg.score, n_words)) for seg in segments
            )
            significant = [
                (seg, p_value) for seg, p_value in candidates if p_value <= significance
            ]
            spans = (
                [word.span() for word in WORD_PATTERN.finditer(text)]
                if significant
                else []
            )
            evidence = _evidence(self.chance, n_words, [seg.score for seg in segments])
            return {
                "score": float(sigmoid(self.intercept + self.slope * evidence)),
                "passages": [
                    (spans[seg.start][0], spans[seg.end - 1][1], seg.score, p_value)
                    for seg, p_value in significant
                ],
            }

        @arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
        def assess_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = self.lexicon.scorer()
            for batch in batches:
                texts = (text.as_py() or "" for text in batch)
                yield pa.array(
                    [assess_text(text, scorer(text)) for text in texts],
                    _ASSESSMENT_TYPE,
                )

        return assess_texts(text)


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, deduplicated so that copies cannot make neutral words look toxic."""
    max_label = F.max(col("toxic").cast("int")).alias("toxic")
    doc_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id").agg(max_label)
    sample = stage_lookup_table(
        bounded_sample(doc_labels, "doc_id", doc_labels.count(), max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.join(sample, "doc_id").groupBy("text").agg(max_label)


def _scan_leave_one_out(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = lexicon.left_out_scorer()
        for batch in batches:
            word_scores = map(
                scorer, batch["text"].to_pylist(), batch["toxic"].to_pylist()
            )
            results = [
                (len(log_odds), maximal_segments(log_odds)) for log_odds in word_scores
            ]
            n_words = pa.array([n_words for n_words, _ in results], pa.int64())
            scores = [
                [segment.score for segment in segments] for _, segments in results
            ]
            columns = [
                batch["toxic"],
                n_words,
                pa.array(scores, pa.list_(pa.float64())),
            ]
            yield pa.record_batch(columns, ["toxic", "n_words", "scores"])

    return examples.mapInArrow(
        scan_batches, "toxic int, n_words long, scores array<double>"
    )


def _fit_curve(scored: DataFrame, null_model: Chance) -> tuple[float, float]:
    """Fit a lightly regularised logistic regression of the labels on evidence, binned to 0.01."""

    @arrow_udf("double")
    def compute_evidence(n_words: pa.Array, scores: pa.Array) -> pa.Array:
        rows = zip(n_words.to_pylist(), scores.to_pylist())
        return pa.array(
            [round(_evidence(null_model, *row), 2) for row in rows], pa.float64()
        )

    evidence_df = scored.select(
        "toxic", compute_evidence("n_words", "scores").alias("evidence")
    )
    bins = evidence_df.groupBy("evidence").agg(F.sum("toxic"), count("*")).collect()
    evidence, n_toxic, n_examples = np.array(sorted(bins), float).reshape(-1, 3).T
    design = np.column_stack([np.ones_like(evidence), evidence])
    prior_weights = np.array([-2.0, 2.0])
    penalty = 0.1
    weights = prior_weights.copy()
    # The curvature of the logistic loss is at most 1/4, so these steps never overshoot.
    inv_hessian_bound = np.linalg.inv(
        (design.T * n_examples / 4) @ design + penalty * np.eye(2)
    )
    for _ in range(2000):
        residuals = n_toxic - n_examples * sigmoid(design @ weights)
        weights += inv_hessian_bound @ (
            residuals @ design - penalty * (weights - prior_weights)
        )
    return float(weights[0]), max(float(weights[1]), 0.0)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0/1).

    Uses the full text of at most ``max_examples`` labelled documents and keeps up to ``max_terms``
    of the most frequent toxic terms. Null labels and ids are skipped, null text is treated as
    empty, and duplicate texts count once, as toxic if any label is toxic. Other columns are
    ignored. With no examples, the model finds no passages and gives a constant score below 0.5.
    """
    examples = stage(_select_training_examples(documents, labels, max_examples))
    lexicon = learn_lexicon(examples, max_terms)

    def sum_over_clean(expr: str) -> Column:
        return F.expr(f"coalesce(sum(if(toxic = 0, {expr}, 0)), 0)")

    scored, clean_metrics = stage_with_metrics(
        _scan_leave_one_out(examples, lexicon),
        n_scores=sum_over_clean("n_words"),
        n_segments=sum_over_clean("size(scores)"),
        total_score=sum_over_clean(
            "aggregate(scores, 0d, (total, score) -> total + score)"
        ),
    )
    null_model = Chance.fit(**clean_metrics)
    return ToxicityModel(lexicon, null_model, *_fit_curve(scored, null_model))
