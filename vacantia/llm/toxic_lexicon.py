"""Log-odds of words and word stems in toxic versus clean documents.

Rates are posterior means under an informative Dirichlet prior (Monroe, Colaresi and Quinn, 2008).
Words are counted once per document, so repetition within a text adds no weight. Terms that are
significantly associated with toxicity get their own log-odds; all others get a negative default.
"""

import functools
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, greatest, lit

from vacantia.llm.arrays import slice_by_bytes
from vacantia.sources.scratch import stage_with_metrics

WORD_PATTERN = re.compile(r"\w+")

_STEM_LENGTHS = (7, 6, 5, 4)
# Pseudo-count per term, split between the classes in proportion to their sizes.
_PRIOR_COUNT = 1.0
# Minimum log-odds and likelihood-ratio test deviance (p < 0.0001) for a term to be significant.
_MIN_LOG_ODDS = 2.0
_MIN_DEVIANCE = 15.2
# Neutral words lower a passage's score by at least this much, so passages cannot grow indefinitely.
_MIN_DRIFT = 0.01
_MAX_CACHED_WORDS = 2**18
_BYTES_PER_SLICE = 2**24


def _word_and_stems(word: str) -> list[str]:
    """Return the lowercased word and its stems, most specific first."""
    word = word.lower()
    return [
        word,
        *(word[:length] + "-" for length in _STEM_LENGTHS if length < len(word)),
    ]


@dataclass(frozen=True)
class Lexicon:
    """The (clean, toxic) counts per candidate term (``sightings``) and overall (``totals``)."""

    sightings: dict[str, tuple[int, int]]
    totals: tuple[int, int]

    def scorer(self) -> Callable[[str], np.ndarray]:
        """Return a function that maps a text to the log-odds of its words."""
        log_odds = self._telling(self.sightings)
        default = self._ordinary_odds()

        @functools.lru_cache(_MAX_CACHED_WORDS)
        def score_word(word: str) -> float:
            return next(
                (log_odds[term] for term in _word_and_stems(word) if term in log_odds),
                default,
            )

        return lambda text: np.fromiter(
            map(score_word, WORD_PATTERN.findall(text)), float
        )

    def left_out_scorer(self) -> Callable[[str, int], np.ndarray]:
        """Return a leave-one-out :meth:`scorer` that takes a training text and its label."""
        default = self._ordinary_odds()

        @functools.lru_cache(_MAX_CACHED_WORDS)
        def match_terms(word: str) -> list[str]:
            return [term for term in _word_and_stems(word) if term in self.sightings]

        def score_text(text: str, label: int) -> np.ndarray:
            words = list(map(str.lower, WORD_PATTERN.findall(text)))
            matched_words = set(filter(match_terms, set(words)))
            doc_counts = Counter(
                term for word in matched_words for term in match_terms(word)
            )
            remaining_counts = {term: list(self.sightings[term]) for term in doc_counts}
            for term, count in doc_counts.items():
                remaining_counts[term][label] -= count
            log_odds = self._telling(remaining_counts)
            word_scores = {
                word: next(
                    (log_odds[term] for term in match_terms(word) if term in log_odds),
                    default,
                )
                for word in matched_words
            }
            return np.array([word_scores.get(word, default) for word in words])

        return score_text

    def _log_odds(self, n_clean: int, n_toxic: int) -> float:
        prior = _PRIOR_COUNT / sum(self.totals)
        return math.log(
            (n_toxic / self.totals[1] + prior) / (n_clean / self.totals[0] + prior)
        )

    def _deviance(self, *counts: int) -> float:
        rate = sum(counts) / sum(self.totals)
        by_class = zip(counts, self.totals)
        return 2 * sum(n * math.log(n / (rate * total)) for n, total in by_class if n)

    def _telling(self, term_counts: dict) -> dict[str, float]:
        return {
            term: log_odds
            for term, counts in term_counts.items()
            if (log_odds := self._log_odds(*counts)) >= _MIN_LOG_ODDS
            and self._deviance(*counts) >= _MIN_DEVIANCE
        }

    def _ordinary_odds(self) -> float:
        counts = [
            self.sightings[term]
            for term in self._telling(self.sightings)
            if term[-1] != "-"
        ]
        neutral_counts = np.subtract(self.totals, np.sum([(0, 0), *counts], axis=0))
        return min(self._log_odds(*neutral_counts), -_MIN_DRIFT)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches, "text", _BYTES_PER_SLICE):
        clean, toxic = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
            (toxic if label else clean).update(
                set(map(str.lower, WORD_PATTERN.findall(text.as_py())))
            )
        if words := list(clean.keys() | toxic.keys()):
            counts = (
                [counter.get(word, 0) for word in words] for counter in (clean, toxic)
            )
            yield pa.record_batch([words, *counts], ["term", "clean", "toxic"])


def learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Count words in ``examples`` (``text``, ``toxic``) and keep the most frequent candidate terms.

    A stem sums its words' counts, and is a candidate only if no word has over half its toxic count.
    """
    sums = {name: F.sum(name).alias(name) for name in ("clean", "toxic")}
    words = examples.mapInArrow(_count_words, "term string, clean long, toxic long")
    words, totals = stage_with_metrics(
        words.groupBy("term").agg(*sums.values()), **sums
    )
    n_clean = totals["clean"] or 1
    n_toxic = totals["toxic"] or 1
    stems = (
        words.withColumn("length", explode(lit(list(_STEM_LENGTHS))))
        .filter("length < length(term)")
        .groupBy(expr("left(term, length) || '-' AS term"))
        .agg(*sums.values(), F.max("toxic").alias("commonest"))
        .filter("2 * commonest <= toxic")
        .drop("commonest")
    )
    # Include terms that only become significant when one clean example is left out.
    threshold = math.exp(_MIN_LOG_ODDS) * n_toxic / n_clean * (col("clean") - 1)
    candidates = words.union(stems).filter(col("toxic") > greatest(threshold, lit(1)))
    top_terms = candidates.orderBy(desc("toxic"), "term").limit(max_terms).collect()
    return Lexicon(
        {term: (clean, toxic) for term, clean, toxic in top_terms}, (n_clean, n_toxic)
    )
