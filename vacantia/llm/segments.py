"""Find the maximal-scoring segments of a sequence and estimate their significance."""

import math
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The half-open range [``start``, ``end``), with the cumulative score before and after it."""

    start: int
    end: int
    before: float
    after: float

    @property
    def score(self) -> float:
        """The sum of the segment's scores."""
        return self.after - self.before


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments left to right, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring segments on either
    side of it. Ties go to the shorter segment.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positions = np.flatnonzero(scores > 0)
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one that starts at a lower prefix sum.
    predecessors: list[int] = []
    start_sums = prefix_sums[positions].tolist()
    end_sums = prefix_sums[positions + 1].tolist()
    for pos, before, after in zip(positions.tolist(), start_sums, end_sums):
        candidate = Segment(pos, pos + 1, before, after)
        prev_idx = len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].before >= candidate.before:
                prev_idx = predecessors[prev_idx]
            if prev_idx < 0 or segments[prev_idx].after >= candidate.after:
                break
            candidate = segments[prev_idx]._replace(
                end=candidate.end, after=candidate.after
            )
            merged_idx = prev_idx
            prev_idx = predecessors[prev_idx]
            del segments[merged_idx:], predecessors[merged_idx:]
        segments.append(candidate)
        predecessors.append(prev_idx)
    return segments


class Chance(NamedTuple):
    """A null model: n scores yield on average ``rate * n * exp(-decay * s)`` segments scoring >= s.

    The maximum segment score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, n_scores: int, n_segments: int, total_score: float) -> "Chance":
        """Fit to background sequences by maximum likelihood, with one pseudo-segment of score 1."""
        return cls(
            (n_segments + 1) / (n_scores + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, score: float, n_scores: int) -> float:
        """Return the negative log of the expected number of segments reaching ``score``."""
        return self.decay * score - math.log(self.rate * n_scores)

    def p_value(self, score: float, n_scores: int) -> float:
        """Return the probability that any segment reaches ``score`` under the null model."""
        return -math.expm1(-math.exp(-self.surprise(score, n_scores)))
