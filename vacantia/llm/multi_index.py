"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over one shard of vectors.

Each vector is encoded as the sign bits of its rotated components. The code is split into
substrings, each indexed in its own hash table. Two codes within Hamming distance r differ by at
most ``r // SUBSTRINGS`` bits in at least one substring, so probing each table up to that distance
retrieves every code within radius r.
"""

import math

import numpy as np

from vacantia.llm.arrays import offsets

SUBSTRINGS = 16
SUBSTRING_BITS = 12
BITS = SUBSTRINGS * SUBSTRING_BITS

_BUCKETS = 2**SUBSTRING_BITS


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def learn_rotation(sample: np.ndarray, n_iterations: int = 15) -> np.ndarray:
    """Learn a rotation matrix using iterative quantization (Gong and Lazebnik, 2011).

    Updates are weakly regularized towards the random initial rotation, which determines the
    directions that the sample does not span.
    """
    scaled = sample / np.abs(sample).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    initial_rotation = _nearest_rotation(
        np.random.default_rng(0).normal(size=(sample.shape[1], BITS))
    )
    rotation = initial_rotation
    for _ in range(n_iterations):
        rotation = _nearest_rotation(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + BITS * initial_rotation
        )
    return rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Encode vectors as binary codes, packed into one integer per substring."""
    bits = (vectors @ rotation > 0).reshape(len(vectors), SUBSTRINGS, SUBSTRING_BITS)
    return (bits @ (1 << np.arange(SUBSTRING_BITS))).astype(np.int16)


class MultiIndex:
    """An index of binary codes with one hash table per substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self._words = np.ascontiguousarray(codes).view(np.uint64).T.copy()
        buckets = (codes + np.arange(SUBSTRINGS) * _BUCKETS).ravel()
        self._rows = np.argsort(buckets) // SUBSTRINGS
        self._sizes = np.bincount(buckets, minlength=SUBSTRINGS * _BUCKETS)
        self._starts = offsets(self._sizes)
        # Each radius increment allows one additional bit flip in one table.
        tables, flip_masks = np.divmod(np.arange(SUBSTRINGS * _BUCKETS), _BUCKETS)
        radii = np.bitwise_count(flip_masks).astype(int) * SUBSTRINGS + tables
        order = np.argsort(radii, kind="stable")
        self._tables = tables[order]
        self._flips = flip_masks[order]
        self._first_probe = offsets(np.bincount(radii))

    def probe(self, code: np.ndarray, prev_radius: int, radius: int) -> np.ndarray:
        """Return row indices in the buckets added by expanding ``prev_radius`` to ``radius``.

        The result may contain duplicates.
        """
        probes = slice(
            self._first_probe[prev_radius + 1], self._first_probe[radius + 1]
        )
        query_buckets = code + np.arange(SUBSTRINGS) * _BUCKETS
        buckets = query_buckets[self._tables[probes]] ^ self._flips[probes]
        sizes = self._sizes[buckets]
        bounds = offsets(sizes)
        shifts = np.repeat(self._starts[buckets] - bounds[:-1], sizes)
        return self._rows[shifts + np.arange(bounds[-1])]

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from ``code`` to the code of each given row."""
        word_pairs = zip(self._words, np.ascontiguousarray(code).view(np.uint64))
        return sum(np.bitwise_count(column[rows] ^ word) for column, word in word_pairs)


class Shard:
    """A searchable partition of vectors, with their ids and an index of their binary codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray) -> None:
        self._ids = ids
        self._vectors = vectors
        self._index = MultiIndex(codes)
        norms = np.linalg.norm(vectors, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()

    def _radius_to_beat(self, score: float, query_norm: float, margin: float) -> int:
        """Estimate the Hamming radius needed to find vectors with inner product above ``score``.

        The score bounds the angle to the query, and each bit differs with probability angle / pi.
        """
        with np.errstate(all="ignore"):
            cosine = (
                score / query_norm / (self._longest if score > 0 else self._shortest)
            )
        if not math.isfinite(cosine):
            return BITS
        flip_prob = math.acos(min(max(cosine, -1), 1)) / math.pi
        stddev = math.sqrt(BITS * flip_prob * (1 - flip_prob) + 1)
        return math.ceil(min(BITS * flip_prob + margin * stddev, BITS))

    def search(
        self, query_id: int, query: np.ndarray, code: np.ndarray, k: int, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the approximate top ``k``, excluding ``query_id``.

        The radius expands to ``margin`` standard deviations beyond the expected Hamming distance
        of a vector that outscores the current k-th result. Every vector within the radius is
        scored exactly.
        """
        seen = self._ids == query_id
        query_norm = np.linalg.norm(query)
        candidates = distances = top_rows = np.empty(0, int)
        scores = np.empty(0)
        prev_radius, target_radius = -1, BITS
        while prev_radius < target_radius:
            radius = min(prev_radius + SUBSTRINGS, target_radius)
            seen_before = seen.copy()
            seen[self._index.probe(code, prev_radius, radius)] = True
            new_rows = np.flatnonzero(seen ^ seen_before)
            candidates = np.concatenate([candidates, new_rows])
            distances = np.concatenate(
                [distances, self._index.distances(code, new_rows)]
            )
            rows_to_score = candidates[
                (distances > prev_radius) & (distances <= radius)
            ]

            top_rows = np.concatenate([top_rows, rows_to_score])
            scores = np.concatenate(
                [scores, (self._vectors[rows_to_score] * query).sum(axis=1)]
            )
            order = np.lexsort((self._ids[top_rows], -scores))[:k]
            top_rows = top_rows[order]
            scores = scores[order]
            prev_radius = radius
            if len(top_rows) == k:
                target_radius = self._radius_to_beat(scores[-1], query_norm, margin)
        return self._ids[top_rows], scores
