"""Word shingles and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes and a Hamming distance of at most k. Within a size band, the
shingle hash space is partitioned into groups, and each group into ``parts``. Each way of excluding
``omitted`` parts of a group yields one signature: a hash of the set's elements in the other parts.
Two sets with j differences in a group still share ``omitted + 1 - j`` of its signatures, so with
more than ``k / (omitted + 1)`` groups they are guaranteed to share at least one.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's ``width``-word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with at least one
    but fewer than ``width`` words yields a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes = _mix(hashes + word_hashes[offset : offset + n_shingles])
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


class BandSignatures(NamedTuple):
    """A set's signatures in one size band, where any similar set shares more than ``spare``."""

    band: int
    spare: int
    signatures: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for ``width``-word shingle sets with a Jaccard threshold of ``percent``."""

    width: int = 5
    percent: int = 80
    parts: int = 3
    omitted: int = 1

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not 0 < self.percent <= 100
            or not 0 <= self.omitted < self.parts
        ):
            raise ValueError(
                "Need width >= 1, 0 < percent <= 100 and 0 <= omitted < parts"
            )

    def similar(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def sign(self, elements: np.ndarray) -> Iterator[BandSignatures]:
        """Yield the signatures of a sorted, non-empty set for each relevant size band.

        Covers the set's own band and the band of the smallest sets that could match it.
        """
        size = len(elements)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(elements)])
        min_band, max_band = np.searchsorted(
            self._band_tops, [-(-size * self.percent // 100), size]
        )
        for band in range(min_band, max_band + 1):
            max_size = int(self._band_tops[band])
            n_groups = self._groups(max_size)
            n_parts = n_groups * self.parts
            starts = np.arange(n_parts, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // n_parts
            )
            digests = np.diff(
                prefix_sums[elements.searchsorted(starts)], append=prefix_sums[-1:]
            )
            subset_sums = (
                digests.reshape(n_groups, self.parts) @ self._subsets
            ).ravel()
            salts = _mix(
                np.arange(band << 40, (band << 40) + len(subset_sums), dtype=np.uint64)
            )
            spare = (
                (self.omitted + 1) * n_groups - self._distance(min(size, max_size)) - 1
            )
            yield BandSignatures(band, spare, _mix(subset_sums + salts).view(np.int64))

    def _distance(self, size: int) -> int:
        """Return the maximum Hamming distance between a set of this size and a similar set."""
        return size * (100 - self.percent) // self.percent

    def _groups(self, max_size: int) -> int:
        """Return the group count, with slack so a set can drop its least selective signatures."""
        distance = self._distance(max_size)
        slack = min(distance // 10 + 10, max_size // 4)
        return math.ceil((distance + 1 + slack) / (self.omitted + 1))

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """Maximum set size per band, spaced so that half of all sets need only their own band."""
        growth = max((100 / self.percent) ** 2, 1.2)
        upper_bounds = [1]
        while upper_bounds[-1] < 2**32:
            upper_bounds.append(math.ceil(upper_bounds[-1] * growth))
        return np.array(upper_bounds)

    @cached_property
    def _subsets(self) -> np.ndarray:
        """Indicator matrix mapping a group's parts (rows) to its signatures (columns)."""
        omissions = list(itertools.combinations(range(self.parts), self.omitted))
        mask = [
            [part not in excluded for excluded in omissions]
            for part in range(self.parts)
        ]
        return np.array(mask, np.uint64)
