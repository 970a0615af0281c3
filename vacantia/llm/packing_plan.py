"""Bin packing of a length histogram by linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large chunks, split them into groups of equal cardinality and round each length up to
   its group's maximum, leaving few distinct sizes.
2. Solve a linear program for how often to use each configuration of those sizes.
3. Replace the rounded sizes with the actual lengths.
4. Pack the small chunks, and any left over from rounding the LP solution, by best-fit decreasing.

Identical sequences are represented as a single run, so the cost depends on the capacity rather
than the number of chunks.
"""

import bisect
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_PIVOTS_PER_SIZE = 20
_EPSILON = 1e-9


class Run(NamedTuple):
    """``count`` sequences with identical (length, copies) contents and ``free`` capacity each."""

    count: int
    free: int
    contents: tuple[tuple[int, int], ...] = ()

    def take(self, count: int, length: int, copies: int) -> "Run":
        """Return ``count`` of these sequences, each extended by ``copies`` chunks of ``length``."""
        return Run(
            count, self.free - length * copies, (*self.contents, (length, copies))
        )


def _linear_groups(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded-up size to the [length, count] pairs of its members, longest first."""
    cardinality = -(-sum(counts.values()) // n_groups)
    groups: dict[int, deque[list[int]]] = defaultdict(deque)
    rounded_size = free_slots = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            groups[rounded_size].append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _best_configuration(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count per size that maximizes one sequence's total price (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidates = np.where(residuals >= 0, best_value[residuals] + dual_prices, 0)
        best_value[capacities] = np.maximum(candidates.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidates.argmax(axis=1), -1
        )
    configuration = np.zeros(len(sizes))
    remaining = capacity
    while last_item[remaining] >= 0:
        configuration[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return configuration


def optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation that meets ``demands`` with the fewest sequences.

    Returns the configurations (as columns) and their fractional usage counts. Uses the simplex
    method with column generation (Gilmore and Gomory, 1961). Every iteration is feasible, so
    reaching the pivot limit only costs some packing efficiency.
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.linalg.inv(basis)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        entering = _best_configuration(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _EPSILON:
            break
        direction = basis_inv @ entering
        rows = np.flatnonzero(direction > _EPSILON)
        leaving = rows[np.argmin(basis_inv[rows] @ demands / direction[rows])]
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        basis_inv[leaving], basis[:, leaving] = pivot_row, entering
    return basis.astype(int), np.linalg.solve(basis, demands)


def _assign_group_members(runs: list[Run], members: deque[list[int]]) -> Iterator[Run]:
    """Add one group member to each sequence, consuming ``members`` in place until it is empty."""
    for run in runs:
        remaining = run.count
        while remaining and members:
            length, count = members[0]
            n_assigned = min(remaining, count)
            yield run.take(n_assigned, length, 1)
            remaining -= n_assigned
            members[0][1] -= n_assigned
            if n_assigned == count:
                members.popleft()
        if remaining:
            yield run._replace(count=remaining)


def _best_fit(runs: list[Run], counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack each chunk, longest first, into the fullest sequence it fits (best-fit decreasing)."""
    runs = sorted(runs, key=lambda run: run.free)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            idx = bisect.bisect_left(runs, length, key=lambda run: run.free)
            run = runs.pop(idx) if idx < len(runs) else Run(remaining, capacity)
            copies = min(run.free // length, remaining)
            n_sequences = min(run.count, remaining // copies)
            remaining -= n_sequences * copies
            for split_run in (
                run.take(n_sequences, length, copies),
                run._replace(count=run.count - n_sequences),
            ):
                if split_run.count and split_run.contents:
                    bisect.insort_left(runs, split_run, key=lambda run: run.free)
    return runs


def plan_packing(
    counts: Mapping[int, int], capacity: int, large_threshold: float, n_groups: int
) -> list[Run]:
    """Build a packing plan for ``counts[length]`` chunks of each length from 1 to ``capacity``.

    Chunks longer than ``large_threshold * capacity`` are considered large and are split into
    ``n_groups`` groups. Chunks that fill an entire sequence are not grouped.
    """
    max_small_length = large_threshold * capacity
    large_counts = {
        length: n
        for length, n in counts.items()
        if max_small_length < length < capacity
    }
    remaining_counts = Counter(
        {length: n for length, n in counts.items() if length not in large_counts}
    )
    planned_runs: list[Run] = []
    if groups := _linear_groups(large_counts, n_groups):
        sizes = np.array(list(groups))
        demands = np.array(
            [sum(n for _, n in members) for members in groups.values()], float
        )
        configurations, usage_counts = optimal_configurations(sizes, demands, capacity)
        for configuration, usage_count in zip(configurations.T, usage_counts):
            runs = [Run(max(int(usage_count + _EPSILON), 0), capacity)]
            for size in np.repeat(sizes, configuration).tolist():
                runs = list(_assign_group_members(runs, groups[size]))
            planned_runs += [run for run in runs if run.contents]
        for length, n_unassigned in (
            member for members in groups.values() for member in members
        ):
            remaining_counts[length] += n_unassigned
    return _best_fit(planned_runs, remaining_counts, capacity)
