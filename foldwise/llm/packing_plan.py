"""Build a bin-packing plan from a histogram of piece lengths, using linear grouping.

Based on Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved within 1 + epsilon in Linear Time" (1981):

1. Sort large pieces into groups of equal cardinality, and round each length up to the maximum of its group.
2. Solve a linear program over the few resulting sizes to find how often to use each feasible configuration.
3. Substitute the actual lengths for the rounded sizes.
4. Use best fit for small pieces and for the few large ones left after rounding the LP solution down.

Sequences with the same layout are handled as one run, so running time and plan size depend on the capacity
rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

N_GROUPS = 200

# Large-piece thresholds as fractions of capacity. A configuration holds at most three pieces, so 1/4 is the minimum.
_LARGE_PIECE_FRACTIONS = (1 / 3, 9 / 20, 1 / 4)
_TOLERANCE = 1e-7
_PIVOTS_PER_SIZE = 20


class Slot(NamedTuple):
    """Assignment of `n_pieces` equal-length pieces, from `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Run(NamedTuple):
    """A range of `size` consecutive sequences with the same `free` space."""

    free: int
    first: int
    size: int

    def split(self, size: int) -> tuple["_Run", "_Run"]:
        return _Run(self.free, self.first, size), _Run(
            self.free, self.first + size, self.size - size
        )


def plan_slots(
    counts: Mapping[int, int], capacity: int, n_groups: int = N_GROUPS
) -> list[Slot]:
    """Allocate slots for the `counts[length]` pieces of each length from 1 to `capacity`.

    Rounding wastes some space on every large piece, while best fit wastes some on all but the tiniest small pieces.
    Several large-piece thresholds are therefore tried, and the plan with the fewest sequences is returned.
    """
    lower_bound = -(-sum(length * n for length, n in counts.items()) // capacity)
    plans = []
    for fraction in _LARGE_PIECE_FRACTIONS:
        plans.append(
            _plan_with_threshold(counts, capacity, n_groups, fraction * capacity)
        )
        if plans[-1].n_sequences == lower_bound:
            break
    return min(plans, key=lambda plan: plan.n_sequences).slots


def _plan_with_threshold(
    counts: Mapping[int, int], capacity: int, n_groups: int, large_threshold: float
) -> "_Plan":
    plan = _Plan(capacity)
    groups = build_linear_groups(
        {
            length: n
            for length, n in counts.items()
            if large_threshold < length < capacity
        },
        n_groups,
    )
    demands = {size: sum(n for _, n in members) for size, members in groups.items()}
    for sizes, n_sequences in solve_configuration_lp(demands, capacity):
        plan.substitute([groups[size] for size in sizes], n_sequences)
    for length in sorted(counts, reverse=True):
        plan.best_fit(length, counts[length] - plan.placed[length])
    return plan


def build_linear_groups(counts: Mapping[int, int], n_groups: int) -> dict[int, deque]:
    """Map each rounded size to its `(length, count)` members, longest first. Groups sharing a rounded size are merged."""
    cardinality = -(-sum(counts.values()) // n_groups)
    groups, size, group_space = defaultdict(Counter), 0, 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not group_space:
                size, group_space = length, cardinality
            n_assigned = min(remaining, group_space)
            groups[size][length] += n_assigned
            remaining = remaining - n_assigned
            group_space = group_space - n_assigned
    return {size: deque(members.items()) for size, members in groups.items()}


def solve_configuration_lp(
    demands: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the LP relaxation and return configurations of up to three sizes with their usage counts, rounded down.

    Uses the simplex method with column generation from the dual prices. It starts with one piece per sequence
    and stays feasible, so reaching the pivot limit may waste space but never drops a piece.
    """
    if not demands:
        return []
    sizes = np.array([0, *sorted(demands)])
    free_space = capacity - sizes[:, None] - sizes
    first, second = np.nonzero(np.tril(free_space >= 0))
    longest_third = np.searchsorted(sizes, free_space[first, second], "right") - 1
    basis = [[i] for i in range(1, len(sizes))]
    inverse = np.eye(len(demands))
    # Perturb the demands so that equal group cardinalities do not cause degenerate pivots.
    solution = np.array([demands[size] for size in sizes[1:]]) + np.random.default_rng(
        0
    ).uniform(0, 1e-3, len(demands))
    for _ in range(_PIVOTS_PER_SIZE * len(demands)):
        duals = np.append(0, inverse.sum(axis=0))
        config_values = (
            duals[first] + duals[second] + np.maximum.accumulate(duals)[longest_third]
        )
        best = config_values.argmax()
        if config_values[best] <= 1 + _TOLERANCE:
            break
        entering = [
            first[best],
            second[best],
            duals[: longest_third[best] + 1].argmax(),
        ]
        direction = inverse @ np.bincount(entering, minlength=len(sizes))[1:]
        leaving = np.where(
            direction > _TOLERANCE, solution / np.maximum(direction, _TOLERANCE), np.inf
        ).argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        solution -= step * direction
        basis[leaving], inverse[leaving], solution[leaving] = entering, pivot_row, step
    return [
        ([int(sizes[i]) for i in size_indices if i], int(n))
        for size_indices, n in zip(basis, solution)
        if n >= 1
    ]


class _Plan:
    def __init__(self, capacity: int):
        self.slots: list[Slot] = []
        self.placed: Counter[int] = Counter()
        self._capacity, self.n_sequences = capacity, 0
        self._by_free_space: list[_Run] = []

    def substitute(self, groups: list[deque], n_sequences: int) -> None:
        """Open `n_sequences` sequences and assign each one actual piece per group, until that group is exhausted."""
        runs = [self._open(n_sequences)]
        for members in groups:
            updated_runs = []
            for rest in sorted(runs, reverse=True):
                while rest.size and members:
                    length, remaining = members.popleft()
                    head, rest = rest.split(min(remaining, rest.size))
                    updated_runs.append(self._put(head, length, 1))
                    if remaining > head.size:
                        members.appendleft((length, remaining - head.size))
                updated_runs.append(rest)
            runs = updated_runs
        self._keep(*runs)

    def best_fit(self, length: int, remaining: int) -> None:
        """Assign each piece to the fullest sequence with enough free space, opening a new one if none fits."""
        while remaining:
            best_index = bisect_left(self._by_free_space, (length,))
            if best_index < len(self._by_free_space):
                run = self._by_free_space.pop(best_index)
            else:
                run = self._open(max(1, remaining // (self._capacity // length)))
            per_sequence = min(run.free // length, remaining)
            head, rest = run.split(min(run.size, remaining // per_sequence))
            self._keep(self._put(head, length, per_sequence), rest)
            remaining -= head.size * per_sequence

    def _open(self, size: int) -> _Run:
        self.n_sequences += size
        return _Run(self._capacity, self.n_sequences - size, size)

    def _put(self, run: _Run, length: int, per_sequence: int) -> _Run:
        n_pieces = run.size * per_sequence
        offset = self._capacity - run.free
        self.slots.append(
            Slot(length, self.placed[length], n_pieces, run.first, per_sequence, offset)
        )
        self.placed[length] += n_pieces
        return _Run(run.free - per_sequence * length, run.first, run.size)

    def _keep(self, *runs: _Run) -> None:
        for run in runs:
            if run.size and run.free:
                insort(self._by_free_space, run)
