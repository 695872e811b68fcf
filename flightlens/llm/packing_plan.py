"""Plan a bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

Identical sequences are run-length encoded, so plan size and planning time scale with the sequence capacity rather
than with the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

N_GROUPS = 1000
SMALL_PIECE_FRACTION = 1 / 8

# Every simplex iteration yields a feasible packing, so stopping early only reduces packing efficiency.
MAX_PRICING_ROUNDS = 120
WASTE_TOLERANCE = 2e-4
_TOLERANCE = 1e-7


class Run(NamedTuple):
    """``count`` identical sequences, each with ``free`` unused tokens and (length, copies) pairs as ``contents``."""

    free: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, count: int, length: int, copies: int = 1) -> "Run":
        """Return a run of ``count`` of these sequences, each extended with ``copies`` pieces of ``length``."""
        return Run(
            self.free - length * copies, count, (*self.contents, (length, copies))
        )


def linear_groups(large_pieces: Mapping[int, int], n_groups: int) -> dict[int, Counter]:
    """Split pieces, longest first, into equal-sized groups and return their length counts keyed by maximum length."""
    group_size = math.ceil(sum(large_pieces.values()) / n_groups)
    groups, free_slots = defaultdict(Counter), 0
    for length, count in sorted(large_pieces.items(), reverse=True):
        while count:
            if not free_slots:
                group, free_slots = groups[length], group_size
            n_assigned = min(count, free_slots)
            group[length] += n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return dict(groups)


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration that contains it.

    ``sizes`` must be sorted ascending. Each output row holds indexes into ``sizes``, padded with ``len(sizes)``.
    """
    pad_index = len(sizes)
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, pad_index)
    for free in range(sizes[0], capacity + 1 - sizes[0]):
        n_feasible = np.searchsorted(sizes, free, "right")
        options = value[free - sizes[:n_feasible]] + prices[:n_feasible]
        if options[best := options.argmax()] > 0:
            value[free], choice[free] = options[best], best
    columns = [np.arange(pad_index)]
    free = capacity - sizes
    while (choice[free] < pad_index).any():
        columns.append(choice[free])
        free = free - np.append(sizes, 0)[choice[free]]
    return np.column_stack(columns)


def _pivot(inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Pivot the basis ``inverse`` in place on row ``leaving``. ``direction`` is ``inverse`` times the entering column."""
    pivot_row = inverse[leaving] / direction[leaving]
    nonzero_rows = np.flatnonzero(abs(direction) > 1e-12)
    inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    inverse[leaving] = pivot_row


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Build an initial basis of configurations and its inverse.

    Each configuration greedily takes the largest sizes with unmet demand, and is used until one such demand is met.

    The inverse is built by pivoting because OpenBLAS 0.3.30 can deadlock in ``np.linalg.inv`` after the process
    forks, which happens when a Spark session starts.
    """
    demand = demand.copy()
    pending = np.arange(len(sizes))
    basis = list(pending[:, None])
    inverse = np.eye(len(sizes))
    while len(pending):
        selected, free = [], capacity
        while n_feasible := np.searchsorted(sizes[pending], free, "right"):
            selected.append(pending[n_feasible - 1])
            free -= sizes[selected[-1]]
        indexes, copies = np.unique(selected, return_counts=True)
        bottleneck = (demand[indexes] / copies).argmin()
        exhausted = indexes[bottleneck]
        demand[indexes] -= copies * demand[exhausted] / copies[bottleneck]
        basis[exhausted], pending = np.array(selected), pending[pending != exhausted]
        _pivot(inverse, inverse[:, selected].sum(axis=1), exhausted)
    return basis, inverse


def optimal_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP by column generation and return (sizes, count) pairs, with counts rounded down."""
    sizes = np.array(sorted(demand))
    # Perturb the demands slightly, since equal demands cause ties in nearly every pivot.
    perturbed_demand = [demand[size] for size in sizes] * np.random.default_rng(
        0
    ).uniform(1, 1 + 1e-6, len(sizes))
    basis, inverse = _greedy_basis(sizes, perturbed_demand, capacity)
    counts, prices = np.maximum(inverse @ perturbed_demand, 0), np.append(
        inverse.sum(axis=0), 0
    )
    for _ in range(MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_problem(sizes, prices, capacity)
        waste = 1 - perturbed_demand @ sizes / (capacity * counts.sum())
        if (
            waste < WASTE_TOLERANCE
            or prices[candidates].sum(axis=1).max() < 1 + WASTE_TOLERANCE
        ):
            break
        for _ in sizes:
            values = prices[candidates].sum(axis=1)
            if values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[values.argmax()]
            entering = entering[entering < len(sizes)]
            direction = inverse[:, entering].sum(axis=1)
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                (counts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step = counts[leaving] / direction[leaving]
            _pivot(inverse, direction, leaving)
            counts = np.maximum(counts - step * direction, 0)
            prices[:-1] -= (values.max() - 1) * inverse[leaving]
            basis[leaving], counts[leaving] = entering, step
    return [
        (sizes[indexes].tolist(), math.floor(count + 1e-3))
        for indexes, count in zip(basis, counts)
    ]


def _fill_run_from_group(run: Run, group: Counter) -> Iterator[Run]:
    """Move one piece from ``group`` into each sequence of ``run`` until the group is empty, yielding the new runs."""
    n_remaining = run.count
    for length in group:
        if n_assigned := min(n_remaining, group[length]):
            group[length] -= n_assigned
            n_remaining -= n_assigned
            yield run.adding(n_assigned, length)
    if n_remaining:
        yield run._replace(count=n_remaining)


def best_fit(runs: list[Run], pieces: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack ``pieces`` into ``runs`` using best-fit decreasing, opening new sequences as needed."""
    runs = sorted(runs)
    for length, count in sorted(pieces.items(), reverse=True):
        while count:
            index = bisect_left(runs, length, key=lambda run: run.free)
            run = runs.pop(index) if index < len(runs) else Run(capacity, count)
            copies = min(run.free // length, count)
            n_filled = min(run.count, count // copies)
            insort(runs, run.adding(n_filled, length, copies))
            if run.contents and n_filled < run.count:
                insort(runs, run._replace(count=run.count - n_filled))
            count -= n_filled * copies
    return runs


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    n_groups: int = N_GROUPS,
    small_fraction: float = SMALL_PIECE_FRACTION,
) -> list[Run]:
    """Return runs of sequences that contain exactly the pieces in ``histogram``, a mapping of length to count.

    Lengths above ``small_fraction`` of the capacity are rounded up within ``n_groups`` groups, and the few resulting
    sizes are packed optimally. The rounded sizes are then replaced with actual pieces. Small pieces, and the few
    covered only by fractional configurations, are packed into the actual remaining capacity using best fit.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens.")
    large_pieces = {
        length: count
        for length, count in histogram.items()
        if small_fraction * capacity < length < capacity
    }
    groups = linear_groups(large_pieces, n_groups)
    runs = []
    demand = {size: group.total() for size, group in groups.items()}
    for sizes, count in optimal_configurations(demand, capacity) if demand else []:
        partial_runs = [Run(capacity, count)]
        for size in sizes:
            partial_runs = [
                part
                for run in partial_runs
                for part in _fill_run_from_group(run, groups[size])
            ]
        runs += [run for run in partial_runs if run.contents]
    remaining_pieces = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_pieces
        }
    )
    for group in groups.values():
        remaining_pieces.update(group)
    return best_fit(runs, remaining_pieces, capacity)
