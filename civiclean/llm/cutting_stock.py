"""Column generation solver for the cutting-stock problem on a histogram of lengths.

See Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). A pattern gives the number
of pieces of each length in one sequence. Runtime depends on the capacity and the number of lengths, not on the counts.
"""

from __future__ import annotations

import numpy as np

# The linear program is solved until it is provably within this relative gap of its optimum.
OPTIMALITY_GAP = 2e-3
_EPSILON = 1e-7


def bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a histogram of ascending lengths to ``max_buckets``, rounding up the lengths that add least padding."""
    counts = counts.copy()
    while len(lengths) > max_buckets:
        merge_idx = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_idx + 1] += counts[merge_idx]
        lengths = np.delete(lengths, merge_idx)
        counts = np.delete(counts, merge_idx)
    return lengths, counts


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, solving an unbounded knapsack by dynamic programming."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for piece, (length, price) in enumerate(zip(lengths.tolist(), prices.tolist())):
        if price <= best_value[length]:
            continue
        # Binary splitting: trying 1, 2, 4, ... pieces in turn covers every possible count.
        while length <= capacity:
            new_value = best_value[:-length] + price
            improved = np.flatnonzero(new_value > best_value[length:])
            best_value[improved + length], last_added[improved + length] = (
                new_value[improved],
                piece,
            )
            length, price = 2 * length, 2 * price

    patterns = np.eye(len(lengths))
    remaining_capacity = capacity - lengths
    while len(unfinished := np.flatnonzero(last_added[remaining_capacity] >= 0)):
        pieces = last_added[remaining_capacity[unfinished]]
        patterns[unfinished, pieces] += 1
        remaining_capacity[unfinished] -= lengths[pieces]
    return patterns


def _build_greedy_pattern(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(counts)
    for piece in np.flatnonzero(counts)[::-1]:
        pattern[piece] = min(counts[piece], capacity // lengths[piece])
        capacity -= pattern[piece] * lengths[piece]
    return pattern


class _Basis:
    """A simplex basis: a square matrix of patterns, one per row, with usage counts that meet the demand exactly."""

    def __init__(self, demand: np.ndarray):
        self.patterns = np.eye(len(demand))
        self.inverse = np.eye(len(demand))
        self.uses = demand.copy()

    def prices(self) -> np.ndarray:
        """Return the dual prices, at which each basic pattern's value equals its cost of one sequence."""
        return self.inverse.sum(axis=0)

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis and return the row index of the leaving pattern."""
        direction = self.inverse @ pattern
        eligible_rows = np.flatnonzero(direction > _EPSILON)
        leaving = eligible_rows[
            np.argmin(self.uses[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = self.inverse[leaving] / direction[leaving]
        step_size = self.uses[leaving] / direction[leaving]
        self.inverse -= np.outer(direction, pivot_row)
        self.uses = np.maximum(self.uses - step_size * direction, 0)
        self.patterns[leaving], self.inverse[leaving], self.uses[leaving] = (
            pattern,
            pivot_row,
            step_size,
        )
        return leaving

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot in the candidate patterns whose value exceeds their cost, steepest edge first."""
        # One Newton step removes the rounding error that earlier pivots have left in the inverse.
        self.inverse = 2 * self.inverse - self.inverse @ self.patterns.T @ self.inverse
        edge_norms = np.linalg.norm(candidates @ self.inverse.T, axis=1)
        while (
            gains := candidates @ self.prices() - (1 + OPTIMALITY_GAP / 2)
        ).max() > 0:
            self.enter(candidates[np.argmax(gains / edge_norms)])


def solve_relaxation(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns, one per row, and fractional usage counts that cover ``counts`` with the fewest sequences.

    Runs the revised simplex method from greedy patterns. The dual prices feed the knapsack subproblem, and any pattern
    with a negative reduced cost enters the basis. The same prices give the lower bound for the stopping criterion.
    """
    # Perturb the demand to avoid ties in the ratio test, which could make the simplex method cycle.
    demand = counts + np.random.default_rng(0).uniform(1e-6, 1e-5, len(counts))
    basis = _Basis(demand)
    unassigned = np.full(len(counts), capacity)
    while unassigned.any():
        unassigned[
            basis.enter(_build_greedy_pattern(lengths, unassigned, capacity))
        ] = 0

    # These prices are dual feasible (no pattern's value exceeds 1), so pricing the demand gives a lower bound.
    feasible_prices = lengths / capacity
    while basis.uses.sum() > demand @ feasible_prices * (1 + OPTIMALITY_GAP):
        # Dual prices oscillate between bases. Smoothing them toward the bound yields patterns that stay useful longer.
        for weight in (0.1, 0.5, 1.0):
            prices = feasible_prices + weight * (basis.prices() - feasible_prices)
            candidates = find_best_patterns(lengths, prices, capacity)
            feasible_prices = max(
                feasible_prices, prices / (candidates @ prices).max(), key=demand.dot
            )
            if (candidates @ basis.prices()).max() > 1 + OPTIMALITY_GAP / 2:
                basis.improve(candidates)
                break
    return basis.patterns.astype(np.int64), basis.uses


def build_cutting_plan(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, repeat count) pairs with exactly one slot per piece. ``lengths`` must be ascending.

    Fractional usage counts are rounded down, then up while enough pieces remain, largest fraction first. The remainder,
    less than one sequence per length, is packed greedily, longest first.
    """
    if not len(lengths):
        return []
    plan, remaining = [], counts.copy()

    def add_to_plan(pattern: np.ndarray, max_repeats: float) -> None:
        in_pattern = pattern > 0
        if repeats := int(
            min(max_repeats, (remaining[in_pattern] // pattern[in_pattern]).min())
        ):
            plan.append((pattern, repeats))
            remaining[:] -= repeats * pattern

    patterns, usage_counts = solve_relaxation(lengths, counts, capacity)
    for pattern, usage_count in zip(patterns, usage_counts):
        add_to_plan(pattern, usage_count)
    for pattern in patterns[np.argsort(-(usage_counts % 1))]:
        add_to_plan(pattern, 1)
    while remaining.any():
        add_to_plan(_build_greedy_pattern(lengths, remaining, capacity), np.inf)
    return plan
