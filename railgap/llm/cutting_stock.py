"""Solve sequence packing as a cutting-stock problem by column generation (Gilmore and Gomory, 1961).

A *pattern* specifies the number of pieces of each length in one sequence. The linear program minimizes
the number of sequences needed to cover the length histogram. Its size depends only on the capacity:
the basis takes ``8 * capacity ** 2`` bytes, regardless of the number of documents.
"""

from collections.abc import Iterator

import numpy as np

MAX_ROUNDS = 120
COLUMNS_PER_ROUND = 96
# Stop when the gap to the lower bound is within this fraction, or amounts to less than one sequence.
OPTIMALITY_GAP = 1e-4
TOLERANCE = 1e-7


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, max_rounds: int = MAX_ROUNDS
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (as rows) and fractional counts that meet ``demand``.

    ``lengths`` must be ascending. Uses the revised simplex method: the duals give the current cost of
    each length, and a knapsack pricing subproblem finds patterns with negative reduced cost.
    """
    # Perturb the demand to keep the simplex method from stalling on degenerate pivots.
    demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(demand))
    patterns, counts = _build_greedy_basis(lengths, demand, capacity)
    basis_inv = np.linalg.inv(patterns.T)
    lower_bound = lengths @ demand / capacity
    for _ in range(max_rounds):
        duals = basis_inv.sum(axis=0)
        candidates = _find_best_patterns(lengths, duals, capacity)
        lower_bound = max(lower_bound, duals @ demand / max(1, candidates[0] @ duals))
        if counts.sum() - lower_bound < max(0.5, OPTIMALITY_GAP * lower_bound):
            break
        for pattern in candidates:
            if (gain := pattern @ duals - 1) > TOLERANCE:
                nonzero = np.flatnonzero(pattern)
                direction = basis_inv[:, nonzero] @ pattern[nonzero]
                eligible_rows = np.flatnonzero(direction > TOLERANCE)
                leaving = eligible_rows[
                    np.argmin(counts[eligible_rows] / direction[eligible_rows])
                ]
                step = counts[leaving] / direction[leaving]
                pivot_row = basis_inv[leaving] / direction[leaving]
                affected_rows = np.flatnonzero(np.abs(direction) > TOLERANCE**2)
                basis_inv[affected_rows] -= np.outer(
                    direction[affected_rows], pivot_row
                )
                counts = np.maximum(counts - step * direction, 0)
                patterns[leaving], counts[leaving], basis_inv[leaving] = (
                    pattern,
                    step,
                    pivot_row,
                )
                duals -= gain * pivot_row
    return patterns, counts


def solve_integer_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield patterns with integer counts that meet ``demand`` exactly.

    The LP relaxation's counts are rounded down. The residual demand, at most one sequence per pattern,
    is packed using first-fit decreasing.
    """
    if not len(lengths):
        return
    remaining = demand.copy()

    def apply_pattern(
        pattern: np.ndarray, max_count: float
    ) -> Iterator[tuple[np.ndarray, int]]:
        nonzero = pattern > 0
        if count := int(min(max_count, (remaining[nonzero] // pattern[nonzero]).min())):
            remaining[nonzero] -= count * pattern[nonzero].astype(np.int64)
            yield pattern, count

    for pattern, fractional_count in zip(*solve_relaxation(lengths, demand, capacity)):
        yield from apply_pattern(pattern, fractional_count + 1e-3)
    while remaining.any():
        yield from apply_pattern(_first_fit(lengths, remaining, capacity), np.inf)


def _first_fit(lengths: np.ndarray, available: np.ndarray, capacity: int) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int32)
    candidates = np.flatnonzero(available)
    while len(candidates := candidates[lengths[candidates] <= capacity]):
        longest = candidates[-1]
        candidates = candidates[:-1]
        pattern[longest] = min(available[longest], capacity // lengths[longest])
        capacity -= pattern[longest] * lengths[longest]
    return pattern


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the initial basis. Each pattern exhausts one length's demand, ensuring linear independence."""
    remaining = demand.copy()
    available = np.full(len(lengths), capacity)
    patterns = []
    counts = []
    for _ in lengths:
        patterns.append(_first_fit(lengths, available, capacity))
        nonzero = np.flatnonzero(patterns[-1])
        ratios = remaining[nonzero] / patterns[-1][nonzero]
        counts.append(max(ratios.min(), 0))
        remaining -= counts[-1] * patterns[-1]
        available[nonzero[ratios.argmin()]] = 0
    return np.array(patterns), np.array(counts)


def _find_best_patterns(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack pricing problem. Return the top patterns, one per first piece, best first."""
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for remaining, num_feasible in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right")
    ):
        if num_feasible:
            values = (
                duals[:num_feasible] + best_value[remaining - lengths[:num_feasible]]
            )
            best_piece = values.argmax()
            if values[best_piece] > 0:
                best_value[remaining], last_piece[remaining] = (
                    values[best_piece],
                    best_piece,
                )
    first_pieces = np.argsort(-(duals + best_value[capacity - lengths]), kind="stable")[
        :COLUMNS_PER_ROUND
    ]
    patterns = np.zeros((len(first_pieces), len(lengths)), np.int32)
    for pattern, piece in zip(patterns, first_pieces):
        remaining = capacity
        while piece >= 0:
            pattern[piece] += 1
            remaining -= lengths[piece]
            piece = last_piece[remaining]
    return patterns
