"""Solve the cutting-stock problem over a histogram of sizes by column generation (Gilmore and Gomory, 1961).

A *pattern* gives the number of items of each size in one bin. The cost depends only on the number of distinct sizes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The LP solver stops once it is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4

# Far more pivots than a histogram needs. Beyond this limit the solver is considered stalled and raises an error.
MAX_PIVOTS_PER_SIZE = 1000


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the pattern with the highest total price (unbounded knapsack), by dynamic programming over capacity.

    A packing of up to 1.5 times the largest solved capacity splits into a solved subproblem plus either another one or
    a single item. Each iteration therefore extends the solved range by half.
    """
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    best_split = np.zeros(capacity + 1, np.int64)
    priced_items = np.flatnonzero(prices > 0)
    best_value[sizes[priced_items]], best_item[sizes[priced_items]] = (
        prices[priced_items],
        priced_items,
    )
    max_solved = 1
    while max_solved < capacity:
        capacities = np.arange(
            max_solved + 1, min(max_solved + max(max_solved // 2, 1), capacity) + 1
        )
        totals = (
            best_value[: max_solved + 1]
            + sliding_window_view(best_value[1 : capacities[-1] + 1], max_solved + 1)[
                :, ::-1
            ]
        )
        best_split[capacities], best_value[capacities], max_solved = (
            totals.argmax(axis=1),
            totals.max(axis=1),
            capacities[-1],
        )
    pattern = np.zeros(len(sizes), np.int64)
    stack = [capacity]
    while stack:
        if split := best_split[sub_capacity := stack.pop()]:
            stack += [split, sub_capacity - split]
        elif best_item[sub_capacity] >= 0:
            pattern[best_item[sub_capacity]] += 1
    return pattern


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns, one per row, and their fractional bin counts that meet ``demand`` with the fewest bins.

    Uses the revised simplex method. The dual values price the sizes, and the best pattern enters the basis as long as
    its total price exceeds the cost of one bin.
    """
    patterns = np.diag(capacity // sizes)
    if not len(sizes):
        return patterns, np.zeros(0)
    # Perturb the demand to prevent cycling. The perturbation vanishes when the solution is rounded down.
    demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    lower_bound = sizes @ demand / capacity
    for pivot in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        # Recompute the basis inverse periodically, since incremental updates accumulate rounding errors.
        if pivot % len(sizes) == 0:
            basis_inverse = np.linalg.inv(patterns.T)
            bin_counts = basis_inverse @ demand
        prices = basis_inverse.sum(axis=0)
        entering = find_best_pattern(sizes, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (prices @ entering))
        if bin_counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            return patterns, bin_counts
        used_items = np.flatnonzero(entering)
        direction = basis_inverse[:, used_items] @ entering[used_items]
        leaving = np.divide(
            bin_counts,
            direction,
            out=np.full(len(bin_counts), np.inf),
            where=direction > 1e-7,
        ).argmin()
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        bin_counts -= step * direction
        basis_inverse -= np.outer(direction, pivot_row)
        patterns[leaving], bin_counts[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    raise ArithmeticError(f"the search for a plan near {lower_bound:.0f} bins is stuck")


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer bin counts that exactly meet the ``demand`` for each of the ascending ``sizes``.

    The LP solution is rounded down. The residual demand, less than one bin per pattern, is packed first-fit decreasing.
    """
    plan, remaining = [], demand.copy()

    def add_pattern(pattern: np.ndarray, max_bins: float) -> None:
        count = int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if count > 0:
            plan.append((pattern, count))
            remaining[:] -= count * pattern

    for pattern, bin_count in zip(
        *solve_lp_relaxation(sizes, demand, capacity), strict=True
    ):
        add_pattern(pattern, bin_count)
    while remaining.any():
        pattern, free_capacity = np.zeros_like(remaining), capacity
        for item in np.flatnonzero(remaining)[::-1]:
            pattern[item] = min(remaining[item], free_capacity // sizes[item])
            free_capacity -= pattern[item] * sizes[item]
        add_pattern(pattern, np.inf)
    return plan
