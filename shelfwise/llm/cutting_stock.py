"""The cutting-stock problem by column generation.

Items of sizes 1 to ``capacity`` with given demands are put into as few bins as
possible.  The linear program over bin patterns starts from one pattern per
size.  Each round, knapsack dynamic programming on the dual prices finds the
pattern that lowers the objective most.  Whole parts of the solution are kept,
and the few items left are fitted bin by bin.  Work and memory depend on the
number of sizes, never on the number of items.
"""

from __future__ import annotations

import numpy as np

Pattern = dict[int, int]  # size -> number of items


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable item counts within the capacity."""
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if fits[room]:
            offers = value[room - sizes[:fits[room]]] + prices[:fits[room]]
            best = int(offers.argmax())
            if offers[best] > value[room] + 1e-12:
                value[room], chosen[room] = offers[best], best
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            counts[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return value[capacity], counts


def _linear_program(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float,
                    max_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Revised simplex over patterns: (patterns as columns, how often each)."""
    per_bin = capacity // sizes
    basis, inverse, amounts = np.diag(per_bin.astype(float)), np.diag(1 / per_bin), demand / per_bin
    # Prices in proportion to size are feasible in the dual; prices near the best
    # feasible ones found so far lead to far fewer columns than the basis's own.
    centre = sizes / capacity
    bound = float(centre @ demand)
    for _ in range(max_columns):
        own = inverse.sum(axis=0)
        if amounts.sum() <= bound * (1 + gap):
            break
        for nearness in (0.9, 0.5, 0.0):
            prices = nearness * centre + (1 - nearness) * own
            value, pattern = _best_pattern(prices, sizes, capacity)
            feasible = prices / max(value, 1.0)
            if feasible @ demand > bound:
                centre, bound = feasible, float(feasible @ demand)
            if own @ pattern > 1 + 1e-9:
                break
        else:
            break
        direction = inverse @ pattern
        leaving = np.where(direction > 1e-9, amounts / np.where(direction > 1e-9, direction, 1), np.inf)
        row = int(leaving.argmin())
        step = leaving[row]
        amounts = np.maximum(amounts - step * direction, 0)
        amounts[row] = step
        pivot = inverse[row] / direction[row]
        inverse -= np.outer(direction, pivot)
        inverse[row] = pivot
        basis[:, row] = pattern
    return basis, amounts


def _fullest_bin(left: dict[int, int], capacity: int) -> Pattern:
    """The largest item left and the items that fill the rest of its bin best."""
    largest = max(left)
    room = capacity - largest
    reached, last = 1, {0: 0}
    mask = (1 << room + 1) - 1
    for size in sorted(left, reverse=True):
        for _ in range(min(left[size] - (size == largest), room // size)):
            new = (reached << size) & mask & ~reached
            if not new:
                break
            reached |= new
            while new:
                total = (new & -new).bit_length() - 1
                last[total] = size
                new &= new - 1
        if reached >> room & 1:
            break
    filled = reached.bit_length() - 1
    pattern = {largest: 1}
    while filled:
        pattern[last[filled]] = pattern.get(last[filled], 0) + 1
        filled -= last[filled]
    return pattern


def cutting_stock(demand: dict[int, int], capacity: int, gap: float = 0.001,
                  max_columns: int = 3000) -> list[tuple[Pattern, int]]:
    """Patterns and how often to use each, together exactly the ``demand`` (size
    -> number of items).  Stops within ``gap`` of the best linear solution."""
    left = {size: n for size, n in demand.items() if n > 0}
    if not left:
        return []
    sizes = np.array(sorted(left))
    basis, amounts = _linear_program(sizes, np.array([left[s] for s in sizes], float), capacity, gap, max_columns)
    plan: list[tuple[Pattern, int]] = []
    for column in np.argsort(-amounts):
        pattern = {int(s): int(n) for s, n in zip(sizes, basis[:, column]) if n}
        times = min([int(amounts[column] + 1e-6), *(left.get(s, 0) // n for s, n in pattern.items())])
        if times > 0:
            plan.append((pattern, times))
            for size, n in pattern.items():
                left[size] -= n * times
    left = {size: n for size, n in left.items() if n}
    while left:
        pattern = _fullest_bin(left, capacity)
        times = min(left[s] // n for s, n in pattern.items())
        plan.append((pattern, times))
        for size, n in pattern.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
    return plan
