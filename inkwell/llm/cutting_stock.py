"""The cutting-stock problem by column generation: which mixes of lengths fill a sequence best.

A linear program over patterns (how many pieces of each length share a sequence) is solved by the
simplex method; its prices go into a knapsack dynamic program that proposes the next pattern,
until no pattern improves the plan.
"""

from __future__ import annotations

import numpy as np

# The plan ends within this share of the fewest possible sequences.
TOLERANCE = 1e-3


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits ``capacity``, by dynamic programming."""
    value = np.zeros(capacity + 1)
    chosen = np.zeros(capacity + 1, np.int64)
    offer = np.full(capacity + 1, -np.inf)
    offer[sizes] = prices
    offer[1] = max(offer[1], 0)  # a unit of room may stay empty
    falling = value[::-1]
    for room in range(1, capacity + 1):
        offers = falling[capacity + 1 - room:] + offer[1:room + 1]
        best = offers.argmax()
        value[room], chosen[room] = offers[best], best + 1
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    where = {int(size): k for k, size in enumerate(sizes) if prices[k] > 0}
    while room > 0:
        size = int(chosen[room])
        if size in where:
            pattern[where[size]] += 1
        room -= size
    return float(value[capacity]), pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one row each) and how often to use each, as fractions, to meet ``demand`` exactly."""
    patterns = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(patterns))
    use = inverse @ demand
    for _ in range(20 * len(sizes)):
        value, new = best_pattern(sizes, inverse.sum(0), capacity)
        if value <= 1 + TOLERANCE:
            break
        change = inverse @ new
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        use = np.maximum(use - ratio[leaving] * change, 0)
        use[leaving] = ratio[leaving]
        patterns[leaving] = new
        inverse[leaving] /= change[leaving]
        others = np.arange(len(sizes)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
    return patterns, use


def plan_sequences(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(times, {size: pieces})`` patterns that place every demanded piece exactly once.

    The linear program's counts are rounded down; the few pieces left over, less than one pattern's
    worth for each size, are placed first-fit from the largest on.
    """
    if not sizes:
        return []
    unit = int(np.gcd.reduce([*sizes, capacity]))
    sizes, left, capacity = np.array(sizes) // unit, np.array(demand), capacity // unit
    order = np.argsort(sizes)
    sizes, left = sizes[order], left[order]
    plan = []
    for pattern, use in zip(*solve_patterns(sizes, left.astype(float), capacity)):
        used = pattern > 0
        times = min(int(use + 1e-6), int((left[used] // pattern[used]).min()))
        if times:
            left = left - times * pattern
            plan.append((times, {int(s) * unit: int(n) for s, n in zip(sizes[used], pattern[used])}))
    bins: list[list] = []
    for k in range(len(sizes) - 1, -1, -1):
        for _ in range(int(left[k])):
            size = int(sizes[k])
            target = next((b for b in bins if b[0] >= size), None)
            if target is None:
                bins.append(target := [capacity, {}])
            target[0] -= size
            target[1][size] = target[1].get(size, 0) + 1
    return plan + [(1, {size * unit: n for size, n in b[1].items()}) for b in bins]
