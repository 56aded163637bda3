"""Linear suffix sorting by grouping, for sequences of numbers.

Suffixes are first grouped by their longest Lyndon prefix. Groups are taken in descending order; each
suffix of a group points to its previous smaller suffix, whose Lyndon prefix is thereby known to
go on, so it moves to a new group right behind its old one. Once all groups stand, one ascending pass puts
every suffix in its place inside its group. Nothing is renamed and no reduced text is sorted again.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix the first place of its group in the suffix array, and its previous smaller suffix (or -1)."""
    n = len(symbols)
    first_order = np.argsort(symbols, kind="stable")
    ordered = symbols[first_order]
    fresh = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:n])
    sizes = np.diff(np.r_[fresh, n])
    group = np.empty(n, np.int64)
    group[first_order] = np.repeat(fresh, sizes)
    place = np.empty(n, np.int64)
    place[first_order] = np.arange(n)
    size = np.zeros(n, np.int64)
    size[fresh] = sizes
    order, group, place, size = first_order.tolist(), group.tolist(), place.tolist(), size.tolist()
    smaller = [-1] * n

    def split(suffixes) -> None:
        """Move these suffixes out of their groups, to new ones right behind those that stay."""
        left = {}
        for p in suffixes:
            old = group[p]
            size[old] -= 1
            last, at = old + size[old], place[p]
            other = order[last]
            order[at], place[other], order[last], place[p] = other, at, p, last
            left.setdefault(old, []).append(p)
        for old, moved in left.items():
            start = place[moved[-1]]
            size[start] = len(moved)
            for p in moved:
                group[p] = start

    end = n
    while end:
        start = group[order[end - 1]]
        if end - start == 1:
            p = order[start] - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[order[start]] = p
            if p >= 0 and size[group[p]] > 1:
                split((p,))
        else:
            pointed = {}
            for i in sorted(order[start:end]):
                p = i - 1
                while p >= 0 and group[p] >= start:
                    p = smaller[p]
                smaller[i] = p
                pointed[p] = pointed.get(p, 0) + 1
            pointed.pop(-1, None)
            # Suffixes that the group follows more often are larger, so they move first and end up last.
            levels = {}
            for p, times in pointed.items():
                levels.setdefault(times, []).append(p)
            for times in sorted(levels, reverse=True):
                split(levels[times])
        end = start
    return group, smaller


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` in ascending order; a suffix comes after its own prefixes."""
    group, smaller = lyndon_groups(symbols)
    n = len(symbols)
    order, free, placed = [-1] * n, list(range(n)), bytearray(n)

    def place_before(suffix: int) -> None:
        """Place the suffixes whose Lyndon prefix ends where ``suffix`` starts."""
        p = suffix - 1
        while p >= 0 and not placed[p]:
            at = free[group[p]]
            free[group[p]] = at + 1
            order[at] = p
            placed[p] = 1
            p = smaller[p]

    place_before(n)
    for k in range(n):
        place_before(order[k])
    return np.array(order, np.int64)
