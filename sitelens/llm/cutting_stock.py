"""Cutting-stock plans by column generation.

Items of integer sizes are to be put into as few bins of one capacity as
possible. The linear program runs over patterns (how many items of each size
share a bin); a knapsack dynamic program finds the pattern that would improve
it most, until none does. Its size depends on the number of distinct sizes
only, never on the number of items.
"""

from __future__ import annotations

import numpy as np


def best_pattern(sizes: np.ndarray, values: np.ndarray,
                 capacity: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of sizes that fits: its value and the counts."""
    best = np.zeros(capacity + 1)
    pick = np.full(capacity + 1, -1)
    fit = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fit[room]:
            gain = values[:fit[room]] + best[room - sizes[:fit[room]]]
            at = gain.argmax()
            if gain[at] > best[room] + 1e-12:
                best[room], pick[room] = gain[at], at
    counts = np.zeros(len(sizes))
    room = capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            counts[pick[room]] += 1
            room -= sizes[pick[room]]
    return best[capacity], counts


def plan(sizes: np.ndarray, demand: np.ndarray, capacity: int,
         gap: float = 5e-4, max_steps: int = 20_000) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{size: items}`` and how many bins use each; all demand is met.

    ``sizes`` are ascending and positive. The program stops once no plan can
    be better by more than ``gap`` of its bins. Bins are rounded down; what
    that leaves over, a few items per pattern at most, is packed best fit
    first by falling size.
    """
    if not len(sizes):
        return []
    sizes = np.asarray(sizes)
    need = np.asarray(demand, float)
    per_bin = capacity // sizes
    patterns = np.diag(per_bin.astype(float))
    inverse = np.diag(1.0 / per_bin)
    bins = need / per_bin
    for _ in range(max_steps):
        value, column = best_pattern(sizes, inverse.sum(0), capacity)
        if value <= 1 + gap:
            break
        rate = inverse @ column
        up = rate > 1e-10
        ratio = np.full(len(bins), np.inf)
        ratio[up] = bins[up] / rate[up]
        out = int(ratio.argmin())
        step = ratio[out]
        bins -= step * rate
        bins[out] = step
        np.maximum(bins, 0, out=bins)
        row = inverse[out] / rate[out]
        inverse -= np.outer(rate, row)
        inverse[out] = row
        patterns[:, out] = column
    whole = np.floor(bins + 1e-7).astype(int)
    left = np.asarray(demand) - (patterns @ whole).round().astype(int)
    while (left < 0).any():  # rounding errors of the inverse can overfill by one
        short = int(np.flatnonzero(left < 0)[0])
        use = int(np.flatnonzero((patterns[short] > 0) & (whole > 0))[0])
        whole[use] -= 1
        left += patterns[:, use].round().astype(int)
    out = [({int(sizes[i]): int(round(patterns[i, p])) for i in np.flatnonzero(patterns[:, p])},
            int(whole[p])) for p in np.flatnonzero(whole)]
    return out + [(bin_, 1) for bin_ in _best_fit(sizes, left, capacity)]


def _best_fit(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[dict[int, int]]:
    """Fill bins one by one, each time with the largest item left that fits."""
    counts = counts.copy()
    out = []
    while counts.any():
        room, bin_ = capacity, {}
        while True:
            fit = np.flatnonzero((counts > 0) & (sizes <= room))
            if not len(fit):
                break
            at = fit[-1]
            take = int(min(counts[at], room // sizes[at]))
            bin_[int(sizes[at])] = take
            counts[at] -= take
            room -= take * int(sizes[at])
        out.append(bin_)
    return out
