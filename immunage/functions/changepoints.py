"""The best division of a series into periods of constant mean."""

from __future__ import annotations

import math

import numpy as np


def best_breaks(values: np.ndarray) -> list[int]:
    """Where periods begin (the first at 0) so that squared distances from period means plus penalties are least.

    Each period costs the series' variance times the log of its length.  This is optimal partitioning with pruning
    (Killick, Fearnhead and Eckley, 2012): a begin that is already worse than a later one by more than a penalty can
    never be best again, so it is dropped.  The result is exact, and a constant series is one period.
    """
    n = len(values)
    if not n or values.min() == values.max():
        return [0] * bool(n)
    scaled = (values - values.mean()) / values.std()  # the penalty of a period is then ln(n)
    sums, squares = np.r_[0.0, np.cumsum(scaled)], np.r_[0.0, np.cumsum(scaled ** 2)]
    best, before = np.zeros(n + 1), np.zeros(n + 1, int)
    best[0], begins = -math.log(n), np.array([0])
    for end in range(1, n + 1):
        apart = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        costs = best[begins] + np.maximum(apart, 0)
        # rounding must not add a break that gains nothing: of equal costs the earliest begin wins
        pick = int(np.flatnonzero(costs <= costs.min() + 1e-9)[0])
        best[end], before[end] = costs[pick] + math.log(n), begins[pick]
        begins = np.r_[begins[costs <= best[end] + 1e-9], end]
    found = [int(before[n])]
    while found[-1]:
        found.append(int(before[found[-1]]))
    return found[::-1]
