"""Patterns that fill a fixed capacity with pieces of given lengths, by column generation."""

from __future__ import annotations

import numpy as np


def best_pattern(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths within the capacity: an unbounded knapsack by dynamic programming."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.flatnonzero(lengths <= room)
        worth = best[room - lengths[fits]] + values[fits]
        if len(fits) and worth.max() > best[room - 1]:
            best[room], last[room] = worth.max(), fits[worth.argmax()]
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= lengths[last[room]]
    return best[capacity], pattern


def fill_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """(pattern, times) that meet the demand with the fewest bins, fractions allowed.

    The linear program starts from patterns of one length each. Its dual prices tell what a piece of each length is worth;
    while a pattern worth more than one bin exists, it enters the basis for the one that runs out first."""
    basis = np.diag((capacity // lengths).astype(float))
    for _ in range(50 * len(lengths)):
        prices = np.linalg.solve(basis.T, np.ones(len(lengths)))
        worth, pattern = best_pattern(prices, lengths, capacity)
        if worth <= 1 + 1e-7:
            break
        times, change = np.linalg.solve(basis, demand.astype(float)), np.linalg.solve(basis, pattern)
        ratio = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = pattern
    times = np.linalg.solve(basis, demand.astype(float))
    return [(basis[:, i].astype(int), float(t)) for i, t in enumerate(times) if t > 1e-9]
