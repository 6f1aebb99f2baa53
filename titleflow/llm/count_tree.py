"""An R-tree over group-count vectors, to find sets that may overlap enough."""

from __future__ import annotations

import numpy as np

GROUPS = 64
FANOUT = 16


def group_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of a set's element hashes fall into each of the groups."""
    return np.bincount((hashes & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS).astype(np.int32)


class CountTree:
    """Points are count vectors. Two sets share at most the sum over all groups of the smaller count, so a node,
    which knows the largest count of each group and the smallest set below it, bounds the overlap of all its points."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.lexsort((*counts.T[:2], sizes))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            corners, smallest = self.levels[-1]
            starts = np.arange(0, len(smallest), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(smallest, starts)))

    def reaching(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Positions of the points whose set may be similar to the given one: intersection / union >= percent."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, smallest = self.levels[depth]
            shared = np.minimum(corners[at], counts).sum(1)
            at = at[(100 + self.percent) * shared >= self.percent * (size + smallest[at])]
            if depth:
                below = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = below[below < len(self.levels[depth - 1][1])]
        return self.order[at]


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect whatever all such links connect. Each set's hashes are sorted and
    distinct. A pair already connected by others isn't compared, so a group of copies costs one link each."""
    sizes = np.array([len(s) for s in sets])
    counts = np.stack([group_counts(s) for s in sets])
    tree, group, links = CountTree(counts, sizes, percent), np.arange(len(sets)), []
    for i in range(len(sets)):
        near = tree.reaching(counts[i], sizes[i])
        near = near[(near > i) & (group[near] != group[i])]
        while len(near):
            j, near = near[0], near[1:]
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
                near = near[group[near] != group[i]]
    return links
