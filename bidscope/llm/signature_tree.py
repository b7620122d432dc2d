"""Similarity search inside one block of sets, by a tree of token bitmaps.

Every node of the tree holds the union and the intersection of its members'
token bitmaps and the range of their sizes.  Walking two nodes at a time gives
the largest overlap that any pair below them could have; pairs of nodes that
cannot reach the threshold, or whose members are connected already, are left
out with everything below them.
"""

from __future__ import annotations

import numpy as np

BITS = 2048
FAN = 8
CHUNK = 1 << 13


class Connected:
    """Disjoint groups of items that merge as links are found."""

    def __init__(self, labels: np.ndarray):
        _, first, inverse = np.unique(labels, return_index=True, return_inverse=True)
        self.parent = first[inverse]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        self.parent[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        """The group of every item, with all paths shortened."""
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BITS`` bits per set: the bits that its fingerprints fall on."""
    out = np.zeros((len(sets), BITS // 8), np.uint8)
    row = np.zeros(BITS, bool)
    for i, s in enumerate(sets):
        row[:] = False
        row[(s % np.uint64(BITS)).astype(np.int64)] = True
        out[i] = np.packbits(row)
    return out.view(np.uint64)


class Tree:
    """Levels of nodes over items in the given order, ``FAN`` children each; level 0 holds the items."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.levels = [(bits, bits, sizes, sizes)]
        while len(self.levels[-1][0]) > 1:
            some, every, low, high = self.levels[-1]
            at = np.arange(0, len(some), FAN)
            self.levels.append((
                np.bitwise_or.reduceat(some, at), np.bitwise_and.reduceat(every, at),
                np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
            ))

    def possible(self, level: int, i: np.ndarray, j: np.ndarray, similarity: float) -> np.ndarray:
        """Whether some pair below the nodes ``i`` and ``j`` could reach the similarity.

        A bit that every member of one node has and no member of the other has
        costs each pair one shared token at least.
        """
        some, every, low, high = self.levels[level]
        common = np.minimum(
            high[i] - np.bitwise_count(every[i] & ~some[j]).sum(axis=1, dtype=np.int64),
            high[j] - np.bitwise_count(every[j] & ~some[i]).sum(axis=1, dtype=np.int64),
        )
        return common >= similarity * np.maximum(np.maximum(low[i], low[j]), low[i] + low[j] - common)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many fingerprints two ascending sets share."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a)) if len(b) else 0


def link(sets: list[np.ndarray], groups: np.ndarray, labels: np.ndarray, similarity: float) -> np.ndarray:
    """Connect all items of one group whose sets are similar enough; returns a label per item.

    Only items of the same ``groups`` value are compared.  Items that share a
    ``labels`` value are connected from the start.  No connection is lost: a
    pair is left out only if it cannot be similar enough or if other links
    connect it already.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    found = Connected(labels)

    def similar(i: int, j: int) -> bool:
        common = overlap(sets[i], sets[j])
        return common >= similarity * (sizes[i] + sizes[j] - common)

    # Neighbours by their smallest fingerprints under a few orders: most links are found here.
    for twist in range(4):
        mask = np.uint64((0x9E3779B97F4A7C15 * twist) & (2**64 - 1))
        least = np.array([(s ^ mask).min() if len(s) else 0 for s in sets], np.uint64)
        order = np.lexsort((sizes, least, groups))
        for i, j in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
            if groups[i] == groups[j] and least[i] == least[j] and found.root(i) != found.root(j) and similar(i, j):
                found.join(i, j)

    order = np.lexsort((least, sizes, found.roots(), groups))
    tree = Tree(bitmaps([sets[i] for i in order]), sizes[order])
    kind = groups[order]
    top = len(tree.levels) - 1
    waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))] if len(sets) > 1 else []
    while waiting:
        level, i, j = waiting.pop()
        width, roots = FAN**level, found.roots()[order]
        last_i, last_j = (np.minimum((x + 1) * width, len(order)) - 1 for x in (i, j))
        # Items lie by group: nodes over separate ranges of groups have no pair to compare.
        keep = (kind[i * width] <= kind[last_j]) & (kind[j * width] <= kind[last_i])
        changes = np.append(0, np.cumsum(roots[1:] != roots[:-1]))
        one = (changes[last_i] == changes[i * width]) & (changes[last_j] == changes[j * width])
        keep &= ~(one & (roots[i * width] == roots[j * width]))
        i, j = i[keep], j[keep]
        keep = tree.possible(level, i, j, similarity)
        i, j = i[keep], j[keep]
        if level == 0:
            for a, b in zip(order[i].tolist(), order[j].tolist(), strict=True):
                if found.root(a) != found.root(b) and similar(a, b):
                    found.join(a, b)
            continue
        below = len(tree.levels[level - 1][0])
        step = np.arange(FAN)
        left = np.repeat(i[:, None] * FAN + step, FAN, axis=1).ravel()
        right = np.tile(j[:, None] * FAN + step, (1, FAN)).ravel()
        keep = (left <= right) & (right < below) & (left < below)
        if level == 1:
            keep &= left < right
        left, right = left[keep], right[keep]
        for at in range(0, len(left), CHUNK):
            waiting.append((level - 1, left[at : at + CHUNK], right[at : at + CHUNK]))
    return found.roots()
