"""All similar pairs of a set of shingle sets, found with a tree of signatures.

Each set has a bitmap with one bit per shingle's hash.  Sets are ordered by size and joined
pairwise into nodes that hold the union of the bitmaps below and the range of sizes.  A pair
of nodes is followed only while the shingles that they can share at most are enough for two
of their sets to be similar.  Sets already known to be connected need no comparison, so a
large group of near copies costs few.
"""

from __future__ import annotations

import numpy as np

LEAF = 16
MOST_BITS = 1 << 15


class Connected:
    """Sets merged into connected groups, each named by its smallest member."""

    def __init__(self, n: int):
        self.of = np.arange(n)
        self.members = {i: [i] for i in range(n)}

    def join(self, a: int, b: int) -> None:
        a, b = int(self.of[a]), int(self.of[b])
        if a == b:
            return
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        moved = self.members.pop(b)
        self.of[moved] = a
        self.members[a] += moved


def similar(shared, a, b, percent: int):
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` elements in common are similar."""
    return 100 * shared >= percent * (a + b - shared)


def connect(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number for each sorted set: those linked directly or through others agree."""
    groups = Connected(len(sets))
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        if similar(common(*sets), *sizes, percent):
            groups.join(0, 1)
        return groups.of
    order = np.argsort(sizes, kind="stable")
    bits = min(MOST_BITS, 64 << int(max(0, sizes.max() // 16)).bit_length())
    marks = np.zeros((len(sets), bits // 64), np.uint64)
    for row, i in enumerate(order):
        at = (sets[i] % np.uint64(bits)).astype(np.int64)
        np.bitwise_or.at(marks[row], at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))
    sizes = sizes[order]
    # Shingles of a set that share a bit with another of its own.
    hidden = sizes - np.bitwise_count(marks).sum(1).astype(np.int64)

    # Levels of the tree, leaves first: union of bitmaps, smallest and largest size, hidden.
    starts = np.arange(0, len(sets), LEAF)
    levels = [(np.bitwise_or.reduceat(marks, starts), np.minimum.reduceat(sizes, starts),
               np.maximum.reduceat(sizes, starts), np.maximum.reduceat(hidden, starts))]
    while len(levels[-1][0]) > 1:
        pairs = np.arange(0, len(levels[-1][0]), 2)
        levels.append(tuple(f.reduceat(x, pairs) for f, x in zip(
            (np.bitwise_or, np.minimum, np.maximum, np.maximum), levels[-1])))

    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        union, least, most, lost = levels[depth]
        if depth < len(levels) - 1:  # the children of each pair that was left, each pair once
            a, b = np.repeat(a, 4) * 2 + np.tile([0, 0, 1, 1], len(a)), np.repeat(b, 4) * 2 + np.tile([0, 1, 0, 1], len(b))
            fits = (a <= b) & (a < len(union)) & (b < len(union))
            a, b = a[fits], b[fits]
        may = np.zeros(len(a), bool)
        for at in range(0, len(a), 4096):
            x, y = a[at:at + 4096], b[at:at + 4096]
            shared = np.bitwise_count(union[x] & union[y]).sum(1).astype(np.int64) + np.minimum(lost[x], lost[y])
            shared = np.minimum(shared, np.minimum(most[x], most[y]))
            may[at:at + 4096] = similar(shared, np.maximum(least[x], shared), np.maximum(least[y], shared), percent)
        a, b = a[may], b[may]

    # Neighbours first: near copies of one size are soon connected.
    for k in np.argsort(b - a, kind="stable"):
        x = np.arange(a[k] * LEAF, min(len(sets), (a[k] + 1) * LEAF))
        y = np.arange(b[k] * LEAF, min(len(sets), (b[k] + 1) * LEAF))
        apart = groups.of[order[x]][:, None] != groups.of[order[y]]
        if not apart.any():
            continue
        shared = np.bitwise_count(marks[x][:, None] & marks[y]).sum(2).astype(np.int64)
        shared = np.minimum(shared + np.minimum(hidden[x][:, None], hidden[y]),
                            np.minimum(sizes[x][:, None], sizes[y]))
        rows, columns = np.nonzero(apart & similar(shared, sizes[x][:, None], sizes[y], percent))
        if a[k] == b[k]:
            rows, columns = rows[rows < columns], columns[rows < columns]
        for i, j in zip(order[x[rows]], order[y[columns]]):
            if groups.of[i] != groups.of[j] and similar(common(sets[i], sets[j]), len(sets[i]), len(sets[j]), percent):
                groups.join(i, j)
    return groups.of


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two sorted sets share."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())
