"""Cover trees over integer points, built and searched a level at a time with numpy.

A node covers a range of the points in tree order. Its centre is one of them, and its reach
is at least the distance from there to any other. Its children lie within its reach, further
than half of it from each other, and one of them has the same centre. Each node knows the
count and the sum of its points, so that a whole subtree can join a cluster at once.
"""

from __future__ import annotations

import numpy as np

LEAF = 8  # points of a node that is not split further
FIRST, END, BELOW, BEYOND, REACH, CENTRE = range(6)  # columns of a node; its centre and its sums take the rest


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points from all entries."""
    largest = max((int(np.abs(x).max()) for x in (points, entries) if x.size), default=0)
    if points.shape[1] * largest**2 < 1 << 50:  # doubles hold all sums exactly
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return (p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)
    total = np.zeros((len(points), len(entries)), np.int64)
    for p, e in zip(points.T, entries.T, strict=True):
        gap = p[:, None] - e
        total += gap * gap
    return total


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _cover(points: np.ndarray, groups: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Greedy nets in all groups at once: the first point not yet covered becomes a centre and
    covers those within the group's squared limit. The number of each point's centre."""
    centre = np.zeros(len(points), np.int64)
    left, turn = np.arange(len(points)), 0
    while left.size:
        of = groups[left]
        first = np.flatnonzero(np.diff(of, prepend=-1))
        gap = points[left] - np.repeat(points[left[first]], np.diff(first, append=left.size), axis=0)
        near = (gap * gap).sum(axis=1) <= limits[of]
        near[first] = True
        centre[left[near]] = turn
        left, turn = left[~near], turn + 1
    return centre


def _nodes(points: np.ndarray, positions: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """A node for each run of ``points`` that begins at one of ``heads``."""
    sizes = np.diff(heads, append=len(points))
    gap = points - np.repeat(points[heads], sizes, axis=0)
    reach = np.ceil(np.sqrt(np.maximum.reduceat((gap * gap).sum(axis=1), heads))).astype(np.int64)
    start, none = positions[heads], np.zeros_like(heads)
    return np.column_stack([start, start + sizes, none, none, reach, points[heads], np.add.reduceat(points, heads)])


def build(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tree's nodes, level by level with the root first, and the order of the points."""
    order = np.arange(len(points))
    level = _nodes(points, order, np.array([0]))
    levels, made = [level], 1
    while True:
        split = np.flatnonzero((level[:, END] - level[:, FIRST] > LEAF) & (level[:, REACH] > 0))
        if not split.size:
            return np.concatenate(levels), order
        starts, ends = level[split, FIRST], level[split, END]
        at, groups = ranges(starts, ends), np.repeat(np.arange(split.size), ends - starts)
        centre = _cover(points[order[at]], groups, level[split, REACH] ** 2 // 4)
        sort = np.lexsort((centre, groups))  # stable: a centre comes first of its points
        order[at], centre = order[at][sort], centre[sort]
        heads = np.flatnonzero((np.diff(groups, prepend=-1) != 0) | (np.diff(centre, prepend=-1) != 0))
        children = _nodes(points[order[at]], at, heads)
        many = np.bincount(groups[heads], minlength=split.size)
        level[split, BEYOND] = made + np.cumsum(many)
        level[split, BELOW] = level[split, BEYOND] - many
        made += len(children)
        levels.append(children)
        level = children


def nearest(nodes: np.ndarray, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point, the lowest of equally near ones: nodes whose points
    all share one, that entry, and the other points with theirs. ``points`` are in tree order.

    By the triangle inequality a whole node belongs to its centre's nearest entry if that is
    nearer than the second by more than twice the reach. Other nodes hand down to their
    children, and only points of undecided leaves are compared with all entries."""
    dims = points.shape[1]
    whole, shared, rest = [], [], []
    level = np.array([0])
    while level.size:
        centres, reach = nodes[level, CENTRE : CENTRE + dims], nodes[level, REACH]
        squares = squared_distances(centres, entries)
        first = squares.argmin(axis=1)
        if len(entries) > 1:
            near, second = np.sqrt(np.partition(squares, 1, axis=1)[:, :2]).T
            sure = near + 2 * reach + 1e-9 * second < second
        else:
            sure = np.ones(level.size, bool)
        whole.append(level[sure])
        shared.append(first[sure])
        level = level[~sure]
        leaf = nodes[level, BEYOND] == 0
        rest.append(ranges(nodes[level[leaf], FIRST], nodes[level[leaf], END]))
        level = ranges(nodes[level[~leaf], BELOW], nodes[level[~leaf], BEYOND])
    others = np.concatenate(rest)
    return np.concatenate(whole), np.concatenate(shared), others, squared_distances(points[others], entries).argmin(axis=1)
