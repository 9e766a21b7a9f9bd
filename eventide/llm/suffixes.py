"""Suffix sorting by groups of equal Lyndon prefixes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np


def _lyndon_groups(symbols: Sequence[int]) -> tuple[list[list[int]], list[int]]:
    """Suffixes grouped by their longest Lyndon prefix, greatest group first, and the length of each one's prefix.

    Groups start with equal first symbols. The greatest open group is final: nothing follows its members that could make
    them greater. Each member belongs to the nearest suffix before it that is still open, and makes that one's prefix
    longer. Suffixes that grow by the same number of members leave their group for a new one right above it.
    """
    size = len(symbols)
    group = np.unique(np.asarray(symbols), return_inverse=True)[1].tolist()
    count = max(group, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(count)]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above, sizes = list(range(-1, count - 1)), list(range(1, count + 1)), [len(m) for m in members]
    lengths, closed, before = [1] * size, bytearray(size + 1), list(range(-1, size))
    top, found = count - 1, []
    if count:
        above[top] = -1
    while top >= 0:
        now = top
        own = members[now] if len(members[now]) == sizes[now] else [i for i in members[now] if group[i] == now]
        top = below[now]
        if top >= 0:
            above[top] = -1
        if not own:
            continue
        found.append(own)
        for i in own:
            closed[i] = 1
        grown: dict[int, int] = {}
        for i in own:
            at = before[i]
            while at >= 0 and closed[at]:
                at = before[at]
            before[i] = at
            if at >= 0:
                grown[at] = grown.get(at, 0) + 1
        step = lengths[own[0]]
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for i, times in grown.items():
            lengths[i] += step * times
            moved[group[i], times].append(i)
        for (old, _), some in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            if len(some) == sizes[old]:
                continue
            new = len(members)
            members.append(some)
            sizes.append(len(some))
            sizes[old] -= len(some)
            for i in some:
                group[i] = new
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher >= 0:
                below[higher] = new
            else:
                top = new
    return found, lengths


def suffix_array(symbols: Sequence[int]) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order.

    A suffix is its Lyndon prefix and then the next smaller suffix. So members of a group stand in the order of the
    suffixes that follow their prefixes, which are all smaller and have their places already.
    """
    groups, lengths = _lyndon_groups(symbols)
    size = len(symbols)
    place, following = [0] * size, [[] for _ in range(size + 1)]
    at = size
    for own in groups:
        at -= len(own)
        for i in own:
            place[i] = at
    free = list(range(size))
    for i, length in enumerate(lengths):
        following[i + length].append(i)
    order = [0] * size
    for i in following[size]:
        order[free[place[i]]] = i
        free[place[i]] += 1
    for rank in range(size):
        for i in following[order[rank]]:
            order[free[place[i]]] = i
            free[place[i]] += 1
    return np.array(order, np.int64)
