"""Suffix arrays by grouping suffixes under their Lyndon prefixes.

Suffixes are first grouped by their first symbol.  Groups are then taken from
the highest to the lowest.  Every suffix of a group points to the nearest
suffix on its left that is in a lower group; those pointed to move up within
their own group, the higher the more pointers they got.  In the end each group
holds the suffixes with one Lyndon prefix, groups are in order, and one pass
over the array puts each group in order too.  No ranks are ever recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Starts of the suffixes of symbols in ascending order; a suffix that begins another comes before it."""
    n = len(symbols) + 1
    text = [s + 1 for s in symbols]
    text.append(min(text, default=1) - 1)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1
    before = [-2] * n
    end = n
    while end > 0:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        by_count: dict[int, dict[int, list[int]]] = {}
        for p, count in pointed.items():
            by_count.setdefault(count, {}).setdefault(group[p], []).append(p)
        for count in sorted(by_count, reverse=True):
            for old, moved in by_count[count].items():
                if len(moved) == size[old]:
                    continue
                last = old + size[old]
                new = last - len(moved)
                for p in moved:
                    last -= 1
                    other, at = order[last], place[p]
                    order[at], order[last] = other, p
                    place[other], place[p] = at, last
                for p in moved:
                    group[p] = new
                size[old] -= len(moved)
                size[new] = len(moved)
        end = start
    found, placed, head = [-1] * n, [False] * n, list(range(n))
    found[0] = n - 1
    for i in range(n):
        s = found[i] - 1
        while s >= 0 and not placed[s]:
            placed[s] = True
            found[head[group[s]]] = s
            head[group[s]] += 1
            s = before[s]
    return found[1:]
