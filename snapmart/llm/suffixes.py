"""Suffix array by grouping on Lyndon prefixes, without recursion."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``symbols`` in ascending order; the last symbol must be the only smallest one.

    First, suffixes are grouped by their longest Lyndon prefix. Groups start as
    first symbols and are taken from the greatest down. Each suffix of a group
    points to the last one before it in a smaller group, whose prefix grows by
    the group's: such suffixes part from their group and rank above the rest of
    it. Second, walking the array from the smallest suffix on, each suffix puts
    those in front of it, along the same pointers, next in their groups.
    """
    n = len(symbols)
    size, first, start = Counter(symbols), {}, 0
    for symbol in sorted(size):
        first[symbol] = start
        start += size[symbol]
    group = [first[s] for s in symbols]  # a group is known by its first place in the array
    sizes = {first[s]: k for s, k in size.items()}
    ending = {g + k: g for g, k in sizes.items()}
    members = defaultdict(list)
    for i, g in enumerate(group):
        members[g].append(i)
    smaller = [-1] * n
    end = n
    while end:
        g = ending[end]
        end = g
        grown: dict[int, int] = {}
        for i in sorted(i for i in members.pop(g) if group[i] == g):
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                grown[j] = grown.get(j, 0) + 1
        # A prefix that the group's follows oftener is greater, so those part first and stay above the others.
        by_times = defaultdict(lambda: defaultdict(list))
        for j, times in grown.items():
            by_times[times][group[j]].append(j)
        for times in sorted(by_times, reverse=True):
            for old, parting in by_times[times].items():
                if len(parting) < sizes[old]:
                    new = old + sizes[old] - len(parting)
                    ending[old + sizes[old]], ending[new] = new, old
                    sizes[new], sizes[old] = len(parting), sizes[old] - len(parting)
                    members[new] = parting
                    for j in parting:
                        group[j] = new
    array, free, placed = [-1] * n, dict(zip(sizes, sizes)), [False] * n
    array[0], placed[n - 1] = n - 1, True
    for at in range(n):
        i = array[at] - 1
        while i >= 0 and not placed[i]:
            array[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = True
            i = smaller[i]
    return array
