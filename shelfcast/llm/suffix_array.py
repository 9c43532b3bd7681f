"""Suffix arrays by linear grouping, without recursive renaming."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order.

    First, suffixes are grouped by their Lyndon prefix. Groups are visited in
    descending order; each member points to the previous suffix in a smaller group,
    whose prefix it extends, so that one moves to a new group right above its old
    one. Then the groups are filled in ascending order along the same pointers.
    """
    n = len(text)
    rank, previous = [0] * n, [-1] * n
    members: dict[int, set[int]] = {}  # by the first place of the group
    first_of: dict[int, int] = {}  # by the last place of the group
    by_symbol: dict[int, set[int]] = {}
    for i, symbol in enumerate(text):
        by_symbol.setdefault(symbol, set()).add(i)
    at = 0
    for symbol in sorted(by_symbol):
        members[at] = by_symbol[symbol]
        for i in members[at]:
            rank[i] = at
        first_of[at + len(members[at]) - 1] = at
        at += len(members[at])

    last = n - 1
    while last >= 0:
        first = first_of[last]
        extended: dict[int, int] = {}
        for i in sorted(members[first]):
            j = i - 1
            while j >= 0 and rank[j] >= first:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                extended[j] = extended.get(j, 0) + 1
        moved: dict[int, dict[int, set[int]]] = {}
        for j, times in extended.items():
            moved.setdefault(rank[j], {}).setdefault(times, set()).add(j)
        for group, parts in moved.items():
            rest = members[group]
            for part in parts.values():
                rest -= part
            if rest:
                first_of[group + len(rest) - 1] = group
            at = group + len(rest)
            for times in sorted(parts):
                members[at] = parts[times]
                for j in parts[times]:
                    rank[j] = at
                at += len(parts[times])
                first_of[at - 1] = at - len(parts[times])
        last = first - 1

    out, placed = [0] * n, bytearray(n)
    free = list(range(n))  # the next free place of each group, by its first place
    for k in range(-1, n):
        j = (out[k] if k >= 0 else n) - 1
        while j >= 0 and not placed[j]:
            out[free[rank[j]]] = j
            free[rank[j]] += 1
            placed[j] = 1
            j = previous[j]
    return out


def common_prefixes(text: Sequence[int], order: list[int]) -> list[int]:
    """Length of the common prefix of each suffix in ``order`` with the one before it."""
    n = len(text)
    before = [-1] * n
    for a, b in zip(order, order[1:]):
        before[b] = a
    lengths, size = [0] * n, 0
    for i in range(n):
        j = before[i]
        if j < 0:
            size = 0
            continue
        while i + size < n and j + size < n and text[i + size] == text[j + size]:
            size += 1
        lengths[i] = size
        size = max(0, size - 1)
    return [lengths[i] for i in order]
