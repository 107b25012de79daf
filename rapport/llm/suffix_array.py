"""Linear suffix sorting by grouping suffixes under their Lyndon prefixes."""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes in sorted order; the last symbol must be the smallest and unique.

    First suffixes are grouped by their longest Lyndon prefix.  Groups are
    handled from the highest down: each member extends the prefix of the
    nearest earlier suffix in a lower group, which moves to a new group just
    above its old one.  Then the groups are filled in rising order: a sorted
    suffix decides the order of those whose next smaller suffix it is, found
    along the same pointers.
    """
    n = len(symbols)
    members: list[list[int]] = []
    group = [0] * n
    numbers: dict[int, int] = {symbol: i for i, symbol in enumerate(sorted(set(symbols)))}
    members = [[] for _ in numbers]
    for i, symbol in enumerate(symbols):
        group[i] = g = numbers[symbol]
        members[g].append(i)
    below = list(range(-1, len(members) - 1))  # the next lower group
    above = list(range(1, len(members) + 1))
    above[-1] = -1
    smaller = [-1] * n  # the nearest earlier suffix in a lower group
    done = bytearray(n)

    g = len(members) - 1
    while g >= 0:
        own = members[g] = [i for i in members[g] if group[i] == g]
        for i in own:
            done[i] = 1
        moves: dict[tuple[int, int], list[int]] = {}
        last, times = -1, 0
        for i in own:
            p = i - 1
            while p >= 0 and done[p]:
                p = smaller[p]
            smaller[i] = p
            if p == last:
                times += 1
                continue
            if last >= 0:
                moves.setdefault((group[last], times), []).append(last)
            last, times = p, 1
        if last >= 0:
            moves.setdefault((group[last], times), []).append(last)
        # A prefix followed by this group more often in a row sorts higher.
        for (old, _), moved in sorted(moves.items(), reverse=True) if len(moves) > 1 else moves.items():
            new = len(members)
            members.append(moved)
            for i in moved:
                group[i] = new
            top = above[old]
            below.append(old)
            above.append(top)
            above[old] = new
            if top >= 0:
                below[top] = new
        g = below[g]

    front = [0] * len(members)
    size, g = 0, 0
    while g >= 0:
        front[g] = size
        size += len(members[g])
        g = above[g]
    order = [0] * n
    order[0] = n - 1
    placed = bytearray(n)
    placed[n - 1] = 1
    for k in range(n):
        i = order[k] - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            order[front[g]] = i
            front[g] += 1
            placed[i] = 1
            i = smaller[i]
    return order


def common_prefixes(symbols: list[int], order: list[int]) -> list[int]:
    """For each place in ``order``, how many symbols its suffix shares with the one before."""
    n = len(symbols)
    rank = [0] * n
    for k, i in enumerate(order):
        rank[i] = k
    shared, h = [0] * n, 0
    for i in range(n - 1):
        j = order[rank[i] - 1]
        while symbols[i + h] == symbols[j + h]:
            h += 1
        shared[rank[i]] = h
        if h:
            h -= 1
    return shared
