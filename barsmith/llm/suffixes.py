"""Suffix arrays in linear time by grouping.

Suffixes are grouped by the longest prefix that is a Lyndon word. At first a group
holds the suffixes with the same first symbol. Groups are taken from the highest
down. Each suffix of a group looks up its previous smaller one, the nearest earlier
suffix in a lower group, whose prefix then grows by this group's. Suffixes whose
prefixes grow alike move to a new group just above their old one.

In the end the order of groups is the order of their prefixes. One pass from the lowest
suffix up puts each group in order: a suffix comes next in its group when the suffix
behind its prefix is reached. Nothing is renamed and nothing recurses.
"""

from __future__ import annotations

from collections.abc import Sequence


def _lyndon_groups(symbols: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Group and previous smaller suffix (or -1) of every suffix, and the first rank of every group."""
    firsts: dict[int, list[int]] = {}
    for place, symbol in enumerate(symbols):
        firsts.setdefault(symbol, []).append(place)
    members = [firsts[symbol] for symbol in sorted(firsts)]
    group = [0] * len(symbols)
    for number, places in enumerate(members):
        for place in places:
            group[place] = number
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members))) + [-1]
    previous = [-1] * len(symbols)
    done = bytearray(len(symbols) + 1)  # the last entry stands for place -1, which never is
    first_rank = [0] * len(members)
    rank, current = len(symbols), len(members) - 1
    while current >= 0:
        places = [p for p in members[current] if group[p] == current]
        members[current] = ()
        rank -= len(places)
        first_rank[current] = rank
        for place in places:
            done[place] = 1
        # Places ascend and so do their previous smaller ones, so equal ones are neighbours.
        grown: dict[tuple[int, int], list[int]] = {}
        last, times = -1, 0
        for place in places:
            smaller = place - 1
            while done[smaller]:
                smaller = previous[smaller]
            previous[place] = smaller
            if smaller != last:
                if last >= 0:
                    grown.setdefault((group[last], times), []).append(last)
                last, times = smaller, 0
            times += 1
        if last >= 0:
            grown.setdefault((group[last], times), []).append(last)
        # Highest first: each new group goes right above the old one and below those before it.
        for key in sorted(grown, reverse=True) if len(grown) > 1 else grown:
            old, new = key[0], len(members)
            members.append(grown[key])
            for place in grown[key]:
                group[place] = new
            first_rank.append(0)
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
        current = below[current]
    return group, previous, first_rank


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Starts of all suffixes in ascending order; the last symbol must be the only lowest one."""
    group, previous, rank = _lyndon_groups(symbols)
    order = [len(symbols) - 1] * len(symbols)
    placed = bytearray(len(symbols) + 1)
    placed[-1] = placed[-2] = 1  # no place, and the lowest suffix
    for i in range(len(symbols)):
        place = order[i] - 1
        while not placed[place]:
            placed[place] = 1
            own = group[place]
            order[rank[own]] = place
            rank[own] += 1
            place = previous[place]
    return order
