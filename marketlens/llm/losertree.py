"""Merge sorted runs of strings without comparing known common prefixes again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def front_coded(strings: Sequence[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Sorted strings as common-prefix lengths with the one before, the remaining bytes, and how many each has."""
    common, rest, before = [], [], b""
    for s in strings:
        n, most = 0, min(len(s), len(before))
        if s[:most] == before[:most]:
            n = most
        else:
            while s[n] == before[n]:
                n += 1
        common.append(n)
        rest.append(s[n:])
        before = s
    return common, b"".join(rest), [len(r) for r in rest]


def decoded(common: Sequence[int], rest: bytes, lengths: Sequence[int]) -> list[bytes]:
    """The strings that ``front_coded`` stored."""
    out, before, at = [], b"", 0
    for n, length in zip(common, lengths):
        before = before[:n] + rest[at:at + length]
        at += length
        out.append(before)
    return out


def merged(runs: Sequence[tuple[Sequence[bytes], Sequence[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs, each given as strings and common-prefix lengths with the string before.

    Yields run, place in the run, and the common prefix with the string yielded before.  Each
    head carries its common prefix with the last winner: the longer one is the smaller string,
    and only equal lengths need a comparison, which starts behind that prefix.
    """
    width = 1
    while width < len(runs):
        width *= 2
    place = [0] * width
    size = [len(r[0]) for r in runs] + [0] * (width - len(runs))
    prefix = [0] * width  # of each run's head with the last winner

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then carries its common prefix with the winner."""
        if place[b] >= size[b]:
            return a, b
        if place[a] >= size[a]:
            return b, a
        if prefix[a] != prefix[b]:
            return (a, b) if prefix[a] > prefix[b] else (b, a)
        x, y, n = runs[a][0][place[a]], runs[b][0][place[b]], prefix[a]
        most = min(len(x), len(y))
        while n < most and x[n] == y[n]:
            n += 1
        if n < most and x[n] > y[n] or n == most and len(x) > len(y):
            a, b = b, a
        prefix[b] = n
        return a, b

    losers = [0] * width
    level = list(range(width))
    nodes = width // 2
    while len(level) > 1:
        level_next = []
        for k in range(0, len(level), 2):
            winner, losers[nodes + k // 2] = play(level[k], level[k + 1])
            level_next.append(winner)
        level, nodes = level_next, nodes // 2
    winner = level[0]
    while runs and place[winner] < size[winner]:
        yield winner, place[winner], prefix[winner]
        place[winner] += 1
        if place[winner] < size[winner]:
            prefix[winner] = runs[winner][1][place[winner]]
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
