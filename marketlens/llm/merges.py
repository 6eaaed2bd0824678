"""The merge table of a byte-level BPE vocabulary, compiled for counting tokens of many words at once.

A word starts as one state per byte.  Each pass looks up the transition of every neighbouring pair,
takes in each word the one that the table lists first, and replaces the pair by the state that it leads to.
What is left when no transition applies is the word's number of tokens.
"""

from __future__ import annotations

import heapq
import json

import numpy as np

LONG = 256  # bytes from which a word is counted by itself
NEVER = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {**{chr(b): b for b in plain}, **{chr(0x100 + k): b for k, b in enumerate(others)}}


class MergeTable:
    """Transitions by pairs of states: their order and the state that they lead to."""

    def __init__(self, contents: str):
        model = json.loads(contents)["model"]
        vocabulary = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        leads = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.leads = keys[self.order], leads[self.order]
        self.start = np.zeros(256, np.int64)
        for character, byte in byte_characters().items():
            self.start[byte] = vocabulary[character]
        self.table = {int(k): (int(r), int(t)) for k, r, t in zip(self.keys, self.order, self.leads)}

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each word, none of which is empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.zeros(len(words), np.int64)
        for k in np.flatnonzero(sizes > LONG):
            counts[k] = self._count_long(words[k])
        short = np.flatnonzero(sizes <= LONG)
        states = self.start[np.frombuffer(b"".join([words[k] for k in short]), np.uint8)]
        owner = np.repeat(short, sizes[short])
        while len(states):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            pairs = states << 32
            pairs[:-1] |= states[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            order = np.where(self.keys[at] == pairs, self.order[at], NEVER)
            order[np.append(first[1:], len(states)) - 1] = NEVER  # a word's last state has no neighbour
            least = np.minimum.reduceat(order, first)
            length = np.diff(np.append(first, len(states)))
            done = least == NEVER
            counts[owner[first[done]]] = length[done]
            merge = (order == np.repeat(least, length)) & (order < NEVER)
            # Of overlapping pairs (a a a) every second one is merged, from the left.
            places = np.flatnonzero(merge)
            begins = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            run = np.repeat(places[begins], np.diff(np.append(begins, len(places))))
            places = places[(places - run) % 2 == 0]
            states[places] = self.leads[at[places]]
            keep = ~np.repeat(done, length)
            keep[places + 1] = False
            states, owner = states[keep], owner[keep]
        return counts

    def _count_long(self, word: bytes) -> int:
        """The same for one long word, whose pairs wait in a queue."""
        states = self.start[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(states) + 1)), list(range(-1, len(states) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < len(states):
                found = self.table.get(states[k] << 32 | states[after[k]])
                if found:
                    heapq.heappush(queue, (found[0], k, states[k], states[after[k]]))

        for k in range(len(states)):
            offer(k)
        count = len(states)
        while queue:
            _, k, left, right = heapq.heappop(queue)
            other = after[k]
            if states[k] != left or other >= len(states) or states[other] != right:
                continue  # one of the two was merged meanwhile
            states[k], states[other] = self.table[left << 32 | right][1], -1
            after[k] = after[other]
            if after[k] < len(states):
                before[after[k]] = k
            count -= 1
            offer(before[k])
            offer(k)
        return count


class WordCounts:
    """Token counts by the words' 64-bit hashes, in a table of fixed size; words that fell out are counted again."""

    def __init__(self, merges: MergeTable, slots: int = 1 << 20):
        self.merges = merges
        self.keys, self.counts = np.zeros(slots, np.uint64), np.zeros(slots, np.int64)

    def find(self, hashes: np.ndarray, spell) -> np.ndarray:
        """Each word's number of tokens; ``spell`` gives the texts of words by index."""
        slots = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        counts = self.counts[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, index, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            found = self.merges.count([w.encode() for w in spell(missing[index])])
            counts[missing] = found[inverse]
            places, one = np.unique(slots[missing[index]], return_index=True)
            self.keys[places], self.counts[places] = new[one], found[one]
        return counts
