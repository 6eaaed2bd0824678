"""Tokens of words, worked out once per word by the tokenizer library and then looked up in arrays."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np
from tokenizers import Tokenizer


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer's JSON file in ``folder`` (TOKENIZER_DIR if none is given), read once by the caller."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(contents: str) -> Tokenizer:
    """A tokenizer that uses one thread, as each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(contents)


class Lexicon:
    """Token ids by the words' 64-bit hashes, in a table of fixed size.

    A word that takes another's place is simply worked out again when it comes back, so memory
    stays bounded for any vocabulary and results don't depend on what was kept.
    """

    def __init__(self, tokenizer: Tokenizer, slots: int = 1 << 20, pool: int = 1 << 23):
        self.tokenizer = tokenizer
        self.keys = np.zeros(slots, np.uint64)
        self.first = np.zeros(slots, np.int64)
        self.size = np.zeros(slots, np.int64)
        self.pool = np.zeros(pool, np.uint32)
        self.used = 0

    def find(self, hashes: np.ndarray, spell: Callable[[np.ndarray], Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start in ``pool``, and how many they are; ``spell`` gives texts of words by index."""
        if self.used > len(self.pool) // 2:
            self.keys[:] = 0
            self.used = 0
        slots = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        first, size = self.first[slots], self.size[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, index, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(spell(missing[index]), add_special_tokens=False)]
            new_size = np.fromiter(map(len, ids), np.int64, len(ids))
            new_first = self.used + np.cumsum(new_size) - new_size
            flat = np.fromiter((i for word in ids for i in word), np.uint32, int(new_size.sum()))
            if self.used + len(flat) > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros(len(flat) + len(self.pool), np.uint32)])
            self.pool[self.used:self.used + len(flat)] = flat
            self.used += len(flat)
            first[missing], size[missing] = new_first[inverse], new_size[inverse]
            places, one = np.unique(slots[missing[index]], return_index=True)
            self.keys[places], self.first[places], self.size[places] = new[one], new_first[one], new_size[one]
        return first, size

    def ids(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The ids of the found words, one after another."""
        ends = np.cumsum(size)
        return self.pool[np.repeat(first - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
