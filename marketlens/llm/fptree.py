"""A tree over documents that share frequent terms, searched by branch and bound.

Each document is the list of its terms, most frequent first, and documents with equal beginnings
share a path, as in a frequent-pattern tree.  Small neighbouring branches are kept together in one
leaf.  A node holds for each child the greatest frequency of every term below it and the least
length norm, which bound the score of all documents there.
"""

from __future__ import annotations

import numpy as np

LEAF = 64  # documents that a leaf holds, about
DEPTH = 24  # terms by which documents are told apart


def factor(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What an occurrence count adds per unit of the term's weight; grows with ``tf``, falls with ``norm``."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * norm)


class Rows:
    """Sparse vectors: for each row its terms, their frequencies and one norm."""

    __slots__ = ("sizes", "terms", "tf", "norm", "owner", "factor")

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray, norm: np.ndarray):
        self.sizes, self.terms, self.tf, self.norm = sizes, terms, tf, norm
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.factor = factor(tf, norm[self.owner])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each row's score for an item's weights by term; exact, as sums stay below 2**53."""
        weight = weights[self.terms]
        at = np.flatnonzero(weight)
        return np.bincount(self.owner[at], weight[at] * self.factor[at], len(self.sizes)).astype(np.int64)

    def greatest(self) -> tuple[np.ndarray, np.ndarray, int]:
        """The distinct terms with their greatest frequency, and the least norm."""
        order = np.argsort(self.terms, kind="stable")
        terms, tf = self.terms[order], self.tf[order]
        first = np.flatnonzero(np.diff(terms, prepend=-1))
        return terms[first], np.maximum.reduceat(tf, first) if len(first) else tf, int(self.norm.min())


class Node:
    """Children with their bounds, or documents with their vectors."""

    __slots__ = ("rows", "children", "ids")

    def __init__(self, rows: Rows, children: list[Node] | None = None, ids: np.ndarray | None = None):
        self.rows, self.children, self.ids = rows, children, ids


def _runs(column: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1, [len(column)]])


def build(ids: np.ndarray, norm: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray) -> Node:
    """The tree of documents whose ``terms`` are numbered from the most frequent on and sorted in each document."""
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(terms)) - np.repeat(first, sizes)
    prefix = np.full((len(ids), DEPTH), -1, np.int32)
    within = place < DEPTH
    prefix[np.repeat(np.arange(len(ids)), sizes)[within], place[within]] = terms[within]
    order = np.lexsort(prefix.T[::-1])
    prefix = prefix[order]

    def leaf(low: int, high: int) -> Node:
        own = order[low:high]
        at = np.repeat(first[own] - (np.cumsum(sizes[own]) - sizes[own]), sizes[own]) + np.arange(sizes[own].sum())
        return Node(Rows(sizes[own], terms[at], tf[at], norm[own]), ids=ids[own])

    def parent(children: list[Node]) -> Node:
        if len(children) == 1:
            return children[0]
        below = [child.rows.greatest() for child in children]
        rows = Rows(np.array([len(b[0]) for b in below]), np.concatenate([b[0] for b in below]),
                    np.concatenate([b[1] for b in below]), np.array([b[2] for b in below]))
        return Node(rows, children)

    def branch(low: int, high: int, depth: int) -> Node:
        while depth < DEPTH and prefix[low, depth] == prefix[high - 1, depth]:
            depth += 1  # one path, shared by all
        if high - low <= LEAF:
            return leaf(low, high)
        if depth == DEPTH:
            return parent([leaf(k, min(k + LEAF, high)) for k in range(low, high, LEAF)])
        children, start, cuts = [], low, _runs(prefix[low:high, depth]) + low
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if end - start > LEAF:
                if begin > start:
                    children.append(leaf(start, begin))
                start = begin
            if end - begin > LEAF:
                children.append(branch(begin, end, depth + 1))
                start = end
        if high > start:
            children.append(leaf(start, high))
        return parent(children)

    return branch(0, len(ids), 0)


def search(root: Node, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``count`` best documents with a score above 0; of equal scores the smaller id is better."""
    ids, best, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    stack: list[tuple[int, Node]] = [(np.iinfo(np.int64).max, root)]
    while stack:
        bound, node = stack.pop()
        if bound < least:
            continue
        scores = node.rows.scores(weights)
        at = np.flatnonzero(scores >= least)
        if node.children is not None:  # the most promising child is looked at next
            at = at[np.argsort(scores[at], kind="stable")]
            stack.extend((int(scores[k]), node.children[k]) for k in at)
        elif len(at):
            ids, best = np.concatenate([ids, node.ids[at]]), np.concatenate([best, scores[at]])
            if len(ids) >= count:
                order = np.lexsort((ids, -best))[:count]
                ids, best = ids[order], best[order]
                least = max(1, int(best[-1]))
    return ids, best
