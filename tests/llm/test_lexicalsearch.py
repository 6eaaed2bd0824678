"""Ranked search against scoring every document for every item; all texts are made up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

from marketlens.llm import fptree, lexicalsearch
from tests.conftest import data_root

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, count):
    """Every item's best documents, by scoring them all."""
    bags = [(d, Counter(TERM.findall((t or "").translate(SMALL)))) for d, t in docs]
    n, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(SMALL)))
        scores = []
        for d, bag in bags:
            if not bag:
                continue
            m = 100 - 50 + 50 * bag.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in terms if bag[t])
            if score > 0:
                scores.append((-score, -1 if d is None else d, d))
        out += [(item, k + 1, d, -s) for k, (s, _, d) in enumerate(sorted(scores)[:count])]
    return sorted(out, key=str)


def rows(spark, docs, items, count):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id int, text string, rank int, _item string").repartition(3)
    items = spark.createDataFrame([(i, t, 7) for i, t in items], "item_id string, text string, score int")
    return sorted((tuple(r) for r in lexicalsearch.search_documents(docs, items, count).collect()), key=str)


def test_search_equals_scoring_everything(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)] + ["É", "naïve", "x_y", "ПРИВЕТ", "42"]
    pick = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(k, pick(rng.randrange(1, 40))) for k in range(400)]
    docs += [(k + 1000, docs[7][1].upper()) for k in range(150)]  # copies: ties beyond a leaf
    docs += [(2000, None), (2001, ""), (2002, "  .,; "), (None, "w1 w2 w50"), (2003, "w3 " * 20_000), (7, docs[7][1])]
    items = [(str(k), pick(12)) for k in range(12)] + [("nothing", "zzz"), ("null", None), ("empty", ""), ("0", pick(3)), ("copy", docs[7][1])]
    expected = brute_force(docs, items, 10)
    assert rows(spark, docs, items, 10) == expected
    monkeypatch.setattr(lexicalsearch, "ITEM_TERMS", 20)  # items in many blocks
    monkeypatch.setattr(lexicalsearch, "BLOCK_TERMS", 500)
    assert rows(spark, docs, items, 10) == expected


def test_without_documents_or_items(spark):
    assert rows(spark, [], [("a", "w1")], 5) == [] == rows(spark, [(1, "w1")], [], 5) == rows(spark, [(1, None)], [("a", "w1")], 5)


def test_search_on_a_corpus(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(c, "text").collect()]
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = sorted((tuple(r) for r in lexicalsearch.benchmark_matches(spark, folder).collect()), key=str)
    assert got == brute_force(docs, items, 50)


def test_bounds_leave_branches_out():
    """A search for a rare term looks at few of the tree's leaves."""
    import numpy as np
    rng = np.random.default_rng(1)
    vectors = [np.unique(np.concatenate([rng.integers(0, 20, 8), [100 + k // 50]])) for k in range(5000)]
    sizes = np.array([len(v) for v in vectors])
    root = fptree.build(np.arange(5000), np.full(5000, 100), sizes, np.concatenate(vectors), np.ones(sizes.sum(), np.int64))
    seen = []
    scores = fptree.Rows.scores
    weights = np.zeros(300, np.int64)
    weights[[3, 150]] = 1, 1000
    try:
        fptree.Rows.scores = lambda self, w: seen.append(len(self.sizes)) or scores(self, w)
        ids, best = fptree.search(root, weights, 5)
    finally:
        fptree.Rows.scores = scores
    assert {i // 50 for i in ids} == {50} and sum(seen) < 4000
