"""Near-duplicate groups against comparing every pair of made-up texts."""

from __future__ import annotations

import random
import re

from marketlens.llm import neardup


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """The smallest document reachable from each, over all pairs with 75% shared shingles."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    links = 0
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                links += 1
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return [find(k) for k in range(len(texts))], [len(s) for s in sets], links


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(3000)]
    template = rng.choices(words, k=150)
    texts = []
    for _ in range(60):  # copies with ever more changed words: similarities on both sides of the limit
        base = rng.choices(words, k=rng.randrange(3, 250))
        for changes in (0, 1, 2, 4, 6):
            own = list(base)
            for _ in range(changes):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    texts += [" ".join(template + rng.choices(words, k=rng.randrange(20, 120))) for _ in range(150)]  # a shared template
    texts += [None, "", " \t", "one two", "One  TWO", "one two three"]
    rng.shuffle(texts)
    expected, sizes, links = components(texts)
    assert links > 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    assert [got[k].n_shingles for k in range(len(texts))] == sizes
    assert [got[k].component_id for k in range(len(texts))] == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
