"""Scores against a plain dictionary-based Katz model; texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import katz

END = object()


class Plain:
    """The model in the most direct way."""

    def __init__(self, texts):
        self.one, self.two = Counter(), defaultdict(Counter)
        for words in texts:
            for before, word in zip([END, *words], [*words, END]):
                self.one[word] += 1
                self.two[before][word] += 1
        self.n, self.types = self.one.total(), len(self.one)
        found = Counter(n for after in self.two.values() for n in after.values())
        self.discounts = katz.good_turing(np.array([found[r] for r in range(1, katz.DISCOUNTED + 2)], float))

    def unigram(self, word):
        return (self.one[word] + 0.1) / (self.n + 0.1 * (self.types + 1))

    def bigram(self, before, word):
        after = self.two.get(before, {})
        total = sum(after.values()) + katz.RESERVED
        keep = lambda n: n * self.discounts[min(n, katz.DISCOUNTED + 1)] / total
        if after.get(word):
            return keep(after[word])
        if not after:
            return self.unigram(word)
        return (1 - sum(map(keep, after.values()))) / (1 - sum(map(self.unigram, after))) * self.unigram(word)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_scores_equal_a_plain_model(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(words[min(int(rng.expovariate(0.03)), 299)] for _ in range(rng.randrange(0, 60))) for _ in range(400)]
    texts += [None, "", "W1 w2\tw3", "never seen words", "x " * 3000, texts[3], texts[3]]
    rows = [(k, t, k % 10 == 0, "mine") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, held_out boolean, block string").repartition(3)
    model = Plain([split(t) for _, t, held_out, _ in rows if not held_out])
    # Every distribution sums to one, with the words that training lacks as one more word.
    for before in (END, "w0", "w250", "x"):
        assert sum(model.bigram(before, w) for w in [*model.one, "unknown"]) == pytest.approx(1)

    def check():
        got = {r.doc_id: r for r in katz.score_documents(docs).collect()}
        assert len(got) == len(rows)
        for k, text, held_out, _ in rows:
            own = split(text)
            pairs = list(zip([END, *own], [*own, END]))
            assert got[k].score == pytest.approx(sum(math.log10(model.bigram(*p)) for p in pairs))
            assert got[k].base_score == pytest.approx(sum(math.log10(model.unigram(w)) for _, w in pairs))
            assert (got[k].n_tokens, got[k].n_known, got[k].held_out, got[k].train_tokens) == (
                len(pairs), sum(model.one[w] > 0 for _, w in pairs), held_out, model.n)

    check()
    # Many blocks, partitions and words whose followers are dealt give the same scores.
    for name, value in (("BLOCK_BYTES", 2000), ("BUCKET_TOKENS", 500), ("DEALT", 30)):
        monkeypatch.setattr(katz, name, value)
    check()


def test_without_training_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", True), (None, "a", None)], "doc_id long, text string, held_out boolean")
    only = katz.score_documents(docs.where("held_out")).head()
    assert only.n_known == 0 and only.train_tokens == 0 and only.score == pytest.approx(only.base_score)
    assert {r.doc_id for r in katz.score_documents(docs).collect()} == {1, None}
    assert katz.score_documents(docs.where(F.lit(False))).count() == 0
