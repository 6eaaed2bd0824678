"""Token alignment against comparing all ends of each text; texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlens.llm import lexicon, storage, tokenalign
from tests.conftest import data_root


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return lexicon.tokenizer_file("byte_bpe_50k.json"), f.read()


def brute_force(texts, files):
    """Groups and links from plain sets of ends; the byte-level ids are decoded by their own library."""
    one, two = lexicon.load_tokenizer(files[0]), SentencePieceProcessor(model_proto=files[1])
    one.encode_special_tokens = True
    bytes_a, bytes_b = tokenalign.byte_level_encoding(files[0])[1], tokenalign.piece_tokens(two)
    docs, counts = [], Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        if b"".join(bytes_a[k] for k in a) != whole or b"".join(bytes_b[k] for k in b) != whole:
            a = b = []
        ends_a, ends_b = (np.cumsum([len(t[k]) for k in ids]).tolist() for t, ids in ((bytes_a, a), (bytes_b, b)))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        counts.update(links)
        docs.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), sha)
            for n_a, n_b, links, sha in docs]


def test_alignment_equals_comparing_all_ends(spark, files, monkeypatch):
    rng = random.Random(2)
    parts = ["the", " river", "  ", "\n\n", "unbelievably", "Straße", "日本語", "🙂", " 12345", "don't", "<|endoftext|>", "<s>", "xqzv", "\t", "é", "!!"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(200)]
    texts += [None, "", " ", "a▁b", "\0", "<0x41>", "the river " * 30_000, "q" * 5000, texts[0], texts[0]]
    docs = spark.createDataFrame([(k, t, "x", 5) for k, t in enumerate(texts)], "doc_id int, text string, block string, n_a int").repartition(3)
    expected = [(k, *r) for k, r in enumerate(brute_force(texts, files))]
    assert sorted(tuple(r) for r in tokenalign.align_tokens(docs, *files).collect()) == expected
    monkeypatch.setattr(tokenalign, "BLOCK_LINKS", 100)
    assert sorted(tuple(r) for r in tokenalign.align_tokens(docs, *files).collect()) == expected
    assert tokenalign.align_tokens(docs.limit(0), *files).count() == 0


def test_alignment_of_a_corpus(spark, files):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    expected = [(d.doc_id, *r) for d, r in zip(docs, brute_force([d.text for d in docs], files))]
    assert sorted(tuple(r) for r in tokenalign.token_alignment(spark, folder).collect()) == expected


def test_shared_ends():
    rng = np.random.default_rng(4)
    for density in (0.05, 0.5, 0.98):
        a, b = (np.flatnonzero(rng.random(20_000) < density) for _ in range(2))
        a, b = (np.append(x[x < 20_000], 20_001) for x in (a, b))
        in_a, in_b = tokenalign.shared_ends(a, b)
        assert (a[in_a] == np.intersect1d(a, b)).all() and (b[in_b] == a[in_a]).all()


def test_stored_rows_stay_small(spark, files, monkeypatch):
    stored = []

    def saved(*args, **options):
        stored.append(storage.saved(*args, **options))
        return stored[-1]

    monkeypatch.setattr(tokenalign, "saved", saved)
    monkeypatch.setattr(tokenalign, "ROW_LINKS", 1000)
    docs = spark.createDataFrame([(k, f"the river {k} runs " * 20) for k in range(300)], "doc_id int, text string").coalesce(1)
    tokenalign.align_tokens(docs, *files)
    rows = stored[0].select("block", F.length("links").alias("bytes"), F.size("pair").alias("pairs")).collect()
    assert len({r.block for r in rows}) == 1 and max(r.bytes for r in rows) <= 4 * 1200 and max(r.pairs for r in rows) <= 1000
