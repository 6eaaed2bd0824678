"""Token counts of the compiled merge table against the tokenizer library, on made-up words and a corpus."""

from __future__ import annotations

import os
import random

from marketlens.llm import lexicon, merges, tokencount
from tests.conftest import data_root


def test_counts_equal_the_library():
    contents = lexicon.tokenizer_file("byte_bpe_50k.json")
    library, table = lexicon.load_tokenizer(contents), merges.MergeTable(contents)
    rng = random.Random(7)
    letters = ["abcdefghijklmnopqrstuvwxyz", "etaoin", "a", "éñüß", "日本語中文", "0123456789", "=-_#*"]
    words = ["".join(rng.choices(rng.choice(letters), k=rng.randrange(1, 40))) for _ in range(5000)]
    words += ["".join(rng.choices(kind, k=n)) for kind in letters for n in (256, 257, 3000)]
    expected = [len(e.ids) for e in library.encode_batch(words, add_special_tokens=False)]
    assert table.count([w.encode() for w in words]).tolist() == expected
    # A small memory of words, in which they push each other out, gives the same counts.
    import numpy as np
    memory = merges.WordCounts(table, slots=64)
    hashes = np.arange(1, len(words) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for _ in range(2):
        assert memory.find(hashes, lambda at: [words[k] for k in at]).tolist() == expected


def test_counts_of_a_corpus(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    library = lexicon.load_tokenizer(lexicon.tokenizer_file("byte_bpe_50k.json"))
    expected = {d.doc_id: len(e.ids) for d, e in zip(docs, library.encode_batch_fast([d.text or "" for d in docs], add_special_tokens=False))}
    assert {r.doc_id: r.n_tokens for r in tokencount.token_counts(spark, folder).collect()} == expected
