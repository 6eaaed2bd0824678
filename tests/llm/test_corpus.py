"""Corpus operators against brute force on small made-up rows: NULLs, empty and long texts, repeats, clashing columns."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import decontamination, imatch, katz, lexicon, losertree, neardup, packing, pii, quality, repeats, secrets, tokencount

WORDS = "the of river stone light under paper silver morning window garden quiet letter number winter summer".split()


def prose(seed: int, length: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "a", "en", "is", "or"]) for _ in range(length))


LONG = prose(1, 4000)
TEXTS = [prose(2, 300), prose(2, 300), prose(2, 290) + " changed at the end", None, "", "  ", "one two", LONG,
         "x " * 200, prose(3, 120) + " don't  we'll\n\n é ≠ <|endoftext|> 12.5", LONG[:3000] + " " + prose(4, 50)]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with a NULL id, a repeated row and columns named like the operators' own results."""
    rows = [(k, t, "spans", 1) for k, t in enumerate(TEXTS)] + [(None, "no id here", "s", 2), (7, LONG, "spans", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, sequence_id int")


def empty(docs):
    return docs.where("doc_id < -1")


def test_packing_holds_every_token_once(docs):
    contents = lexicon.tokenizer_file("word_bpe_49k.json")
    model = Tokenizer.from_str(contents)
    pieces = packing.pack_documents(docs, contents).collect()
    for k, text in enumerate(TEXTS):
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == k)
        ids = np.frombuffer(b"".join(b for _, b in own), np.uint32).tolist()
        expected = model.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(ids) == sorted(expected * (2 if k == 7 else 1))
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    assert packing.pack_documents(empty(docs), contents).count() == 0


def test_sequences_cost_about_the_same():
    lengths = np.random.default_rng(1).integers(1, 3000, 500)
    pieces = packing.balanced_pieces(lengths)
    assert sum(p[2] for p in pieces) == lengths.sum()
    assert len({p[3] for p in pieces}) == -(-int(lengths.sum()) // 2048)


def test_token_counts_equal_the_library(docs):
    contents = lexicon.tokenizer_file("byte_bpe_50k.json")
    model = Tokenizer.from_str(contents)
    for row in tokencount.count_tokens(docs, contents).where("doc_id is not null").collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text, add_special_tokens=False).ids))


def test_near_duplicates_form_groups(docs):
    rows = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    assert [rows[k].component_id for k in range(3)] == [0, 0, 0]
    assert [rows[k].kept for k in (0, 1, 2, 3, 4, 6, 7, None)] == [True, False, False, True, True, True, True, True]
    assert rows[3].n_shingles == 0 and rows[6].n_shingles == 1 and rows[8].n_shingles == 1
    kept = neardup.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 7").count() == 1
    assert neardup.near_duplicates(empty(docs)).count() == 0


def test_chains_reach_the_smallest_node(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(30, 31), (31, 31)], "a long, b long")
    found = {r.node: r.component for r in neardup.connected(edges).collect()}
    assert found == {**{k: 0 for k in range(1, 21)}, 31: 30}


def test_benchmark_passages_are_cut(spark, docs):
    passage = " ".join(TEXTS[0].split()[20:35])
    benchmark = spark.createDataFrame([(1, passage.upper()), (2, "one two"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark(docs, benchmark, remove=True).collect()}
    assert found[0].contamination.n_hit == 15 and found[0].contamination["items"] == [1]
    assert passage not in found[0].text and found[7].text == LONG and found[3].text is None
    assert found[6].contamination.n_hit == 2 and found[6].text.strip() == ""
    assert decontamination.find_benchmark(docs, benchmark.where("item_id > 9")).where("contamination.n_hit > 0").count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark):
    words = [f"word{k}" for k in range(600)]
    texts = [" ".join(words[:200]), " ".join(words[:200]), " ".join(words[20:220]), " ".join(words[300:500]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.f for r in docs.crossJoin(imatch.idf_band(docs)).select(
        "doc_id", imatch.fingerprint(docs.text, F.col("band")).alias("f")).collect()}
    assert rows[0] == rows[1] and rows[4] == rows[5]
    pair = spark.createDataFrame([(rows[0], rows[1], rows[2], rows[3])], "a string, b string, c string, d string")
    same, edited, other = pair.select(*[imatch.likeness(pair.a, pair[c]) for c in "bcd"]).head()
    assert same == 1 and edited > 0.3 and other < 0.1


def test_copied_and_common_texts_have_fingerprints_of_their_own(spark):
    common = [f"common{k}" for k in range(40)]
    copied = " ".join(f"copied{k}" for k in range(60))
    texts = [" ".join(common[:20]), " ".join(common[:20]) + " rarer", " ".join(common[20:]), copied, copied + " rarest"]
    texts += [copied] * 100 + [" ".join(common) + f" own{k}" for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    band = imatch.idf_band(docs)
    prints = [r.f for r in docs.where("doc_id < 5").crossJoin(band).select(
        "doc_id", imatch.fingerprint(docs.text, F.col("band")).alias("f")).orderBy("doc_id").collect()]
    row = spark.createDataFrame([tuple(prints)], "a string, b string, c string, d string, e string")
    edited, other, copy = row.select(imatch.likeness(row.a, row.b), imatch.likeness(row.a, row.c), imatch.likeness(row.d, row.e)).head()
    assert edited > 0.5 and other < 0.2 and copy > 0.8
    assert sum(prints[3][k:k + 4] != "...." for k in range(2, 130, 4)) > 10


def test_next_document_in_descending_order(docs):
    rows = imatch.following_documents(docs.where("sequence_id = 1 and doc_id <> 7").select("doc_id", "text"), ["doc_id"]).collect()
    order = [10, 9, 8, 6, 5, 4, 3, 2, 1, 0]
    assert {r.doc_id: r.next_doc_id for r in rows} == dict(zip(order, [*order[1:], 10]))


def test_personal_data_is_masked(spark):
    # Made-up addresses and numbers.
    text = "Write to a.b@c.example.org, 10.0.0.256, 10.0.0.25 or +1 (555) 123-4567; card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain words " * 5000), (4, "a@b.c" + ".d" * 9000)], "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in pii.find_personal_data(docs).where("doc_id < 4").collect()}
    assert spans[1][:4] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    masked = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert "[EMAIL]" in masked[1] and "4111" not in masked[1] and masked[2] is None and masked[4] == "[EMAIL]"


def test_random_strings_are_reported_and_words_are_not(spark):
    # Keys drawn for the test; words of the same length stand around them.
    rng = random.Random(5)
    key = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=40))
    keys = [key() for _ in range(30)]
    words = ["".join(rng.choice(WORDS) for _ in range(6)) for _ in range(3000)]
    rows = [(k, " ".join([*words[k * 100:k * 100 + 100], keys[k], 'password="hunter2hunter"'])) for k in range(30)] + [(99, None)]
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    reported = [text[s.start:s.end] for k, text in rows[:-1] for s in found[k].spans if s.kind == "random"]
    assert len(set(reported) & set(keys)) >= 25 and not set(reported) & set(words)
    assert all([s.kind for s in found[k].spans].count("assign") == 1 for k in range(30)) and found[99].spans == []


def test_keys_without_digits_are_reported_with_few_words(spark):
    # Keys drawn for the test; long words recur in other documents around them.
    rng = random.Random(6)
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=24)) for _ in range(40)]
    words = ["".join(rng.choice(WORDS) for _ in range(5)).capitalize() for _ in range(400)]
    rows = [(k, " ".join([*rng.sample(words, 60), key, *rng.sample(words, 20)])) for k, key in enumerate(keys)]
    rows += [(k + 100, rows[k][1]) for k in range(20)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    reported = {texts[r.doc_id][s.start:s.end] for r in found for s in r.spans}
    assert len(reported & set(keys)) >= 35 and len(reported & set(words)) <= secrets.FALSE_SHARE * len(reported)


def test_repeats_equal_brute_force(docs):
    order = sorted({(k, t or "") for k, t in enumerate(TEXTS)})
    seen, expected = set(), {}
    for k, text in order:
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            window = raw[at:at + 100]
            gone[at:at + 100] |= window in seen
            seen.add(window)
        expected[k] = hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest()
    rows = repeats.remove_repeats(docs).where("doc_id is not null").collect()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in rows} == expected
    assert repeats.remove_repeats(empty(docs)).count() == 0


def test_loser_tree_merges_and_keeps_prefixes():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(8))) for _ in range(n)) for n in (30, 0, 7, 55, 1)]
    coded = [losertree.front_coded(r) for r in runs]
    assert [losertree.decoded(*c) for c in coded] == runs
    out = [(runs[r][p], n) for r, p, n in losertree.merged([(r, c[0]) for r, c in zip(runs, coded)])]
    assert [s for s, _ in out] == sorted(s for r in runs for s in r)
    for (a, _), (b, n) in zip(out, out[1:]):
        assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def test_language_model_scores(spark, docs):
    rows = katz.score_documents(docs.selectExpr("*", "doc_id % 5 = 0 as held_out")).collect()
    assert len(rows) == docs.count() and all(r.score < 0 for r in rows)
    assert all(r.n_tokens == len(re.findall(r"\S+", TEXTS[r.doc_id] or "")) + 1 for r in rows if r.doc_id is not None)


def test_quality_learns_from_weak_labels(spark):
    # Made-up insults and junk.
    rng = random.Random(9)
    rows = [(k, prose(k, 80)) for k in range(300)]
    rows += [(k, prose(k, 40) + " " + " ".join(rng.sample(["idiot", "stupid", "scum", "pathetic"], 3))) for k in range(300, 360)]
    rows += [(k, " ### ".join(prose(k, 60).upper().split())) for k in range(360, 420)] + [(999, None)]
    found = {r.doc_id: r.quality for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert np.mean([found[k].kept for k in range(300)]) > 0.97
    assert np.mean([found[k].kept for k in range(300, 420)]) < 0.05 and not found[999].kept


def test_quality_learns_from_all_documents_whatever_the_labels_cover(spark):
    # Made-up insults and junk.
    rng = random.Random(9)
    rows = [(k, prose(k, 80)) for k in range(300)]
    rows += [(k, prose(k, 40) + " " + " ".join(rng.sample(["idiot", "stupid", "scum", "pathetic"], 3))) for k in range(300, 360)]
    rows += [(k, " ### ".join(prose(k, 60).upper().split())) for k in range(360, 420)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good_only = [(k, 1, 0) for k in range(20)]
    for labels in ([], [(k + 9000, q, t) for k, q, t in good_only], good_only):
        labels = spark.createDataFrame(labels, "doc_id long, quality long, toxic long")
        found = {r.doc_id: r.quality.kept for r in quality.score_quality(docs, labels).collect()}
        assert np.mean([found[k] for k in range(300)]) > 0.97
        assert np.mean([found[k] for k in range(300, 420)]) < 0.05


def test_documents_are_kept_where_no_voter_knows_the_tone(spark):
    docs = spark.createDataFrame([(k, " ".join(["Fluss Stein Licht Papier Morgen Garten"] * 3)) for k in range(50)], "doc_id long, text string")
    assert quality.score_quality(docs).where("quality.kept").count() == 50


def test_pipeline_keeps_the_documents_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
    assert docs.count() > 100


def test_parity_maps_never_differ_in_more_bits_than_the_sets():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 2000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (0, 1, 40, 300, 1500, 1500)]
    maps = neardup.parity_maps(np.concatenate(sets), np.array([len(s) for s in sets]))
    for a, one in zip(sets, maps):
        for b, other in zip(sets, maps):
            differing = sum(int(x).bit_count() for x in (one ^ other).view(np.uint64))
            assert differing <= len(np.setxor1d(a, b))
