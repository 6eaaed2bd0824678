"""Personal data in notations that no certain format covers; all names and numbers are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm import pii

WORDS = "river stone light under paper silver morning window garden quiet letter number winter summer".split()


def corpus():
    """Texts with certain formats, with other notations (returned as ``planted``), and with numbers that are no personal data."""
    rng = random.Random(4)
    phone = lambda: f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    name = lambda: rng.choice(WORDS) + str(rng.randrange(100))
    certain = [lambda: f"+1 {phone()}", lambda: f"{name()}@mail{rng.randrange(9)}.example.com"]
    other = [lambda: f"1 {phone()}", lambda: f"001 {phone()}", phone, lambda: f"{name()}(at)mail{rng.randrange(9)}.example.com",
             lambda: f"{name()} [at] example.com"]
    harmless = [lambda: f"{rng.randrange(2000, 2030)}-0{rng.randrange(1, 9)}-1{rng.randrange(9)}", lambda: str(rng.randrange(10**6, 10**7)),
                lambda: f"{rng.randrange(1, 999)} {rng.randrange(100, 999)} {rng.randrange(100, 999)}", lambda: f"{rng.randrange(10**4)}.{rng.randrange(10**5)}"]
    rows, planted = [], {}
    for k in range(1500):
        text = " ".join(rng.choices(WORDS, k=12))
        kinds = certain if k % 3 == 0 else harmless
        item = rng.choice(kinds)()
        if k % 10 == 1:
            item = planted[k] = rng.choice(other)()
        rows.append((k, f"{text} {item} {rng.choice(WORDS)}", "mine"))
    return rows, planted


def test_other_notations_are_found(spark):
    rows, planted = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, _found string")
    found = pii.find_personal_data(docs).collect()
    assert {r["_found"] for r in found} == {"mine"}
    new = {r.doc_id: [r.text[s.start:s.end] for s in r.spans if s.kind in ("number", "address")] for r in found}
    caught = sum(any(item.strip("()") in s or s in item and len(s) > 8 for s in new[k]) for k, item in planted.items())
    wrong = sum(len(spans) for k, spans in new.items() if k not in planted)
    assert caught >= 0.8 * len(planted)
    assert wrong <= 0.1 * sum(map(len, new.values()))


def test_nothing_is_accepted_without_examples(spark):
    rows, planted = corpus()
    docs = spark.createDataFrame([r for r in rows if r[0] % 3], "doc_id long, text string, n string")
    assert pii.find_personal_data(docs).where(F.size("spans") > 0).count() == 0
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert pii.find_personal_data(odd).where(F.size("spans") > 0).count() == 0


@pytest.mark.parametrize("text, base", [("+1 (017) 555-7713", "1 (017) 555-7713"), ("a.b@x.org", "a.b(at)x.org"), ("+49 30 1234567", "0049 30 1234567")])
def test_notations_look_alike(spark, text, base):
    frame = spark.createDataFrame([(text,), (base,)], "match string")
    codes = frame.select(pii.code(pii.notations(F.struct("match"))[0], F.lit(" ")).alias("c")).collect()
    assert codes[0] == codes[1]
