"""Both ends of the term band, and what a fingerprint's hashes stand for; texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.llm import imatch


def prints(spark, texts, **band):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.crossJoin(imatch.idf_band(docs, **band)).select("doc_id", imatch.fingerprint(F.col("text"), F.col("band")).alias("f"))
    return [r.f for r in rows.orderBy("doc_id").collect()]


def test_a_term_changes_the_hashes_of_its_lexicons_only(spark):
    base = [f"term{k}" for k in range(20)]
    one, other = prints(spark, [" ".join(base), " ".join(base[:-1] + ["changed"])])
    width = imatch.SUBSETS * imatch.DIGITS
    cells = lambda f: [f[2 + k:2 + k + imatch.DIGITS] for k in range(0, width, imatch.DIGITS)]
    differ = sum(a != b for a, b in zip(cells(one), cells(other)))
    assert 1 <= differ <= 2 * imatch.LEXICONS
    # Twenty terms in three lexicons each: a hash stands for about two of them.
    assert sum(c != "...." for c in cells(one)) < 20 * imatch.LEXICONS / 1.5


def test_both_ends_of_the_band(spark):
    # Every text has the common terms and shares the middle ones with few others; ``own`` terms stand in one text only.
    texts = [" ".join([f"common{k}" for k in range(9)] + [f"middle{n // 4}x{k}" for k in range(12)] + [f"own{n}x{k}" for k in range(9)])
             for n in range(400)]
    narrow, wide = prints(spark, texts, most=0.02, least=2), prints(spark, texts, most=0.02)
    assert narrow[0] == narrow[3] and narrow[0] != narrow[4]
    assert wide[0] != wide[3]
