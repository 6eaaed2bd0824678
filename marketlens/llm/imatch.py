"""I-Match document fingerprints in native Spark expressions.

Terms that too many documents use say nothing about a document, so only terms within a band of
inverse document frequency count; copies of a text are one document there.  A text with few
such terms is filled up with common ones, so that short and much copied texts have a fingerprint
too.  Document frequencies are kept by term hash in a table of fixed size: rare terms share an entry, which stays far below the band's limit whatever the
vocabulary.  32 randomised lexicons overlap: each holds a random part of all terms, and each term is in
three of them.  A document's distinct terms are sorted, and those in each lexicon are hashed together as a
set, so a change of some terms leaves other hashes as they were.

Long documents use thinner lexicons (each level keeps half of the terms), so that a document has
two to three terms in a lexicon for any length.  A fingerprint holds its level and the hashes of this level and
the next, by which texts of slightly different lengths can still be compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.columns import let
from marketlens.llm.storage import saved

ENTRIES = 1 << 18
SUBSETS = 32
DIGITS = 4
#: How many lexicons hold each term.
LEXICONS = 3
#: Terms in a larger share of documents than this are outside the band, and so are those in fewer documents than the other.
MOST_DOCUMENTS, LEAST_DOCUMENTS = 0.02, 1
#: Texts with fewer terms within the band than this also count common terms, those with the lowest hashes.
LEAST_TERMS = 8


def distinct_terms(text: Column) -> Column:
    """Hashes of a text's distinct lower-case words."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _entry(term: Column) -> Column:
    return term.bitwiseAND(ENTRIES - 1)


def idf_band(docs: DataFrame, most: float = MOST_DOCUMENTS, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """One row with one array of bits: which entries of the frequency table lie within the band.

    The band leaves out terms of over ``most`` of the documents, and those of fewer than ``least``
    documents, such as misspellings; entries that several rare terms share count all their documents.
    """
    counts = docs.select("text").distinct().select(F.explode(distinct_terms(F.col("text"))).alias("term")).groupBy(
        _entry(F.col("term")).alias("entry")).agg(F.count("*").alias("documents"))
    total = docs.select(F.count_distinct(F.xxhash64("text")).alias("total"))
    # A small corpus keeps terms of up to three documents.
    outside = counts.join(total, (F.col("documents") > F.greatest(F.col("total") * most, F.lit(3))) | (F.col("documents") < least))
    slots = outside.groupBy(F.shiftright("entry", 6).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(entry & 63 as int))")).alias("bits"))
    all_slots = docs.sparkSession.range(ENTRIES // 64).withColumnRenamed("id", "slot")
    bits = all_slots.join(slots, "slot", "left").agg(F.array_sort(F.collect_list(
        F.struct("slot", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("slots"))
    return bits.select(F.transform("slots", lambda s: F.bitwise_not(s["bits"])).alias("band"))


def fingerprint(text: Column, band: Column) -> Column:
    """Level and subset hashes of a text: two digits, then four hexadecimal digits per subset and level."""

    def within(term: Column) -> Column:
        place = _entry(term)
        slot = F.get(band, F.shiftright(place, 6).cast("int"))
        return F.expr("1L") == F.call_function(
            "shiftrightunsigned", slot, place.bitwiseAND(63).cast("int")).bitwiseAND(1)

    def at_level(terms: Column, level: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), level) - 1
        return F.filter(terms, lambda t: F.shiftright(t, 20).bitwiseAND(mask) == 0)

    def hashes(terms: Column) -> Column:
        # Bit k of a term's mask says whether lexicon k holds it; five bits of its hash choose each.
        def mask(term: Column) -> Column:
            return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(
                term, 48 + 5 * k).bitwiseAND(SUBSETS - 1).cast("int")) for k in range(LEXICONS)])

        def one(held: Column, subset: Column) -> Column:
            own = F.filter(held, lambda h: F.call_function("shiftright", h["lexicons"], subset.cast("int")).bitwiseAND(1) == 1)
            return let(own["term"], lambda o: F.when(F.size(o) == 0, "." * DIGITS).otherwise(
                F.lower(F.lpad(F.hex(F.xxhash64(o).bitwiseAND(16 ** DIGITS - 1)), DIGITS, "0"))))

        return let(F.transform(terms, lambda t: F.struct(t.alias("term"), mask(t).alias("lexicons"))), lambda held: F.array_join(
            F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda subset: one(held, subset)), ""))

    def whole(terms: Column) -> Column:
        level = F.greatest(F.floor(F.log2(F.greatest(F.size(terms), F.lit(1)) * 2 / SUBSETS)), F.lit(0)).cast("int")
        return let(level, lambda n: let(at_level(terms, n), lambda own: F.concat(
            F.lpad(n.cast("string"), 2, "0"), hashes(own), hashes(at_level(own, n + 1)))))

    def chosen(terms: Column) -> Column:
        return let(F.filter(terms, within), lambda own: F.when(F.size(own) >= LEAST_TERMS, own).otherwise(F.concat(
            own, F.slice(F.array_sort(F.filter(terms, lambda t: ~within(t))), F.lit(1), LEAST_TERMS - F.size(own)))))

    return let(F.array_sort(let(distinct_terms(text), chosen)), whole)


def likeness(one: Column, other: Column) -> Column:
    """Equal subset hashes as a share of the subsets that either fingerprint uses, from 0 to 1.

    Fingerprints without terms are alike only if equal; those more than one level apart are not.
    """
    width = SUBSETS * DIGITS
    level, other_level = F.substring(one, 1, 2).cast("int"), F.substring(other, 1, 2).cast("int")
    top = F.greatest(level, other_level)

    def part(print_: Column, own: Column) -> Column:
        return F.substring(print_, F.lit(3) + (top - own) * width, F.lit(width))

    def compare(pair: Column) -> Column:
        def digits(which: str, k: Column) -> Column:
            return F.substring(pair[which], k * DIGITS + 1, F.lit(DIGITS))
        steps, empty = F.sequence(F.lit(0), F.lit(SUBSETS - 1)), "." * DIGITS
        same = F.size(F.filter(steps, lambda k: (digits("a", k) == digits("b", k)) & (digits("a", k) != empty)))
        used = F.size(F.filter(steps, lambda k: (digits("a", k) != empty) | (digits("b", k) != empty)))
        return F.when(used == 0, 0.0).otherwise(same / used)

    return F.when(one == other, 1.0).when(F.abs(level - other_level) > 1, 0.0).otherwise(
        let(F.struct(part(one, level).alias("a"), part(other, other_level).alias("b")), compare))


def following_documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_...`` of the given columns from the next row in descending ``doc_id``; the last gets the first.

    Rows are dealt to ranges of ids.  The first row of each range is also given to the range
    before it, where it follows the last row, so no order over all rows is needed.  Equal ids
    are ordered by text; rows without an id come last.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges + 1)], 100 * ranges)).head()[0]
    bounds = F.array(*[F.lit(x).cast("long") for x in sorted(set(cuts or []))])
    place = F.size(F.filter(bounds, lambda b: b < F.col("doc_id")))
    place = F.when(F.col("doc_id").isNull(), 0).otherwise(place)
    again = F.when(F.array_contains(bounds, F.col("doc_id")), F.array(
        F.struct(place.alias("range"), F.lit(False).alias("copy")),
        F.struct(((place + 1) % F.greatest(F.size(bounds), F.lit(1))).alias("range"), F.lit(True).alias("copy")))
    ).otherwise(F.array(F.struct(place.alias("range"), F.lit(False).alias("copy"))))
    dealt = docs.withColumn("_at", F.explode(again))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.col("doc_id").desc_nulls_last(), "text")
    return dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("not _at.copy").drop("_at")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike these and the next document's are.

    The edited copy ends with the start of the next document (in descending ``doc_id``) in place
    of its own last third.  A NULL text counts as empty.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    band = F.broadcast(saved(idf_band(docs), "idf-band"))  # one row of 32 KB
    printed = docs.crossJoin(band).select("*", fingerprint(F.col("text"), F.col("band")).alias("fingerprint")).drop("band")
    chained = following_documents(printed, ["text", "fingerprint"]).withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = chained.select(
        "doc_id", "n_chars", "fingerprint", "next_fingerprint",
        F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut),
                 F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut)).alias("edited"))
    out = edited.crossJoin(band).withColumn("edited_fingerprint", fingerprint(F.col("edited"), F.col("band")))
    return out.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.coalesce("next_fingerprint", F.lit("99"))).alias("near_next"))
