"""Near-duplicate documents by min-max hashing.

A document is its set of five-word shingles.  Each hash permutation gives two signature values,
the smallest and the largest shingle, so 64 permutations give 128 values: 16 bands of four
minima and 16 of four maxima.  Two sets of similarity 0.75 share no band with probability
(1 - 0.75 ** 4) ** 32, about five in a million.

Documents of equal sets are one node.  In each bucket of a band, nodes are first compared with
one centre only, in a few rounds with different centres, which joins large groups of near copies
without listing their pairs; then all remaining pairs whose nodes still lie in different
components are compared too.  Every link is confirmed on the full sets.

Most pairs of a bucket are told apart before that by a parity map of each set: every shingle flips
one of 512 bits, so two maps never differ in more bits than the sets do in shingles.  Sets of
similarity 0.75 differ in at most a seventh of their summed sizes; this test drops no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import saved
from marketlens.llm.textarrays import (WHITE_SPACE, distinct, powers, scrambled, text_bytes, text_slices,
                                       word_hashes, word_spans)

SHINGLE_WORDS = 5
PERCENT = 75
PERMUTATIONS, BAND_VALUES = 64, 4
#: Four bits are kept of each value.  Of 128 values 30 differ there on average at similarity 0.75, with a standard
#: deviation of 4.8.  Pairs with more than 64 differences (seven deviations) aren't compared in full: fewer than one
#: link in a billion is lost by that, against five in a million that share no band.
MOST_DIFFERENT, PLANES = 64, 4
BITS = [f"bits_{k}" for k in range(2 * PLANES)]
PARITY_BITS = 512
PARITY = [f"parity_{k}" for k in range(PARITY_BITS // 64)]
#: Rounds with other centres before the pairs that are left in a bucket are listed.
STAR_ROUNDS = 2
_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, "
          + ", ".join(f"{b} long" for b in BITS + PARITY))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each text's start."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, ~WHITE_SPACE[data])
    words = word_hashes(data, starts, ends)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(len(words)), out=sums[1:])
    down = powers(len(sums), "down")
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        at = np.arange(a, max(a + 1, b - size + 1) if b > a else a)
        to = np.minimum(at + size, b)
        sets.append(distinct(scrambled((sums[to] - sums[at]) * down[at])))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def parity_maps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, 512 bits that tell whether an odd number of its shingles falls on them, as 8 integers."""
    at = np.repeat(np.arange(len(sizes)), sizes) * PARITY_BITS + (scrambled(hashes) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(at, minlength=len(sizes) * PARITY_BITS).reshape(len(sizes), PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, first = shingle_sets(part.column("text"))
            full = np.diff(first) > 0
            at = first[:-1][full]
            values = np.zeros((2 * PERMUTATIONS, part.num_rows), np.uint64)
            sums = np.zeros((2, part.num_rows), np.uint64)
            if len(at):
                for k, multiplier in enumerate(_MULTIPLIERS):
                    mixed = hashes * multiplier
                    values[k, full] = np.minimum.reduceat(mixed, at)
                    values[k + PERMUTATIONS, full] = np.maximum.reduceat(mixed, at)
                sums[0, full] = np.add.reduceat(scrambled(hashes), at)
                sums[1, full] = np.add.reduceat(scrambled(hashes ^ np.uint64(0x5555)), at)
            bands = np.zeros((2 * PERMUTATIONS // BAND_VALUES, part.num_rows), np.uint64)
            for k in range(BAND_VALUES):
                bands = scrambled(bands + values[k::BAND_VALUES] + np.uint64(k + 1))
            bands = scrambled(bands + np.arange(len(bands), dtype=np.uint64)[:, None])
            mixed = scrambled(values)
            bits = np.concatenate([np.packbits((mixed >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=0).T.copy().view(np.int64)
                                   for k in range(PLANES)] + [parity_maps(hashes, np.diff(first))], 1)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.diff(first)), *(pa.array(s.view(np.int64)) for s in sums),
                pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * len(bands)),
                                         pa.array(bands.T.ravel().view(np.int64))),
                *(pa.array(column) for column in bits.T.copy())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", *BITS, *PARITY])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough; texts of another document under the same id don't count."""
    for batch in batches:
        for part in text_slices(batch, "text", 300_000):
            sets, first = shingle_sets(part.column("text"))
            others, others_first = shingle_sets(part.column("other_text"))
            keep = np.zeros(part.num_rows, bool)
            for k in range(part.num_rows):
                a, b = sets[first[k]:first[k + 1]], others[others_first[k]:others_first[k + 1]]
                if min(len(a), len(b)) * 100 >= PERCENT * max(len(a), len(b)):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    keep[k] = shared * 100 >= PERCENT * (len(a) + len(b) - shared)
            yield pa.RecordBatch.from_arrays([part.column("a").filter(pa.array(keep)),
                                              part.column("b").filter(pa.array(keep))], ["a", "b"])


def _links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) confirmed on the documents' texts."""
    pairs = saved(pairs.distinct(), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = saved(docs.join(ids, "doc_id", "left_semi"), "candidate-texts")
    rows = (pairs.join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text")), "b"))
    return rows.select("a", "b", "text", "other_text").mapInArrow(_confirmed, "a long, b long")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of ``edges`` (a, b).

    Each round links the neighbours of every node to the smallest of them, until all edges
    lead to the smallest node of a component; rounds grow with the logarithm of its size.  The
    edges' number and checksum tell whether a round changed them.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).head())

    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges")
    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        new = saved(small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least"))
                    .where("a <> b").distinct(), "edges")
        after = state(new)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges, before = new, after


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Words are split at ASCII white space and compared with A-Z in lower case; a text of fewer
    than five words is one shingle.  Two documents are linked if their sets' intersection is
    at least 75% of their union; ``component_id`` is the smallest ``doc_id`` reachable.
    Texts without words are linked with nothing.  Repeated rows fall in one component.  A row
    without a ``doc_id`` is linked with nothing either and kept.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = saved(docs.mapInArrow(_sketches, SKETCH), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = saved(usable.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        *[F.first(b).alias(b) for b in BITS + PARITY]), "sets")
    # Most buckets hold one set only: sets meet in them by key, and only members of shared ones fetch their sketch.
    places = sets.select("set_a", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    entries = places.join(shared, "band").join(sets.select("set_a", "node", "n", *BITS, *PARITY), "set_a").drop("set_a")
    entries = saved(entries, "buckets").withColumn("component", F.col("node"))

    def alike(one: str, other: str):
        a, b = (lambda c: F.col(f"{one}{c}")), (lambda c: F.col(f"{other}{c}"))
        different = sum(F.bit_count(reduce(Column.bitwiseOR, [a(c).bitwiseXOR(b(c)) for c in BITS[half::2]])) for half in (0, 1))
        odd = sum(F.bit_count(a(c).bitwiseXOR(b(c))) for c in PARITY)
        return ((different <= MOST_DIFFERENT) & (odd * (100 + PERCENT) <= (a("n") + b("n")) * (100 - PERCENT))
                & (F.least(a("n"), b("n")) * 100 >= F.greatest(a("n"), b("n")) * PERCENT))

    links, components = None, None
    for turn in range(STAR_ROUNDS):
        # First the smallest node of each bucket is its centre, then one by chance.
        rank = F.col("node") if turn == 0 else F.xxhash64("node", "band", F.lit(turn))
        centres = entries.groupBy("band").agg(F.min_by(F.struct("node", "component", "n", *BITS, *PARITY), rank).alias("centre"))
        stars = entries.join(centres, "band").where((F.col("component") != F.col("centre.component")) & alike("", "centre."))
        new = saved(_links(stars.select(F.col("node").alias("a"), F.col("centre.node").alias("b")), docs), "links")
        links = new if links is None else links.union(new)
        components = connected(links)
        entries = entries.drop("component").join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        split = entries.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
            "low < high").select("band")
        entries = saved(entries.join(split, "band"), "split-buckets")

    x, y = entries.alias("x"), entries.alias("y")
    pairs = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component"))
                   & alike("x.", "y.")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    more = saved(_links(pairs, docs), "links")
    if not more.isEmpty():
        components = connected(links.union(more))

    found = sets.join(components, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    out = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
    own = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return out.select("doc_id", "n_shingles", F.when(own, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")
                      ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each component the rows of its smallest ``doc_id``, repeated rows once."""
    removed = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(removed, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
