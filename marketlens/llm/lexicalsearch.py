"""Ranked search for the documents that share most with given texts.

One pass reduces documents to the terms that the items ask for and counts how many documents hold
each.  A second pass builds a tree over each block of documents and searches it for every item by
branch and bound (see ``fptree``); the blocks' best documents are then ranked per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm import fptree
from marketlens.llm.storage import saved
from marketlens.llm.textarrays import distinct, planes, text_bytes, text_slices, unplanes, word_hashes, word_spans

BEST = 50
BLOCK_TERMS = 3_000_000  # distinct terms of documents in one tree, about
ITEM_TERMS = 1_000_000  # terms of the items that are searched for together
BLOCKS = "docs long, tokens long, term array<int>, df array<int>, ids binary, lengths binary, sizes binary, terms binary, tf binary"
BLOCK_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), *[pa.binary()] * 5]
NO_ID = -2**63

TERM = np.zeros(256, bool)  # bytes of terms: digits, ASCII letters, and all of other scripts
TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, A-Z read as a-z, and where each text's begin (one entry more)."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, TERM[data])
    return word_hashes(data, starts, ends), first


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, first = _terms(part.column("text"))
            own = [distinct(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("_item"), pa.array(own, pa.list_(pa.int64()))], ["_item", "terms"])


def _vectors(vocabulary):
    """The function that reduces documents to the terms of ``vocabulary``, in blocks."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        parts: list[tuple] = []
        held = docs = tokens = 0

        def block() -> pa.RecordBatch:
            ids, lengths, sizes, terms, tf = (np.concatenate([p[k] for p in parts]) for k in range(5))
            term, df = distinct(terms, counts=True)
            parts.clear()
            row = (docs, tokens, term, df, ids.tobytes(), planes(lengths), planes(sizes), planes(terms), planes(tf))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, BLOCK_TYPES)], BLOCKS.replace(",", "").split()[::2])

        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, first = _terms(part.column("text"))
                lengths = np.diff(first)
                docs, tokens = docs + int((lengths > 0).sum()), tokens + len(hashes)
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = words[at] == hashes
                keys, tf = distinct(np.repeat(np.arange(len(lengths)), lengths)[known] * len(words) + at[known], counts=True)
                owner, terms = np.divmod(keys, len(words))
                sizes = np.bincount(owner, minlength=len(lengths))
                some = sizes > 0
                ids = pc.fill_null(part.column("doc_id"), NO_ID).to_numpy()
                parts.append((ids[some], lengths[some], sizes[some], terms, tf))
                held += len(terms)
                if held >= BLOCK_TERMS:
                    yield block()
                    held = docs = tokens = 0
        if parts:
            yield block()

    return reduce


def _search(items, rank, weights, total: int, tokens: int, count: int):
    """The function that builds a tree per block and looks for each item in it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, sizes = np.frombuffer(row["ids"], np.int64), unplanes(row["sizes"]).astype(np.int64)
            if not len(ids):
                continue
            terms, tf = rank.value[unplanes(row["terms"])], unplanes(row["tf"]).astype(np.int64)
            order = np.lexsort((terms, np.repeat(np.arange(len(ids)), sizes)))
            norm = 100 - 50 + 50 * unplanes(row["lengths"]).astype(np.int64) * total // tokens
            root = fptree.build(ids, norm, sizes, terms[order], tf[order])
            weight = np.zeros(len(weights.value), np.int64)
            for item, asked in items.value:
                own = rank.value[asked]
                weight[own] = weights.value[own]
                found, scores = fptree.search(root, weight, count)
                weight[own] = 0
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item)), pa.array(found), pa.array(scores)],
                                                     ["_item", "doc_id", "score"])

    return search


def search_documents(docs: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """The ``count`` documents that score highest for each row of ``items``: item_id, rank, doc_id, score.

    Both tables need a ``text``, ``docs`` a whole-number ``doc_id``, ``items`` an ``item_id`` of any type; other
    columns are ignored.  Terms are runs of digits, ASCII letters and characters of other scripts, with
    A-Z in lower case.  A term weighs more the fewer documents hold it, and repeated occurrences and
    long documents count for less.  Only scores above 0 are listed; equal scores are ranked by ``doc_id``
    (NULL first).  NULL and empty texts have no terms: such an item finds nothing, such a document isn't
    found.  Repeated rows are documents, or items, of their own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    numbered = saved(items.select("item_id", "text").withColumn("_item", F.monotonically_increasing_id()), "items")
    asked = saved(numbered.select("_item", "text").mapInArrow(_item_terms, "_item long, terms array<long>"), "item-terms")
    blocks = (asked.agg(F.sum(F.size("terms"))).head()[0] or 0) // ITEM_TERMS + 1
    found = [_search_block(spark, docs, asked.where(F.pmod(F.xxhash64("_item"), F.lit(blocks)) == k), count) for k in range(blocks)]
    found = [f for f in found if f is not None]
    if not found:
        found = [spark.createDataFrame([], "_item long, doc_id long, score long")]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("_item").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .join(numbered.select("_item", "item_id"), "_item")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def _search_block(spark: SparkSession, docs: DataFrame, asked: DataFrame, count: int) -> DataFrame | None:
    """Each block's best documents for a bounded number of items; None if the items or documents have no terms."""
    rows = asked.where(F.size("terms") > 0).collect()
    if not rows:
        return None
    own = [np.array(r.terms, np.int64).view(np.uint64) for r in rows]
    words = distinct(np.concatenate(own))
    vectors = saved(docs.mapInArrow(_vectors(spark.sparkContext.broadcast(words)), BLOCKS), "term-vectors")
    total, tokens = vectors.agg(F.sum("docs"), F.sum("tokens")).head()
    if not tokens:
        return None
    df = np.zeros(len(words), np.int64)
    counts = (vectors.select(F.explode(F.arrays_zip("term", "df")).alias("c"))
              .groupBy("c.term").agg(F.sum("c.df").alias("df")).toArrow())
    df[counts.column("term").to_numpy()] = counts.column("df").to_numpy()
    # Terms are numbered anew, most frequent first; weights follow the new numbers.
    by_frequency = np.argsort(-df, kind="stable")
    rank = np.empty(len(words), np.int64)
    rank[by_frequency] = np.arange(len(words))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(n) + 1))) for n in df[by_frequency]], np.int64)
    items = [(r["_item"], np.searchsorted(words, terms)) for r, terms in zip(rows, own)]
    send = spark.sparkContext.broadcast
    return vectors.select("ids", "lengths", "sizes", "terms", "tf").mapInArrow(
        _search(send(items), send(rank), send(weights), total, tokens, count), "_item long, doc_id long, score long")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, for a look at what the corpus knows of it."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
