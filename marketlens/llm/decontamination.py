"""Find and cut benchmark passages in training documents.

Each task indexes its documents, shard by shard, in an FM-index and searches the benchmark's
phrases there backwards, all at once.  Only runs of words that the benchmark knows are indexed:
a phrase can occur nowhere else.  Benchmarks are passed to the tasks in blocks of bounded size,
so neither documents nor a large benchmark are ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.fmindex import FMIndex
from marketlens.llm.textarrays import text_bytes, text_slices, word_hashes, word_spans

PHRASE_WORDS = 10
BLOCK_BYTES = 32_000_000

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,words:array<bigint>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                         ("words", pa.list_(pa.int64()))])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, WORD_BYTES[data])
    return word_hashes(data, starts, ends), starts - np.repeat(offsets[:-1], np.diff(first)), \
        ends - np.repeat(offsets[:-1], np.diff(first)), first


class Phrases:
    """The distinct windows of ``size`` words of some benchmark items, and which items hold each."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        hashes, _, _, first = _words(pa.array([t for _, t in items], pa.string()))
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        rows, owners, lengths = [], [], []
        for (item, _), a, b in zip(items, first[:-1], first[1:]):
            words = ids[a:b] + 2
            for k in range(max(1, len(words) - size + 1) if len(words) else 0):
                window = words[k:k + size]
                rows.append(np.pad(window, (0, size - len(window))))
                owners.append(item)
                lengths.append(len(window))
        table = np.array(rows, np.int64).reshape(-1, size)
        self.phrases, phrase = np.unique(table, axis=0, return_inverse=True)
        phrase = phrase.ravel()
        self.lengths = (self.phrases > 0).sum(axis=1)
        order = np.argsort(phrase, kind="stable")
        self.owners = np.array(owners, np.int64)[order]
        self.owned = np.searchsorted(phrase[order], np.arange(len(self.phrases) + 1))
        self.shortest = int(self.lengths.min()) if len(rows) else 0

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in documents whose words start at ``first``: phrase, and place of its first word."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not self.shortest or not len(hashes):
            return nothing
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        starts, ends, _ = word_spans(hashes, first, known)
        long = ends - starts >= self.shortest
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return nothing
        lengths = ends - starts + 1  # a 1 ends each run
        stops = np.cumsum(lengths)
        places = np.repeat(starts - (stops - lengths), lengths) + np.arange(stops[-1])
        text = at[np.minimum(places, len(at) - 1)] + 2
        text[stops - 1] = 1
        index = FMIndex(text)
        phrase, found = index.locate(*index.search(self.phrases, self.lengths))
        return phrase, places[found]


def _item_blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame, into: str = "contamination", remove: bool = False,
                   phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with a column ``into``: words, words inside benchmark phrases, item ids and word ranges.

    Words are runs of ASCII letters, digits and all non-ASCII characters, in lower case.  A
    phrase is ``phrase_words`` consecutive words of a benchmark text, or all of a shorter one.
    ``words`` holds the merged ranges' first and following word in turn.  With ``remove``, the
    text loses these ranges (a space takes their place); other texts stay as they are.

    NULL and empty texts have no words; NULL or empty benchmark texts match nothing; repeated
    rows are each judged; an existing column ``into`` is replaced; empty tables give no hits.
    """
    docs = docs.drop(into)
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(Phrases(b, phrase_words)) for b in _item_blocks(benchmark, BLOCK_BYTES)]
    blocks = blocks or [spark.sparkContext.broadcast(Phrases([], phrase_words))]
    for k, block in enumerate(blocks):
        docs = docs.mapInArrow(_search(block, docs.columns, into, remove and k == len(blocks) - 1),
                               docs.schema if into in docs.columns
                               else T.StructType([*docs.schema, T.StructField(into, T._parse_datatype_string(FOUND))]))
    return docs


def _search(block, columns: list[str], into: str, remove: bool):
    """The function that adds one block's hits to those in column ``into``, if there are any yet."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        for batch in batches:
            for part in text_slices(batch, "text", 8_000_000):
                hashes, starts, ends, first = _words(part.column("text"))
                phrase, at = phrases.find(hashes, first)
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + phrases.lengths[phrase], -1)
                doc = np.searchsorted(first, at, "right") - 1
                items: list[set] = [set() for _ in range(part.num_rows)]
                for d, p in np.unique(np.stack([doc, phrase], 1), axis=0):
                    items[d].update(phrases.owners[phrases.owned[p]:phrases.owned[p + 1]].tolist())
                if into in columns:
                    for d, earlier in enumerate(part.column(into).to_pylist()):
                        items[d].update(earlier["items"])
                        np.add.at(change, first[d] + np.array(earlier["words"][::2], np.int64), 1)
                        np.add.at(change, first[d] + np.array(earlier["words"][1::2], np.int64), -1)
                hit = np.cumsum(change[:-1]) > 0
                run_starts, run_ends, runs = word_spans(hits := hit.view(np.uint8), first, hit)
                total = np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])
                found = [{"n_words": int(b - a), "n_hit": int(total[b] - total[a]), "items": sorted(items[d]),
                          "words": [int(x - a) for pair in zip(run_starts[r:s], run_ends[r:s]) for x in pair]}
                         for d, (a, b, r, s) in enumerate(zip(first[:-1], first[1:], runs[:-1], runs[1:]))]
                arrays = {c: part.column(c) for c in columns} | {into: pa.array(found, FOUND_ARROW)}
                if remove and hit.any():
                    texts = part.column("text").to_pylist()
                    for d in np.unique(np.searchsorted(first, run_starts, "right") - 1):
                        raw, kept, end = texts[d].encode(), [], 0
                        for a, b in zip(run_starts[runs[d]:runs[d + 1]], run_ends[runs[d]:runs[d + 1]]):
                            kept.append(raw[end:starts[a]])
                            end = ends[b - 1]
                        texts[d] = b" ".join([*kept, raw[end:]]).decode()
                    arrays["text"] = pa.array(texts, part.column("text").type)
                yield pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))

    return search


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside a benchmark's 10-word phrases, and which items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_join(F.array_sort(F.col("contamination.items").cast("array<string>")), ",")
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit",
                        F.size("contamination.items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("contamination.n_hit") > 0).alias("contaminated"))
