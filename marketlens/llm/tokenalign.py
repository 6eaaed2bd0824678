"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text into tokens; where both cut at the same byte, a group ends.  Mostly one
token meets one, so groups are found by skipping runs on the diagonal: at the current shift between
the two lists, the ends of twice as many tokens are compared each time until they differ.  Irregular
groups are resolved token by token and set a new shift.  A slice of texts is one pair of lists, worked
on from many starting points at once.

How often two ids meet in the corpus is counted per block first, then added up, so a pair that
every text holds is one row per block; each block then gets the counts of its own pairs back.
A block is stored in many small rows, since writers and readers of tables hold a hundred rows or more at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlens.llm.lexicon import tokenizer_file
from marketlens.llm.merges import byte_characters
from marketlens.llm.storage import saved
from marketlens.llm.textarrays import distinct, planes, scrambled, text_slices, unplanes

BLOCK_LINKS = 4_000_000
ROW_LINKS = 1 << 14  # links in one stored row, about
ROW_GROUP_BYTES = 4 << 20  # compressed; a reader may hold a whole row group of such rows
ANCHORS = 64  # tokens between two starting points, about
BLOCKS = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_links array<long>, groups_sha256 array<string>, "
          "first long, pair array<long>, n array<long>, links binary")
BLOCK_TYPES = [pa.int64(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.string()), pa.int64(), *[pa.list_(pa.int64())] * 2, pa.binary()]
NAMES = ["block", "doc_id", "n_a", "n_b", "n_links", "groups_sha256", "first", "pair", "n", "links"]
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


#: How byte-level vocabularies of this kind cut a text before they merge bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(contents: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoding of a byte-level BPE tokenizer's file, without its special tokens, and the bytes of each id.

    Ids must rise with the order of merges.
    """
    byte_of, file = byte_characters(), json.loads(contents)
    special = {token["content"] for token in file["added_tokens"]}
    vocabulary = file["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in file["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids don't follow the order of its merges")
    ranks = {bytes(byte_of[c] for c in text): k for text, k in vocabulary.items() if text not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        tokens[k] = token
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}), tokens


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece: U+2581 is a space, <0xHH> one byte."""
    pieces = [model.id_to_piece(k) for k in range(model.vocab_size())]
    return [bytes([int(p[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two rising lists of ends at which both have the same end; the last ends must be equal."""
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Sums of scrambled ends tell whether two stretches hold the same ends.
    sums_a, sums_b = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled(x.astype(np.uint64)))]) for x in (a, b))
    # Lanes start behind shared ends among every ANCHORS-th of the first list, and stop where the next one starts.
    some = np.arange(ANCHORS, len(a), ANCHORS) - 1
    at = np.searchsorted(b, a[some])
    anchored = b[at] == a[some]
    i, j = (np.concatenate([[0], x[anchored] + 1]) for x in (some, at))
    stop = np.append(i[1:], len(a))
    begins, ends = [], []

    def alike(i, j, size):
        inside = (i + size <= len(a)) & (j + size <= len(b))
        i, j, size = np.where(inside, i, 0), np.where(inside, j, 0), np.where(inside, size, 0)
        return inside & (sums_a[i + size] - sums_a[i] == sums_b[j + size] - sums_b[j])

    while len(i):
        end_a, end_b = a[i], b[j]
        same = end_a == end_b
        # Irregular groups: the list that is behind takes one more token.
        i, j = i + (end_a < end_b), j + (end_b < end_a)
        # Regular ones: double the stretch while it stays alike, then narrow down where it ends.
        lane = np.flatnonzero(same)
        if len(lane):
            run_i, run_j, length = i[lane], j[lane], np.ones(len(lane), np.int64)
            size, growing = 1, np.arange(len(lane))
            while len(growing):
                growing = growing[alike(run_i[growing], run_j[growing], length[growing] + size)]
                length[growing] += size
                size *= 2
            while size > 1:
                size //= 2
                more = alike(run_i, run_j, length + size)
                length[more] += size
            begins.append(run_i)
            ends.append(run_i + length)
            i[lane] += length
            j[lane] += length
        going = i < stop
        i, j, stop = i[going], j[going], stop[going]
    steps = np.zeros(len(a) + 1, np.int64)
    np.add.at(steps, np.concatenate(begins), 1)
    np.add.at(steps, np.concatenate(ends), -1)
    in_a = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
    return in_a, np.searchsorted(b, a[in_a])


class Spelling:
    """Ids as decimal text with the sign that follows them, to write many of them at once."""

    def __init__(self, size_a: int, size_b: int):
        ids = [[f"{k}{sign}".encode() for sign in signs for k in range(size)] for size, signs in ((size_a, ",|"), (size_b, ",;"))]
        self.table = np.array(ids[0] + ids[1])
        self.size_a, self.size_b = size_a, size_b

    def write(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
        """Each group's tokens in order, those of the first list before those of the second."""
        ends_a, ends_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        ends_a[last_a], ends_b[last_b] = True, True
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        place_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]
        place_b = np.arange(len(b)) + (last_a + 1)[group_b]
        codes = np.empty(len(a) + len(b), np.int64)
        codes[place_a] = a + self.size_a * ends_a
        codes[place_b] = b + self.size_b * ends_b + 2 * self.size_a
        return self.table[codes]


def _align(first: str, second: str):
    """The function that aligns documents and counts the pairs of each block."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (one, bytes_a), two = byte_level_encoding(first), SentencePieceProcessor(model_proto=second)
        bytes_b = piece_tokens(two)
        length_a, length_b = (np.array([len(t) for t in x]) for x in (bytes_a, bytes_b))
        spelling = Spelling(len(bytes_a), len(bytes_b))
        number = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        links: list[np.ndarray] = []
        held = 0

        def block() -> Iterator[pa.RecordBatch]:
            """The block's documents and its distinct pairs, both dealt over its rows."""
            keys = np.concatenate(links)
            pairs, times = distinct(keys, counts=True)
            at = np.searchsorted(pairs, keys).astype(np.uint32)
            ends = np.cumsum([0] + [row[3] for row in rows])
            marks = np.arange(0, len(keys), ROW_LINKS)[1:]
            cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, marks), [len(rows)]]))
            shares = np.linspace(0, len(pairs), len(cuts)).astype(np.int64)
            for start, stop, low, high in zip(cuts, cuts[1:], shares, shares[1:]):
                row = (number, *map(list, zip(*rows[start:stop])), int(low), pairs[low:high], times[low:high],
                       planes(at[ends[start]:ends[stop]]))
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, BLOCK_TYPES)], NAMES)
            rows.clear()
            links.clear()

        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part.column("text").to_pylist()
                spaced = [" " + t if t else "" for t in texts]
                ids_a = [one.encode_ordinary(t) for t in spaced]
                ids_b = two.encode([t or "" for t in texts], num_threads=1)
                for k, text in enumerate(spaced):
                    whole = text.encode()
                    if b"".join([bytes_a[t] for t in ids_a[k]]) != whole or b"".join([bytes_b[t] for t in ids_b[k]]) != whole:
                        ids_a[k] = ids_b[k] = []
                sizes_a, sizes_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (ids_a, ids_b))
                a, b = (np.fromiter(chain.from_iterable(x), np.int64, int(n.sum())) for x, n in ((ids_a, sizes_a), (ids_b, sizes_b)))
                last_a, last_b = shared_ends(np.cumsum(length_a[a]), np.cumsum(length_b[b]))
                links.append(a[last_a] << 32 | b[last_b])
                own = np.searchsorted(last_a, np.concatenate([[0], np.cumsum(sizes_a)]))
                written = spelling.write(a, b, last_a, last_b)
                cuts = np.concatenate([[0], np.cumsum(sizes_a + sizes_b)])
                for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    text = written[cuts[k]:cuts[k + 1]].tobytes().translate(None, b"\0")[:-1]
                    rows.append((doc_id, int(sizes_a[k]), int(sizes_b[k]), int(own[k + 1] - own[k]),
                                 hashlib.sha256(text).hexdigest() if text else ""))
                held += len(last_a)
                if held >= BLOCK_LINKS:
                    yield from block()
                    number, held = number + 1, 0
        if rows:
            yield from block()

    return align


def _count(corpus: pa.Table, counts: pa.Table) -> pa.Table:
    """Puts the corpus-wide counts of a block's pairs to its documents."""
    count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    at = counts.column("at").to_numpy()
    count[at], best[at] = counts.column("count").to_numpy(), counts.column("best").to_numpy()
    schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in RESULT.split(", ")])
    parts = []
    for k in range(len(corpus)):
        row = corpus.slice(k, 1).to_pylist()[0]
        n_links = np.array(row["n_links"], np.int64)
        links = unplanes(row["links"])
        ends = np.concatenate([[0], np.cumsum(n_links)])
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[links])])[ends]) for x in (best, count)]
        parts.append(pa.table([row["doc_id"], row["n_a"], row["n_b"], n_links, n_links, *sums, row["groups_sha256"]], schema))
    return pa.concat_tables(parts)


def align_tokens(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Per row of ``docs``: tokens of both tokenizers, groups, and how usual their links are in the corpus.

    ``first`` is the contents of a byte-level BPE tokenizer's file, ``second`` those of a SentencePiece
    model that puts a space before each text; the first tokenizer gets that space too.  Special strings in
    texts are plain text.  A link is two tokens that end at the same byte, one in each group.
    ``count_sum`` adds up how often each link's ids are linked in all of ``docs``; ``n_best`` counts links
    whose first id is the most usual one for the second (ties included).  ``groups_sha256`` is the
    checksum of all groups as ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts, and texts that either tokenizer alters, have no tokens: zeros and an empty
    checksum.  Repeated rows are counted each; other columns are ignored.
    """
    blocks = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align(first, second), BLOCKS), "token-links",
                   row_group_bytes=ROW_GROUP_BYTES)
    asked = (blocks.select("block", "first", F.posexplode(F.arrays_zip("pair", "n")).alias("_at", "p"))
             .select("block", (F.col("first") + F.col("_at")).alias("at"), "p.pair", "p.n"))
    counts = saved(asked.groupBy("pair").agg(F.sum("n").alias("count")), "token-pairs")
    second_id = F.col("pair").bitwiseAND(F.lit(2**32 - 1))
    most = counts.groupBy(second_id.alias("_second")).agg(F.max("count").alias("_most"))
    counts = (counts.withColumn("_second", second_id).join(most, "_second")
              .select("pair", "count", (F.col("count") == F.col("_most")).cast("long").alias("best")))
    answers = asked.select("block", "at", "pair").join(counts, "pair").select(F.col("block").alias("of_block"), "at", "count", "best")
    return blocks.drop("first", "pair", "n").groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_count, RESULT)


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the ids of a byte-level vocabulary map to those of a piece vocabulary, document by document."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json", tokenizers), pieces)
