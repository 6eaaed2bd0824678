"""Pack documents into training sequences of equal attention cost.

A piece of n tokens costs ``linear * n + quadratic * n ** 2``: attention grows with the square
of a document's share of the sequence.  Documents longer than a sequence first give up whole
sequences; the remainders are assigned in descending length, each to the cheapest sequence
that still has room, and are cut only where no sequence has room for the whole.  Sequences are
as many as the tokens need, so nothing is padded but the last few of a task, which are cut to
powers of two (sizes that trainers keep unpadded).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.lexicon import Lexicon, load_tokenizer, tokenizer_file
from marketlens.llm.textarrays import WHITE_SPACE, text_bytes, text_slices, word_hashes, word_spans

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 2_000_000
END_ID = 1
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int, int, int, int, int]

#: Signs that start a new token after an ASCII letter or digit.  Those of special tokens and contractions don't.
CUTS, ALPHANUMERIC = np.zeros(256, bool), np.zeros(256, bool)
CUTS[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, cut before signs that follow them, and each text's first part (one entry more)."""
    starts, ends, _ = word_spans(data, offsets, ~WHITE_SPACE[data])
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = CUTS[data[1:]] & ALPHANUMERIC[data[:-1]]
    cut[offsets] = False
    cuts = np.flatnonzero(cut)
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def case_free_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words in lower case, as the tokenizer reads them; special tokens (with a bar) keep their case."""
    hashes = word_hashes(data, starts, ends)
    bars = np.searchsorted(starts, np.flatnonzero(data == ord("|")), "right") - 1
    if len(bars):
        hashes[bars] = word_hashes(data, starts[bars], ends[bars], lower=False) ^ np.uint64(1)
    return hashes


def balanced_pieces(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS, linear: float = 1.0,
                    quadratic: float = 1 / 512) -> list[Piece]:
    """Pieces (document, start, length, sequence, offset) that hold each token of ``lengths`` once.

    All sequences but the last are full.  Equal lengths keep their order.
    """
    pieces: list[Piece] = []
    whole = lengths // capacity
    sequence = 0
    for doc in np.flatnonzero(whole):
        for k in range(whole[doc]):
            pieces.append((int(doc), k * capacity, capacity, sequence, 0))
            sequence += 1
    rest = lengths - whole * capacity
    total = int(rest.sum())
    count = -(-total // capacity)
    room = np.full(count, capacity)
    if count:
        room[-1] = total - (count - 1) * capacity
    filled, cost = np.zeros(count, np.int64), np.zeros(count)
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(whole[doc] * capacity), int(rest[doc])
        while left:
            fits = room >= left
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            length = min(left, int(room[at]))
            pieces.append((int(doc), start, length, sequence + at, int(filled[at])))
            cost[at] += linear * length + quadratic * length ** 2
            room[at] -= length
            filled[at] += length
            start, left = start + length, left - length
    return pieces


def powers_of_two(pieces: list[Piece], sequence: int) -> list[Piece]:
    """``pieces`` with the one sequence cut into sequences whose lengths are powers of two."""
    out = [p for p in pieces if p[3] != sequence]
    last = sorted((p for p in pieces if p[3] == sequence), key=lambda p: p[4])
    left = sum(p[2] for p in last)
    room, offset = 1 << (left.bit_length() - 1) if left else 0, 0
    for doc, start, length, _, _ in last:
        while length:
            take = min(length, room - offset)
            out.append((doc, start, take, sequence, offset))
            start, length, offset, left = start + take, length - take, offset + take, left - take
            if offset == room and left:
                room, offset, sequence = 1 << (left.bit_length() - 1), 0, sequence + 1
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   linear: float = 1.0, quadratic: float = 1 / 512) -> DataFrame:
    """One row per piece of a document, with its token ids, its sequence and its place there.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is the
    contents of a tokenizer file.  Each document ends with ``end_id``, so a NULL or empty text
    is a piece of one token.  Repeated rows are packed as often as they occur.  Tasks pack
    their own documents in blocks of bounded size, without a shuffle; ``sequence_id`` is
    unique over all tasks.  No documents give no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(load_tokenizer(tokenizer))
        following = TaskContext.get().partitionId() << 36
        keys: list = []
        texts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            nonlocal following
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            pieces = balanced_pieces(lengths, capacity, linear, quadratic)
            pieces = powers_of_two(pieces, max(p[3] for p in pieces))
            doc, start, length, sequence, offset = (np.array(x) for x in zip(*pieces))
            out = pa.RecordBatch.from_arrays([
                pa.array([keys[d] for d in doc], pa.int64()), pa.array(start),
                pa.array(length), pa.array([texts[d][s:s + n].tobytes() for d, s, n, *_ in pieces], pa.binary()),
                pa.array(lengths[doc]), pa.array(sequence + following), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            following += int(sequence.max()) + 1
            keys.clear()
            texts.clear()
            return out

        held = 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, words = word_parts(data, offsets)
                first, size = lexicon.find(case_free_hashes(data, starts, ends), lambda at: [data[starts[i]:ends[i]].tobytes().decode() for i in at])
                until = np.concatenate([[0], np.cumsum(size)])[words]
                ids = np.insert(lexicon.ids(first, size), until[1:], end_id)
                until = until + np.arange(len(until))
                keys += part.column("doc_id").to_pylist()
                texts += [ids[a:b] for a, b in zip(until[:-1], until[1:])]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield block()
                    held = 0
        if texts:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum in place of each piece's ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
