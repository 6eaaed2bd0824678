"""Score documents with a Katz backoff language model of their own corpus.

Bigrams seen in training keep their Good-Turing discounted frequency; what the discounts free
goes to the unseen followers of a word in proportion to their unigram probability, by a weight
that makes each word's distribution sum to one.  Every word has statistics of its own.

No table of words or bigrams has to fit one machine.  Documents are coded in blocks; a block asks
once for each of its distinct words and bigrams.  Counts are added up in tables that are partitioned
by word, or by the first word of a bigram, and each block gets the counts of its own back.  A very
frequent bigram thus costs a few bytes per block, and not a row per document; the followers of
very frequent words are dealt to many partitions.  Words are numbered so that frequent ones have
small numbers, which keeps what is exchanged short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import saved
from marketlens.llm.textarrays import (WHITE_SPACE, distinct, packed, planes, scrambled, text_bytes, text_slices, unpacked,
                                       unplanes, word_hashes, word_spans)

END = np.uint64(1)  # ends each document; also what its first word follows
SMOOTHING = 0.1
DISCOUNTED = 5  # bigrams seen more often keep their frequency
RESERVED = 0.01  # part of an occurrence that each word keeps for unseen followers, whatever the discounts free
BLOCK_BYTES = 16_000_000
BUCKET_TOKENS = 2_000_000
DEALT = 250_000  # occurrences of a word for which its followers take one more partition

BLOCKS = "block long, total long, ids binary, sizes binary, tokens binary, words binary, n binary"
WORDS = "bucket int, block long, words binary, at binary, n binary"
NUMBERED = "of_block long, at binary, number binary, counts binary, total long, types long"
PAIRS = "bucket int, of_block long, contexts binary, followers binary, word binary, n binary, words binary, counts binary"
ANSWERS = "of_block long, bucket int, seen binary, context long, sums array<double>"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}
CODEC = pa.Codec("zstd")


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows with the columns of ``schema``."""
    fields = [f.split() for f in schema.split(", ")]
    return pa.table([pa.array(v, TYPES[t]) for v, (_, t) in zip(zip(*rows), fields)] if rows else [pa.array([], TYPES[t]) for _, t in fields],
                    names=[name for name, _ in fields])


def _pressed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed."""
    values = values.astype(np.uint64)
    low, high = planes(values & np.uint64(2**32 - 1)), values >> np.uint64(32)
    plain = low + planes(high) if high.any() else low
    return len(values).to_bytes(8, "little") + len(plain).to_bytes(8, "little") + CODEC.compress(plain, asbytes=True)


def _unpressed(blob: bytes) -> np.ndarray:
    """The numbers that ``_pressed`` stored."""
    count, size = int.from_bytes(blob[:8], "little"), int.from_bytes(blob[8:16], "little")
    plain = CODEC.decompress(blob[16:], size, asbytes=True)
    low = unplanes(plain[:4 * count]).astype(np.int64)
    return low | unplanes(plain[4 * count:]).astype(np.int64) << 32 if size > 4 * count else low


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by END, and where each text's start (one entry more)."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, ~WHITE_SPACE[data])
    return np.insert(word_hashes(data, starts, ends), first[1:], END), first + np.arange(len(first))


def _blocks(block_bytes: int):
    """The function that codes documents by the words of their block, frequent ones first, with their training occurrences there."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts: list[tuple] = []
        held = 0

        def block() -> list[pa.RecordBatch]:
            ids, held_out, sizes, hashes = (np.concatenate([p[k] for p in parts]) for k in range(4))
            parts.clear()
            words, times = distinct(hashes, counts=True)
            order = np.argsort(-times, kind="stable")
            place = np.empty(len(words), np.int64)
            place[order] = np.arange(len(words))
            coded = place[np.searchsorted(words, hashes)]
            n = np.bincount(coded, np.repeat(~held_out, sizes), len(words)).astype(np.int64)
            return _table(BLOCKS, [(number, int(n.sum()), ids.tobytes(), _pressed(sizes << 1 | held_out), _pressed(coded),
                                    words[order].tobytes(), _pressed(n))]).to_batches()

        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, first = tokens(part.column("text"))
                parts.append((pc.fill_null(part.column("doc_id"), -2**63).to_numpy(),
                              part.column("held_out").to_numpy(zero_copy_only=False), np.diff(first), hashes))
                held += part.column("text").nbytes
                if held >= block_bytes:
                    yield from block()
                    number, held = number + 1, 0
        if parts:
            yield from block()

    return code


def _ask_words(buckets: int):
    """The function that asks for the number and count of each block's words."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            words, n = np.frombuffer(row["words"], np.uint64), _unpressed(row["n"])
            bucket = (scrambled(words) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((words, bucket))
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[k]:cuts[k + 1]]
                yield from _table(WORDS, [(int(k), row["block"], packed(words[own]), _pressed(own), _pressed(n[own]))]).to_batches()

    return ask


def _number_words(buckets: int):
    """The function that adds up a bucket's words and numbers them, the most frequent first."""

    def number(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        asked = [unpacked(r["words"]) for r in rows]
        words = distinct(np.concatenate([*asked, np.array([END])]))  # END is the same number everywhere
        places = [np.searchsorted(words, a) for a in asked]
        count = np.zeros(len(words), np.int64)
        for place, row in zip(places, rows):
            count[place] += _unpressed(row["n"])
        rank = np.empty(len(words), np.int64)
        rank[np.lexsort((words, -count, words != END))] = np.arange(len(words))
        numbers = np.where(words == END, 0, rank * buckets + rows[0]["bucket"])
        sums = [(int(count.sum()), int((count > 0).sum()))] + [(0, 0)] * (len(rows) - 1)
        return _table(NUMBERED, [(r["block"], r["at"], _pressed(numbers[p]), _pressed(count[p]), *s) for r, p, s in zip(rows, places, sums)])

    return number


class Block:
    """Documents by word numbers of their block, with each word's number and count in the corpus."""

    def __init__(self, row: dict, numbered: list[dict]):
        self.ids = np.frombuffer(row["ids"], np.int64)
        sizes = _unpressed(row["sizes"])
        self.held_out, self.sizes = (sizes & 1).astype(bool), sizes >> 1
        self.tokens = _unpressed(row["tokens"])
        self.first = np.cumsum(self.sizes) - self.sizes
        at, number, counts = (np.concatenate([_unpressed(r[c]) for r in numbered]) for c in ("at", "number", "counts"))
        self.number, self.counts = np.empty_like(number), np.empty_like(counts)
        self.number[at], self.counts[at] = number, counts

    def pairs(self) -> np.ndarray:
        """Each token's bigram: the word before it (END for the first), and its own."""
        before = np.concatenate([[0], self.tokens[:-1]])
        before[self.first] = np.flatnonzero(self.number == 0)
        return before << 32 | self.tokens

    def buckets(self, pairs: np.ndarray, buckets: int, dealt: int) -> np.ndarray:
        """Where each bigram is counted: by its first word, and by part of the followers if that is very frequent."""
        before, word = pairs >> 32, pairs & (2**32 - 1)
        part = scrambled(self.number[word].astype(np.uint64)) % (self.counts[before] // dealt + 1).astype(np.uint64)
        return (scrambled(scrambled(self.number[before].astype(np.uint64)) + part) % np.uint64(buckets)).astype(np.int64)


def _ask_pairs(buckets: int, dealt: int):
    """The function that asks for the counts of a block's bigrams, in one message per bucket."""

    def ask(blocks: pa.Table, numbered: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = Block(row, numbered.to_pylist())
        every = block.pairs()
        pairs = distinct(every)
        n = np.bincount(np.searchsorted(pairs, every[np.repeat(~block.held_out, block.sizes)]), minlength=len(pairs))
        bucket = block.buckets(pairs, buckets, dealt)
        before, word = pairs >> 32, pairs & (2**32 - 1)
        order = np.lexsort((block.number[word], block.number[before], bucket))
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for k in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[k]:cuts[k + 1]]
            contexts, followers = distinct(block.number[before[own]], counts=True)
            words, first = np.unique(block.number[word[own]], return_index=True)
            counts = block.counts[word[own]][first]
            rows.append((int(k), row["block"], packed(contexts), _pressed(followers), _pressed(np.searchsorted(words, block.number[word[own]])),
                         _pressed(n[own]), packed(words), _pressed(counts)))
        return _table(PAIRS, rows)

    return ask


def _count_pairs(mass: float):
    """The function that adds up a bucket's bigrams, answers each block, and sums up what follows each word."""

    def add(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        context = np.concatenate([np.repeat(unpacked(r["contexts"]).astype(np.int64), _unpressed(r["followers"])) for r in rows])
        at = [_unpressed(r["word"]) for r in rows]
        word = np.concatenate([unpacked(r["words"]).astype(np.int64)[a] for r, a in zip(rows, at)])
        unigram = np.concatenate([_unpressed(r["counts"])[a] for r, a in zip(rows, at)])
        n = np.concatenate([_unpressed(r["n"]) for r in rows])
        order = np.lexsort((word, context))
        new = np.ones(len(order), bool)
        new[1:] = (context[order][1:] != context[order][:-1]) | (word[order][1:] != word[order][:-1])
        first, key = order[new], np.empty(len(order), np.int64)
        key[order] = np.cumsum(new) - 1
        total = np.bincount(key, n).astype(np.int64)
        cuts = np.cumsum([len(a) for a in at])[:-1]
        bucket = rows[0]["bucket"]
        answers = [(r["of_block"], bucket, _pressed(t), None, None) for r, t in zip(rows, np.split(total[key], cuts))]
        # Contexts of which a block has an unseen follower, so that it needs their weight.
        for row, unseen, own in zip(rows, np.split(total[key] == 0, cuts), np.split(context, cuts)):
            answers += [(row["of_block"], None, None, c, None) for c in np.unique(own[unseen]).tolist()]
        seen = total > 0
        contexts, group = np.unique(context[first][seen], return_inverse=True)
        times = total[seen]
        sums = np.stack([*(np.bincount(group, times == r, len(contexts)) for r in range(1, DISCOUNTED + 2)),
                         np.bincount(group, times * (times > DISCOUNTED), len(contexts)),
                         np.bincount(group, (unigram[first][seen] + SMOOTHING) / mass, len(contexts))], 1)
        return _table(ANSWERS, answers + [(None, None, None, c, s) for c, s in zip(contexts.tolist(), sums.tolist())])

    return add


def good_turing(found: np.ndarray) -> np.ndarray:
    """Discounts of bigrams seen 0, 1, ... DISCOUNTED and more times, from how many bigrams are seen 1, 2, ... times.

    Where the counts are too few for a valid Good-Turing estimate, half an occurrence is discounted.
    """
    discounts = np.ones(DISCOUNTED + 2)
    most = (DISCOUNTED + 1) * found[DISCOUNTED] / max(found[0], 1)
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * found[r] / max(found[r - 1], 1) / r
        value = (ratio - most) / (1 - most) if most < 1 else 0
        discounts[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return discounts


def backoff_weight(seen: list[Column], discounts: np.ndarray) -> Column:
    """What multiplies the unigram probability of a word's unseen followers, so that all followers sum to one.

    ``seen`` are the numbers of followers seen 1, 2, ... DISCOUNTED and once more often, the occurrences
    of those seen more than DISCOUNTED times, and the unigram probability of all seen ones.
    """
    times = range(1, DISCOUNTED + 1)
    total = sum((s * r for r, s in zip(times, seen)), seen[-2]) + RESERVED
    kept = sum((s * float(r * discounts[r]) for r, s in zip(times, seen)), seen[-2])
    return (1 - kept / total) / (1 - seen[-1])


def _score(discounts: np.ndarray, buckets: int, dealt: int, mass: float):
    """The function that puts the answers to a block's questions back to its tokens."""

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        rows = answers.to_pylist()
        block = Block(blocks.to_pylist()[0], [r for r in rows if r["number"] is not None])
        asked = block.pairs()
        pairs = distinct(asked)
        before, word = pairs >> 32, pairs & (2**32 - 1)
        order = np.lexsort((block.number[word], block.number[before], block.buckets(pairs, buckets, dealt)))
        seen = np.zeros(len(pairs), np.int64)
        seen[order] = np.concatenate([_unpressed(r["seen"]) for r in sorted((r for r in rows if r["seen"] is not None), key=lambda r: r["bucket"])])
        needed = [(r["context"], r["weight"]) for r in rows if r["context"] is not None]
        weights = np.ones(len(block.number))  # a word that training lacks leaves all to the unigrams
        if needed:
            context, weight = map(np.array, zip(*needed))
            by_number = np.argsort(block.number)
            weights[by_number[np.searchsorted(block.number, context, sorter=by_number)]] = weight
        unigram = (block.counts + SMOOTHING) / mass
        kept = seen * discounts[np.minimum(seen, DISCOUNTED + 1)] / (block.counts[before] + RESERVED)
        log = np.log10(np.where(seen > 0, kept, weights[before] * unigram[word]))[np.searchsorted(pairs, asked)]
        sums = [np.add.reduceat(v, block.first) for v in ((block.counts > 0).astype(np.int64)[block.tokens],
                                                          np.log10(unigram)[block.tokens], log)]
        return pa.table([pa.array(x) for x in (block.ids, block.held_out, block.sizes, *sums)],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of each row of ``docs`` under a bigram model of the rows that are not ``held_out``.

    ``docs`` needs ``doc_id``, ``text`` and the boolean ``held_out``.  Words are split at ASCII
    white space, with A-Z in lower case; each text ends with an end token, which is all that a NULL
    or empty text has.  ``base_score`` is the smoothed unigram probability.  Repeated rows are
    counted and scored each.  Without training rows every text has the same unknown words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = saved(docs.mapInArrow(_blocks(BLOCK_BYTES), BLOCKS), "blocks")
    tokens_ = blocks.agg(F.sum("total")).head()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), tokens_ // BUCKET_TOKENS + 1)
    numbered = saved(blocks.select("block", "words", "n").mapInArrow(_ask_words(buckets), WORDS)
                     .groupBy("bucket").applyInArrow(_number_words(buckets), NUMBERED), "words")
    total, types = numbered.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "types")]).head()
    mass = total + SMOOTHING * (types + 1)
    coded = blocks.select("block", "ids", "sizes", "tokens").groupBy("block")
    asked = coded.cogroup(numbered.drop("total", "types").groupBy("of_block")).applyInArrow(_ask_pairs(buckets, DEALT), PAIRS)
    answers = saved(asked.groupBy("bucket").applyInArrow(_count_pairs(mass), ANSWERS), "bigrams")

    sums = [F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(DISCOUNTED + 3)]
    contexts = answers.where("sums is not null").groupBy("context").agg(*sums)
    found = contexts.agg(*[F.coalesce(F.sum(f"s{k}"), F.lit(0.0)) for k in range(DISCOUNTED + 1)]).head()
    discounts = good_turing(np.array(found))
    weight = backoff_weight([F.col(f"s{k}") for k in range(DISCOUNTED + 3)], discounts)
    needed = (answers.where("seen is null and sums is null").select("of_block", "context").distinct()
              .join(contexts.select("context", weight.alias("weight")), "context"))
    answered = (numbered.select("of_block", "at", "number", "counts")
                .unionByName(answers.where("seen is not null").select("of_block", "bucket", "seen"), allowMissingColumns=True)
                .unionByName(needed, allowMissingColumns=True))
    scores = coded.cogroup(answered.groupBy("of_block")).applyInArrow(_score(discounts, buckets, DEALT, mass), SCORES)
    return scores.withColumns({"doc_id": F.nullif("doc_id", F.lit(-2**63)), "train_tokens": F.lit(total).cast("long")})


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(docs.withColumn("held_out", held_out)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
