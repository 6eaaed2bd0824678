"""Remove passages of 100 bytes and more that occur earlier in the corpus, byte by byte exact.

Sorting every suffix of a corpus would move each byte a hundred times.  Suffixes are therefore
sampled by content: of the 40-byte strings in a 100-byte window the one of least hash is its
anchor, so equal windows have equal anchors.  Neighbouring windows share an anchor and form a
segment.

1. Segments are exchanged as hashes.  A segment that occurs earlier as a whole is a repeat.
2. Where segments share an anchor but differ around it, their suffixes are cut from the texts,
   sorted within each task and exchanged as front-coded runs.  A loser tree merges the runs and
   gives the common prefixes of neighbours, from which each window is compared exactly.
3. Each document loses the bytes of its repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.losertree import decoded, front_coded, merged
from marketlens.llm.storage import saved
from marketlens.llm.textarrays import (BYTE_CODES, distinct, packed, planes, powers, prefix_sums, scrambled, span_hashes, text_bytes,
                                       text_slices, unpacked, unplanes)

WINDOW, ANCHOR = 100, 40
ROUND = WINDOW - ANCHOR  # bytes of a window around its anchor
BLOCK_BYTES = 32_000_000
BUCKET_BYTES = 16_000_000
AT = np.uint64(2**30 - 1)
RUN = "bucket int, docs binary, checks binary, anchors binary, segments binary, doc binary, start binary, left binary, count binary"
MARKS = "doc_id long, text_crc long, start long, left long, count long, anchor long, partial boolean"


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, segment hash, first window, its distance to the anchor, and number of windows of each segment."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = prefix_sums(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(sums, at, at + ANCHOR)
    keys = hashes & ~AT | at.astype(np.uint64)
    width = ROUND + 1
    rows = np.concatenate([keys, np.full(-len(keys) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    windows = np.arange(len(data) - WINDOW + 1)
    anchor = (np.minimum(behind[windows], ahead[windows + width - 1]) & AT).astype(np.int64)
    within = windows + WINDOW <= np.repeat(offsets[1:], np.diff(offsets))[windows]
    change = np.ones(len(windows) + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | ~within[:-1] | ~within[1:]
    first, last = np.flatnonzero(within & change[:-1]), np.flatnonzero(within & change[1:])
    left, count = anchor[first] - first, last - first + 1
    whole = scrambled(span_hashes(sums, first, last + WINDOW) + (left * 1000 + count).astype(np.uint64))
    return hashes[anchor[first]], whole, first, left, count


def _exchange(buckets: int):
    """The function that turns documents into segment hashes per bucket of anchors.

    Only the earliest occurrence of a segment within a block is compared with other blocks.  Later
    ones are repeats whatever comes from there; they are sent in a row of their own, whose negative
    bucket keeps them away from all comparisons.
    """

    def block(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, checks = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        order = np.lexsort((checks, ids))
        ids, checks = ids[order], checks[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (checks[1:] != checks[:-1])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new) - 1
        ids, checks = ids[new].astype(np.int64).view(np.uint64) ^ np.uint64(2**63), checks[new]
        shift = np.cumsum([0, *(len(p[0]) for p in parts)])
        doc = np.concatenate([rank[p[2] + s] for p, s in zip(parts, shift)])
        anchors, whole, start, left, count = (np.concatenate([p[k] for p in parts]) for k in range(3, 8))
        bucket = (scrambled(anchors) % np.uint64(buckets)).astype(np.int64)
        by = np.lexsort((start, doc, whole, anchors, bucket))
        bucket, anchors, whole, doc, start, left, count = (c[by] for c in (bucket, anchors, whole, doc, start, left, count))
        fresh = np.ones(len(by), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])
        head = np.maximum.accumulate(np.where(fresh, np.arange(len(by)), 0))
        again = np.flatnonzero((doc != doc[head]) | (start != start[head]))
        first = np.flatnonzero(fresh)
        cuts = np.searchsorted(bucket[first], np.arange(buckets + 1))
        sent = [(int(k), first[cuts[k]:cuts[k + 1]]) for k in np.flatnonzero(np.diff(cuts))]
        if len(again):
            sent.append((-1 - int(scrambled(ids[:1])[0] % np.uint64(buckets)), again))
        for number, own in sent:
            docs = distinct(doc[own])
            hashes = (packed(anchors[own]), planes(whole[own] & np.uint64(2**32 - 1)) + planes(whole[own] >> np.uint64(48))
                      ) if number >= 0 else (None, None)
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((
                number, packed(ids[docs]), planes(checks[docs]), *hashes, planes(np.searchsorted(docs, doc[own])),
                planes(start[own]), left[own].astype(np.uint8).tobytes(), count[own].astype(np.uint8).tobytes()),
                [pa.int32(), *[pa.binary()] * 8])], ["bucket", "docs", "checks", "anchors", "segments", "doc", "start", "left", "count"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                anchors, whole, first, left, count = segments(data, offsets)
                doc = np.searchsorted(offsets, first, "right") - 1
                parts.append((part.column("doc_id").to_numpy(), part.column("text_crc").to_numpy(), doc, anchors, whole,
                              first - offsets[doc], left, count))
                held += len(data)
                if held >= BLOCK_BYTES:
                    yield from block(parts)
                    parts, held = [], 0
        if parts:
            yield from block(parts)

    return send


def _judge(table: pa.Table) -> pa.Table:
    """Repeated segments of a bucket, and the first ones of those that share an anchor but differ (partial)."""
    columns = [[] for _ in range(7)]
    for row in table.to_pylist():
        doc = unplanes(row["doc"])
        none = np.zeros(len(doc), np.uint64)
        half = len(row["segments"] or b"") // 2
        for column, values in zip(columns, (
                none if row["anchors"] is None else unpacked(row["anchors"]),
                none if row["segments"] is None else (unplanes(row["segments"][:half]).astype(np.uint64)
                                                      | unplanes(row["segments"][half:]).astype(np.uint64) << np.uint64(32)),
                (unpacked(row["docs"]) ^ np.uint64(2**63)).view(np.int64)[doc], unplanes(row["checks"])[doc].astype(np.int64),
                unplanes(row["start"]).astype(np.int64), np.frombuffer(row["left"], np.uint8).astype(np.int64),
                np.frombuffer(row["count"], np.uint8).astype(np.int64))):
            column.append(values)
    anchors, whole, doc, check, start, left, count = map(np.concatenate, columns)
    order = np.lexsort((start, check, doc, whole, anchors))
    anchors, whole, doc, check, start, left, count = (c[order] for c in (anchors, whole, doc, check, start, left, count))
    new_anchor, fresh = np.ones(len(order), bool), np.ones(len(order), bool)
    new_anchor[1:] = anchors[1:] != anchors[:-1]
    fresh[1:] = new_anchor[1:] | (whole[1:] != whole[:-1])
    head = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    same_place = (doc == doc[head]) & (check == check[head]) & (start == start[head])
    group = np.cumsum(new_anchor) - 1
    differ = np.bincount(group, fresh)[group] > 1
    if table.column("bucket")[0].as_py() < 0:  # repeats within their blocks
        fresh[:], same_place[:] = False, False
    keep = ~same_place | (fresh & differ)
    return pa.table([pa.array(x) for x in (doc[keep], check[keep], start[keep], left[keep], count[keep],
                                           anchors[keep].view(np.int64), fresh[keep])],
                    names=["doc_id", "text_crc", "start", "left", "count", "anchor", "partial"])


def _suffix_runs(buckets: int):
    """The function that cuts the suffixes at partial segments' anchors and sends them as sorted front-coded runs."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def runs() -> Iterator[pa.RecordBatch]:
            rows.sort()
            start = 0
            while start < len(rows):
                stop = start
                while stop < len(rows) and rows[stop][0] == rows[start][0]:
                    stop += 1
                own = rows[start:stop]
                common, rest, lengths = front_coded([r[1] for r in own])
                yield pa.RecordBatch.from_pylist([{
                    "bucket": own[0][0], "common": planes(np.array(common)), "rest": rest, "lengths": planes(np.array(lengths)),
                    "before": b"".join(r[2] for r in own),
                    "places": np.array([r[3:] for r in own], np.int64).tobytes()}], schema=pa.schema(
                        [("bucket", pa.int32()), *((n, pa.binary()) for n in ("common", "rest", "lengths", "before", "places"))]))
                start = stop
            rows.clear()

        for batch in batches:
            for text, doc, check, found in zip(*(batch.column(c).to_pylist() for c in ("text", "doc_id", "text_crc", "found"))):
                raw = text.encode()
                for s in found:
                    anchor = s["start"] + s["left"]
                    key = (s["anchor"] % 2**64).to_bytes(8, "big")
                    end = s["start"] + s["count"] - 1 + WINDOW
                    before = raw[s["start"]:anchor][::-1].ljust(ROUND, b"\0")
                    rows.append(((s["anchor"] % 2**64 >> 7) % buckets, key + raw[anchor + ANCHOR:end], before, doc, check, anchor,
                                 s["left"] - s["count"] + 1, s["left"]))
            if len(rows) > 200_000:
                yield from runs()
        yield from runs()

    return send


def _compare(table: pa.Table) -> pa.Table:
    """Windows of a bucket's partial segments that occur earlier, as runs of first window and count."""
    rows = table.to_pylist()
    runs = []
    for row in rows:
        common = unplanes(row["common"]).tolist()
        runs.append((decoded(common, row["rest"], unplanes(row["lengths"]).tolist()), common))
    base = np.cumsum([0, *(len(r[0]) for r in runs)])
    order, shared = [], []
    for run, place, prefix in merged(runs):
        order.append(base[run] + place)
        shared.append(prefix)
    shared = np.array(shared) - 8  # bytes behind the anchor; the key before them is the anchor's hash
    before = np.concatenate([np.frombuffer(r["before"], np.uint8).reshape(-1, ROUND) for r in rows])[order]
    places = np.concatenate([np.frombuffer(r["places"], np.int64).reshape(-1, 5) for r in rows])[order]
    doc, check, anchor, least, most = places.T
    by = np.lexsort((anchor, check, doc))
    new = np.ones(len(by), bool)
    new[1:] = (doc[by][1:] != doc[by][:-1]) | (check[by][1:] != check[by][:-1]) | (anchor[by][1:] != anchor[by][:-1])
    rank = np.empty(len(by), np.int64)
    rank[by] = np.cumsum(new)
    left = np.zeros((len(by), ROUND + 1), np.uint64)
    np.cumsum(BYTE_CODES[before] * powers(ROUND), axis=1, out=left[:, 1:])
    repeated = np.zeros((len(by), ROUND + 3), bool)
    for x in range(ROUND + 1):
        live = np.flatnonzero((least <= x) & (x <= most))
        group = np.cumsum(shared < ROUND - x)[live].astype(np.uint64)
        keys = scrambled(scrambled(group) + left[live, x])
        first = np.lexsort((rank[live], keys))
        keys, ranks = keys[first], rank[live][first]
        head = np.ones(len(keys), bool)
        head[1:] = keys[1:] != keys[:-1]
        earliest = ranks[np.maximum.accumulate(np.where(head, np.arange(len(keys)), 0))]
        repeated[live[first], x + 1] = ranks > earliest
    row, edge = np.nonzero(repeated[:, 1:] != repeated[:, :-1])
    row, low, high = row[::2], edge[::2], edge[1::2]  # repeated at distances low to high - 1 from the anchor
    return pa.table([pa.array(v) for v in (doc[row], check[row], anchor[row] - high + 1, high - low)],
                    names=["doc_id", "text_crc", "start", "count"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found")):
            raw = np.frombuffer(text.encode(), np.uint8)
            gone = np.zeros(len(raw) + 1, np.int64)
            if found.is_valid:
                start, count = (found.values.field(k).to_numpy() for k in ("start", "count"))
                np.add.at(gone, start, 1)
                np.add.at(gone, start + count - 1 + WINDOW, -1)
            gone = np.cumsum(gone)[:-1] > 0
            kept.append(raw[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([a + len(b) for a, b in zip(removed, kept)], pa.int64()),
                                          pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of each row of ``docs``.

    A byte goes if it lies in a 100-byte string that also starts earlier: in a document of
    smaller ``doc_id``, or earlier in the same one.  Strings never cross documents.  NULL texts
    are empty; texts under 100 bytes stay whole.  Rows that repeat an id and its text count as one
    document, so they don't remove each other; different texts under one id are ordered by
    checksum; rows without an id come first.  Kept bytes may end within a character.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.select(F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"), "text", F.crc32("text").alias("text_crc"))
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1)
    marks = saved(keyed.mapInArrow(_exchange(buckets), RUN).groupBy("bucket").applyInArrow(_judge, MARKS), "segments")

    key = ["doc_id", "text_crc"]
    partial = marks.where("partial").groupBy(key).agg(F.collect_list(F.struct("start", "left", "count", "anchor")).alias("found"))
    runs = keyed.join(partial, key).mapInArrow(
        _suffix_runs(buckets), "bucket int, common binary, rest binary, lengths binary, before binary, places binary")
    windows = runs.groupBy("bucket").applyInArrow(_compare, "doc_id long, text_crc long, start long, count long")
    windows = saved(windows, "windows")

    found = marks.where("not partial").select(*key, "start", "count").union(windows).groupBy(key).agg(
        F.collect_list(F.struct("start", "count")).alias("found"))
    return keyed.join(found, key, "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(-2**63)))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat earlier 100-byte passages, and a digest of what remains."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
