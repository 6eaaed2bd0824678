"""Secrets in texts: known formats, and strings that pass a battery of randomness tests.

Keys and passwords drawn at random use their alphabet evenly and without order; words don't.
For each long run of key characters the encoding is inferred from the characters it uses, and
three tests measure its departure from a random string: chi-squared over the alphabet, the
number of runs above and below the alphabet's middle, and serial correlation.  How often plain
words of the same length or shorter come out as even as that is counted over the whole corpus,
which gives each string a p-value; Benjamini and Hochberg's rule then sets the limit of each
length band so that a given share of the reported strings is false.

Strings of letters only may be words or keys.  They are measured among letters and compared with
those words that recur in different documents and after different text, which a key seldom does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textarrays import prefix_sums, span_hashes, text_bytes, text_slices, word_spans

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
KEYWORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX, LEAST_RANDOM = 6, 20, 24, 16
FALSE_SHARE = 0.05
BANDS = np.array([16, 20, 28, 40])
BINS, BIN_WIDTH = 160, 0.5
CONTEXT_BYTES = 16

HEX_BYTES, KEY_BYTES = np.zeros(256, bool), np.zeros(256, bool)
HEX_BYTES[list(b"0123456789abcdef")] = True
KEY_BYTES[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-")] = True
DIGITS, LOW_HEX, LOW, HIGH_HEX, HIGH, SIGNS = 1, 2, 4, 8, 16, 32
_KIND = np.full(256, SIGNS, np.uint8)
for _chars, _kind in ((b"0123456789", DIGITS), (b"abcdef", LOW_HEX), (b"ghijklmnopqrstuvwxyz", LOW),
                      (b"ABCDEF", HIGH_HEX), (b"GHIJKLMNOPQRSTUVWXYZ", HIGH)):
    _KIND[list(_chars)] = _kind
#: A character's place among digits and letters of one case, and among all 64 signs.
_PLACES = np.zeros((2, 256), np.int64)
for _k in range(26):
    _PLACES[:, [65 + _k, 97 + _k]] = [[10 + _k, 10 + _k], [_k, 26 + _k]]
for _k in range(10):
    _PLACES[:, 48 + _k] = [_k, 52 + _k]
_PLACES[1, list(b"+-")], _PLACES[1, list(b"/_=")] = 62, 63


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All spans' characters one after another, the span of each, and which kinds of characters each span has."""
    lengths = ends - starts
    stops = np.cumsum(lengths)
    flat = data[np.repeat(starts - (stops - lengths), lengths) + np.arange(stops[-1])]
    return flat, np.repeat(np.arange(len(starts)), lengths), np.bitwise_or.reduceat(_KIND[flat], stops - lengths)


def _distances(place: np.ndarray, owner: np.ndarray, size: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The three tests' joint departure, from the characters' places in alphabets of the given sizes."""
    counts = np.bincount(owner * 64 + place, minlength=len(lengths) * 64).reshape(-1, 64)
    uneven = ((counts ** 2).sum(1) * size / lengths - lengths - (size - 1)) / np.sqrt(2 * (size - 1))
    centred = place - (size[owner] - 1) / 2
    inner = owner[1:] == owner[:-1]
    changes = np.bincount(owner[1:], ((centred[1:] > 0) != (centred[:-1] > 0)) & inner, len(lengths))
    serial = np.bincount(owner[1:], centred[1:] * centred[:-1] * inner, len(lengths))
    steps = np.maximum(lengths - 1, 1)
    runs = (changes - steps / 2) / np.sqrt(steps / 4)
    correlation = serial / (size ** 2 - 1) * 12 / np.sqrt(steps)
    return np.maximum(uneven, 0) ** 2 + runs ** 2 + correlation ** 2


def departures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, wide_words: bool = False
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Departure from randomness of each span, whether it is a plain word (letters only), and whether all 64 signs count.

    Words are measured in either alphabet, to compare with strings of that kind; digits only give infinity.
    """
    if not len(starts):
        return np.zeros(0), np.zeros(0, bool), np.zeros(0, bool)
    flat, owner, used = _characters(data, starts, ends)
    word = used & (DIGITS | SIGNS) == 0
    hexadecimal = (used & ~np.uint8(DIGITS | LOW_HEX) == 0) | (used & ~np.uint8(DIGITS | HIGH_HEX) == 0)
    one_case = (used & SIGNS == 0) & ((used & (LOW_HEX | LOW) == 0) | (used & (HIGH_HEX | HIGH) == 0))
    wide = np.where(word, wide_words, ~one_case & ~hexadecimal)
    size = np.select([wide, hexadecimal & ~word], [64, 16], 36)
    place = _PLACES[wide[owner].astype(np.int64), flat]
    return np.where(used == DIGITS, np.inf, _distances(place, owner, size, ends - starts)), word, wide


def _tested(data: np.ndarray, offsets: np.ndarray, wide_words: bool = False):
    starts, ends, _ = word_spans(data, offsets, KEY_BYTES[data])
    long = ends - starts >= LEAST_RANDOM
    starts, ends = starts[long], ends[long]
    away, word, wide = departures(data, starts, ends, wide_words)
    bins = np.minimum(away / BIN_WIDTH, BINS - 1).astype(np.int64)
    return starts, ends, (np.searchsorted(BANDS, ends - starts, "right") - 1) * 2 + wide, bins, word


def _letters_tested(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length band (twice, plus one if both cases are used) and bin of departure of strings of letters."""
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    flat, owner, used = _characters(data, starts, ends)
    both = (used & (LOW_HEX | LOW) > 0) & (used & (HIGH_HEX | HIGH) > 0)
    place = np.where(both[owner], _PLACES[1, flat], _PLACES[0, flat] - 10)
    away = _distances(place, owner, np.where(both, 52, 26), ends - starts)
    return (np.searchsorted(BANDS, ends - starts, "right") - 1) * 2 + both, np.minimum(away / BIN_WIDTH, BINS - 1).astype(np.int64)


def _letter_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Long strings of letters: hashes of the string, its document and the text before it, and its band and bin."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, _, _, word = _tested(data, offsets)
            starts, ends = starts[word], ends[word]
            band, bins = _letters_tested(data, starts, ends)
            sums, own = prefix_sums(data), np.searchsorted(offsets, starts, "right") - 1
            hashes = (span_hashes(sums, starts, ends), span_hashes(sums, offsets[own], offsets[own + 1]),
                      span_hashes(sums, np.maximum(starts - CONTEXT_BYTES, offsets[own]), starts))
            yield pa.RecordBatch.from_arrays([*(pa.array(h.view(np.int64)) for h in hashes), pa.array(band * BINS + bins)],
                                             ["string", "document", "context", "cell"])


def letter_limits(cells: np.ndarray, false_share: float = FALSE_SHARE) -> np.ndarray:
    """As ``limits`` for strings of letters; ``cells`` has distinct strings by band and cases, whether they recur, and bin.

    Recurring words under a limit would be reported too, so they count as false reports.
    """
    out = np.zeros(len(BANDS) * 2, np.int64)
    for band in range(len(out)):
        words = cells[band % 2:band + 1:2, 1].sum(axis=0)
        p = (1 + np.cumsum(words)) / (1 + words.sum())
        once, recurring = np.cumsum(cells[band], axis=1)
        good = np.flatnonzero((p * once[-1] + recurring <= false_share * (once + recurring)) & (once > 0))
        out[band] = good[-1] + 1 if len(good) else 0
    return out


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(BANDS) * 4 * BINS, np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            for wide_words in (False, True):
                _, _, band, bins, word = _tested(*text_bytes(part.column("text")), wide_words)
                counted = word if wide_words else slice(None)
                total += np.bincount(((band * 2 + word) * BINS + bins)[counted], minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])


def limits(cells: np.ndarray, false_share: float = FALSE_SHARE) -> np.ndarray:
    """Per length band and alphabet, the first bin of departure that is no longer reported.

    ``cells`` has counts by band and alphabet, kind (0 strings, 1 plain words) and bin.
    """
    out = np.zeros(len(BANDS) * 2, np.int64)
    for band in range(len(out)):
        words = cells[band % 2:band + 1:2, 1].sum(axis=0)
        p = (1 + np.cumsum(words)) / (1 + words.sum())
        found = np.cumsum(cells[band, 0])
        good = np.flatnonzero(p * found[-1] <= false_share * found) if found[-1] else []
        out[band] = good[-1] + 1 if len(good) and found[good[-1]] else 0
    return out


def known_secrets(text: str, hex_runs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Assignments, access keys and the given hexadecimal runs as (start, place in KINDS, end)."""
    found = [(a, 2, b) for a, b in hex_runs]
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    return found


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of each row of ``docs``, by start, then kind.

    Kinds: ``assign`` (a password, token or key given a value), ``access`` (cloud access keys),
    ``hex`` (24 and more hexadecimal digits) and ``random`` (strings that the tests report and
    no other kind touches).  NULL and empty texts have no spans; repeated rows are each
    searched; other columns are ignored.  Texts are read three times: twice for corpus-wide
    counts, of fixed size, and once to report.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    cells = np.zeros(len(BANDS) * 4 * BINS, np.int64)
    for cell, n in docs.select("text").mapInArrow(_histograms, "cell long, n long").groupBy("cell").sum("n").collect():
        cells[cell] = n
    limit = limits(cells.reshape(len(BANDS) * 2, 2, BINS), false_share)
    strings = docs.select("text").mapInArrow(_letter_strings, "string long, document long, context long, cell long").groupBy("string").agg(
        F.min("cell").alias("cell"), ((F.min("document") < F.max("document")) & (F.min("context") < F.max("context"))).alias("recurs"))
    letters = np.zeros((len(BANDS) * 2, 2, BINS), np.int64)
    for cell, recurs, n in strings.groupBy("cell", "recurs").count().collect():
        letters[cell // BINS, int(recurs), cell % BINS] = n
    letter_limit = letter_limits(letters, false_share)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                points = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                hex_starts, hex_ends, _ = word_spans(data, offsets, HEX_BYTES[data])
                long = hex_ends - hex_starts >= LEAST_HEX
                hex_starts, hex_ends = hex_starts[long], hex_ends[long]
                starts, ends, band, bins, word = _tested(data, offsets)
                reported = ~word & (bins < limit[band])
                letter_band, letter_bins = _letters_tested(data, starts[word], ends[word])
                reported[word] = letter_bins < letter_limit[letter_band]
                starts, ends = starts[reported], ends[reported]
                first, hex_first = np.searchsorted(starts, offsets), np.searchsorted(hex_starts, offsets)
                rows = []
                for k, text in enumerate(part.column("text").to_pylist()):
                    base = points[offsets[k]]
                    runs = slice(hex_first[k], hex_first[k + 1])
                    found = known_secrets(text or "", [(int(a), int(b)) for a, b in zip(
                        points[hex_starts[runs]] - base, points[hex_ends[runs]] - base)])
                    new = slice(first[k], first[k + 1])
                    found += [(int(a), 3, int(b)) for a, b in zip(points[starts[new]] - base, points[ends[new]] - base)
                              if not any(a < y and x < b for x, _, y in found)]
                    rows.append([{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in sorted(found)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "spans"])

    return docs.mapInArrow(search, "doc_id long, spans array<struct<kind:string,start:bigint,end:bigint>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(of, KINDS[:3]), F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")),
                                                              256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
