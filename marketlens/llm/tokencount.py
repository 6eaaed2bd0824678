"""Token counts by finite-state transducers.

Two deterministic machines are composed.  The first reads character classes and says where
pre-tokens start (letters, digits, other signs, white space, English contractions).  Texts are
cut into chunks; for each chunk all entry states are followed at once, which gives the chunk's
map from entry to exit state, and a parallel prefix scan composes these maps, so that every
chunk knows the state it starts in.  The second machine is the vocabulary's merge table (see
``merges``); it has one arc per distinct pre-token, annotated with the number of tokens it emits,
which is compiled when the pre-token is first seen.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.lexicon import tokenizer_file
from marketlens.llm.merges import MergeTable, WordCounts
from marketlens.llm.textarrays import powers, scrambled, text_slices

CHUNK = 64
TOKEN_LIMIT = 1024

# Character classes.  S, R, L and E are the letters that end 's 't 'm 'd, start 're 've, make 'll and end 're 've.
LETTER, S, R, L, E, DIGIT, OTHER, APOSTROPHE, SPACE, WHITE, STOP = range(11)
LETTERS = (LETTER, S, R, L, E)
# States: at a start, in letters, in digits, in other signs, after an apostrophe (alone, with r or v, with l),
# after white space that ends in a space or in another sign.
FRESH, IN_LETTERS, IN_DIGITS, IN_OTHERS, QUOTE, QUOTE_R, QUOTE_L, AFTER_SPACE, AFTER_WHITE = range(9)
HERE, BEFORE = 1, 2  # a pre-token starts at this character, or at the one before


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and emitted starts, by state and class."""
    runs = {**dict.fromkeys(LETTERS, IN_LETTERS), DIGIT: IN_DIGITS, OTHER: IN_OTHERS, APOSTROPHE: QUOTE,
            SPACE: AFTER_SPACE, WHITE: AFTER_WHITE, STOP: FRESH}
    to = np.array([[runs[c] for c in range(11)]] * 9, np.uint8)
    marks = np.full((9, 11), HERE, np.uint8)
    for c in LETTERS:
        marks[IN_LETTERS, c] = 0
    marks[IN_DIGITS, DIGIT] = 0
    for state in (IN_OTHERS, QUOTE):
        for c in (OTHER, APOSTROPHE):
            to[state, c], marks[state, c] = IN_OTHERS, 0
    for state, c, after in ((QUOTE, S, FRESH), (QUOTE, R, QUOTE_R), (QUOTE, L, QUOTE_L)):
        to[state, c], marks[state, c] = after, 0
    for state, end in ((QUOTE_R, E), (QUOTE_L, L)):
        marks[state] |= BEFORE
        for c in LETTERS:
            marks[state, c] = BEFORE
        to[state, end], marks[state, end] = FRESH, 0
    for state in (AFTER_SPACE, AFTER_WHITE):
        for c in range(STOP):
            marks[state, c] = 0 if c in (SPACE, WHITE) else BEFORE | (HERE if state == AFTER_WHITE else 0)
    to[AFTER_SPACE, APOSTROPHE] = IN_OTHERS
    return to, marks


def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            kinds[code] = LETTER
        elif kind == "N":
            kinds[code] = DIGIT
    kinds[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    for letters, kind in (("stmd", S), ("rv", R), ("l", L), ("e", E), ("'", APOSTROPHE), (" ", SPACE)):
        kinds[[ord(x) for x in letters]] = kind
    return kinds


def entry_states(classes: np.ndarray, to: np.ndarray) -> np.ndarray:
    """The state in which each row (chunk) of ``classes`` is entered, by a prefix scan over the chunks' state maps."""
    maps = np.tile(np.arange(len(to), dtype=np.uint8), (len(classes), 1))
    step = to.T.copy()
    for column in classes.T:
        maps = np.take(step.ravel(), maps + column[:, None].astype(np.uint16) * len(to))
    reach = 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), axis=1)
        reach *= 2
    return np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)


def pretoken_starts(classes: np.ndarray, to: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where pre-tokens start; each STOP is one of its own."""
    rows = np.full((-(-len(classes) // CHUNK), CHUNK), STOP, np.uint8)
    rows.ravel()[:len(classes)] = classes
    states = entry_states(rows, to)
    emitted = np.empty_like(rows)
    for k in range(CHUNK):
        emitted[:, k] = marks[states, rows[:, k]]
        states = to[states, rows[:, k]]
    emitted = emitted.ravel()[:len(classes)]
    starts = (emitted & HERE).astype(bool)
    starts[:-1] |= (emitted[1:] & BEFORE).astype(bool)
    return np.flatnonzero(starts)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row of ``docs``, in one pass without a shuffle.

    ``tokenizer`` is the contents of a byte-level BPE tokenizer's file.  Special strings inside
    a text count as one token each, as the tokenizer library has it.  NULL and empty texts have
    no tokens; repeated rows are counted each; columns other than ``doc_id`` and ``text`` are
    ignored; no documents give no rows.
    """
    kinds = docs.sparkSession.sparkContext.broadcast(character_classes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = "|".join(re.escape(t["content"]) for t in json.loads(tokenizer)["added_tokens"])
        special = re.compile(special or "(?!)")
        words, (to, marks) = WordCounts(MergeTable(tokenizer)), transducer()
        codes = np.random.default_rng(7).integers(1, 2**63, 0x110000, dtype=np.uint64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                extra = np.zeros(len(texts), np.int64)
                pieces, owners = [], []
                for k, text in enumerate(texts):
                    parts = special.split(text) if special.search(text) else [text]
                    extra[k] = len(parts) - 1
                    pieces += parts
                    owners += [k] * len(parts)
                joined = "\n".join(pieces) + "\n"
                points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
                stops = np.cumsum([len(p) + 1 for p in pieces]) - 1
                classes = kinds.value[points]
                classes[stops] = STOP
                starts = pretoken_starts(classes, to, marks)
                ends = np.append(starts[1:], len(points))
                real = classes[starts] != STOP
                starts, ends = starts[real], ends[real]
                sums = np.zeros(len(points) + 1, np.uint64)
                np.cumsum(codes[points] * powers(len(points)), out=sums[1:])
                hashes = scrambled((sums[ends] - sums[starts]) * powers(len(sums), "down")[starts])
                size = words.find(hashes, lambda at: [joined[starts[i]:ends[i]] for i in at])
                owner = np.array(owners)[np.searchsorted(stops, starts)]
                tokens = np.bincount(owner, size, len(texts)).astype(np.int64) + extra
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens)],
                    ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
