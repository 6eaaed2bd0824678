"""Texts of an Arrow batch as flat numpy arrays, so that words are found and hashed without a Python loop.

All functions work on slices of bounded size: a slice holds about ``SLICE_BYTES`` of text (or
one longer document), which bounds a task's memory whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 700_000

_rng = np.random.default_rng(20_240_607)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold about ``size`` bytes; each row in exactly one run.

    Memory that Arrow no longer uses goes back to the system after each batch, as a task's process lives on.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts (one entry more than texts); NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside`` bytes, never across texts, and each text's first run (one entry more)."""
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(length: int, kind: str = "up") -> np.ndarray:
    """The first ``length`` powers of BASE, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < length:
        factors = np.full(max(length, 1 << 16), BASE if kind == "up" else BASE_INVERSE)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors)
    return _powers[kind][:length]


def scrambled(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of the given ones."""
    out = hashes ^ (hashes >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def prefix_sums(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running sums of the coded bytes times powers of BASE; differences give the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    return scrambled((sums[ends] - sums[starts]) * powers(len(sums), "down")[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z read as a-z if ``lower``."""
    return span_hashes(prefix_sums(data, BYTE_CODES[LOWER] if lower else BYTE_CODES), starts, ends)


def distinct(values: np.ndarray, counts: bool = False):
    """The sorted distinct values, and how often each occurs if ``counts``."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    if counts:
        return values[first], np.diff(np.append(np.flatnonzero(first), len(values)))
    return values[first]


def packed(sorted_keys: np.ndarray) -> bytes:
    """Sorted integers as differences, stored byte plane by byte plane: the zero planes then compress away."""
    steps = np.diff(sorted_keys.astype(np.uint64), prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(blob: bytes) -> np.ndarray:
    """The integers that ``packed`` stored."""
    planes = np.frombuffer(blob, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def planes(values: np.ndarray) -> bytes:
    """32-bit unsigned integers byte plane by byte plane."""
    return np.ascontiguousarray(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).tobytes()


def unplanes(blob: bytes) -> np.ndarray:
    """The integers that ``planes`` stored."""
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
