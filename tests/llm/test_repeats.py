"""What the search for repeated passages exchanges, on made-up texts."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa

from marketlens.llm import repeats


def sent(texts: list[str], buckets: int) -> tuple[int, int]:
    """Bytes and compared segments that a task sends for one block of documents."""
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts),
                                        pa.array([zlib.crc32(t.encode()) for t in texts], pa.int64())], ["doc_id", "text", "text_crc"])
    rows = [r for part in repeats._exchange(buckets)(iter([batch])) for r in part.to_pylist()]
    return (sum(len(v) for r in rows for v in r.values() if isinstance(v, bytes)), sum(len(r["left"]) for r in rows if r["bucket"] >= 0))


def test_more_buckets_send_hardly_more():
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(3000)]
    few, many = (sent(texts, n)[0] for n in (50, 500))
    assert many < 1.2 * few


def test_a_frequent_passage_is_compared_once_per_block():
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefgh ", k=150)) for _ in range(200)]
    shared = "".join(rng.choices("xyz", k=400))
    alone, once = sent(texts, 50)[1], sent([*texts, shared], 50)[1]
    assert sent([*texts, *[shared] * 1000], 50)[1] == once > alone
