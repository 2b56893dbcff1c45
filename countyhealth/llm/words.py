"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes other than space and the ASCII controls tab to carriage return; A-Z count as a-z.
Texts are hashed in blocks of bounded size, so a very long text costs memory for its words only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Folds case and turns every word break into a space.
FOLD = bytes(32 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNK = 1 << 18
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
STEP = np.uint64(0xA0761D6478BD642F)
_powers: dict[str, np.ndarray] = {}


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in batches of at most `rows` from now on, as thousands of long texts would fill its memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0..n and -n..0's counterparts, modulo 2^64."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, CHUNK + 4096)
        for key, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _chunks(data: bytes) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(data):
        end = min(start + CHUNK, len(data))
        if end < len(data):
            cut = data.rfind(b" ", start, end)
            end = cut + 1 if cut > start else (data.find(b" ", end) + 1 or len(data))
        yield start, end
        start = end


def hashed_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start (one more entry than texts).

    A null text has no words.
    """
    data = b" ".join([t or b"" for t in texts]).translate(FOLD)
    lengths = np.array([len(t or b"") + 1 for t in texts], np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for start, end in _chunks(data):
        part = np.frombuffer(data, np.uint8, end - start, start)
        inside = np.concatenate([[False], part != 32, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        up, down = powers(end - start)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:end - start])])
        hashes.append(mixed((total[last] - total[first]) * down[first]))
        places.append(first + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words; runs may cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * STEP + hashes[k:k + n]
    return mixed(out)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles of `size` words in order, and where each text's start.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(starts)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(per_text)])
    out = np.empty(begins[-1], np.uint64)
    runs = joined(hashes, size)
    long = counts >= size
    at = np.arange(begins[-1]) - np.repeat(begins[:-1], per_text) + np.repeat(starts[:-1], per_text)
    fits = np.repeat(long, per_text)
    out[fits] = runs[at[fits]]
    for n in range(1, size):
        some = np.flatnonzero(counts == n)
        if len(some):
            out[begins[some]] = joined(hashes, n)[starts[some]] ^ np.uint64(n)
    return out, begins


def distinct(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and where each text's start."""
    values = values.copy()
    for a, b in zip(begins[:-1], begins[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[begins[:-1][np.diff(begins) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[begins]


def blocks(batches: Iterable[pa.RecordBatch], text: str, limit: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut batches so that the texts of each piece have about `limit` bytes, or are one long text."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            end = min(int(np.searchsorted(ends, before + limit)) + 1, len(texts))
            yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()
            start = end


def pieces(texts: pa.Array, limit: int = 1 << 20) -> Iterator[list[bytes | None]]:
    """Cut a column of texts into lists of about `limit` bytes, or of one long text."""
    for _, piece in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text", limit):
        yield piece


def packed(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """One binary value for each text, holding its part of the array."""
    return pa.array([values[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])], pa.binary())
