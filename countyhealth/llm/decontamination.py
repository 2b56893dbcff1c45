"""Benchmark items in documents, found by SimHash fingerprints of item-sized windows.

A window has as many words as a benchmark item.  Its fingerprint is the sign of 64 sums over its word shingles.  Two
fingerprints that differ in at most 23 bits differ in at most 2 bits in one of their 8 blocks; tables of all values
near an item's block give every item within that radius.  A window at a similarity of 0.8 lies within it with a
probability above 0.9999.  Candidates are verified by the exact similarity of their weighted shingles, the weight of a
shingle being how often it occurs.

A window that shares too few shingles with all items together can't be that similar to one of them, and gets no
fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.llm import words
from countyhealth.sources.tables import read_table

SIZE = 5
PERCENT = 80
RADIUS = 23
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS = 10_000
FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]))
#: Which values of a block are within 2 bits of each other.
NEAR = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= 2


def fingerprints(shingles: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """SimHash of the windows of `width` shingles that begin at `starts`."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[starts + width] - sums[starts]) > width, axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    values, code = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(code[:len(a)], minlength=len(values)), np.bincount(code[len(a):], minlength=len(values))
    return np.minimum(x, y).sum() / np.maximum(x, y).sum()


class Items:
    """Benchmark items with their fingerprints; one table for each length."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.groups: dict[int, dict[str, object]] = {}
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, text in items:
            hashes = words.hashed_words([(text or "").encode()])[0]
            if len(hashes):
                by_length.setdefault(len(hashes), []).append((item, words.joined(hashes, min(SIZE, len(hashes)))))
        for n, group in by_length.items():
            width = len(group[0][1])
            prints = np.concatenate([fingerprints(s, np.zeros(1, np.int64), width) for _, s in group])
            tables = np.stack([NEAR[:, prints[:, block]] for block in range(8)])
            self.groups[n] = {"width": width, "items": group, "prints": prints, "tables": tables,
                              "known": np.unique(np.concatenate([s for _, s in group]))}

        self.shingles: dict[int, np.ndarray] = {}
        for n, group in self.groups.items():
            size = min(SIZE, n)
            self.shingles[size] = np.union1d(self.shingles.get(size, np.empty(0, np.uint64)), group["known"])

    def suspects(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which texts share a shingle with any item, of texts that begin at `starts` among the hashed words."""
        hit = np.zeros(len(starts) - 1, bool)
        for size, known in self.shingles.items():
            some = np.zeros(1 << 20, bool)
            some[known >> np.uint64(44)] = True
            shingles = words.joined(hashes, size)
            at = np.flatnonzero(some[shingles >> np.uint64(44)])
            at = at[np.isin(shingles[at], known)]
            hit[np.searchsorted(starts, at, side="right") - 1] = True
        return hit

    def matches(self, hashes: np.ndarray, percent: int) -> list[dict[str, object]]:
        """The items in a text given by its hashed words: for each item its best windows that don't overlap."""
        out = []
        for n, group in self.groups.items():
            width, known = group["width"], group["known"]
            shingles = words.joined(hashes, min(SIZE, n))
            if len(shingles) < width:
                continue
            hits = known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles
            count = np.concatenate([[0], np.cumsum(hits)])
            # Of width + width shingles a share of `percent` in the union means so many in both.
            starts = np.flatnonzero((count[width:] - count[:-width]) * (100 + percent) >= 2 * width * percent)
            if not len(starts):
                continue
            low, high = starts[0], starts[-1] + width
            prints = fingerprints(shingles[low:high], starts - low, width)
            found = []
            for start, own in zip(starts, prints):
                near = np.flatnonzero(group["tables"][np.arange(8), own].any(axis=0))
                near = near[np.bitwise_count(group["prints"][near] ^ own).sum(axis=1) <= RADIUS]
                found += [(similarity(group["items"][i][1], shingles[start:start + width]), int(start), int(i)) for i in near]
            taken: dict[int, list[int]] = {}
            for share, start, i in sorted(found, key=lambda f: (-f[0], f[1], f[2])):
                if share * 100 >= percent and all(abs(start - s) >= n for s in taken.get(i, [])):
                    taken.setdefault(i, []).append(start)
                    out.append({"item_id": group["items"][i][0], "start": start, "n_words": n, "similarity": float(share)})
        return sorted(out, key=lambda m: (m["start"], m["item_id"] is None, m["item_id"]))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "item_id", item_text: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """Return (row, matches), `row` holding all columns of a document.

    matches lists benchmark items that the text holds: item, first word (from 0), number of words and similarity.  It
    is empty for clean, empty and null texts.  Items without words match nothing; equal items all match.  Items are
    passed to the tasks in parts of bounded size.
    """
    words.bound_batches(docs.sparkSession)
    items = benchmark.select(F.col(key).cast("long"), F.col(item_text).cast("string")).where(F.col(item_text).isNotNull())
    parts = max(1, -(-items.count() // ITEMS))
    place = F.pmod(F.xxhash64(*items.columns), F.lit(parts))

    def finder(part: int) -> F.Column:
        known = Items([tuple(r) for r in items.where(place == part).collect()])

        @F.arrow_udf("array<struct<item_id: long, start: long, n_words: long, similarity: double>>")
        def found(column: pa.Array) -> pa.Array:
            out = []
            for piece in words.pieces(column):
                hashes, starts = words.hashed_words(piece)
                out += [known.matches(hashes[a:b], percent) if hit else [] for a, b, hit in zip(
                    starts[:-1], starts[1:], known.suspects(hashes, starts))]
            return pa.array(out, FOUND)

        return found(F.col(text).cast("string"))

    return docs.select(F.struct("*").alias("row"), F.concat(*[finder(part) for part in range(parts)]).alias("matches"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place in the `documents` table that holds an item of the `benchmark` table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_benchmark_items(docs, read_table(spark, folder, "benchmark")).select("row.doc_id", F.inline("matches"))
