"""Scoring texts by a two-word language model whose pair counts live in a log-frequency Bloom filter.

Counts are rounded to levels: up to EXACT each count is one, above it they lie STRETCH apart.  A pair of words is put into
the filter once for each level up to its own; probing for the highest level that is there gives the count back, within 5%.
The number of probes grows with the logarithm of the training texts, so that pairs found by mistake add up to little for any
first word, however many words there are.  Words have exact counts, in a table that the base score needs as well.

Both are cut by hash into buckets of bounded size, and texts into blocks.  A block sends each bucket the distinct hashes it
has there, with their counts in training texts; the bucket learns from all of them and answers each block in the order asked.
So no task holds more than a bucket or a block, and the model never goes to all tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.llm import words
from countyhealth.session import materialize
from countyhealth.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)
EXACT = 10
STRETCH = 1.1
#: A probe tests about eight bits of one 64-bit word at once, in one of these patterns.  At PER_WORD entries for each word and
#: probe it is wrong one time in 2^7.
MASKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(5).integers(0, 64, (1 << 14, 8), np.uint64), axis=1)
PER_WORD = 4.8
#: Probes at levels above the first.  A mistake there only changes the count of a pair that exists.
ABOVE = 2
#: The highest level, which fits a byte; it stands for more than 10^11 occurrences.
TOP = 255
#: Text bytes for each bucket of hashes, and tokens of a block of texts, at some six bytes each.
BUCKET = 8_000_000
GATHERED = 1_000_000
#: Bytes of hashes that are looked up in a filter at a time.
SLICE = 2_000_000


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text starts."""
    hashes, starts = words.hashed_words(texts)
    return np.insert(hashes, starts[1:], END), starts + np.arange(len(starts))


def pairs(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each token the hash of the one before it (the end, for a text's first) and itself."""
    before = np.concatenate([[END], hashes[:-1]]).astype(np.uint64)
    before[starts[:-1]] = END
    return words.mixed(before * words.STEP + hashes)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def packed_hashes(hashes: np.ndarray) -> bytes:
    """Ascending hashes as their differences, highest bytes apart from lower ones, as these are mostly 0 and compress well."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


class Block(NamedTuple):
    """Texts as tokens: how many each has, and for words and for pairs the distinct hashes in order and each token's place there."""
    sizes: np.ndarray
    starts: np.ndarray
    words: tuple[np.ndarray, np.ndarray]
    pairs: tuple[np.ndarray, np.ndarray]


def block_of(texts: pa.ChunkedArray) -> Block:
    held = [tokens(piece) for chunk in texts.chunks for piece in words.pieces(chunk)]
    hashes, sizes = np.concatenate([h for h, _ in held]), np.concatenate([np.diff(s) for _, s in held])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return Block(sizes, starts, np.unique(hashes, return_inverse=True), np.unique(pairs(hashes, starts), return_inverse=True))


def gram_counts(blocks: DataFrame, buckets: int, probes: int) -> DataFrame:
    """Training counts of each block's distinct words (size 1) and pairs (size 2) as (size, bucket, block, counts, total, distinct).

    `counts` answers in the order of the hashes: exact counts of words as 8 bytes each, levels of pairs as one.  A bucket's
    total and number of distinct training tokens are in one of its rows, the others have 0.
    """
    def ask(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block = block_of(rows["text"])
        learned = np.repeat(~rows["held_out"].to_numpy(), block.sizes)
        asked = []
        for size, (hashes, code) in ((1, block.words), (2, block.pairs)):
            seen = np.bincount(code[learned], minlength=len(hashes)).astype(np.uint32)
            cuts = np.searchsorted(bucket_of(hashes, buckets), np.arange(buckets + 1))
            asked += [(size, n, packed_hashes(hashes[a:b]), seen[a:b].tobytes()) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        sizes, places, hashes, seen = zip(*asked)
        return pa.table({"size": pa.array(sizes, pa.int64()), "bucket": pa.array(places, pa.int64()), "block": pa.array([key[0].as_py()] * len(sizes), pa.int64()),
                         "hashes": pa.array(hashes, pa.binary()), "seen": pa.array(seen, pa.binary())})

    def answer(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        asked = [unpacked_hashes(h) for h in rows["hashes"].to_pylist()]
        hashes, code = np.unique(np.concatenate(asked), return_inverse=True)
        seen = np.frombuffer(b"".join(rows["seen"].to_pylist()), np.uint32)
        counts = np.bincount(code, seen, len(hashes)).astype(np.int64)
        known = counts > 0
        total, distinct = int(counts.sum()), int(known.sum())
        if key[0].as_py() == 2:
            held = count_filter(hashes[known], counts[known], probes)
            step = max(1, SLICE // 8)
            counts = np.concatenate([held.levels(hashes[at:at + step]) for at in range(0, len(hashes), step)]).astype(np.uint8)
        begins = np.cumsum([0, *map(len, asked)])
        rest = [0] * (len(asked) - 1)
        return pa.table({"size": [key[0].as_py()] * len(asked), "bucket": [key[1].as_py()] * len(asked), "block": rows["block"],
                         "counts": words.packed(counts[code], begins), "total": [total, *rest], "distinct": [distinct, *rest]})

    return (blocks.groupBy("block").applyInArrow(ask, "size long, bucket long, block long, hashes binary, seen binary").groupBy("size", "bucket")
            .applyInArrow(answer, "size long, bucket long, block long, counts binary, total long, distinct long"))


def levels_of(counts: np.ndarray) -> np.ndarray:
    """The level nearest to each count."""
    above = np.rint(np.log(np.maximum(counts, EXACT) / EXACT) / np.log(STRETCH)).astype(np.int64)
    return np.minimum(np.where(counts <= EXACT, counts, EXACT + above), TOP)


def counts_of(levels: np.ndarray) -> np.ndarray:
    return np.where(levels <= EXACT, levels, EXACT * STRETCH ** np.maximum(levels - EXACT, 0))


def probe(mix: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A word below `size`, which is less than 2^32, and a pattern of bits in it."""
    return ((mix >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64), MASKS[mix & np.uint64(len(MASKS) - 1)]


def at_level(hashes: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    return words.mixed(hashes ^ np.asarray(levels, np.uint64) * np.uint64(words.BASE))


class CountFilter(NamedTuple):
    """Log-frequency Bloom filter of one bucket: its words, and probes at the first level."""
    data: np.ndarray
    probes: int

    def holds(self, hashes: np.ndarray, levels: np.ndarray, probes: int) -> np.ndarray:
        """Whether each hash is there at its level."""
        left, mix = np.arange(len(hashes)), at_level(hashes, levels)
        for _ in range(probes):
            at, mask = probe(mix, len(self.data))
            hit = np.flatnonzero(self.data[at] & mask == mask)
            left, mix = left[hit], words.mixed(mix[hit] + words.STEP)
        found = np.zeros(len(hashes), bool)
        found[left] = True
        return found

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """The highest level of each hash; 0 if it isn't in the filter."""
        low, high = np.zeros(len(hashes), np.int64), np.full(len(hashes), TOP)
        open_ = np.arange(len(hashes))
        middle, probes = np.ones(len(open_), np.int64), self.probes
        while len(open_):
            held = self.holds(hashes[open_], middle, probes)
            low[open_[held]] = middle[held]
            high[open_[~held]] = middle[~held] - 1
            open_ = open_[low[open_] < high[open_]]
            # Most pairs are rare, so levels are tried from below, in growing steps.
            middle, probes = np.minimum((low[open_] + high[open_] + 1) // 2, 2 * low[open_]), ABOVE
        return low


def count_filter(hashes: np.ndarray, counts: np.ndarray, probes: int) -> CountFilter:
    """The filter of one bucket; its size follows from what it holds."""
    levels = levels_of(counts)
    entries = len(levels) * probes + int((levels - 1).sum()) * ABOVE
    field = np.zeros(int(entries / PER_WORD) + 1, np.uint64)
    level = 1
    while len(hashes):
        mix = at_level(hashes, level)
        for _ in range(probes if level == 1 else ABOVE):
            np.bitwise_or.at(field, *probe(mix, len(field)))
            mix = words.mixed(mix + words.STEP)
        level += 1
        hashes, levels = hashes[levels >= level], levels[levels >= level]
    return CountFilter(field, probes)


def score_texts(docs: DataFrame, key: str, text: str, held_out: Column) -> DataFrame:
    """Score all texts by a model learned from those that aren't held out.

    Return (key, held_out, n_tokens, n_known, train_tokens, base_score, score).  Tokens are words (A-Z count as a-z) and
    one end for each text; a null text has only its end.  base_score sums log10((c + 1) / (N + V + 1)) over tokens, c
    being the token's count, N all and V distinct training tokens.  score is the log10 probability by the model: the share
    of the pair after its first word, and that of the single word, weighted by how many training tokens repeat a known
    pair.  After an unknown word only the single word's share counts.  So the probabilities of all tokens that can follow a
    word, with one for all unknown ones, sum to 1 within 5%.  Without training texts all counts are 0.
    """
    spark = docs.sparkSession
    words.bound_batches(spark)
    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = rows.schema["key"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, probes = max(8, size // BUCKET), max(2, -(-(size.bit_length() - 2) // 7))
    # The block follows from the row alone, so that a second reading puts the same texts into it.
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(max(8, size // (6 * GATHERED)))))
    counts = materialize(gram_counts(blocks, buckets, probes), "counts")
    sums = {r["size"]: r for r in counts.groupBy("size").agg(F.sum("total").alias("total"), F.sum("distinct").alias("distinct")).collect()}
    total, distinct = (sums[1]["total"], sums[1]["distinct"]) if sums else (0, 0)
    pair_weight = (total - sums[2]["distinct"]) / total if total else 0.0
    mass = total + distinct + 1

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = block_of(texts["text"])
        answered = sorted(zip(*(answers[name].to_pylist() for name in ("size", "bucket", "counts"))))
        exact = np.frombuffer(b"".join(c for n, _, c in answered if n == 1), np.int64)
        levels = np.frombuffer(b"".join(c for n, _, c in answered if n == 2), np.uint8).astype(np.int64)
        (hashes, code), starts = block.words, block.starts[:-1]
        before = np.concatenate([[0], code[:-1]])
        before[starts] = np.searchsorted(hashes, END)
        first, single = exact[before], exact[code]
        pair = np.minimum(counts_of(levels)[block.pairs[1]], np.minimum(first, single))
        weight = np.where(first > 0, pair_weight, 0.0)
        chance = weight * pair / np.maximum(first, 1) + (1 - weight) * (single + 1) / mass
        sums = [np.add.reduceat(x, starts) for x in ((single > 0).astype(np.int64), np.log10((single + 1) / mass), np.log10(chance))]
        return pa.table([texts["key"], texts["held_out"], *map(pa.array, (block.sizes, *sums))],
                        ["key", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = blocks.groupBy("block").cogroup(counts.select("block", "size", "bucket", "counts").groupBy("block")).applyInArrow(
        score, f"key {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("key").alias(key), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all texts of the `documents` table; a seventh of them, by the checksum of the id, is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, "doc_id", "text", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
