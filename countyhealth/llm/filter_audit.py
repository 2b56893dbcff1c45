"""How quality filters interact: what each removes, alone and after the others, in every order of the filters.

Four filters look at one text; the fifth drops texts that equal the text of a document with a smaller id.  Equal texts
are found with compressed radix tries, which hold the smallest id at the end of each text:

1. Every task inserts the texts that it reads.  All but the first of equal ones are settled there, so that a text with
   any number of copies leaves a task once.
2. The others are cut into ranges of the sorted texts, of RANGE bytes at most.  A range starts with the shortest
   prefix that tells it from the range before, so texts with a long common start still spread over many ranges.
3. Each range is inserted into one trie, and the ids at its ends tell which documents remain duplicates.

A document's failed filters are the bits of one number.  Documents are counted by that number and part of the corpus;
all figures of all orders follow from these few counts.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.llm.words import blocks, bound_batches
from countyhealth.sources.tables import read_table

FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")
#: Bytes of text in a trie, about.
RANGE = 1 << 26
#: Texts looked at for each range when choosing where ranges start.  They decide how even ranges are, nothing else.
SAMPLE = 20
UPPER = bytes(range(ord("A"), ord("Z") + 1))
SIGNS = b"#$%&*|"
#: Stands for a missing id: larger than all others.
NO_ID = (1 << 63) - 1


def failures(text: bytes) -> int:
    """The filters that a text fails by itself.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: more than 3% of the characters are capital
    letters A-Z.  D: it holds one of the characters #$%&*|.
    """
    words = text.split()
    letters = len(text.decode(errors="replace"))
    capitals = len(text) - len(text.translate(None, UPPER))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * letters, len(text.translate(None, SIGNS)) < len(text))
    return sum(1 << k for k, f in enumerate(failed) if f)


def common_start(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    __slots__ = ("label", "below", "least")

    def __init__(self, label: bytes, below: dict[int, Node], least: int | None = None):
        self.label, self.below, self.least = label, below, least


class Trie:
    """Texts by common prefixes; a node where a text ends holds the smallest id of that text."""

    def __init__(self) -> None:
        self.root = Node(b"", {}, None)

    def insert(self, text: bytes, key: int) -> Node:
        """Add a text and return the node where it ends, which stays the same when the trie grows."""
        node, rest = self.root, text
        while rest:
            child = node.below.get(rest[0])
            if child is None:
                child = node.below[rest[0]] = Node(rest, {})
                node, rest = child, b""
                continue
            if not rest.startswith(child.label):
                shared = common_start(rest, child.label)
                upper = node.below[rest[0]] = Node(rest[:shared], {child.label[shared]: child})
                child.label = child.label[shared:]
                child = upper
            node, rest = child, rest[len(child.label):]
        node.least = key if node.least is None else min(node.least, key)
        return node


def range_starts(texts: DataFrame, key: str, text: str, size: int = RANGE) -> list[bytes]:
    """Where ranges of the sorted texts start, as the shortest prefixes that tell them apart.

    A range has `size` bytes at most, about; there are as many as the session has shuffle partitions, or more.
    """
    rows, total, longest = texts.agg(F.count("*"), F.sum(F.octet_length(text)), F.max(F.octet_length(text))).first()
    if not total:
        return []
    parts = max(-(-total // size), int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    chosen = F.pmod(F.xxhash64(F.lit(11), key), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE * parts / rows))
    length = 64
    while True:
        found = texts.where(chosen).select(F.xxhash64(text), F.substring(text, 1, length)).collect()
        starts = sorted(bytes(start) for start in dict(found).values())
        bounds = starts[SAMPLE // 2::SAMPLE]
        # Different texts that start alike and would fill a range are told apart further on.
        if length >= longest or len(set(bounds)) == len(bounds):
            break
        length *= 8
    cut = []
    for bound in sorted(set(bounds)):
        before = starts[bisect.bisect_left(starts, bound) - 1] if bound > starts[0] else b""
        cut.append(bound[:common_start(before, bound) + 1])
    return sorted(set(cut))


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Return (id, part, failed), one row for each document; bit k of failed stands for the k-th of FILTERS.

    A null text counts as empty, a null part as an empty string.  A document without an id comes after all others: it
    fails E if any document with an id has its text.  Rows that repeat an id don't make each other duplicates.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    starts = range_starts(docs, "id", "text")
    schema = "id long, part string, failed int, place int, text binary"
    names = ["id", "part", "failed", "place", "text"]

    def settled(rows: list[tuple[int | None, str, int, Node, bytes]], last: bool) -> pa.RecordBatch:
        """Mark duplicates; pass on the text of the others unless this is the last trie that they meet."""
        out = []
        for key, part, failed, end, text in rows:
            copy = (NO_ID if key is None else key) > end.least
            open_ = not copy and not last
            out.append((key, part, failed | DUPLICATE * copy, bisect.bisect_right(starts, text) if open_ else (key or 0) % (len(starts) + 1), text if open_ else None))
        columns = zip(*out) if out else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.binary()))], names)

    def released(rows: list, last: bool, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
        begin = size = 0
        for k, row in enumerate(rows):
            size += len(row[4])
            if size > limit or k - begin >= 10_000:
                yield settled(rows[begin:k + 1], last)
                begin, size = k + 1, 0
        yield settled(rows[begin:], last)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows, size = Trie(), [], 0
        for batch, texts in blocks(batches, "text"):
            for key, part, text in zip(batch["id"].to_pylist(), batch["part"].to_pylist(), texts):
                rows.append((key, part, failures(text), trie.insert(text, NO_ID if key is None else key), text))
                size += len(text)
            if size > RANGE // 2:
                yield from released(rows, False)
                trie, rows, size = Trie(), [], 0
        yield from released(rows, False)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows = Trie(), []
        for batch in batches:
            known = batch.filter(pc.is_null(batch["text"]))
            yield known
            batch = batch.filter(pc.is_valid(batch["text"]))
            for key, part, failed, text in zip(*(batch[c].to_pylist() for c in ("id", "part", "failed", "text"))):
                rows.append((key, part, failed, trie.insert(text, NO_ID if key is None else key), b""))
        yield from released(rows, True)

    return (docs.mapInArrow(read, schema).repartitionById(len(starts) + 1, F.col("place")).mapInArrow(decide, schema).select("id", "part", "failed"))


def order_report(rows: DataFrame) -> DataFrame:
    """What every filter does at its place in every order, for each part of the corpus.

    rows: (part, failed, good, toxic), one for each document.  Returns part, filter_order, step, and counts: kept after
    the step, removed by it, redundant (failing the filter, but removed earlier), unique_fails (failing no other filter),
    good_lost and toxic_lost (removed rows of these kinds) and shapley, the filter's removed rows summed over all orders.
    """
    n = len(FILTERS)
    everything = (1 << n) - 1
    # Documents of each kind that pass a set of filters, for every set.
    passing = lambda kind: F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) == 0, F.col(kind)).otherwise(0)) for s in range(1 << n)])
    counts = rows.groupBy("part", "failed").agg(F.count("*").alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    counts = counts.groupBy("part").agg(*[passing(kind).alias(kind) for kind in ("all", "good", "toxic")])

    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, k in enumerate(order):
            steps.append({"filter_order": "".join(FILTERS[f] for f in order), "step": step + 1, "k": k, "before": before, "after": before | 1 << k})
            before |= 1 << k
    passed = lambda kind, s: F.get(kind, s if isinstance(s, F.Column) else F.lit(s))
    lost = lambda kind, before, after: passed(kind, before) - passed(kind, after)
    removed_in_all = lambda k: sum((lost("all", s, s | 1 << k) * (factorial(s.bit_count()) * factorial(n - 1 - s.bit_count())) for s in range(1 << n) if not s >> k & 1), F.lit(0))
    counts = counts.withColumns({
        "fails": F.array(*[lost("all", 0, 1 << k) for k in range(n)]), "alone": F.array(*[lost("all", everything ^ 1 << k, everything) for k in range(n)]),
        "shapley": F.array(*[removed_in_all(k) for k in range(n)])})
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, k: int, before: int, after: int>>")
    at = counts.select("*", F.explode(table).alias("at")).select("*", "at.*")
    removed = lost("all", F.col("before"), F.col("after"))
    return at.select("part", "filter_order", "step", passed("all", F.col("after")).alias("kept"), removed.alias("removed"),
                     (F.get("fails", F.col("k")) - removed).alias("redundant"), F.get("alone", F.col("k")).alias("unique_fails"),
                     lost("good", F.col("before"), F.col("after")).alias("good_lost"), lost("toxic", F.col("before"), F.col("after")).alias("toxic_lost"),
                     F.get("shapley", F.col("k")).cast("long").alias("shapley"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The report on all orders of the filters for the `documents` table by language, with the marks in `labels`."""
    rows = failed_filters(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return order_report(rows.join(labels, "id", "left"))
