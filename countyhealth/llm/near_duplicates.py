"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

1. Every text becomes its set of word shingles.  Equal sets are one text from here on, so thousands of exact
   copies cost one row.
2. Universal hash minima of the set are cut into bands.  Texts that share a band meet in a bucket; the smallest
   id of the bucket is its hub.  Each text is compared with the hub it shares most bands with.
3. Groups around a hub that are not yet one component are compared again: texts outside the hub's component
   against all others of the group.  So no pair inside a component is ever tried, and no link between
   components is missed because a hub differs from both its ends.
4. Comparisons run in cells of bounded size, however large the group is.  A pair whose signatures agree in too few
   minima is passed over, the others are decided on exact sets.
5. Links become classes by alternating large-star and small-star.

With the standard 32 bands of 5 minima, two texts at a similarity of 0.8 share a band with a probability above
0.999997, and their signatures agree in 60% of the minima with a probability above 0.99999999.

Only documents with a candidate have their sets compared.  A bitmap of fixed size over hashed ids picks them where the
texts are read, so that no text is shuffled.  The bitmap may let others through, which costs work but changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyhealth.llm import words
from countyhealth.llm.components import connected_components
from countyhealth.session import materialize
from countyhealth.sources.tables import read_table

BANDS = 32
ROWS = 5
#: Shingles that one side of a comparison cell holds, about.
CELL = 300_000
#: Bits of the map of documents with candidates: 8 MB, whatever the corpus.
BITS = 1 << 26
#: How far the share of equal minima may lie below the similarity asked for, in percent.
SLACK = 20


def minima(values: np.ndarray, begins: np.ndarray, hashes: int) -> Iterator[np.ndarray]:
    """For each universal hash, its minimum over every set; sets must not be empty."""
    draw = np.random.default_rng(7)
    scale = draw.integers(0, 1 << 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
    shift = draw.integers(0, 1 << 63, hashes, np.uint64)
    for a, b in zip(scale, shift):
        yield np.minimum.reduceat(values * a + b, begins) >> np.uint64(20)


def signatures(docs: DataFrame, key: str, text: str, size: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Return (id, n_shingles, digest, bands): the set's size, a 128-bit digest of it and a hash for each band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in words.blocks(batches, "text"):
            values, begins = words.distinct(*words.shingles(*words.hashed_words(texts), size))
            some = np.flatnonzero(np.diff(begins))
            keys = np.zeros((len(texts), bands), np.uint64)
            digest = np.zeros((len(texts), 2), np.uint64)
            if len(some):
                at = begins[some]
                keys[some] = np.arange(bands, dtype=np.uint64)
                for k, least in enumerate(minima(values, at, bands * rows)):
                    keys[some, k // rows] = words.mixed(keys[some, k // rows] * words.STEP + least)
                digest[some, 0] = np.add.reduceat(words.mixed(values), at)
                digest[some, 1] = np.add.reduceat(words.mixed(values ^ words.STEP), at)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(begins)), words.packed(digest.reshape(-1), np.arange(len(texts) + 1) * 2),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands), pa.array(keys.reshape(-1).view(np.int64))),
            ], ["id", "n_shingles", "digest", "bands"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, "id long, n_shingles long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Return (id, shingles, signature) for docs (id, text), without texts that have no words.

    shingles are the sorted hashes of the distinct shingles, eight bytes each; signature has one byte of each minimum.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in words.blocks(batches, "text"):
            values, begins = words.distinct(*words.shingles(*words.hashed_words(texts), size))
            some = np.flatnonzero(np.diff(begins))
            if len(some):
                signed = np.stack([least.astype(np.uint8) for least in minima(values, begins[some], BANDS * ROWS)], axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(some)), words.packed(values, np.append(begins[some], begins[-1])),
                    pa.array([row.tobytes() for row in signed], pa.binary())], ["id", "shingles", "signature"])

    return docs.select("id", "text").mapInArrow(run, "id long, shingles binary, signature binary")


def with_guess(docs: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Add `listed`, true for rows whose key is in the one column of `ids` and for few others, without a shuffle of docs."""
    [name] = ids.columns
    place = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(BITS))
    bitmap = ids.groupBy(F.bitmap_bucket_number(place(name)).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place(name))).alias("_bits"))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    guess = F.coalesce(F.call_function("getbit", byte, (at % 8).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(bitmap), F.bitmap_bucket_number(place(key)) == F.col("_part"), "left").select(docs["*"], guess.alias("listed"))


def probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of docs whose id is among `ids`, and few others, found without a shuffle of docs."""
    return with_guess(docs, ids).where("listed").drop("listed")


def linked(cell: pa.Table, percent: int) -> pa.Table:
    """Links between a cell's probes and its other texts of another class, one for each probe and class."""
    sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"].to_pylist()]
    ids, classes = cell["id"].to_numpy(), cell["class"].to_numpy()
    probe, target = cell["probe"].to_numpy(), np.flatnonzero(cell["target"].to_numpy())
    sizes = np.array([len(s) for s in sets])
    signed = np.stack([np.frombuffer(s, np.uint8) for s in cell["signature"].to_pylist()])
    target = target[np.argsort(sizes[target], kind="stable")]
    found: list[tuple[int, int]] = []
    if len(target):
        known, code = np.unique(np.concatenate([sets[t] for t in target]), return_inverse=True)
        begins = np.concatenate([[0], np.cumsum(sizes[target])])
        for p in np.flatnonzero(probe):
            low = np.searchsorted(sizes[target] * 100, sizes[p] * percent)
            high = np.searchsorted(sizes[target] * percent, sizes[p] * 100, side="right")
            alike = low + np.flatnonzero(
                (classes[target[low:high]] != classes[p])
                & (100 * (signed[target[low:high]] == signed[p]).sum(axis=1) >= (percent - SLACK) * signed.shape[1]))
            if not len(alike):
                continue
            low, high = alike[0], alike[-1] + 1
            at = np.minimum(np.searchsorted(known, sets[p]), len(known) - 1)
            shared = np.zeros(len(known), np.int64)
            shared[at[known[at] == sets[p]]] = 1
            some = target[low:high]
            both = np.add.reduceat(shared[code[begins[low]:begins[high]]], begins[low:high] - begins[low])
            near = some[(100 * both >= percent * (sizes[p] + sizes[some] - both)) & (classes[some] != classes[p])]
            found += [(ids[p], ids[t]) for t in near[np.unique(classes[near], return_index=True)[1]]]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def confirmed(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the probes of every group with its targets on exact sets; return links (a, b).

    groups: (hub, id, n, class, probe, target).  A group of any size is dealt to cells of about CELL shingles
    a side.
    """
    side = lambda flag: F.greatest(F.lit(1), F.ceil(F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)) / CELL))
    counts = groups.groupBy("hub").agg(side("probe").alias("across"), side("target").alias("down"))
    spread = lambda mine, other, flag: F.when(F.col(flag), F.transform(
        F.sequence(F.lit(0), F.col(other) - 1), lambda k: F.struct(
            (F.pmod(F.xxhash64("id"), F.col(mine)) if flag == "probe" else k).alias("x"),
            (k if flag == "probe" else F.pmod(F.xxhash64("id"), F.col(mine))).alias("y"),
            F.lit(flag == "probe").alias("probe"), F.lit(flag == "target").alias("target"))))
    none = F.expr("array()")
    cells = (groups.join(counts, "hub")
             .select("hub", "id", "class", F.explode(F.concat(
                 F.coalesce(spread("across", "down", "probe"), none), F.coalesce(spread("down", "across", "target"), none))).alias("cell"))
             .select("hub", "id", "class", "cell.*"))
    return (cells.join(sets, "id").groupBy("hub", "x", "y")
            .applyInArrow(lambda cell: linked(cell, percent), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Return (id, n_shingles, component_id, kept), one row for each document.

    Documents are linked if their sets of `size`-word shingles have 100 * intersection >= percent * union.
    component_id is the smallest id reachable over links, kept marks that document.  Texts that are null or
    without words have no shingles and no links; a document without an id is kept and has no component_id.
    Rows that repeat an id share its component.
    """
    words.bound_batches(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = materialize(signatures(docs, "id", "text", size), "signatures")
    texts = materialize(signed.where("n_shingles > 0 and id is not null").groupBy("digest")
                        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")), "texts")

    buckets = texts.select("id", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    around = materialize(buckets.join(hubs, "bucket").where("id <> hub").groupBy("hub", "id").agg(F.count("*").alias("shared")), "around")

    sizes = texts.select("id", "n")
    met = around.select("id").union(around.select("hub"))
    sets = materialize(shingle_sets(probably_in(docs, met), size).dropDuplicates(["id"]), "sets")

    nearest = around.groupBy("id").agg(F.max_by("hub", F.struct("shared", -F.col("hub"))).alias("hub"))
    stars = nearest.select("hub", "id", F.lit(False).alias("probe")).union(
        nearest.select("hub", F.col("hub").alias("id"), F.lit(True)).distinct())
    stars = stars.join(sizes, "id").withColumns({"class": F.col("id"), "target": ~F.col("probe")})
    links = materialize(confirmed(stars, sets, percent), "links")

    classes = materialize(connected_components(links), "classes")
    of = lambda rows: rows.join(classes, rows["id"] == classes["node"], "left").select(
        rows["*"], F.coalesce("component", "id").alias("class"))
    rows = around.select("hub", "id").union(around.select("hub", F.col("hub").alias("id")).distinct())
    rows = of(rows).withColumn("home", F.max(F.when(F.col("id") == F.col("hub"), F.col("class"))).over(Window.partitionBy("hub")))
    tried = nearest.select("id", F.col("hub").alias("hub_tried"))
    open_groups = (rows.join(tried, "id", "left")
                   .groupBy("hub").agg(
                       F.count_if(F.col("class") != F.col("home")).alias("apart"),
                       F.count_if((F.col("class") != F.col("home")) & ~F.col("hub_tried").eqNullSafe(F.col("hub"))).alias("untried"),
                       F.count("*").alias("members"))
                   .where("apart > 0 and (untried > 0 or members > 2)").select("hub"))
    again = (rows.join(open_groups, "hub").join(sizes, "id")
             .select("hub", "id", "n", "class", (F.col("class") != F.col("home")).alias("probe"), F.lit(True).alias("target")))
    links = links.union(confirmed(again, sets, percent))

    classes = connected_components(links)
    of_text = texts.join(classes, texts["id"] == classes["node"], "left").select("digest", F.coalesce("component", "id").alias("component"))
    return signed.join(of_text, "digest", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose two-word shingles agree to 80%, over the whole `documents` table."""
    return near_duplicates(read_table(spark, folder, "documents"), size=2).withColumnRenamed("id", "doc_id")
