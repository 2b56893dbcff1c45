"""Resharding by minimum-cost flow: new shards of equal row counts, moving the fewest bytes.

The files that hold the documents are the old shards.  Those that can keep the most bytes continue as new shards; rows
beyond the new capacity must move, and shards below it take rows in.  Rows of an old shard and size class form a
block.  A flow from blocks to shards, at no cost where rows stay and at their bytes where they move, gives the
transfers.  The flow sees one number for each block, never rows.

The smallest rows of a shard are those that move.  Sizes, file names and line numbers are sorted, and the few rows at
which the destination changes are looked up; so each document finds its new shard where it is read.  Those that stay are
written from there, and only those that move are shuffled.
"""

from __future__ import annotations

import heapq
import uuid
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyhealth.operators.ordering import sorted_positions
from countyhealth.session import checkpoint_dir, materialize
from countyhealth.sources.tables import read_table

SHARDS = 40
#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Bytes of the files that a shard is written as, about.
FILE = 1 << 28


def least_cost_flow(edges: list[tuple[object, object, int, float]], start: object, end: object) -> dict[tuple[object, object], int]:
    """Largest flow from start to end at the least cost, over edges (from, to, capacity, cost of a unit).

    Adds flow along the cheapest path until none is left; costs must not be negative.
    """
    to, room, price, out = [], [], [], defaultdict(list)
    for a, b, capacity, cost in edges:
        for x, y, r, c in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(to))
            to.append(y), room.append(r), price.append(c)
    height: dict[object, float] = defaultdict(float)
    while True:
        far, came, queue, ties = {start: 0.0}, {}, [(0.0, 0, start)], 0
        while queue:
            d, _, x = heapq.heappop(queue)
            if d > far[x]:
                continue
            for e in out[x]:
                # Rounding must not make a reduced cost negative.
                reached = d + max(0.0, price[e] + height[x] - height[to[e]])
                if room[e] and reached < far.get(to[e], float("inf")) - 1e-9:
                    far[to[e]], came[to[e]], ties = reached, e, ties + 1
                    heapq.heappush(queue, (reached, ties, to[e]))
        if end not in far:
            return {(a, b): room[2 * i + 1] for i, (a, b, _, _) in enumerate(edges)}
        for x in set(height) | set(far):
            height[x] += min(far.get(x, far[end]), far[end])
        path, x = [], end
        while x != start:
            path.append(came[x])
            x = to[came[x] ^ 1]
        most = min(room[e] for e in path)
        for e in path:
            room[e] -= most
            room[e ^ 1] += most


def transfers(blocks: list[tuple[int, int, int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """Rows that leave each old shard, and rows that each new shard takes in.

    blocks: (old shard, size class, rows, bytes).  Old shards numbered `shards` or more have no successor.
    """
    total = sum(rows for _, _, rows, _ in blocks)
    edges: list[tuple[object, object, int, float]] = []
    for old, kind, rows, size in blocks:
        edges.append(("rows", (old, kind), rows, 0.0))
        edges.append(((old, kind), "moved", rows, size / rows))
        if old < shards:
            edges.append(((old, kind), old, rows, 0.0))
    for shard in range(shards):
        edges += [("moved", shard, total, 0.0), (shard, "placed", total // shards + (shard < total % shards), 0.0)]
    flow = least_cost_flow(edges, "rows", "placed")
    leaving: dict[int, int] = defaultdict(int)
    for old, kind, _, _ in blocks:
        leaving[old] += flow[(old, kind), "moved"]
    return dict(leaving), [flow["moved", shard] for shard in range(shards)]


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of a text and its overhead; a null text has no bytes."""
    return F.coalesce(F.octet_length(text.cast("string")), F.lit(0)).cast("long") + OVERHEAD


class Plan(NamedTuple):
    """Where rows go.  `old_shard` is a column over a row's file, `shard` one over its old_shard, size, file and line.

    `moves` tells at less cost than `shard` whether a row changes its shard.  Files in `staying` continue as shards.  No row
    leaves those in `whole`, and none joins those in `unchanged` either.
    """

    old_shard: Column
    shard: Column
    moves: Column
    staying: list[str]
    whole: list[str]
    unchanged: list[str]
    total: int


def placed(rows: DataFrame, plan: Plan) -> DataFrame:
    """Add old_shard and shard to rows that have file, line and size."""
    return rows.withColumn("old_shard", plan.old_shard).withColumn("shard", plan.shard)


def staying_files(sizes: DataFrame, shards: int, capacity: int) -> list[str]:
    """The files that continue as shards, at most one for each: those whose largest rows that fit have the most bytes."""
    kinds = sizes.groupBy("file", F.length(F.bin("size")).alias("kind")).agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    larger = Window.partitionBy("file").orderBy(F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    fits = F.greatest(F.lit(0), F.least("rows", capacity - F.coalesce(F.sum("rows").over(larger), F.lit(0))))
    kept = kinds.withColumn("kept", fits * F.col("bytes") / F.col("rows")).groupBy("file").agg(F.sum("kept").alias("kept"))
    return [r["file"] for r in kept.orderBy(F.desc("kept"), "file").limit(shards).collect()]


def plan_moves(sizes: DataFrame, shards: int = SHARDS) -> Plan:
    """Decide which rows of (file, line, size) go to which shard; the shards' row counts differ by one at most."""
    total = sizes.count()
    files = staying_files(sizes, shards, total // shards + 1)
    place = F.array_position(F.array(*map(F.lit, files)).cast("array<string>"), F.col("file")).cast("int")
    old = F.when(place > 0, place - 1).otherwise(shards)
    blocks = sizes.groupBy(old.alias("old"), F.length(F.bin("size"))).agg(F.count("*"), F.sum("size")).orderBy("old", "length(bin(size))").collect()
    leaving, taken = transfers([tuple(b) for b in blocks], shards)

    # Leaving rows fill the gaps of the shards in turn.  Each entry: the last position in an old shard that goes to a shard.
    cuts, gaps = [], [[s, n] for s, n in enumerate(taken) if n]
    for o in sorted(leaving):
        at = 0
        while at < leaving[o]:
            step = min(gaps[0][1], leaving[o] - at)
            at += step
            cuts.append((o, at, gaps[0][0]))
            gaps[0][1] -= step
            if not gaps[0][1]:
                gaps.pop(0)
    order = ["size", "file", "line"]
    shard, moves = F.col("old_shard"), ~F.col("file").isin(files)
    if cuts:
        moving = sizes.withColumn("old", old).where(F.col("old").isin([o for o, n in leaving.items() if n]))
        wanted = F.concat_ws(" ", "old", "position").isin([f"{o} {at}" for o, at, _ in cuts])
        ends = {(r["old"], r["position"]): r for r in sorted_positions(moving, ["old"], [F.col(c) for c in order], scratch="moving").where(wanted).collect()}
        upto = lambda end: F.struct(*order) <= F.struct(*[F.lit(end[c]).alias(c) for c in order])
        shard = reduce(lambda rest, cut: F.when((F.col("old_shard") == cut[0]) & upto(ends[cut[:2]]), cut[2]).otherwise(rest), reversed(cuts), shard)
        for s, file in enumerate(files):
            if leaving.get(s):
                moves = F.when(F.col("file") == file, upto(ends[s, leaving[s]])).otherwise(moves)
    whole = [f for s, f in enumerate(files) if not leaving.get(s)]
    return Plan(old, shard, moves, files, whole, [f for s, f in enumerate(files) if f in whole and not taken[s]], sum(b[3] for b in blocks))


def located(docs: DataFrame, size: Column) -> DataFrame:
    """Documents read from files, as (row, file, line, size)."""
    return docs.select(F.struct("*").alias("row"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("line"), size.alias("size"))


def rewrite_shards(docs: DataFrame, size: Column, shards: int = SHARDS) -> DataFrame:
    """Reshard a table read from files, and return its rows with their shard and slot as they now lie in files.

    Slots count from 0 without gaps.  Changed shards are written to a new folder below the checkpoint folder; the others
    are read from their old files.  Columns of the documents that are named shard or slot are returned as old_shard and
    old_slot.  With fewer rows than shards some shards stay empty.
    """
    spark = docs.sparkSession
    rows = located(docs, size)
    plan = plan_moves(materialize(rows.select("file", "line", "size"), "sizes"), shards)
    names = [f"old_{c}" if c.lower() in ("shard", "slot") else c for c in docs.columns]
    columns = [F.col("row")[c].alias(name) for c, name in zip(docs.columns, names)]

    folder = f"{checkpoint_dir(spark).rstrip('/')}/tables/shards-{uuid.uuid4().hex}"
    files = -(-plan.total // (shards * FILE)) or 1
    part = F.col("shard") * files + F.pmod(F.xxhash64("file", "line"), F.lit(files))
    changed = [f for f in plan.staying if f not in plan.unchanged]
    stay = rows.where(F.col("file").isin(changed) & ~plan.moves).select(*columns, plan.old_shard.alias("shard"))
    move = placed(rows.where(~F.col("file").isin(plan.whole) & plan.moves), plan)
    changes = stay.union(move.repartitionById(shards * files, part.cast("int")).select(*columns, "shard"))
    changes.write.partitionBy("shard").parquet(folder)

    # Slots follow from where rows lie in the files of a shard.  There is one row here for each file.
    written = spark.read.schema(changes.schema).parquet(folder)
    file, line = F.col("_metadata.file_path").alias("in_file"), F.col("_metadata.row_index").alias("in_line")
    before = Window.partitionBy("of").orderBy("in_file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = written.select(F.col("shard").alias("of"), file).groupBy("of", "in_file").agg(F.count("*").alias("rows"))
    firsts = firsts.select("in_file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    new = written.select(F.struct(*names).alias("row"), "shard", file, line).join(F.broadcast(firsts), "in_file").select(
        "row.*", "shard", (F.col("first") + F.col("in_line")).alias("slot"))
    if not plan.unchanged:
        return new
    same = rows.where(F.col("file").isin(plan.unchanged))
    return new.union(same.select(*columns, plan.old_shard.alias("shard"), F.col("line").alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the `documents` table as shards; return the shard and slot of every document, as read from them."""
    size = stored_size(F.col("text"))
    return rewrite_shards(read_table(spark, folder, "documents"), size).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
