"""Exact search for the largest inner products, with norm-sorted vectors and partial sums.

Vectors are ranked by length, longest first, and cut into strips.  Every query meets the first strip; its k-th best
score there is a floor for the rest.  A strip is skipped for a query if the product of lengths stays under the floor
(Cauchy-Schwarz).  Inside a strip, vectors are rotated by the right singular vectors of all data, so that few leading
dimensions carry most of an inner product; the lengths of the remaining parts bound what they can add.  Only pairs
whose bound reaches the floor are computed in full, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyhealth.operators.ordering import sorted_positions
from countyhealth.session import materialize
from countyhealth.sources.tables import read_table

K = 20
#: Vectors of a strip, and queries that meet it in one task.
STRIP = 8192
QUERIES = 2048
#: Vectors whose bounds are computed at a time.
STEP = 1024


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, short ones filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, largest singular value first, from their summed outer products."""
    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column(0), width).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.reshape(-1))], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(outer, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(width * width)
    for cell, value in cells.collect():
        gram[cell] = value
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each query, ties to the smaller id, in the order of queries and ranks."""
    order = np.lexsort((ids, -scores, queries))
    first = np.searchsorted(queries[order], queries[order])
    return order[np.arange(len(order)) - first < k]


def search_cell(queries: pa.Table, strip: pa.Table, turn: np.ndarray, k: int) -> pa.Table:
    """The k best vectors of a strip for each query, or those that reach the query's floor."""
    width = len(turn)
    strip = strip.sort_by([("length", "descending")])
    q, v = matrix(queries["vector"], width), matrix(strip["vector"], width)
    v_id, q_row, v_row = strip["id"].to_numpy(), queries["row"].to_numpy(), strip["row"].to_numpy()
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * width < 2.0 ** 53
    kind = np.float64 if exact else np.int64
    head = max(1, width // 4)
    turned_q, turned_v = q @ turn, v @ turn
    rest_q, rest_v = (np.linalg.norm(x[:, head:], axis=1) for x in (turned_q, turned_v))
    slack = 1e-9 * np.linalg.norm(turned_q, axis=1) * np.linalg.norm(turned_v, axis=1).max(initial=0) + 1e-6
    floor = queries["floor"].to_numpy().astype(float)
    found = [np.empty(0, np.int64)] * 3
    for start in range(0, len(v), STEP):
        part = slice(start, start + STEP)
        bound = turned_q[:, :head] @ turned_v[part, :head].T + np.outer(rest_q, rest_v[part]) + slack[:, None]
        able = (bound >= floor[:, None]) & (q_row[:, None] != v_row[part])
        some = able.any(axis=1)
        if not some.any():
            continue
        scores = (q[some].astype(kind) @ v[part].T.astype(kind)).astype(np.int64)
        scores = np.where(able[some], scores, np.iinfo(np.int64).min)
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), np.iinfo(np.int64).min)
        row, at = np.nonzero(able[some] & (scores >= least[:, None]))
        merged = [np.concatenate(x) for x in zip(found, (np.flatnonzero(some)[row], v_id[part][at], scores[row, at]))]
        keep = best(*merged, k)
        found = [x[keep] for x in merged]
        count = np.bincount(found[0], minlength=len(q))
        full = np.flatnonzero(count >= k)
        floor[full] = np.maximum(floor[full], found[2][np.cumsum(count)[full] - 1])
    return pa.table({"query": pa.array(q_row[found[0]], pa.int64()), "query_id": queries["id"].take(pa.array(found[0], pa.int64())).cast(pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.int64())})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the k largest inner products of each query with other vectors.

    vectors: (id, vector), vector an array of whole numbers; is_query is a condition on `id`.  Ties go to the smaller
    id; a query with fewer than k others gets all.  Rows without an id or a vector, or with a null component, take no
    part.  Every row is searched, and every row asks, also where rows share an id; only a query's own row is left out.  Short
    vectors are filled up with zeros.
    Sums must fit into 64 bits.
    """
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    rows = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<long>")).where(usable)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    placed = materialize(sorted_positions(rows.withColumn("length", length), [], [F.desc("length"), F.col("id")], "row", scratch="by-length")
                         .withColumn("strip", F.floor((F.col("row") - 1) / STRIP)), "strips")
    width = placed.agg(F.max(F.size("vector"))).first()[0] or 1
    turn = rotation(placed, width)

    queries = materialize(placed.where(is_query).select("row", "id", "vector", "length"), "queries")
    blocks = max(1, -(-queries.count() // QUERIES))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))

    def search(asked: DataFrame, strips: DataFrame) -> DataFrame:
        dealt = strips.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        return (asked.groupBy("block", "strip").cogroup(dealt.groupBy("block", "strip")).applyInArrow(
            lambda q, v: search_cell(q, v, turn, k), "query long, query_id long, vec_id long, score long"))

    lowest = F.lit(-(2.0 ** 63))
    first = materialize(search(queries.withColumns({"strip": F.lit(0).cast("long"), "floor": lowest}), placed.where("strip = 0")), "longest")
    floors = first.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    tops = placed.where("strip > 0").groupBy("strip").agg(F.max("length").alias("top"))
    tops = tops.agg(F.sort_array(F.collect_list(F.struct("strip", "top"))).alias("tops")).first()[0]
    found = first
    if tops:
        asked = queries.join(floors, queries["row"] == floors["query"], "left").withColumn("floor", F.coalesce("floor", lowest))
        others = F.array(*[F.struct(F.lit(s).cast("long").alias("strip"), F.lit(t).alias("top")) for s, t in tops])
        asked = asked.withColumn("other", F.explode(F.filter(others, lambda o: o["top"] * F.col("length") * (1 + 1e-9) >= F.col("floor"))))
        found = first.union(search(asked.select("row", "id", "vector", "block", "floor", "other.strip"), placed.where("strip > 0")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_steps(vector: Column, steps: int = 64) -> Column:
    """Each component in whole steps, rounded down; null if a component is null, infinite or not a number."""
    values = vector.cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(values, lambda x: F.floor(x * steps)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among the whole `embeddings` table."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), whole_steps(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, F.col("id") % 20 == 0)
