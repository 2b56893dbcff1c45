"""Mixing, sharding, search and archives on small rows.  Damaged archives are made up for the tests."""

import base64
import gzip
import hashlib
import random
import time
from collections import Counter
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from countyhealth.llm.mixing import mix_sources
from countyhealth.llm.sharding import SHARDS, least_cost_flow, located, placed, plan_moves, rewrite_shards, sharded_documents, stored_size, transfers
from countyhealth.llm.top_k import top_inner_products
from countyhealth.llm.warc import archive_records, read_archives, salvage, write_archives
from countyhealth.session import checkpoint_dir


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randint(1, 40), "abc"[min(2, i % 5)]) for i in range(3000)] + [(None, "x y", None), (1, None, "a"), (2, "", ""), (3, "  ", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("extra"))
    first = mix_sources(docs).select("row.*", F.col("copies"), "source_size", "target", (F.col("copies") * F.size(F.expr("regexp_extract_all(text, '\\\\S+', 0)"))).alias("taken")).collect()
    assert Counter((r.doc_id, r.text, r.copies) for r in first) == Counter((r.row.doc_id, r.row.text, r.copies) for r in mix_sources(docs.repartition(5)).collect())
    assert len(first) == len(rows) and max(r.copies for r in first) <= 2
    sizes, taken = Counter(), Counter()
    for r in first:
        sizes[r.source] += len((r.text or "").split())
        taken[r.source] += r.taken or 0
    # Sources "", a, b, c, z and null weigh 5, 2, 1, 5, 2, 1.
    weights = dict(zip(("", "a", "b", "c", "z", None), (5, 2, 1, 5, 2, 1)))
    want, goal, free = {}, 1.5 * sum(sizes.values()), set(weights)
    while full := {s for s in free if (goal - sum(want.values())) * weights[s] / sum(weights[f] for f in free) > 2 * sizes[s]}:
        want |= {s: 2.0 * sizes[s] for s in full}
        free -= full
    left = goal - sum(want.values())
    want |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    for r in first:
        assert abs(r.target - want[r.source]) < 1e-6 and abs(taken[r.source] - r.target) <= 40
    assert mix_sources(docs.where("false")).count() == 0


def test_flow_moves_the_fewest_bytes():
    edges = [("s", "a", 5, 0.0), ("s", "b", 3, 0.0), ("a", "x", 9, 2.0), ("a", "y", 9, 1.0), ("b", "y", 9, 5.0), ("x", "t", 4, 0.0), ("y", "t", 4, 0.0)]
    flow = least_cost_flow(edges, "s", "t")
    assert sum(flow[e[0], e[1]] * e[3] for e in edges) == min(2 * x + (5 - x) + 5 * y for x in range(6) for y in range(4) if x + (3 - y) <= 4 and 5 - x + y <= 4 and y == 3)
    leaving, taken = transfers([(0, 1, 6, 6), (0, 2, 4, 40), (1, 1, 1, 1), (2, 1, 1, 9)], 2)
    assert leaving[0] == 4 and taken == [0, 5]


def test_shards_are_even_and_gapless(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * (i % 13) if i % 7 else None, "s", i) for i in range(103)], "doc_id long, text string, shard string, Slot int")
    docs.repartition(3).write.parquet(str(tmp_path / "old"))
    old, size = spark.read.parquet(str(tmp_path / "old")), stored_size(F.col("text"))
    rows = rewrite_shards(old, size, 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [25, 26, 26, 26] and all(v == list(range(len(v))) for v in slots.values())
    assert sorted((r.doc_id, r.text, r.old_shard, r.old_Slot) for r in rows) == sorted(map(tuple, docs.collect()))
    # Three old shards lose only what doesn't fit, their smallest rows.
    sizes = located(old, size).select("row.doc_id", "file", "line", "size")
    plan = plan_moves(sizes, 4)
    places = placed(sizes, plan).select("doc_id", "size", F.col("old_shard").alias("old"), F.col("shard").alias("new")).collect()
    assert {r.doc_id: r.new for r in places} == {r.doc_id: r.shard for r in rows}
    assert sum(r.new != r.old for r in places) == len(slots[3]) + sum(max(0, len(slots[s]) - sum(r.old == s for r in places)) for s in range(3))
    for s in range(3):
        assert max([r["size"] for r in places if r.old == s != r.new], default=0) <= min(r["size"] for r in places if r.old == s == r.new)
    assert rewrite_shards(old.where("false"), size, 4).count() == 0


def test_files_that_keep_the_most_bytes_stay(spark, tmp_path):
    # One file has more rows, the other far longer texts.
    texts = spark.createDataFrame([(k, "x" * (1 if k < 60 else 1000)) for k in range(100)], "doc_id long, text string")
    for name, rows in (("a", "doc_id < 60"), ("b", "doc_id >= 60")):
        texts.where(rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "old"))
    sizes = located(spark.read.parquet(str(tmp_path / "old")), stored_size(F.col("text"))).select("file", "line", "size")
    plan = plan_moves(sizes, 1)
    moved = placed(sizes, plan).where("old_shard <> shard").agg(F.sum("size")).first()[0]
    assert moved == 60 * 17


def test_only_documents_that_move_are_shuffled(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i // 2 if i % 5 else None, "x" * (i % 13) if i % 7 else None) for i in range(300)], "doc_id long, text string")
    for few in (150, 100, 40, 10):
        docs.limit(few).coalesce(1).write.mode("append").parquet(str(tmp_path / "old"))
    old, size = spark.read.parquet(str(tmp_path / "old")), stored_size(F.col("text"))
    for shards in (2, 4, 5):
        plan = plan_moves(located(old, size).select("file", "line", "size"), shards)
        places = placed(located(old, size), plan).withColumn("moves", plan.moves)
        assert places.where("moves <> (shard <> old_shard)").count() == 0
        want, shuffled = places.where("moves").count(), []
        shuffle = type(old).repartitionById
        with monkeypatch.context() as patch:
            patch.setattr(type(old), "repartitionById", lambda rows, *args: shuffled.append(rows.count()) or shuffle(rows, *args))
            rows = rewrite_shards(old, size, shards).collect()
        assert shuffled == [want] and 0 < want < 300
        assert Counter((r.doc_id, r.text, r.shard) for r in rows) == Counter((r.row.doc_id, r.row.text, r.shard) for r in places.collect())
        counts = Counter(r.shard for r in rows)
        assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in counts.items() for k in range(n)} and len(rows) == 300


def test_documents_are_rewritten_as_shards(spark, tmp_path):
    docs = spark.createDataFrame([(i // 2, "x" * (i % 13) if i % 7 else None, "s") for i in range(400)], "doc_id long, text string, source string")
    # The first 39 files and the last have the rows of a shard already; two files between them don't.
    cut = F.when(F.col("n") < 380, F.floor(F.col("n") / 10)).when(F.col("n") < 386, 38).when(F.col("n") < 390, 39).otherwise(40)
    numbered = docs.withColumn("n", F.monotonically_increasing_id()).coalesce(1).withColumn("n", F.row_number().over(Window.orderBy("n")) - 1)
    numbered.repartitionByRange(41, cut).drop("n").write.parquet(str(tmp_path / "documents.parquet"))
    tables = Path(checkpoint_dir(spark).removeprefix("file:")) / "tables"
    before = set(tables.glob("shards-*"))
    rows = sharded_documents(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((r.doc_id, len(r.text or "") + 16) for r in docs.collect())
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s in range(SHARDS) for k in range(10)}
    [folder] = set(tables.glob("shards-*")) - before
    new = spark.read.parquet(str(folder)).collect()
    assert 0 < len(new) < 400 and {"text", "source"} <= set(new[0].asDict())
    assert {(r.doc_id, len(r.text or "") + 16, r.shard) for r in new} <= {(r.doc_id, r["size"], r.shard) for r in rows}


def test_search_equals_brute_force(spark):
    draw = random.Random(3)
    vectors = {i: [draw.randint(-9, 9) * (1 + (i % 50 == 0)) for _ in range(6)] for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 460)}
    rows = [(i, v, 1) for i, v in vectors.items()] + [(500, None, 1), (501, [None] * 6, 1), (None, [1] * 6, 1), (5, vectors[5], 1), (50, vectors[50], 1), (40, vectors[50], 1), (40, vectors[40], 1)]
    found = top_inner_products(spark.createDataFrame(rows, "id long, vector array<long>, score int"), F.col("id") % 20 == 0, 7).collect()
    usable = [(i, v) for i, v, _ in rows if i is not None and v and None not in v]
    want = Counter()
    for at, (q, vector) in enumerate(usable):
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for k, (i, v) in enumerate(usable) if k != at)[:7]
            want.update((q, k + 1, i, -s) for k, (s, i) in enumerate(scores))
    assert Counter(map(tuple, found)) == want
    few = spark.createDataFrame([(0, [1]), (1, [2, 5])], "id long, vector array<long>")
    assert [tuple(r) for r in top_inner_products(few, F.col("id") == 0).collect()] == [(0, 1, 1, 2)]
    assert top_inner_products(few.where("false"), F.col("id") == 0).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "same"), (5, None, "same"), (3, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n"), (4, "u", None), (9, "u", ""), (6, "u", "é" * 100_000), (None, "u", "same")]
    write_archives(archive_records(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "url", "html"), str(tmp_path / "w"))
    got = read_archives(spark, str(tmp_path / "w")).collect()
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    assert {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in got} == {
        (name(1), "revisit", name(5), 4), (name(5), "response", None, 4), (name(None), "revisit", name(5), 4), (name(3), "response", None, 37),
        (name(4), "revisit", name(9), 0), (name(9), "response", None, 0), (name(6), "response", None, 200_000)}
    assert all(r.problem is None for r in got)


def test_salvage_goes_on_after_damage():
    record = lambda text: b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(text), text)
    a, b, c = record(b"first"), record(b"second"), record(b"third")
    read = lambda data: [(at, n, bool(problem), block) for at, n, problem, _, block in salvage(data)]
    cut = b[:-8]
    assert read(a + cut + c) == [(0, len(a), False, b"first"), (len(a), len(cut), True, b""), (len(a + cut), len(c), False, b"third")]
    packed = [gzip.compress(x) for x in (a, b, c)]
    broken = packed[1][:20] + b"\0\0\0" + packed[1][23:]
    assert [x[3] for x in read(b"".join(packed))] == [b"first", b"second", b"third"]
    assert [x[2:] for x in read(packed[0] + broken + packed[2])] == [(False, b"first"), (True, b""), (False, b"third")]
    assert read(b"") == [] and read(b"junk") == [(0, 4, True, b"")]


def test_salvage_takes_linear_time():
    # Megabytes of records with a wrong digest, of version lines without headers, and of small gzip members.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: 1004\r\n\r\n\r\n\r\n" + b"x" * 1000 + b"\r\n\r\n"
    wrong, good = record % (b"A" * 32), record % base64.b32encode(hashlib.sha1(b"x" * 1000).digest())
    begin = time.monotonic()
    assert [(n, bool(problem)) for _, n, problem, _, _ in salvage(wrong * 50_000 + good)] == [(len(wrong) * 50_000, True), (len(good), False)]
    assert len(list(salvage(b"WARC/1.1\r\n" * 200_000 + good))) == 2
    assert len(list(salvage(gzip.compress(good) * 50_000))) == 50_000
    assert time.monotonic() - begin < 30


def test_gaps_are_listed(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record + b"junk" + record)
    rows = read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(r.offset, r.length, r.problem) for r in rows] == [(0, len(record), None), (len(record), 4, "no version line"), (len(record) + 4, len(record), None)]
