"""The stages of the corpus pipeline on small invented tables."""

import random
from collections import Counter

import corpus_pipeline as pipeline

ENGLISH = "the of and to in is that for it with as was on are be this by from they have not but what all were when we there can".split()
GERMAN = "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()


def text(draw, words, n=80):
    return " ".join(draw.choice(words) + draw.choice(["", "", str(draw.randrange(999))]) for _ in range(n))


def test_one_document_of_each_group_stays(spark):
    draw = random.Random(1)
    texts = [text(draw, ENGLISH) for _ in range(40)]
    rows = [(k, t, "en", "a") for k, t in enumerate(texts)] + [(100 + k, texts[k], "en", "b") for k in range(10)]
    rows += [(200, texts[0] + " more", "en", "a"), (5, texts[5], "en", "c"), (5, texts[5], "en", "c"), (6, "another text", "en", "a"), (None, texts[1], "en", "a"), (300, None, "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = [tuple(r) for r in pipeline.one_of_each_group(spark, docs.repartition(4), "").collect()]
    assert Counter((r[0], r[1]) for r in kept) == Counter([*enumerate(texts), (6, "another text"), (None, texts[1]), (300, None)])
    assert sorted(kept, key=str) == sorted(map(tuple, pipeline.one_of_each_group(spark, docs.repartition(7), "").collect()), key=str)
    assert pipeline.one_of_each_group(spark, docs.where("false"), "").count() == 0


def test_all_stages_take_effect(spark, tmp_path):
    draw = random.Random(2)
    item = text(draw, ENGLISH, 30)
    rows = [(k, text(draw, ENGLISH if k % 2 else GERMAN), "en" if k % 2 else "de", "ab"[k % 3 == 0]) for k in range(300)]
    rows += [(1000, rows[1][1], "en", "a"), (1001, f"{text(draw, ENGLISH)} {item} {text(draw, ENGLISH)}", "en", "a"), (1002, "", None, "a"), (1003, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "shard", "slot"]
    got = out.collect()
    times = Counter(r.doc_id for r in got)
    assert not {1000, 1001, 1002, 1003} & set(times) and max(times.values()) <= 2
    texts = {r[0]: r[1] for r in rows}
    assert all(r.text == texts[r.doc_id] for r in got)
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 40 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in sizes.items() for k in range(n)}
