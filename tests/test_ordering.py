"""Positions, ranks and file line numbers computed split by split match a plain sort of the same rows."""

import os
import random
import tempfile

from pyspark.sql import functions as F

from countyhealth.operators import ordering as O
from countyhealth.sources.files import read_crosswalk_csv


def made_up_rows(n=3000, seed=3):
    """Made-up rows: one hot group with over a third of them, a NULL group, many tied values."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 5 < 2 else rnd.choice(["a", "b", None, "c"])
        v = rnd.choice([None, 0.0, 1.5, 2.0, 2.0, 3.25, float(rnd.randint(0, 40))])
        rows.append((i, g, v))
    return rows


def expected_positions(rows):
    """Brute force: positions and SQL RANK per group, by value descending (NULLs last), then id."""
    by_group = {}
    for i, g, v in rows:
        by_group.setdefault(g, []).append((i, v))
    out = {}
    for members in by_group.values():
        members.sort(key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
        first_of = {}
        for pos, (i, v) in enumerate(members, start=1):
            first_of.setdefault(v, pos)
            out[i] = (pos, first_of[v], len(members))
    return out


def test_positions_ranks_and_sizes_match_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(7)
    placed = O.sorted_positions(df, ["g"], [F.desc_nulls_last("v"), F.asc("id")], "pos", scratch="test-positions", size_name="n")
    ranked = O.tied_ranks(placed, ["g"], "v", "pos")
    got = {r["id"]: (r["pos"], r["rank"], r["n"]) for r in ranked.collect()}
    assert got == expected_positions(rows)


def test_hot_group_spans_several_tasks(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(7)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        tagged = df.orderBy("g", F.desc_nulls_last("v"), "id").select("g", O.order_tag()).collect()
    finally:
        spark.conf.set(key, before)
    parts = {r[O.ORDER_TAG] >> O.ROW_BITS for r in tagged if r["g"] == "hot"}
    assert len(parts) > 1


def test_csv_line_numbers_follow_file_order_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="ordering-csv-")
    path = os.path.join(folder, "crosswalk.csv")
    lines = ["ZIP,COUNTY,RES_RATIO"] + [f"{1000 + i},{i % 97},{(i % 10) / 10}" for i in range(4000)]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        read = read_crosswalk_csv(spark, path)
        splits = spark.read.option("header", True).csv(path).rdd.getNumPartitions()
        got = sorted((r["line_no"], r["zip"]) for r in read.collect())
    finally:
        spark.conf.set(key, before)
    assert splits > 1
    assert got == [(i + 1, str(1000 + i)) for i in range(4000)]


def test_release_line_numbers_follow_each_file_across_splits(spark):
    from countyhealth.sources.releases import read_release_csvs
    folder = tempfile.mkdtemp(prefix="ordering-releases-")
    # Made-up release files with two header layouts.
    layouts = {"SVI_2014_US_county.csv": "STCNTY,STATE,EP_POV", "SVI_2020_US_county.csv": "FIPS,EP_POV150,STATE"}
    for name, header in layouts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(header + "\n" + "\n".join(f"{10000 + i},{i % 50},x{i}" for i in range(3000)) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        lines = read_release_csvs(spark, folder).select(
            "file_name", "line_no", "Year", F.coalesce("stcnty", "fips").alias("code")).collect()
    finally:
        spark.conf.set(key, before)
    for name in layouts:
        got = sorted((r["line_no"], r["code"]) for r in lines if r["file_name"] == name)
        assert got == [(i + 1, str(10000 + i)) for i in range(3000)]
    assert {r["Year"] for r in lines} == {"2014", "2020"}
