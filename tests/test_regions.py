"""Crosswalk regions checked against a plain union-find over the same links."""

from countyhealth import jobs
from countyhealth.functions import pad_code
from countyhealth.sources import tables as T
from pyspark.sql import functions as F


def union_find_regions(links):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_zip = {}
    for z, c in links:
        parent.setdefault(c, c)
        by_zip.setdefault(z, []).append(c)
    for cs in by_zip.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_regions_match_union_find(spark, folder):
    cw = T.zip_county(spark, folder).select(pad_code(F.col("zip")).alias("z"), pad_code(F.col("county")).alias("c"))
    want = union_find_regions([(r["z"], r["c"]) for r in cw.collect()])
    got = {r["county"]: (r["region"], r["region_size"]) for r in jobs.crosswalk_regions(spark, folder).collect()}
    assert got == want
