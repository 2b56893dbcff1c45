"""Incremental state: replays, re-deliveries and restarts (paths and counts made up for the test)."""

import datetime
import tempfile
from collections import Counter

from countyhealth import jobs
from countyhealth.streaming import release_merge as M
from countyhealth.sources import tables as T

LISTED = ("path string, _version struct<received_at: timestamp, digest: long, sender: string>, "
          "_payload array<struct<k: string, n: long>>")
# Paths, times, digests and senders here are made up; only their order matters.


def at(day):
    return datetime.datetime(2024, 1, day)


def sums_of(spark, table):
    return {r["k"]: r["n"] for r in table.current(spark).collect()}


def test_release_merge_equals_panel_and_is_idempotent(spark, folder):
    root = tempfile.mkdtemp(prefix="panel-")
    files, rows = T.svi_files(spark, folder), T.svi_rows(spark, folder)
    M.merge_releases(files, rows, root)
    first = Counter(tuple(r) for r in M.read_panel(spark, root).collect())
    name = M.merge_releases(files, rows, root)[0]
    M.merge_release(files, rows, name, root)
    again = Counter(tuple(r) for r in M.read_panel(spark, root).collect())
    want = Counter(tuple(r) for r in jobs.indicator_panel(spark, folder).collect())
    assert first == want and again == want
