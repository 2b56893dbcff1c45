"""Properties that hold on any input: row counts, totals and the shape of the visit plan."""

import tempfile

from pyspark.sql import functions as F

from countyhealth import jobs
from countyhealth.operators.reshape import REASON_PREFIX, TOTAL
from countyhealth.plans import visits as V
from countyhealth.sources import tables as T


def test_lookup_keeps_every_burden_row(spark, folder):
    burden = jobs.regional_burden(spark, folder)
    looked_up = jobs.crosswalk_lookup(spark, folder)
    assert looked_up.count() == burden.count()
    assert looked_up.agg(F.sum(TOTAL)).first()[0] == burden.agg(F.sum(TOTAL)).first()[0]


def test_county_year_totals_are_row_sums(spark, folder):
    table = jobs.county_year_table(spark, folder)
    reasons = [c for c in table.columns if c.startswith(REASON_PREFIX)]
    for row in table.collect():
        assert row[TOTAL] == sum(row[c] for c in reasons)


def test_visit_loss_accounting_covers_every_visit(spark, folder):
    stages = {r["stage"]: r["visits"] for r in jobs.visit_loss_accounting(spark, folder).collect()}
    assert sum(stages.values()) == jobs.er_visits(spark, folder).count()


def test_split_listing_shuffles_only_after_per_file_reduction(spark, folder):
    """A listing stored in many splits is parsed where it is read: the plan's only exchanges are the
    aggregation by path and the aggregation by burden key, and no body is repartitioned."""
    copy = tempfile.mkdtemp(prefix="listing-") + "/bundle_files"
    cores = spark.sparkContext.defaultParallelism
    T.bundle_files(spark, folder).repartition(cores * 2).write.parquet(copy)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1024")
    try:
        listing = spark.read.parquet(copy)
        assert listing.rdd.getNumPartitions() >= cores
        plan = V.regional_burden(listing, sort=False)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "REPARTITION_BY_NUM" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_max_by" in plan


def test_no_batch_job_runs_python_per_row(spark):
    """Every batch job is planned from Spark's own expressions: no Python UDF or pandas node."""
    import inspect

    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")
    checked = 0
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) != ["spark", "folder"]:
            continue
        df = fn(spark, folder)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in python_nodes), name
        checked += 1
    assert checked > 40
