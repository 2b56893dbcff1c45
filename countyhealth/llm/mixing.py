"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size is the number of copies each of its documents should get on average.  The
whole part of it is certain.  For the rest every document has an inclusion probability and a rank: the odds of a
random number divided by the inclusion odds.  The lowest ranks are taken until the source's target is met, so the
sample has a fixed size.

Random numbers are hashes of the document, so a second run takes the same documents.  Only sums for each source and
rank bucket are shuffled; texts stay where they are read.  A source that holds most rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyhealth.session import materialize
from countyhealth.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
#: Ranks are cut into so many buckets; only the bucket in which a source meets its target is sorted.
BUCKETS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(*values: Column) -> Column:
    """A random number between 0 and 1, both excluded, that depends on the values alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(20), *values), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def rank(random: Column, probability: Column) -> Column:
    """Random odds divided by inclusion odds."""
    return (random / (1 - random)) / (probability / (1 - probability))


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """Add `target` to sizes (source, source_size).

    Sources in order of their names (null last) have `weights` in turn.  Together the targets are `share` times all
    sizes.  A target above `most` times its source's size is cut to that, the excess going to the others by weight.
    """
    everything = Window.partitionBy()
    weighted = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double"),
        "top": F.col("source_size") * F.lit(float(most)), "goal": F.sum("source_size").over(everything) * F.lit(share)})
    # Sources fill up in the order of top / weight.  One is full if its part of what is then left exceeds its top.
    order = Window.orderBy(F.col("top") / F.col("weight"), "place")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("goal") - F.coalesce(F.sum("top").over(before), F.lit(0.0))
    filled = weighted.withColumn("full", left * F.col("weight") >= F.col("top") * F.sum("weight").over(after))
    rest = F.col("goal") - F.coalesce(F.sum(F.when(F.col("full"), F.col("top"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return filled.select("source", "source_size", F.when(F.col("full"), F.col("top")).otherwise(
        rest * F.col("weight") / open_weight).alias("target"))


def mixing_plan(rows: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """For rows (source, size, random) return (source, source_size, target, whole, part, last).

    Every document of the source has `whole` copies, and one more if its rank for the inclusion probability `part`
    is at most `last`.
    """
    rows = materialize(rows.select("source", "size", "random"), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = materialize(source_targets(sizes, weights, share, most).withColumn("whole", F.floor(copies)).withColumns(
        {"part": copies - F.col("whole"), "rest": F.col("target") - F.col("whole") * F.col("source_size")}), "targets")

    wanted = plan.where("part > 0").select(F.col("source").alias("of"), "part", "rest")
    ranked = (rows.join(wanted, F.col("source").eqNullSafe(F.col("of"))).withColumn("rank", rank(F.col("random"), F.col("part")))
              .withColumn("bucket", F.floor(F.col("rank") / (F.col("rank") + 1) * BUCKETS)))
    sums = ranked.groupBy("of", "rest", "bucket").agg(F.sum("size").alias("size"))
    sums = sums.withColumn("before", F.sum("size").over(Window.partitionBy("of").orderBy("bucket")) - F.col("size"))
    met = materialize(sums.where("before <= rest").groupBy("of").agg(F.max_by(F.struct("bucket", "before"), "bucket").alias("met")), "met")

    last = (ranked.drop("of").join(met.select("of", "met.*").withColumnRenamed("bucket", "met"),
                                   F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("met")))
            .groupBy("source", "rank", "rest", "before").agg(F.sum("size").alias("size")))
    through = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    last = (last.withColumn("nearer", through - F.col("size") / 2 <= F.col("rest")).groupBy("source")
            .agg(F.max(F.when(F.col("nearer"), F.col("rank"))).alias("last"), F.min("rank").alias("first")))
    last = last.select(F.col("source").alias("of"), F.coalesce("last", F.col("first") * (1 - 1e-12)).alias("last"))
    return materialize(plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "whole", "part", F.coalesce("last", F.lit(-1.0)).alias("last")), "mix")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Return (row, size, source_size, target, copies), `row` holding all columns of a document.

    `copies` (0 to `most`) says how often the mix takes the document; sizes are numbers of words.  Documents without
    a source are a source of their own.  Texts that are null or without words have size 0 and don't count towards
    the target.  Rows equal in key and text share their fate.
    """
    rows = docs.select(F.struct("*").alias("row")).withColumns({
        "size": word_count(F.col("row")[text]), "random": draw(F.col("row")[key], F.col("row")[text]),
        "source": F.col("row")[source].cast("string")})
    plan = mixing_plan(rows, weights, share, most).withColumnRenamed("source", "of")
    more = F.when(F.col("part") > 0, rank(F.col("random"), F.col("part")) <= F.col("last"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", (F.col("whole") + F.coalesce(more, F.lit(False)).cast("long")).alias("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document of the `documents` table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
