"""From raw documents to training shards.

`run` takes the documents through all stages in turn.  Each stage's result is written once to the shared checkpoint
folder and read again, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.llm.decontamination import find_benchmark_items
from countyhealth.llm.languages import identify_document_languages
from countyhealth.llm.mixing import mix_sources
from countyhealth.llm.near_duplicates import near_duplicates, with_guess
from countyhealth.llm.sharding import rewrite_shards, stored_size
from countyhealth.session import materialize
from countyhealth.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told.  Empty texts, and texts without letters, go."""
    return identify_document_languages(docs).where("accepted").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that repeat a document's id and text are copies too; of these the one whose columns have the smallest hash
    stays.  Documents without an id stay.  Only texts whose id is repeated or may belong to a copy are shuffled.
    """
    copies = near_duplicates(docs).where("not kept").select("id").distinct()
    repeated = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n")).where("n > 1").select("id")
    copies, repeated = materialize(copies, "copies"), materialize(repeated, "repeated")
    rows = with_guess(docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")), copies.union(repeated))
    open_ = rows.where("listed").join(copies, "id", "left_anti").join(repeated.withColumn("again", F.lit(True)), "id", "left")
    first = F.min_by("row", F.xxhash64("row.*"))
    once = open_.where("again").groupBy("id", "row.text").agg(first.alias("row"))
    return rows.where("not listed").select("row.*").union(open_.where("again is null").select("row.*")).union(once.select("row.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return find_benchmark_items(docs, read_table(spark, folder, "benchmark")).where(F.size("matches") == 0).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, each as often as it does."""
    return mix_sources(docs).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their slot in it, read from the shards that this writes."""
    return rewrite_shards(docs, stored_size(F.col("text")))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the `documents` table of a folder through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
