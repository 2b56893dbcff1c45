"""Reading CSV files whose quoted text may hold line breaks, by many tasks for each file.

Spark reads such a file in one task, as a line says nothing about whether it starts inside quoted text.  Here files are
read as lines, in splits, in two steps.  The first counts the quotes of every split; their running parity over a file
tells each split whether it starts inside quoted text, and which record that text belongs to.  The second puts the lines
of each split together to records.  A record that crosses splits comes in pieces, which are joined afterwards.

Quotes inside quoted text must be doubled, and text without outer quotes must not hold any.  Lines end in a line feed,
or in a carriage return and a line feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyhealth.session import materialize

#: Lines that hold nothing, with and without a carriage return.
EMPTY = ["", "\r"]


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The rows of a batch by split, in order."""
    keys = list(zip(batch["file_name"].to_pylist(), batch["block"].to_pylist()))
    start = 0
    for end in range(1, len(keys) + 1):
        if end == len(keys) or keys[end] != keys[start]:
            yield keys[start], batch.slice(start, end - start)
            start = end


def _inside(lines: pa.Array, before: bool) -> np.ndarray:
    """Whether each line starts inside quoted text, and after the last one whether the next would."""
    quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
    return np.concatenate([[before], (before + np.cumsum(quotes)) % 2 == 1])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split: whether it holds an odd number of quotes, and its records if it starts outside or inside quotes."""
    for batch in batches:
        for (name, block), part in _stretches(batch):
            states = _inside(part["value"], False)
            filled = ~pc.is_in(part["value"], pa.array(EMPTY)).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pylist([{
                "file_name": name, "block": block, "first": part["tag"][0].as_py(), "odd": bool(states[-1]),
                "outside": int((filled & ~states[:-1]).sum()), "inside": int((filled & states[:-1]).sum())}])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put lines together to records; `piece` numbers the pieces of a record that crosses splits, else it is null."""
    schema = pa.schema([("file_name", pa.string()), ("record_no", pa.int64()), ("piece", pa.int64()), ("record", pa.string())])
    split, number, state, open_, cut = None, 0, False, [], False

    def flush(whole: bool, out: list) -> None:
        if open_:
            text = "\n".join(open_)
            out.append((split[0], number, None if whole and not cut else split[1], text))
            open_.clear()

    for batch in batches:
        out = []
        for key, part in _stretches(batch):
            if key != split:
                flush(not state, out)
                split, number, state = key, part["records_before"][0].as_py() - 1, part["starts_inside"][0].as_py()
                cut = state
            states = _inside(part["value"], state)
            for line, inside in zip(part["value"].to_pylist(), states[:-1].tolist()):
                if not inside:
                    flush(True, out)
                    cut = False
                    if line in EMPTY:
                        continue
                    number += 1
                open_.append(line)
            state = bool(states[-1])
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], f.type) for k, f in enumerate(schema)], schema=schema)
    out = []
    flush(not state, out)
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], f.type) for k, f in enumerate(schema)], schema=schema)


def read_csv_records(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Return (file_name, record_no, record) for the matching files directly in a folder.

    record is the text of a record as written, however many lines it spans; record_no counts from 0, the header, in file
    order.  Empty lines between records are skipped.  The table of splits is broadcast: it has one row for each split of
    a file, so a few bytes for each 100 MB.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), "value")
    counted = lines.withColumn("tag", F.monotonically_increasing_id()).mapInArrow(
        _counts, "file_name string, block long, first long, odd boolean, outside long, inside long")
    # A split may arrive in several batches; each is a stretch of its own at first.
    stretches = materialize(counted, "stretches")
    before = Window.partitionBy("file_name").orderBy("block", "first").rowsBetween(Window.unboundedPreceding, -1)
    states = stretches.withColumn("starts_inside", F.coalesce(F.sum(F.col("odd").cast("int")).over(before), F.lit(0)) % 2 == 1)
    numbered = states.withColumn("records_before", F.coalesce(F.sum(F.when(F.col("starts_inside"), F.col("inside")).otherwise(F.col("outside"))).over(before), F.lit(0)))
    splits = materialize(numbered.groupBy("file_name", "block").agg(
        F.min_by("starts_inside", "first").alias("starts_inside"), F.min("records_before").alias("records_before")), "splits")

    records = lines.join(F.broadcast(splits), ["file_name", "block"]).mapInArrow(_records, "file_name string, record_no long, piece long, record string")
    whole = records.where("piece is null").select("file_name", "record_no", "record")
    if not splits.where("starts_inside").isEmpty():
        pieces = records.where("piece is not null").groupBy("file_name", "record_no").agg(F.array_sort(F.collect_list(F.struct("piece", "record"))).alias("pieces"))
        whole = whole.union(pieces.select("file_name", "record_no", F.array_join("pieces.record", "\n")))
    return whole.withColumn("record", F.regexp_replace("record", r"\r\z", ""))
