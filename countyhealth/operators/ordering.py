"""Numbering rows in order without moving a whole group into one task.

A window such as ``row_number() OVER (PARTITION BY year ORDER BY rate)``
sends every row of a group to a single task, so one large group (a big file,
a year holding all counties) becomes one long-running, spilling task.  Here
rows are instead tagged where they already stand in order (a file split as
it is read, or a partition of a distributed range sort) with
``monotonically_increasing_id``, whose upper bits name the Spark partition
and whose lower bits count rows within it.  Counting rows per (group, run)
gives a table with one row per run; a running sum over that small table is
each run's offset, and a join on the run key gives every row its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BITS = 33
_ROW_MASK = (1 << ROW_BITS) - 1
ORDER_TAG = "_order_tag"


def order_tag() -> Column:
    """A tag that increases with row order inside each partition (see the module notes)."""
    return F.monotonically_increasing_id().alias(ORDER_TAG)


def _partition_of(tag: Column) -> Column:
    return F.shiftrightunsigned(tag, ROW_BITS)


def _row_in_partition(tag: Column) -> Column:
    return tag.bitwiseAND(F.lit(_ROW_MASK))


def _matching(keys: list[str], prefix: str) -> Column:
    """Null-safe equality of each key with its ``prefix``-renamed copy."""
    on = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        on = cond if on is None else on & cond
    return on


def number_tagged(tagged: DataFrame, group_cols: list[str], run_cols: list[str], name: str,
                  size_name: str | None = None) -> DataFrame:
    """Replace ``_order_tag`` by ``name``: the 1-based position of each row within its group.

    Rows of one group are ordered by ``run_cols``, then by Spark partition,
    then by the tag.  Every (group, run, partition) must hold its rows in
    order, which holds for a file split read front to back and for a range
    sort.  Group values may be NULL (NULL groups with NULL).  With
    ``size_name``, the group's row count is added too, from the same small
    table of runs.
    """
    tag = F.col(ORDER_TAG)
    keyed = tagged.withColumn("_run_part", _partition_of(tag)).withColumn("_run_row", _row_in_partition(tag))
    keys = [*group_cols, *run_cols, "_run_part"]
    runs = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_run_rows"), F.min("_run_row").alias("_run_first"))
    before = Window.partitionBy(*group_cols).orderBy(*run_cols, "_run_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_run_offset", F.coalesce(F.sum("_run_rows").over(before), F.lit(0)))
    sizes = []
    if size_name is not None:
        runs = runs.withColumn(size_name, F.sum("_run_rows").over(Window.partitionBy(*group_cols)))
        sizes = [F.col(size_name).cast("long").alias(size_name)]
    runs = runs.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_run_offset", "_run_first", *sizes)
    joined = keyed.join(runs, _matching(keys, "_k_"), "inner")
    position = (F.col("_run_offset") + F.col("_run_row") - F.col("_run_first") + 1).cast("long")
    keep = [c for c in tagged.columns if c != ORDER_TAG]
    return joined.select(*keep, position.alias(name), *([F.col(size_name)] if size_name else []))


def sorted_positions(df: DataFrame, group_cols: list[str], order_cols: list[Column], name: str = "position",
                     scratch: str = "positions", size_name: str | None = None) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row within its group under ``order_cols``.

    The sort is a distributed range sort, so a group may span many tasks.
    The sorted, tagged rows are written once to the checkpoint folder: the
    tags then stay fixed when a lost task is recomputed, and both the run
    counts and the rows read the same copy.  ``order_cols`` should make the
    order total within a group, or tied rows take their positions in any order.
    ``size_name`` adds the number of rows of the group.
    """
    from countyhealth.session import materialize

    ordered = df.orderBy(*[F.col(c) for c in group_cols], *order_cols)
    tagged = materialize(ordered.select("*", order_tag()), scratch)
    return number_tagged(tagged, group_cols, [], name, size_name)


def tied_ranks(positioned: DataFrame, group_cols: list[str], value_col: str, position_col: str = "position",
               name: str = "rank") -> DataFrame:
    """Add ``name``: the lowest position among rows of the group sharing ``value_col`` (SQL ``RANK``).

    The lowest positions are one grouped aggregation (combined map-side), so
    many tied rows never gather in one task before they are counted.
    """
    keys = [*group_cols, value_col]
    firsts = positioned.groupBy(*keys).agg(F.min(position_col).alias("_tie_first"))
    firsts = firsts.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "_tie_first")
    joined = positioned.join(firsts, _matching(keys, "_t_"), "inner")
    return joined.select(*positioned.columns, F.col("_tie_first").alias(name))
