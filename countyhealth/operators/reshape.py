"""Counting, rolling up and pivoting visits, and the wide county-year layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyhealth.functions import bucket_year
from countyhealth.session import tell_case_apart

BURDEN_KEYS = ["Year", "State", "City", "ZipCode", "ER_Reason_Code", "ER_Reason_Text"]
REASON_PREFIX = "ER Visits: "
TOTAL = "Total_ER_Visits"


def count_visits(visits: DataFrame, keys=BURDEN_KEYS, name: str = TOTAL) -> DataFrame:
    """Visits (rows, not distinct patients) per key combination; rows with a null key are dropped."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return visits.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_burden(burden: DataFrame) -> DataFrame:
    """Year descending as text ('Unknown' first), ZIP ascending, visits descending."""
    return burden.orderBy(F.desc("Year"), F.asc("ZipCode"), F.desc(TOTAL))


def rollup_to_county(mapped: DataFrame, value: str = TOTAL) -> DataFrame:
    """Sum visits per county, release bucket and reason text (codes sharing a text merge)."""
    return (
        mapped.where(F.col("FIPS_Code").isNotNull())
        .withColumn("SVI_Year", bucket_year(F.col("Year")))
        .groupBy("FIPS_Code", "SVI_Year", "ER_Reason_Text")
        .agg(F.sum(value).cast("long").alias("visits"))
    )


def reason_labels(rollup: DataFrame, column: str = "ER_Reason_Text") -> list[str]:
    """Distinct reason texts in code-point order (Spark and Python both compare strings by code point).

    The labels become column names, so they are collected to the driver; their
    number is the width of the table, not its length.
    """
    return sorted(r[0] for r in rollup.select(column).where(F.col(column).isNotNull()).distinct().collect())


def row_total(cols: list[Column]) -> Column:
    """Sum of the given long columns, as a fold that stays flat for hundreds of columns."""
    if not cols:
        return F.lit(0).cast("long")
    return F.aggregate(F.array(*cols), F.lit(0).cast("long"), lambda acc, x: acc + x)


def pivot_positions(rollup: DataFrame, labels: list[str], index=("FIPS_Code", "SVI_Year"),
                    column: str = "ER_Reason_Text", value: str = "visits") -> DataFrame:
    """Long to wide on label positions: columns ``_r0 .. _rN`` (zero-filled) and ``Total_ER_Visits``.

    Pivoting on positions instead of the free-text labels keeps dots and
    case-only differences in reason texts from breaking column resolution;
    display names are applied last (``prefix_columns``).  Texts outside
    ``labels`` are left out of the columns and of the total.
    """
    index = list(index)
    names = [f"_r{i}" for i in range(len(labels))]
    if not labels:
        return rollup.groupBy(*index).agg(F.lit(0).cast("long").alias(TOTAL))
    position = F.array_position(F.array(*[F.lit(t) for t in labels]), F.col(column)) - 1
    keyed = rollup.withColumn("_pos", position).where(F.col("_pos") >= 0)
    wide = keyed.groupBy(*index).pivot("_pos", list(range(len(labels)))).agg(F.sum(value))
    wide = wide.toDF(*index, *names)
    filled = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    wide = wide.select(*index, *filled)
    return wide.withColumn(TOTAL, row_total([F.col(n) for n in names]))


def prefix_columns(df: DataFrame, labels: list[str], prefix: str = REASON_PREFIX) -> DataFrame:
    """Rename the position columns ``_r<i>`` to ``<prefix><label>`` by position, without name resolution.

    The session tells column names' case apart from then on, so that the table can be written.
    """
    tell_case_apart(df.sparkSession)
    mapping = {f"_r{i}": f"{prefix}{t}" for i, t in enumerate(labels)}
    return df.toDF(*[mapping.get(c, c) for c in df.columns])
