"""Indicator release files: listing by name pattern and reading their lines.

A release is one file per year with one line per county and over a hundred
columns, whose header drifts between years.  Lines are kept as text cells
named by the lower-cased header, next to the file's ``header`` array, so that
column choices are made per file (see ``countyhealth.operators.harmonize``).
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.sources.csv_records import read_csv_records

# File names of indicator releases, as a shell pattern and as a regular expression.
RELEASE_GLOB = "SVI_*_US_county.csv"
RELEASE_REGEX = r"^SVI_[^/]*_US_county\.csv$"
RELEASE_CELLS = ["st", "state", "st_abbr", "stcnty", "county", "fips", "location", "e_totpop", "ep_pov", "ep_pov150", "ep_unemp",
                 "ep_nohsdp", "rpl_themes"]


def year_from_filename(name: Column, sep: str = "_", index: int = 2) -> Column:
    """The ``index``-th ``sep``-separated token of a file name, unvalidated."""
    return F.split_part(name, F.lit(sep), F.lit(index))


def is_release_name(name: Column) -> Column:
    return name.rlike(RELEASE_REGEX)


def release_files(svi_files: DataFrame) -> DataFrame:
    """Files whose name matches the release pattern (drafts and others are ignored)."""
    return svi_files.where(is_release_name(F.col("file_name")))


def release_lines(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """Data lines of release files, each with its file's ``header`` and ``Year``.

    The file listing holds one row per release file, so it is broadcast; the
    lines never shuffle.
    """
    files = release_files(svi_files).select(
        "file_name", "header", year_from_filename(F.col("file_name")).alias("Year"))
    return svi_rows.join(F.broadcast(files), "file_name", "inner")


def read_release_csvs(spark: SparkSession, folder: str, pattern: str = RELEASE_GLOB) -> DataFrame:
    """Read release CSV files from a folder into the same shape as ``release_lines``.

    Every file is read under its own header, quoted line breaks included, and a large file by many tasks.  Cells stay
    text; an empty field is NULL.  ``line_no`` counts a file's records in file order.  The headers, one for each release,
    are read on the driver.  No matching file raises.
    """
    records = read_csv_records(spark, folder, pattern)
    headers = {r["file_name"]: next(csv.reader([r["record"]])) for r in records.where("record_no = 0").collect()}
    if not headers:
        raise FileNotFoundError(f"no file matching {pattern} in {folder}")
    names = sorted({h.lower() for header in headers.values() for h in header})

    def places(header: list[str]) -> list[int | None]:
        """Where a file has each name; of names that differ in case only, the one in upper case counts."""
        at = {h.lower(): k for k, h in reversed(list(enumerate(header)))} | {h.lower(): k for k, h in enumerate(header) if h == h.upper()}
        return [at.get(name) for name in names]

    layouts = spark.createDataFrame([(name, header, places(header)) for name, header in headers.items()],
                                    "file_name string, header array<string>, places array<int>")
    fields = [f"_{k}" for k in range(max(map(len, headers.values())))]
    parsed = F.from_csv("record", F.lit(", ".join(f"{f} string" for f in fields)), {"escape": '"', "multiLine": "true"})
    rows = records.where("record_no > 0").join(F.broadcast(layouts), "file_name").select(
        "file_name", "record_no", "header", "places", parsed.alias("parsed"))
    rows = rows.select("file_name", "record_no", "header", "places", F.array(*[F.col("parsed")[f] for f in fields]).alias("cells"))
    cell = lambda k: F.get("cells", F.get("places", F.lit(k)))
    return rows.select("file_name", *[F.when(cell(k) != "", cell(k)).alias(name) for k, name in enumerate(names)], "header",
                       F.col("record_no").alias("line_no"), year_from_filename(F.col("file_name")).alias("Year"))


def scan_csv_releases(spark: SparkSession, folder: str, pattern: str = RELEASE_GLOB) -> DataFrame:
    """The release files' records with the fields that the panel and its reports use, as text; NULL where a file lacks one."""
    lines = read_release_csvs(spark, folder, pattern)
    return lines.select("file_name", *[F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c) for c in RELEASE_CELLS])
