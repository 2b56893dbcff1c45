"""Merging indicator release files into a stored panel, one file at a time.

The stored panel is a Parquet folder with one subfolder per release year
(``Year=<year>``).  Merging a file rewrites only its year, so a newly
published release needs no rebuild of the others, and merging the same file
again writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.operators import harmonize as H
from countyhealth.sources.releases import release_files, release_lines, year_from_filename

PANEL_SCHEMA = (
    "FIPS_Code string, State string, County string, Poverty_Percentage double, Unemployment_Percentage double, "
    "No_High_School_Diploma_Percentage double, Year string"
)


def merge_release(svi_files: DataFrame, svi_rows: DataFrame, file_name: str, panel_root: str) -> None:
    """Replace the stored panel rows of this file's year with the file's lines."""
    one = svi_files.where(F.col("file_name") == file_name)
    year = one.select(year_from_filename(F.col("file_name"))).first()[0]
    rows = H.indicator_panel(release_lines(one, svi_rows))
    rows.drop("Year").write.mode("overwrite").parquet(f"{panel_root.rstrip('/')}/Year={year}")


def merge_releases(svi_files: DataFrame, svi_rows: DataFrame, panel_root: str) -> list[str]:
    """Merge every release file in order of publication; returns the merged file names."""
    order = [r["file_name"] for r in release_files(svi_files).orderBy("published_at", "file_name")
             .select("file_name").collect()]
    for name in order:
        merge_release(svi_files, svi_rows, name, panel_root)
    return order


def read_panel(spark: SparkSession, panel_root: str) -> DataFrame:
    """The stored panel, with ``Year`` as text."""
    return spark.read.schema(PANEL_SCHEMA).option("basePath", panel_root).parquet(panel_root) \
        .select(*H.PANEL_COLUMNS)
