"""The raw inputs stored as Parquet tables in one folder.

``svi_files`` / ``svi_rows`` hold the indicator release files (one row per file,
one row per data line), ``zip_county`` the crosswalk lines and ``bundle_files``
the listing of the patient bundle drop folder with each file's text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def svi_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "svi_files")


def svi_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "svi_rows")


def zip_county(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zip_county")


def bundle_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bundle_files")
