"""Writing results as headed CSV folders, and reading them back.

Quotes inside text are doubled, surrounding spaces are kept, and empty text
is written as ``""`` while NULL is written as nothing, so the two stay apart
after a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Published column names of the output files: underscores become spaces.
PUBLISHED_NAMES = {
    "FIPS_Code": "FIPS Code",
    "Poverty_Percentage": "Poverty Percentage",
    "Unemployment_Percentage": "Unemployment Percentage",
    "No_High_School_Diploma_Percentage": "No High School Diploma Percentage",
    "Total_ER_Visits": "Total ER Visits",
}


def write_csv(df: DataFrame, path: str, skip_empty: bool = False) -> bool:
    """Overwrite ``path`` with ``df`` as a headed CSV folder; with ``skip_empty`` an empty result writes nothing.

    Returns whether anything was written.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return True


# On read, an unquoted empty field is NULL and a quoted one ("") is empty text: the
# null marker is set to a character that never occurs, so "" is not taken for it.
READ_NULL_MARKER = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_csv`` with the given schema; text may hold line breaks."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", True).option("nullValue", READ_NULL_MARKER).schema(schema).csv(path)


def published(df: DataFrame, names: dict[str, str] = PUBLISHED_NAMES) -> DataFrame:
    """Rename columns to their published names, by position (reason columns are left as they are)."""
    return df.toDF(*[names.get(c, c) for c in df.columns])
