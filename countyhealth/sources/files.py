"""Reading the raw inputs from files: bundle JSON folders and the crosswalk CSV.

Both readers give the same shapes as the Parquet tables, so every job runs
unchanged on either.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.operators.ordering import number_tagged, order_tag
from countyhealth.sources.bundles import BUNDLE_FOLDER


def read_bundle_folder(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """The ``pattern`` files directly in ``folder`` as a listing: path, sender, received_at, body.

    Each file is one document read whole.  ``path`` is the file name under the
    bundle folder prefix, ``received_at`` its modification time; there is no
    sender.  No matching file raises.
    """
    return as_listing(spark.read.text(f"{folder.rstrip('/')}/{pattern}", wholetext=True))


def as_listing(files: DataFrame) -> DataFrame:
    """Files read whole (a table or a stream) as rows of a listing."""
    return files.select(
        F.concat(F.lit(BUNDLE_FOLDER), F.col("_metadata.file_name")).alias("path"),
        F.lit(None).cast("string").alias("sender"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def read_crosswalk_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed crosswalk CSV as crosswalk lines: line_no, zip, county and whichever ratios it has.

    Codes stay text (leading zeros matter); ratios are read as numbers, blank
    or invalid text giving NULL.  ``line_no`` follows file order (files in
    path order when ``path`` names several); it is counted per file split, so
    a large file is numbered by many tasks.  A missing file raises
    ``FileNotFoundError``.
    """
    try:
        raw = (spark.read.option("header", True).option("escape", '"')
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
        raw.schema
    except AnalysisException as err:
        raise FileNotFoundError(f"crosswalk not found: {path}") from err
    names = {c: c.lower() for c in raw.columns}
    cells = [F.col(f"`{c}`").alias(n) for c, n in names.items()]
    lines = raw.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                       order_tag(), *cells)
    ratios = [n for n in names.values() if n.endswith("_ratio")]
    numbered = number_tagged(lines, [], ["_file", "_block"], "line_no")
    return numbered.select(
        "line_no", "zip", "county",
        *[F.col(r).try_cast("double").alias(r) for r in ratios],
    )
