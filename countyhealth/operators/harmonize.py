"""Harmonizing indicator releases whose headers drift into one county-by-release panel.

Column choices are made per file from its header (carried on every line as
``header``), never per row: a file that has a ``FIPS`` column uses it even where
a cell is empty, and ``EP_POV150`` replaces ``EP_POV`` wherever it is present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyhealth.functions import pad_code, strip_float_suffix

# Panel fields and the header names that feed them, in order of preference.
FIELD_SOURCES = {
    "fips": ("FIPS", "STCNTY"),
    "state": ("STATE",),
    "county": ("COUNTY",),
    "poverty": ("EP_POV150", "EP_POV"),
    "unemp": ("EP_UNEMP",),
    "nohs": ("EP_NOHSDP",),
}

PANEL_COLUMNS = [
    "FIPS_Code", "State", "County", "Poverty_Percentage", "Unemployment_Percentage",
    "No_High_School_Diploma_Percentage", "Year",
]

SENTINEL = -999.0


def has_header(name: str) -> Column:
    return F.array_contains(F.col("header"), F.lit(name))


def source_name(field: str) -> Column:
    """The header name that feeds ``field`` in this line's file, or NULL."""
    expr = None
    for name in FIELD_SOURCES[field]:
        expr = F.when(has_header(name), F.lit(name)) if expr is None else expr.when(has_header(name), F.lit(name))
    return expr


def resolved_cell(field: str, columns: list[str]) -> Column:
    """The cell of the first header name of ``field`` present in the file (text), or NULL.

    ``columns`` are those of the loaded lines; a header that no loaded file has is not among them.
    """
    expr = None
    for name in FIELD_SOURCES[field]:
        cell = F.col(name.lower()) if name.lower() in columns else F.lit(None).cast("string")
        expr = F.when(has_header(name), cell) if expr is None else expr.when(has_header(name), cell)
    return expr


def rate(c: Column) -> Column:
    """A cell read as a number: empty or non-numeric text gives NULL, -999 stays -999.0."""
    return c.try_cast("double")


def county_code(raw: Column) -> Column:
    """Repair a county code: drop literal '.0', then pad to five characters."""
    return pad_code(strip_float_suffix(raw))


def panel_lines(lines: DataFrame) -> DataFrame:
    """Release lines as panel rows, keeping ``file_name`` and ``line_no`` for ordering."""
    return lines.select(
        "file_name", "line_no",
        county_code(resolved_cell("fips", lines.columns)).alias("FIPS_Code"),
        resolved_cell("state", lines.columns).alias("State"),
        resolved_cell("county", lines.columns).alias("County"),
        rate(resolved_cell("poverty", lines.columns)).alias("Poverty_Percentage"),
        rate(resolved_cell("unemp", lines.columns)).alias("Unemployment_Percentage"),
        rate(resolved_cell("nohs", lines.columns)).alias("No_High_School_Diploma_Percentage"),
        F.col("Year"),
    )


def indicator_panel(lines: DataFrame) -> DataFrame:
    """One panel row per data line of the release files (repeated lines stay repeated)."""
    return panel_lines(lines).select(*PANEL_COLUMNS)


def valid_rate(c: Column) -> Column:
    """Rate present and not the -999 sentinel."""
    return c.isNotNull() & (c != F.lit(SENTINEL))


def first_line_per_county(panel: DataFrame) -> DataFrame:
    """The first line (lowest ``line_no``) of each county in each release year."""
    cols = [c for c in panel.columns if c not in ("FIPS_Code", "Year")]
    picked = F.min_by(F.struct(*cols), F.col("line_no")).alias("_first")
    return panel.groupBy("FIPS_Code", "Year").agg(picked).select("FIPS_Code", "Year", "_first.*")


def release_layouts(files: DataFrame) -> DataFrame:
    """Per release file, the header name feeding each panel field, and the header width."""
    return files.select(
        "file_name",
        source_name("fips").alias("fips_from"),
        source_name("state").alias("state_from"),
        source_name("county").alias("county_from"),
        source_name("poverty").alias("poverty_from"),
        source_name("unemp").alias("unemp_from"),
        source_name("nohs").alias("nohs_from"),
        F.size("header").cast("long").alias("columns"),
    )
