"""Jobs over the indicator releases alone: the panel and its quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyhealth.operators import harmonize as H
from countyhealth.operators import ordering as O
from countyhealth.sources.releases import is_release_name, release_files, release_lines, year_from_filename

RATE_CELLS = ["ep_pov", "ep_pov150", "ep_unemp", "ep_nohsdp", "rpl_themes"]


def panel_lines(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """Panel rows with ``file_name`` and ``line_no`` kept."""
    return H.panel_lines(release_lines(svi_files, svi_rows))


def indicator_panel(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """Stack the release files into one county-by-release panel of three rates."""
    return H.indicator_panel(release_lines(svi_files, svi_rows))


def first_panel_lines(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """The first line of each county in each release (the panel without repeats)."""
    return H.first_line_per_county(panel_lines(svi_files, svi_rows))


def filled_indicator_panel(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """Every county in every release year, each missing rate taken from the nearest release that has it.

    Of two equally near releases the earlier one counts.  The release years, a handful, are collected to the driver.
    """
    fields = {"Poverty_Percentage": "Poverty_Year", "Unemployment_Percentage": "Unemployment_Year",
              "No_High_School_Diploma_Percentage": "No_Diploma_Year"}
    lines = panel_lines(svi_files, svi_rows).where(F.col("FIPS_Code").isNotNull() & F.col("Year").rlike(r"^[0-9]+\z"))
    years = sorted(r["Year"] for r in lines.select("Year").distinct().collect())
    first = lines.groupBy("FIPS_Code", "Year").agg(F.min_by(F.struct(*fields), F.struct("line_no", "file_name")).alias("rates"))
    counties = first.groupBy("FIPS_Code").agg(F.collect_list(F.struct("Year", "rates")).alias("known"))

    def nearest(rate: str) -> Column:
        usable = F.filter("known", lambda k: F.coalesce(H.valid_rate(k["rates"][rate]) & (F.abs(k["rates"][rate]) < float("inf")), F.lit(False)))
        year = lambda c: c.cast("long")
        return F.array_min(F.transform(usable, lambda k: F.struct(
            F.abs(year(k["Year"]) - year(F.col("Year"))).alias("apart"), year(k["Year"]).alias("number"), k["Year"].alias("year"), k["rates"][rate].alias("value"))))

    filled = counties.select("FIPS_Code", "known", F.explode(F.array(*[F.lit(y) for y in years]).cast("array<string>")).alias("Year"))
    filled = filled.select("FIPS_Code", "Year", *[nearest(rate).alias(rate) for rate in fields])
    return filled.select("FIPS_Code", "Year", *[F.col(r)["value"].alias(r) for r in fields], *[F.col(r)["year"].alias(y) for r, y in fields.items()])


def year_from_filename_report(svi_files: DataFrame) -> DataFrame:
    """Per listed file: the year token of its name and whether it is a release file."""
    return svi_files.select("file_name", year_from_filename(F.col("file_name")).alias("year"),
                            is_release_name(F.col("file_name")).alias("release"))


def release_layouts(svi_files: DataFrame) -> DataFrame:
    """Per release file, which header name feeds each panel field."""
    return H.release_layouts(release_files(svi_files))


def strip_float_suffix_report(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """Per release line: the raw county code and its repaired five-character form."""
    lines = release_lines(svi_files, svi_rows)
    raw = H.resolved_cell("fips", lines.columns)
    return lines.select("file_name", "line_no", raw.alias("raw"), H.county_code(raw).alias("code"))


def indicator_sentinels(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """Per release file and rate column in its header: lines, empty, -999 and non-numeric cells."""
    lines = release_lines(svi_files, svi_rows)
    cells = lines.select("file_name", "header", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("cell")) for c in RATE_CELLS
    ])).alias("c")).select("file_name", "header", "c.*")
    cells = cells.where(F.array_contains(F.col("header"), F.upper(F.col("column"))))
    num = F.col("cell").try_cast("double")
    empty = F.col("cell").isNull() | (F.col("cell") == "")
    return cells.groupBy("file_name", "column").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(empty, 1)).alias("empty"),
        F.count(F.when(~empty & (num == H.SENTINEL), 1)).alias("sentinel"),
        F.count(F.when(~empty & num.isNull(), 1)).alias("non_numeric"),
    )


def panel_duplicate_lines(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """County codes with more than one line in a release file, and whether those lines are identical."""
    lines = release_lines(svi_files, svi_rows)
    cells = [c for c in svi_rows.columns if c not in ("file_name", "line_no")]
    code = H.county_code(H.resolved_cell("fips", lines.columns))
    # Cells are compared null-safely through a digest of all of them.
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cells])), 256)
    return (
        lines.select("file_name", code.alias("FIPS_Code"), digest.alias("_d"))
        .groupBy("file_name", "FIPS_Code")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("_d").alias("_variants"))
        .where(F.col("lines") > 1)
        .select("file_name", "FIPS_Code", "lines", (F.col("_variants") == 1).alias("identical"))
    )


def state_name_variants(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """How each state's name is written across releases: per (st_abbr, state text), years and lines."""
    lines = release_lines(svi_files, svi_rows)
    return lines.groupBy("st_abbr", "state").agg(
        F.count_distinct("Year").alias("years"), F.count(F.lit(1)).alias("lines"))


def release_years(svi_files: DataFrame) -> list[str]:
    """Release years from the file listing (one per release file, so the list is short)."""
    return sorted({r[0] for r in release_files(svi_files).select(year_from_filename(F.col("file_name"))).collect()})


def county_release_gaps(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """Counties missing from some releases: one row per county and release year it is absent from."""
    years = release_years(svi_files)
    present = (
        panel_lines(svi_files, svi_rows).where(F.col("FIPS_Code").isNotNull())
        .groupBy("FIPS_Code").agg(F.collect_set("Year").alias("_years"))
    )
    all_years = F.array(*[F.lit(y) for y in years]) if years else F.array().cast("array<string>")
    return (
        present.select("FIPS_Code", F.size("_years").cast("long").alias("releases_present"),
                       F.explode(F.array_except(all_years, F.col("_years"))).alias("missing_year"))
        .select("FIPS_Code", "missing_year", "releases_present")
    )


def indicator_change_between_releases(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """Change of each county's three rates between consecutive release years it appears in."""
    years = sorted(release_years(svi_files), key=lambda y: (int(y) if y.isdigit() else float("inf"), y))
    firsts = first_panel_lines(svi_files, svi_rows)
    spark = svi_files.sparkSession
    pairs = spark.createDataFrame(list(zip(years, years[1:])), "from_year string, to_year string")

    def clean(c):
        return F.when(H.valid_rate(F.col(c)), F.col(c))

    vals = firsts.select("FIPS_Code", "Year", clean("Poverty_Percentage").alias("p"),
                         clean("Unemployment_Percentage").alias("u"),
                         clean("No_High_School_Diploma_Percentage").alias("n"))
    a = vals.alias("a").join(F.broadcast(pairs), F.col("a.Year") == F.col("from_year"))
    b = vals.alias("b")
    joined = a.join(b, (F.col("a.FIPS_Code") == F.col("b.FIPS_Code")) & (F.col("b.Year") == F.col("to_year")))
    return joined.select(
        F.col("a.FIPS_Code").alias("FIPS_Code"), "from_year", "to_year",
        (F.col("b.p") - F.col("a.p")).alias("poverty_change"),
        (F.col("b.u") - F.col("a.u")).alias("unemployment_change"),
        (F.col("b.n") - F.col("a.n")).alias("no_diploma_change"),
    )


def poverty_rank_within_state(svi_files: DataFrame, svi_rows: DataFrame) -> DataFrame:
    """Rank counties by poverty rate (highest first) within their state code and release year.

    Ties share the lowest rank and the next rank skips (SQL ``RANK``);
    percentile is ``(rank - 1) / (counties - 1)``.  Positions come from a
    distributed sort, so a state holding most counties is still ranked by
    many tasks.
    """
    firsts = first_panel_lines(svi_files, svi_rows).where(H.valid_rate(F.col("Poverty_Percentage")))
    ranked = firsts.select("FIPS_Code", "Year", F.substring("FIPS_Code", 1, 2).alias("state_code"),
                           F.col("Poverty_Percentage").alias("poverty"))
    groups = ["Year", "state_code"]
    placed = O.sorted_positions(ranked, groups, [F.desc("poverty"), F.asc("FIPS_Code")], scratch="poverty-rank",
                                size_name="_n")
    ranked = O.tied_ranks(placed, groups, "poverty")
    rank = F.col("rank")
    percentile = F.when(F.col("_n") > 1, (rank - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return ranked.select("FIPS_Code", "Year", "state_code", "poverty", rank.cast("int").alias("rank"),
                         percentile.cast("double").alias("percentile"))


def approx_poverty_quantiles(svi_files: DataFrame, svi_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of county poverty rates per release year."""
    qs = [0.1, 0.5, 0.9]
    lines = panel_lines(svi_files, svi_rows).where(H.valid_rate(F.col("Poverty_Percentage")))
    agg = lines.groupBy("Year").agg(F.percentile_approx("Poverty_Percentage", qs, accuracy).alias("_v"))
    return agg.select("Year", F.posexplode("_v").alias("_i", "value")).select(
        "Year", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"), "value")
