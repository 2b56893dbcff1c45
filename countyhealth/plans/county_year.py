"""Jobs that align visits with the indicator panel by county and release year.

Order of work follows the data sizes: visits are aggregated to the regional
burden first, the much smaller burden is then looked up in the crosswalk,
rolled up to counties, pivoted and finally joined to the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyhealth.functions import bucket_year, cast_key, pad_code
from countyhealth.operators import crosswalk as X
from countyhealth.operators import harmonize as H
from countyhealth.operators import reshape as R
from countyhealth.plans import panel as P
from countyhealth.plans import visits as V
from countyhealth.session import materialize


def lookup(zip_county: DataFrame) -> DataFrame:
    """ZIP -> dominant county, one row per padded ZIP."""
    return X.zip_lookup(X.padded_crosswalk(zip_county))


def dominant_county(zip_county: DataFrame) -> DataFrame:
    return X.dominant_county(X.padded_crosswalk(zip_county))


def first_per_key(zip_county: DataFrame) -> DataFrame:
    return X.first_per_key(X.padded_crosswalk(zip_county))


def crosswalk_split_zips(zip_county: DataFrame) -> DataFrame:
    return X.split_zips(X.padded_crosswalk(zip_county))


def crosswalk_validation(zip_county: DataFrame) -> DataFrame:
    return X.validation_report(zip_county)


def crosswalk_lookup(bundle_files: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Every regional burden row with its padded ZIP's dominant county (NULL when none)."""
    burden = V.regional_burden(bundle_files, sort=False)
    return X.crosswalk_lookup(burden, lookup(zip_county)).select(*R.BURDEN_KEYS, R.TOTAL, "FIPS_Code")


def rollup_to_county(bundle_files: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Mapped visits per county, release bucket and reason text ('Unknown' buckets kept)."""
    return R.rollup_to_county(crosswalk_lookup(bundle_files, zip_county))


def pivot_reasons(bundle_files: DataFrame, zip_county: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One wide row per county and bucket: 'ER Visits: <text>' per reason, then Total_ER_Visits.

    The rollup is checkpointed once: it is small, and both the label discovery
    and the pivot read it, so the bundle parse runs a single time.
    """
    rollup = materialize(rollup_to_county(bundle_files, zip_county))
    labels = list(values) if values is not None else R.reason_labels(rollup)
    wide = R.pivot_positions(rollup, labels)
    return R.prefix_columns(wide, labels)


def county_year_table(svi_files: DataFrame, svi_rows: DataFrame, bundle_files: DataFrame,
                      zip_county: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One wide row per county and release year: the three rates, visits per reason and their total.

    Reason columns are fixed before the join (so one may be all zero), the
    join is inner (county-years lacking either side vanish and 'Unknown'
    buckets never match) and a repeated panel line repeats its row.
    """
    burden = V.regional_burden(bundle_files, sort=False)
    return county_year_from(P.indicator_panel(svi_files, svi_rows), burden, X.padded_crosswalk(zip_county), values)


def county_year_from(panel: DataFrame, burden: DataFrame, crosswalk: DataFrame,
                     values: list[str] | None = None) -> DataFrame:
    """The wide county-year table from a panel, a regional burden and padded crosswalk lines."""
    mapped = X.crosswalk_lookup(burden, X.zip_lookup(crosswalk))
    rollup = materialize(R.rollup_to_county(mapped), "rollup")
    return county_year_from_rollup(panel, rollup, values)


def county_year_from_rollup(panel: DataFrame, rollup: DataFrame, values: list[str] | None = None) -> DataFrame:
    """The wide county-year table from a panel and a stored county roll-up (FIPS_Code, SVI_Year,
    ER_Reason_Text, visits); the roll-up is read twice (labels, then the pivot), so it should be a table."""
    labels = list(values) if values is not None else R.reason_labels(rollup)
    return county_year_from_wide(panel, R.pivot_positions(rollup, labels), labels)


def county_year_from_wide(panel: DataFrame, wide: DataFrame, labels: list[str]) -> DataFrame:
    """The wide county-year table from a panel and visits pivoted on the positions of ``labels``.

    The panel's years become text, like the release buckets, so a panel read back with numbers for years joins as well.
    """
    joined = panel.withColumn("Year", cast_key("Year")).join(
        wide.withColumnRenamed("FIPS_Code", "_fips"),
        (F.col("FIPS_Code") == F.col("_fips")) & (F.col("Year") == F.col("SVI_Year")), "inner")
    reason_cols = [f"_r{i}" for i in range(len(labels))]
    out = joined.select(*H.PANEL_COLUMNS, *reason_cols, R.TOTAL)
    return R.prefix_columns(out, labels)


def county_year_long(svi_files: DataFrame, svi_rows: DataFrame, bundle_files: DataFrame,
                     zip_county: DataFrame) -> DataFrame:
    """Long form of the county-year table: one row per county, release year and non-zero reason."""
    rollup = rollup_to_county(bundle_files, zip_county)
    panel = P.indicator_panel(svi_files, svi_rows)
    joined = panel.join(
        rollup.withColumnRenamed("FIPS_Code", "_fips"),
        (F.col("FIPS_Code") == F.col("_fips")) & (F.col("Year") == F.col("SVI_Year")), "inner")
    return joined.where(F.col("visits") > 0).select(
        "FIPS_Code", "Year", "State", "County", "Poverty_Percentage", "Unemployment_Percentage",
        "No_High_School_Diploma_Percentage", "ER_Reason_Text", "visits")


def county_totals(bundle_files: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Total mapped visits per county and bucket (the Total_ER_Visits of the pivot, without the pivot)."""
    return rollup_to_county(bundle_files, zip_county).groupBy("FIPS_Code", "SVI_Year").agg(
        F.sum("visits").cast("long").alias(R.TOTAL))


def state_year_visits(bundle_files: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Visits per state code (first two characters of the county code) and bucket."""
    rollup = rollup_to_county(bundle_files, zip_county)
    return rollup.groupBy(F.substring("FIPS_Code", 1, 2).alias("state_code"), "SVI_Year").agg(
        F.sum("visits").cast("long").alias("visits"), F.count_distinct("FIPS_Code").alias("counties"))


def top_reasons_per_county_year(bundle_files: DataFrame, zip_county: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most frequent reason texts per county and bucket (ties by text)."""
    rollup = rollup_to_county(bundle_files, zip_county)
    w = Window.partitionBy("FIPS_Code", "SVI_Year").orderBy(F.desc("visits"), F.asc("ER_Reason_Text"))
    return (
        rollup.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
        .select("FIPS_Code", "SVI_Year", "rank", "ER_Reason_Text", "visits")
    )


def unmapped_visits(bundle_files: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Burden visits whose padded ZIP has no county, per ZIP as written."""
    rows = crosswalk_lookup(bundle_files, zip_county).where(F.col("FIPS_Code").isNull())
    return rows.groupBy("ZipCode").agg(F.sum(R.TOTAL).cast("long").alias("visits"),
                                       F.count(F.lit(1)).alias("rows"))


def zip_visit_map(bundle_files: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Visits per padded ZIP and bucket, with the ZIP's dominant county when it has one."""
    burden = V.regional_burden(bundle_files, sort=False)
    per_zip = (
        burden.select(pad_code(F.col("ZipCode")).alias("ZipCode"), bucket_year(F.col("Year")).alias("SVI_Year"),
                      R.TOTAL)
        .groupBy("ZipCode", "SVI_Year").agg(F.sum(R.TOTAL).cast("long").alias("visits"))
    )
    county = lookup(zip_county).withColumnRenamed("FIPS_Code", "county")
    return per_zip.join(county, "ZipCode", "left")


def mapped_patients(bundle_files: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Visits of each patient per ZIP and bucket, with the ZIP's dominant county (dropped when none).

    Visits are counted before the lookup, so a ZIP with many of them sends one row per patient into the join.
    """
    visits = V.er_visits(bundle_files).where(F.col("ZipCode").isNotNull())
    patients = visits.groupBy(pad_code(F.col("ZipCode")).alias("ZipCode"), bucket_year(F.col("Year")).alias("SVI_Year"),
                              "Patient_ID").agg(F.count(F.lit(1)).alias("visits"))
    return X.crosswalk_lookup(patients, lookup(zip_county)).where(F.col("FIPS_Code").isNotNull())


def distinct_patients_per_county_year(bundle_files: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Distinct patients with an emergency visit, and the visits, per county and bucket."""
    return patients_per_county_year(mapped_patients(bundle_files, zip_county))


def patients_per_county_year(mapped: DataFrame) -> DataFrame:
    """Patients and visits per county and bucket, from visits of each patient per ZIP and bucket."""
    return mapped.groupBy("FIPS_Code", "SVI_Year").agg(
        F.count_distinct("Patient_ID").alias("patients"), F.sum("visits").alias("visits"))


def approx_distinct_patients(bundle_files: DataFrame, zip_county: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per county and bucket: one pass, fixed-size state per group."""
    return mapped_patients(bundle_files, zip_county).groupBy("FIPS_Code", "SVI_Year").agg(
        F.approx_count_distinct("Patient_ID", rsd).cast("long").alias("patients"))


def apportioned_county_visits(bundle_files: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Split each ZIP's visits across all its counties by residential share.

    Visits are first counted per (ZIP, bucket), so a ZIP holding a large share
    of all patients is one row when it meets its handful of crosswalk lines.
    """
    visits = V.er_visits(bundle_files).where(F.col("ZipCode").isNotNull())
    per_zip = (
        visits.select(pad_code(F.col("ZipCode")).alias("zip"), bucket_year(F.col("Year")).alias("SVI_Year"))
        .groupBy("zip", "SVI_Year").agg(F.count(F.lit(1)).alias("_n"))
    )
    shares = X.apportion_shares(X.padded_crosswalk(zip_county))
    spread = per_zip.join(shares, "zip").select(
        F.col("county").alias("FIPS_Code"), "SVI_Year", (F.col("_n") * F.col("share")).alias("_v"))
    return spread.groupBy("FIPS_Code", "SVI_Year").agg(F.sum("_v").alias("visits")).where(F.col("visits") > 0)


def release_join_coverage(svi_files: DataFrame, svi_rows: DataFrame, bundle_files: DataFrame,
                          zip_county: DataFrame) -> DataFrame:
    """Per year: county counts with visits, with indicators, with both, and visits the inner join drops."""
    visits = county_totals(bundle_files, zip_county).select(
        "FIPS_Code", F.col("SVI_Year").alias("year"), R.TOTAL, F.lit(True).alias("_v"))
    panel = P.indicator_panel(svi_files, svi_rows).select("FIPS_Code", F.col("Year").alias("year")).distinct() \
        .withColumn("_p", F.lit(True))
    both = visits.join(panel, ["FIPS_Code", "year"], "full_outer")
    v = F.coalesce(F.col("_v"), F.lit(False))
    p = F.coalesce(F.col("_p"), F.lit(False))
    return both.groupBy("year").agg(
        F.count_distinct(F.when(v, F.col("FIPS_Code"))).alias("with_visits"),
        F.count_distinct(F.when(p, F.col("FIPS_Code"))).alias("with_panel"),
        F.count_distinct(F.when(v & p, F.col("FIPS_Code"))).alias("both"),
        F.coalesce(F.sum(F.when(v & ~p, F.col(R.TOTAL))), F.lit(0)).cast("long").alias("visits_dropped"),
    )


def visit_loss_accounting(svi_files: DataFrame, svi_rows: DataFrame, bundle_files: DataFrame,
                          zip_county: DataFrame) -> DataFrame:
    """Every extracted emergency visit, by the first step that loses it, or 'kept'.

    Visits are counted per ZIP, bucket and missing key before they meet the crosswalk.
    """
    null_key = F.lit(False)
    for k in R.BURDEN_KEYS:
        null_key = null_key | F.col(k).isNull()
    visits = V.er_visits(bundle_files).groupBy(
        "ZipCode", bucket_year(F.col("Year")).alias("SVI_Year"), null_key.alias("null_key")).agg(F.count(F.lit(1)).alias("visits"))
    mapped = X.crosswalk_lookup(visits, lookup(zip_county))
    panel_keys = P.indicator_panel(svi_files, svi_rows).select(
        F.col("FIPS_Code").alias("_pf"), F.col("Year").alias("_py")).distinct().withColumn("_panel", F.lit(True))
    joined = mapped.join(panel_keys, (F.col("FIPS_Code") == F.col("_pf")) & (F.col("SVI_Year") == F.col("_py")),
                         "left")
    stage = (
        F.when(F.col("null_key"), "null_key").when(F.col("FIPS_Code").isNull(), "unmapped_zip")
        .when(F.col("SVI_Year") == "Unknown", "unknown_year").when(F.col("_panel").isNull(), "no_panel_row")
        .otherwise("kept")
    )
    return joined.groupBy(stage.alias("stage")).agg(F.sum("visits").alias("visits"))


def visits_with_latest_release(svi_files: DataFrame, svi_rows: DataFrame, bundle_files: DataFrame, zip_county: DataFrame) -> DataFrame:
    """Visits per county and visit year beside the latest indicators published for the county by then.

    Visits before a county's first release take that one, so a missing release moves visits to another and loses none.
    A county's releases, one for each year, travel as one short array, so each count finds its release where it is.
    """
    rates = ["Poverty_Percentage", "Unemployment_Percentage", "No_High_School_Diploma_Percentage"]
    lines = P.panel_lines(svi_files, svi_rows).withColumn("number", F.col("Year").try_cast("bigint")).where("FIPS_Code is not null and number is not null")
    first = F.min_by(F.struct("number", F.col("Year").alias("Release_Year"), *rates), F.struct("line_no", "file_name")).alias("release")
    releases = lines.groupBy("FIPS_Code", "Year").agg(first).groupBy("FIPS_Code").agg(F.array_sort(F.collect_list("release")).alias("releases"))

    counts = V.er_visits(bundle_files).where(F.col("ZipCode").isNotNull() & F.col("Year").try_cast("bigint").isNotNull())
    counts = counts.groupBy("ZipCode", "Year").agg(F.count(F.lit(1)).alias("visits"))
    mapped = X.crosswalk_lookup(counts, lookup(zip_county)).where(F.col("FIPS_Code").isNotNull())
    visits = mapped.groupBy("FIPS_Code", "Year").agg(F.sum("visits").alias("visits"))
    by_then = F.filter("releases", lambda r: r["number"] <= F.col("Year").try_cast("bigint"))
    chosen = F.coalesce(F.try_element_at(by_then, F.lit(-1)), F.get("releases", F.lit(0)))
    return visits.join(releases, "FIPS_Code", "left").withColumn("release", chosen).select(
        "FIPS_Code", "Year", "visits", "release.Release_Year", *[f"release.{r}" for r in rates])
