"""Jobs over the patient bundles alone: visits, the regional burden and bundle-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyhealth.functions import bucket_year, year_prefix
from countyhealth.operators import bundles as B
from countyhealth.operators.reshape import BURDEN_KEYS, TOTAL, count_visits, sort_burden
from countyhealth.sources.bundles import parsed_bundles, scan_json_bundles


ENCOUNTER_REPORT = ["path", "position", "encounter_id", "patient_id", "class_code", "start", "reason_code", "reason_text"]


def visit_rows(bundle_files: DataFrame) -> DataFrame:
    """Emergency visits with their (path, position) keys, each listed file counted once."""
    return B.er_visit_rows(parsed_bundles(bundle_files))


def er_visits(bundle_files: DataFrame) -> DataFrame:
    """One row per emergency encounter: patient id, visit year, first address, first reason."""
    return visit_rows(bundle_files).select(*B.VISIT_COLUMNS)


def regional_burden(bundle_files: DataFrame, sort: bool = True) -> DataFrame:
    """Emergency visits per visit year, patient place and first reason, from the raw bundle files."""
    burden = count_visits(visit_rows(bundle_files))
    return sort_burden(burden) if sort else burden


def scan_bundles(bundle_files: DataFrame) -> DataFrame:
    """The bundle files a run reads, once each, with sender, arrival and size."""
    return scan_json_bundles(bundle_files)


def explode_resources(bundle_files: DataFrame) -> DataFrame:
    return B.explode_resources(parsed_bundles(bundle_files))


def first_patient(bundle_files: DataFrame) -> DataFrame:
    return B.first_patient(parsed_bundles(bundle_files))


def patients(bundle_files: DataFrame) -> DataFrame:
    return B.patients(parsed_bundles(bundle_files))


def encounters(bundle_files: DataFrame) -> DataFrame:
    """Every encounter of every usable bundle, any class, for reuse by other jobs."""
    return B.encounters(parsed_bundles(bundle_files)).select(ENCOUNTER_REPORT)


def year_prefix_report(bundle_files: DataFrame) -> DataFrame:
    """Per emergency encounter (path, position): its start text and the year taken from it."""
    return visit_rows(bundle_files).select("path", "position", "start", F.col("Year").alias("year"))


def first_reason_report(bundle_files: DataFrame) -> DataFrame:
    """Per emergency encounter (path, position): code and display of its first reason's first coding."""
    return visit_rows(bundle_files).select(
        "path", "position", F.col("ER_Reason_Code").alias("code"), F.col("ER_Reason_Text").alias("display"))


def bucket_year_report(bundle_files: DataFrame) -> DataFrame:
    """Per distinct visit year: the release it is compared with and the visits in that year."""
    return (
        visit_rows(bundle_files).groupBy("Year").agg(F.count(F.lit(1)).alias("visits"))
        .select("Year", bucket_year(F.col("Year")).alias("SVI_Year"), "visits")
    )


def encounter_class_counts(bundle_files: DataFrame) -> DataFrame:
    """Encounters of all readable bundles (patient or not) by class code as written; NULL is a value."""
    from countyhealth.sources.bundles import latest_per_path
    parsed = parsed_bundles(bundle_files)
    codes = F.transform(B.resources_of_type(F.col("entry"), "Encounter"),
                        lambda x: B.json_text(x["resource"]["class"], "$.code"))
    latest = latest_per_path(parsed, F.when(F.col("readable"), codes).alias("codes"))
    return latest.select(F.explode("codes").alias("class_code")).groupBy("class_code").agg(
        F.count(F.lit(1)).alias("encounters"))


def emergency_share_by_year(bundle_files: DataFrame) -> DataFrame:
    """Share of encounters that are emergency visits, per release-year bucket."""
    enc = B.encounters(parsed_bundles(bundle_files))
    bucketed = enc.select(bucket_year(year_prefix(F.col("start"))).alias("SVI_Year"),
                          (F.col("class_code") == B.EMERGENCY_CLASS).alias("_er"))
    return (
        bucketed.groupBy("SVI_Year")
        .agg(F.count(F.lit(1)).alias("encounters"), F.count(F.when(F.col("_er"), 1)).alias("emergency"))
        .withColumn("share", F.col("emergency") / F.col("encounters"))
    )


def frequent_er_patients(bundle_files: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` patients with the most emergency visits (ties by id), for review of repeat use."""
    visits = er_visits(bundle_files)
    per_patient = visits.groupBy("Patient_ID").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("Year").alias("years"),
        F.min(F.struct("Year", "ZipCode")).alias("_first"),
    )
    return (
        per_patient.orderBy(F.desc("visits"), F.asc("Patient_ID")).limit(top)
        .select("Patient_ID", "visits", "years", F.col("_first.ZipCode").alias("zip"))
    )


def reasons_catalog(bundle_files: DataFrame) -> DataFrame:
    """Reason code and text pairs seen (NULL as a value), with visits and the years they span."""
    visits = er_visits(bundle_files)
    four_digit = F.when(F.col("Year").rlike(r"^[0-9]{4}$"), F.col("Year"))
    return visits.groupBy("ER_Reason_Code", "ER_Reason_Text").agg(
        F.count(F.lit(1)).alias("visits"), F.min(four_digit).alias("first_year"), F.max(four_digit).alias("last_year"))


def reason_code_text_conflicts(bundle_files: DataFrame) -> DataFrame:
    """Reason codes shown with several texts and texts used by several codes (exact comparison)."""
    from pyspark.sql import Window
    visits = er_visits(bundle_files).where(
        F.col("ER_Reason_Code").isNotNull() & F.col("ER_Reason_Text").isNotNull()
        & (F.col("ER_Reason_Code") != B.NO_CODE))
    pairs = visits.groupBy("ER_Reason_Code", "ER_Reason_Text").agg(F.count(F.lit(1)).alias("visits"))
    pairs = (
        pairs.withColumn("texts_for_code", F.count(F.lit(1)).over(Window.partitionBy("ER_Reason_Code")))
        .withColumn("codes_for_text", F.count(F.lit(1)).over(Window.partitionBy("ER_Reason_Text")))
    )
    return pairs.where((F.col("texts_for_code") > 1) | (F.col("codes_for_text") > 1)).select(
        "ER_Reason_Code", "ER_Reason_Text", "visits", "texts_for_code", "codes_for_text")


def er_visits_dedup(bundle_files: DataFrame) -> DataFrame:
    """Emergency visits counted once per (patient, encounter id) across re-delivered bundles."""
    rows = visit_rows(bundle_files).where(F.col("encounter_id").isNotNull())
    per_file = rows.groupBy("Patient_ID", "encounter_id", "path").agg(
        F.min_by(F.struct("Year", "ZipCode", "ER_Reason_Text"), F.col("position")).alias("_v"),
        F.min("received_at").alias("received_at"))
    return (
        per_file.groupBy("Patient_ID", "encounter_id").agg(
            F.min_by(F.col("_v"), F.struct("received_at", "path")).alias("_v"),
            F.count(F.lit(1)).alias("copies"))
        .select(F.col("Patient_ID").alias("patient_id"), "encounter_id", F.col("_v.Year").alias("year"),
                F.col("_v.ZipCode").alias("ZipCode"), F.col("_v.ER_Reason_Text").alias("ER_Reason_Text"), "copies")
    )


def patient_address_quality(bundle_files: DataFrame) -> DataFrame:
    """Patients by the state of each first-address field: unknown, null, zip_plus4, short or present."""
    p = patients(bundle_files)
    fields = p.select(F.explode(F.array(
        F.struct(F.lit("city").alias("field"), F.col("city").alias("value")),
        F.struct(F.lit("state").alias("field"), F.col("state").alias("value")),
        F.struct(F.lit("zip").alias("field"), F.col("zip").alias("value")),
    )).alias("f")).select("f.*")
    v = F.col("value")
    is_zip = F.col("field") == "zip"
    status = (
        F.when(v == "Unknown", "unknown").when(v.isNull(), "null")
        .when(is_zip & v.rlike(r"^[0-9]{5}-[0-9]{4}$"), "zip_plus4")
        .when(is_zip & (F.length(v) < 5), "short").otherwise("present")
    )
    return fields.groupBy("field", status.alias("status")).agg(F.count(F.lit(1)).alias("patients"))


def approx_top_reasons(bundle_files: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Most frequent emergency reason texts in one pass over the visits.

    Counts are combined map-side, so the shuffle carries one row per text per
    task; every text at or above ``min_share`` of the visits is reported.
    The per-text counts are written once to the checkpoint folder; their sum
    (a single number) sets the cut, so the bundles are parsed once and no
    task ever holds all texts.
    """
    from countyhealth.session import materialize
    visits = er_visits(bundle_files).where(F.col("ER_Reason_Text").isNotNull())
    counts = materialize(visits.groupBy("ER_Reason_Text").agg(F.count(F.lit(1)).alias("visits")), "reason-counts")
    total = counts.agg(F.coalesce(F.sum("visits"), F.lit(0)).alias("total")).first()["total"]
    return counts.where(F.col("visits") >= F.lit(float(total) * min_share))


__all__ = [n for n in dir() if not n.startswith("_")] + ["BURDEN_KEYS", "TOTAL"]
