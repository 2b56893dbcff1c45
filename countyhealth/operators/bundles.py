"""Flattening parsed bundles: resources, the bundle's patient, encounters and ER visits.

All array work is done with higher-order functions inside each row, so the
patient is attached to its own bundle's encounters without a join.  Each
listed row is reduced to a compact result (an array of encounters, a patient
record); the latest copy of each path is then kept by one aggregation keyed
by path, and only then are arrays exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyhealth.functions import json_text, json_text_or_default, year_prefix
from countyhealth.sources.bundles import latest_per_path

UNKNOWN = "Unknown"
NO_CODE = "No Code"
UNKNOWN_REASON = "Unknown Reason"
EMERGENCY_CLASS = "EMER"


def indexed_resources(entry: Column) -> Column:
    """``entry`` as an array of (position, resource), position 0-based."""
    return F.transform(entry, lambda e, i: F.struct(i.cast("long").alias("position"), e["resource"].alias("resource")))


def resources_of_type(entry: Column, resource_type: str) -> Column:
    return F.filter(indexed_resources(entry), lambda x: x["resource"]["resourceType"] == F.lit(resource_type))


def first_of_type(entry: Column, resource_type: str) -> Column:
    """(position, resource) of the first entry of that type in array order, or NULL."""
    return F.get(resources_of_type(entry, resource_type), 0)


def patient_id_ok(patient: Column) -> Column:
    pid = patient["resource"]["id"]
    return F.coalesce(pid.isNotNull() & (pid != ""), F.lit(False))


def address_field(patient: Column, key: str) -> Column:
    """A field of the patient's first address: 'Unknown' when absent, NULL for a JSON null."""
    return json_text_or_default(patient["resource"]["address"], f"$[0].{key}", UNKNOWN)


def reason_field(resource: Column, key: str, default: str) -> Column:
    """A field of the first coding of the first reason, defaulting when absent."""
    return json_text_or_default(resource["reasonCode"], f"$[0].coding[0].{key}", default)


def encounter_struct(x: Column) -> Column:
    r = x["resource"]
    return F.struct(
        x["position"].alias("position"),
        r["id"].alias("encounter_id"),
        json_text(r["class"], "$.code").alias("class_code"),
        json_text(r["period"], "$.start").alias("start"),
        reason_field(r, "code", NO_CODE).alias("reason_code"),
        reason_field(r, "display", UNKNOWN_REASON).alias("reason_text"),
    )


def with_patient(parsed: DataFrame) -> DataFrame:
    """Add ``patient`` (first Patient entry) and ``usable`` (readable, with a non-empty patient id)."""
    return parsed.withColumn("patient", first_of_type(F.col("entry"), "Patient")).withColumn(
        "usable", F.col("readable") & patient_id_ok(F.col("patient")))


def explode_resources(parsed: DataFrame) -> DataFrame:
    """One row per entry of each readable bundle: path, position, resource_type, resource_id."""
    items = F.transform(F.col("entry"), lambda e, i: F.struct(
        i.cast("long").alias("position"), e["resource"]["resourceType"].alias("resource_type"),
        e["resource"]["id"].alias("resource_id")))
    latest = latest_per_path(parsed, F.when(F.col("readable"), items).alias("items"))
    return latest.select("path", F.inline("items"))


def first_patient(parsed: DataFrame) -> DataFrame:
    """One row per readable bundle: position and id of its first Patient, and how many it has."""
    pats = resources_of_type(F.col("entry"), "Patient")
    latest = latest_per_path(
        parsed, F.col("readable").alias("readable"),
        F.get(pats, 0)["position"].alias("position"), F.get(pats, 0)["resource"]["id"].alias("patient_id"),
        F.size(pats).cast("long").alias("patients"))
    return latest.where("readable").select("path", "position", "patient_id", "patients")


def encounter_fields(emergency_only: bool = False) -> dict[str, Column]:
    """What ``encounters`` takes from a bundle, by name, over its ``patient`` and ``entry``."""
    encs = resources_of_type(F.col("entry"), "Encounter")
    if emergency_only:
        encs = F.filter(encs, lambda x: json_text(x["resource"]["class"], "$.code") == F.lit(EMERGENCY_CLASS))
    p = F.col("patient")
    return {"patient_id": p["resource"]["id"], "city": address_field(p, "city"), "state": address_field(p, "state"),
            "zip": address_field(p, "postalCode"), "encounters": F.transform(encs, encounter_struct)}


def encounters_per_bundle(parsed: DataFrame, emergency_only: bool = False, **more: Column) -> DataFrame:
    """Per path (latest copy): sender, received_at, patient fields, the array of encounters and ``more`` columns."""
    fields = {name: F.col(name) for name in ("usable", "sender", "received_at")} | encounter_fields(emergency_only) | more
    latest = latest_per_path(with_patient(parsed), *[c.alias(name) for name, c in fields.items()])
    return latest.where("usable").drop("usable")


ENCOUNTER_COLUMNS = ["path", "sender", "received_at", "position", "encounter_id", "patient_id", "class_code",
                     "start", "reason_code", "reason_text", "city", "state", "zip"]


def encounters(parsed: DataFrame, emergency_only: bool = False, reduced: bool = False) -> DataFrame:
    """Every Encounter of every usable bundle, one row per (path, position).

    The patient is the bundle's first Patient; the encounter's subject is not read.  With ``reduced``, the rows are usable
    bundles that hold their ``encounter_fields`` already, one for each path.
    """
    per = parsed if reduced else encounters_per_bundle(parsed, emergency_only)
    return per.select("path", "sender", "received_at", "patient_id", "city", "state", "zip",
                      F.inline("encounters")).select(*ENCOUNTER_COLUMNS)


VISIT_COLUMNS = ["Patient_ID", "Year", "City", "State", "ZipCode", "ER_Reason_Code", "ER_Reason_Text"]


def er_visit_rows(parsed: DataFrame) -> DataFrame:
    """Emergency encounters with their keys (path, position, received_at, sender, encounter_id, start)
    and the visit columns Patient_ID, Year, City, State, ZipCode, ER_Reason_Code, ER_Reason_Text."""
    return visits_of(encounters(parsed, emergency_only=True))


def visits_of(encounters: DataFrame) -> DataFrame:
    """The emergency visits among encounters, with the columns of ``er_visit_rows``."""
    return encounters.where(F.col("class_code") == EMERGENCY_CLASS).select(
        "path", "position", "received_at", "sender", "encounter_id", "start",
        F.col("patient_id").alias("Patient_ID"),
        year_prefix(F.col("start")).alias("Year"),
        F.col("city").alias("City"), F.col("state").alias("State"), F.col("zip").alias("ZipCode"),
        F.col("reason_code").alias("ER_Reason_Code"), F.col("reason_text").alias("ER_Reason_Text"),
    )


def er_visits(parsed: DataFrame) -> DataFrame:
    """One row per emergency encounter with the patient's first address and first reason."""
    return er_visit_rows(parsed).select(*VISIT_COLUMNS)


def patients(parsed: DataFrame) -> DataFrame:
    """One row per usable bundle: the patient's id, sex, birth date, first address and encounter count."""
    rows = with_patient(parsed)
    p = F.col("patient")
    latest = latest_per_path(
        rows, F.col("usable").alias("usable"),
        p["resource"]["id"].alias("patient_id"),
        p["resource"]["gender"].alias("gender"),
        p["resource"]["birthDate"].alias("birth_date"),
        address_field(p, "city").alias("city"),
        address_field(p, "state").alias("state"),
        address_field(p, "postalCode").alias("zip"),
        F.size(resources_of_type(F.col("entry"), "Encounter")).cast("long").alias("n_encounters"),
    )
    return latest.where("usable").drop("usable")
