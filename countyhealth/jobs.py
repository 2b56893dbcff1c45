"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``svi_files``, ``svi_rows``, ``zip_county`` and
``bundle_files`` as Parquet (see ``countyhealth.sources.tables``).  Every job
reads what it needs and returns a lazy DataFrame; nothing is written unless a
job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyhealth.plans import analytics as A
from countyhealth.plans import county_year as C
from countyhealth.plans import emergency_use as E
from countyhealth.plans import intake as I
from countyhealth.plans import panel as P
from countyhealth.plans import peers as N
from countyhealth.plans import visits as V
from countyhealth.sources import tables as T


def _all(spark: SparkSession, folder: str):
    return (T.svi_files(spark, folder), T.svi_rows(spark, folder), T.bundle_files(spark, folder),
            T.zip_county(spark, folder))


def _bz(spark: SparkSession, folder: str):
    return T.bundle_files(spark, folder), T.zip_county(spark, folder)


def _svi(spark: SparkSession, folder: str):
    return T.svi_files(spark, folder), T.svi_rows(spark, folder)


# Bundles alone.
def er_visits(spark: SparkSession, folder: str) -> DataFrame:
    return V.er_visits(T.bundle_files(spark, folder))


def regional_burden(spark: SparkSession, folder: str) -> DataFrame:
    return V.regional_burden(T.bundle_files(spark, folder))


def scan_json_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return V.scan_bundles(T.bundle_files(spark, folder))


def explode_resources(spark: SparkSession, folder: str) -> DataFrame:
    return V.explode_resources(T.bundle_files(spark, folder))


def first_patient(spark: SparkSession, folder: str) -> DataFrame:
    return V.first_patient(T.bundle_files(spark, folder))


def patients(spark: SparkSession, folder: str) -> DataFrame:
    return V.patients(T.bundle_files(spark, folder))


def encounters(spark: SparkSession, folder: str) -> DataFrame:
    return V.encounters(T.bundle_files(spark, folder))


def year_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return V.year_prefix_report(T.bundle_files(spark, folder))


def first_reason(spark: SparkSession, folder: str) -> DataFrame:
    return V.first_reason_report(T.bundle_files(spark, folder))


def bucket_year(spark: SparkSession, folder: str) -> DataFrame:
    return V.bucket_year_report(T.bundle_files(spark, folder))


def encounter_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return V.encounter_class_counts(T.bundle_files(spark, folder))


def emergency_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return V.emergency_share_by_year(T.bundle_files(spark, folder))


def frequent_er_patients(spark: SparkSession, folder: str) -> DataFrame:
    return V.frequent_er_patients(T.bundle_files(spark, folder))


def reasons_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return V.reasons_catalog(T.bundle_files(spark, folder))


def reason_code_text_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return V.reason_code_text_conflicts(T.bundle_files(spark, folder))


def er_visits_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return V.er_visits_dedup(T.bundle_files(spark, folder))


def patient_address_quality(spark: SparkSession, folder: str) -> DataFrame:
    return V.patient_address_quality(T.bundle_files(spark, folder))


def approx_top_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return V.approx_top_reasons(T.bundle_files(spark, folder))


def bundle_intake_audit(spark: SparkSession, folder: str) -> DataFrame:
    return I.bundle_intake_audit(T.bundle_files(spark, folder)).drop("bytes")


def sender_intake_stats(spark: SparkSession, folder: str) -> DataFrame:
    return I.sender_intake_stats(T.bundle_files(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return I.duplicate_deliveries(T.bundle_files(spark, folder))


def recovered_er_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return E.recovered_er_reasons(T.bundle_files(spark, folder))


def er_visits_by_age_and_sex(spark: SparkSession, folder: str) -> DataFrame:
    return E.er_visits_by_age_and_sex(T.bundle_files(spark, folder))


# Indicator releases alone.
def filled_indicator_panel(spark: SparkSession, folder: str) -> DataFrame:
    return P.filled_indicator_panel(*_svi(spark, folder))


def indicator_panel(spark: SparkSession, folder: str) -> DataFrame:
    return P.indicator_panel(*_svi(spark, folder))


def year_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    return P.year_from_filename_report(T.svi_files(spark, folder))


def release_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return P.release_layouts(T.svi_files(spark, folder))


def strip_float_suffix(spark: SparkSession, folder: str) -> DataFrame:
    return P.strip_float_suffix_report(*_svi(spark, folder))


def indicator_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return P.indicator_sentinels(*_svi(spark, folder))


def panel_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.panel_duplicate_lines(*_svi(spark, folder))


def state_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return P.state_name_variants(*_svi(spark, folder))


def county_release_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return P.county_release_gaps(*_svi(spark, folder))


def indicator_change_between_releases(spark: SparkSession, folder: str) -> DataFrame:
    return P.indicator_change_between_releases(*_svi(spark, folder))


def poverty_rank_within_state(spark: SparkSession, folder: str) -> DataFrame:
    return P.poverty_rank_within_state(*_svi(spark, folder))


def approx_poverty_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_poverty_quantiles(*_svi(spark, folder))


# Crosswalk.
def pad_code(spark: SparkSession, folder: str) -> DataFrame:
    from countyhealth.operators.crosswalk import pad_codes
    return pad_codes(T.zip_county(spark, folder))


def dominant_county(spark: SparkSession, folder: str) -> DataFrame:
    return C.dominant_county(T.zip_county(spark, folder))


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return C.first_per_key(T.zip_county(spark, folder))


def crosswalk_split_zips(spark: SparkSession, folder: str) -> DataFrame:
    return C.crosswalk_split_zips(T.zip_county(spark, folder))


def crosswalk_validation(spark: SparkSession, folder: str) -> DataFrame:
    return C.crosswalk_validation(T.zip_county(spark, folder))


# Bundles with the crosswalk.
def crosswalk_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return C.crosswalk_lookup(*_bz(spark, folder))


def rollup_to_county(spark: SparkSession, folder: str) -> DataFrame:
    return C.rollup_to_county(*_bz(spark, folder))


def pivot_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return C.pivot_reasons(*_bz(spark, folder))


def state_year_visits(spark: SparkSession, folder: str) -> DataFrame:
    return C.state_year_visits(*_bz(spark, folder))


def top_reasons_per_county_year(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_reasons_per_county_year(*_bz(spark, folder))


def unmapped_visits(spark: SparkSession, folder: str) -> DataFrame:
    return C.unmapped_visits(*_bz(spark, folder))


def zip_visit_map(spark: SparkSession, folder: str) -> DataFrame:
    return C.zip_visit_map(*_bz(spark, folder))


def distinct_patients_per_county_year(spark: SparkSession, folder: str) -> DataFrame:
    return C.distinct_patients_per_county_year(*_bz(spark, folder))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    return C.approx_distinct_patients(*_bz(spark, folder))


def apportioned_county_visits(spark: SparkSession, folder: str) -> DataFrame:
    return C.apportioned_county_visits(*_bz(spark, folder))


def visit_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return A.visit_trend_forecast(*_bz(spark, folder))


def er_return_visits(spark: SparkSession, folder: str) -> DataFrame:
    return E.er_return_visits(*_bz(spark, folder))


def monthly_er_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return E.monthly_er_alerts(*_bz(spark, folder))


# Everything together.
def publishable_county_counts(spark: SparkSession, folder: str) -> DataFrame:
    return E.publishable_county_counts(*_all(spark, folder))


def published_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all output tables to a new folder below the checkpoint folder and report their sizes."""
    import uuid

    from countyhealth.plans.outputs import publish_tables
    from countyhealth.session import checkpoint_dir

    return publish_tables(*_all(spark, folder), f"{checkpoint_dir(spark).rstrip('/')}/published-{uuid.uuid4().hex}")


def publication_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a version for each year of deliveries below the checkpoint folder and report the revised county totals."""
    import uuid

    from countyhealth.plans.publication import publish_yearly, revisions
    from countyhealth.session import checkpoint_dir

    root = f"{checkpoint_dir(spark).rstrip('/')}/publications-{uuid.uuid4().hex}"
    publish_yearly(*_all(spark, folder), root)
    return revisions(spark, root)


def peer_counties(spark: SparkSession, folder: str) -> DataFrame:
    return N.peer_counties(*_all(spark, folder))


def visits_with_latest_release(spark: SparkSession, folder: str) -> DataFrame:
    return C.visits_with_latest_release(*_all(spark, folder))


def county_year_table(spark: SparkSession, folder: str) -> DataFrame:
    return C.county_year_table(*_all(spark, folder))


def county_year_long(spark: SparkSession, folder: str) -> DataFrame:
    return C.county_year_long(*_all(spark, folder))


def release_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return C.release_join_coverage(*_all(spark, folder))


def visit_loss_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return C.visit_loss_accounting(*_all(spark, folder))


def er_visit_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.er_visit_rate(*_all(spark, folder))


def poverty_er_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return A.poverty_er_correlation(*_all(spark, folder))


def er_rate_regression(spark: SparkSession, folder: str) -> DataFrame:
    return A.er_rate_regression(*_all(spark, folder))


def county_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return A.county_clusters(*_all(spark, folder))


def reason_mix_by_poverty_quintile(spark: SparkSession, folder: str) -> DataFrame:
    return A.reason_mix_by_poverty_quintile(*_all(spark, folder))


# Incremental merge of releases into a stored panel.
def indicator_release_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every release file, in publication order, into a fresh stored panel and read it back."""
    import uuid

    from countyhealth.session import checkpoint_dir
    from countyhealth.streaming import release_merge as M

    root = f"{checkpoint_dir(spark).rstrip('/')}/panel-{uuid.uuid4().hex}"
    svi_files, svi_rows = _svi(spark, folder)
    M.merge_releases(svi_files, svi_rows, root)
    return M.read_panel(spark, root)


def crosswalk_regions(spark: SparkSession, folder: str) -> DataFrame:
    from countyhealth.operators.crosswalk import connected_regions, padded_crosswalk
    return connected_regions(padded_crosswalk(T.zip_county(spark, folder)))


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the indicator panel as a headed CSV folder (overwriting) and read it back."""
    import uuid

    from countyhealth.sinks import read_csv
    from countyhealth.sinks import write_csv as write
    from countyhealth.streaming.release_merge import PANEL_SCHEMA
    from countyhealth.session import checkpoint_dir

    path = f"{checkpoint_dir(spark).rstrip('/')}/panel-csv-{uuid.uuid4().hex}"
    write(indicator_panel(spark, folder), path)
    return read_csv(spark, path, PANEL_SCHEMA)
