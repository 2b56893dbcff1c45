"""Single rules that larger tables rarely show: odd bodies, lone releases, long chains, line breaks, time zones."""

import datetime

import pytest
from pyspark.sql import functions as F

from countyhealth.functions import utc_day
from countyhealth.operators import reshape as R
from countyhealth.operators.crosswalk import connected_regions
from countyhealth.operators.harmonize import indicator_panel
from countyhealth.sinks import read_csv, write_csv
from countyhealth.sources.bundles import is_single_object, parse_documents
from countyhealth.sources.releases import read_release_csvs


def test_only_one_whole_json_object_is_a_body(spark):
    # Bodies made up for this test.
    bodies = {'{"entry":[]}': True, ' {"entry": []}\n': True, "{}": True, '{"entry":[]}] junk': False, "{'entry':[]}": False, '{"entry":[]}{"entry":[]}': False,
              '{"entry":[]},{"entry":[]}': False, '{"entry":[': False, "": False, "[]": False, '[{"entry":[]}]': False, '{"entry":[]} x': False, "null": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_single_object(parse_documents(F.col("body"))))
    assert {r[0]: r[1] for r in rows.collect()} == bodies


@pytest.mark.parametrize("year, header, line", [
    (2014, "ST,STATE,COUNTY,STCNTY,EP_POV,EP_UNEMP,EP_NOHSDP", "1,North,Ash,1001,12.5,3.0,9.0"),
    (2022, "ST,STATE,COUNTY,FIPS,EP_POV150,EP_UNEMP,EP_NOHSDP", "1,North,Ash,1001,12.5,3.0,9.0"),
    (2018, "STATE,COUNTY,FIPS,EP_POV,EP_UNEMP", "North,Ash,1001,12.5,3.0")])
def test_panel_from_a_single_release(spark, tmp_path, year, header, line):
    (tmp_path / f"SVI_{year}_US_county.csv").write_text(f"{header}\n{line}\n")
    rows = indicator_panel(read_release_csvs(spark, str(tmp_path))).collect()
    assert [tuple(r) for r in rows] == [("01001", "North", "Ash", 12.5, 3.0, 9.0 if "NOHSDP" in header else None, str(year))]


def test_regions_along_a_long_chain(spark):
    links = [(f"z{i:04}", f"c{i + k:04}") for i in range(300) for k in (0, 1)] + [("y", "d1"), ("y", "d2"), ("x", None)]
    got = {tuple(r) for r in connected_regions(spark.createDataFrame(links, "zip string, county string")).collect()}
    assert got == {(f"c{i:04}", "c0000", 301) for i in range(301)} | {("d1", "d1", 2), ("d2", "d1", 2)}


def test_reasons_that_differ_in_case_can_be_saved(spark, tmp_path):
    rollup = spark.createDataFrame([("01001", "2018", "Panic", 2), ("01001", "2018", "panic", 3)], "FIPS_Code string, SVI_Year string, ER_Reason_Text string, visits long")
    labels = R.reason_labels(rollup)
    R.prefix_columns(R.pivot_positions(rollup, labels), labels).write.parquet(str(tmp_path / "wide"))
    row = spark.read.parquet(str(tmp_path / "wide")).first().asDict()
    assert (row["ER Visits: Panic"], row["ER Visits: panic"], row["Total_ER_Visits"]) == (2, 3, 5)


def test_line_breaks_survive_csv(spark, tmp_path):
    rows = [("a\nb", 1), ('say "x"\r\nthen', 2), (None, 3)]
    write_csv(spark.createDataFrame(rows, "text string, n long"), str(tmp_path / "t"))
    assert sorted((tuple(r) for r in read_csv(spark, str(tmp_path / "t"), "text string, n long").collect()), key=lambda r: r[1]) == rows


def test_utc_day_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            moments = spark.sql("SELECT timestamp'2024-01-02T01:00:00Z' AS t UNION ALL SELECT timestamp'1969-12-31T23:00:00Z'")
            assert {r[0] for r in moments.select(utc_day(F.col("t"))).collect()} == {datetime.date(2024, 1, 2), datetime.date(1969, 12, 31)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_panel_with_numbers_for_years_joins_the_visits(spark):
    from countyhealth.plans.county_year import county_year_from_rollup
    panel = spark.createDataFrame([("00001", "S", "C", 1.0, 2.0, 3.0, 2018)],
                                  "FIPS_Code string, State string, County string, Poverty_Percentage double, "
                                  "Unemployment_Percentage double, No_High_School_Diploma_Percentage double, Year int")
    rollup = spark.createDataFrame([("00001", "2018", "Burn", 4), ("00001", "Unknown", "Burn", 1)],
                                   "FIPS_Code string, SVI_Year string, ER_Reason_Text string, visits long")
    assert [tuple(r) for r in county_year_from_rollup(panel, rollup).collect()] == [("00001", "S", "C", 1.0, 2.0, 3.0, "2018", 4, 4)]
