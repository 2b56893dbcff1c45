"""From raw files on disk to the three published CSV folders, on a small hand-worked case.

All names, codes and rates below are made up for the test.
"""

import os
import tempfile

import pytest
from countyhealth.sinks import read_csv

RELEASES = {
    "SVI_2014_US_county.csv": "STCNTY,STATE,COUNTY,EP_POV,EP_UNEMP,EP_NOHSDP,EXTRA\n"
                              "1001,ALPHA,Ash,10.5,6.0,12.0,x\n25017,BETA,Birch,8.0,5.5,7.5,x\n",
    "SVI_2018_US_county.csv": "STATE,COUNTY,STCNTY,FIPS,EP_UNEMP,EP_POV\nALPHA,Ash,99999,1001.0,4.5,9.5\n",
    "SVI_2022_US_county.csv": 'FIPS,COUNTY,STATE,EP_POV150,EP_UNEMP,EP_NOHSDP\n01001,"Ash, East",Alpha,15.0,4.0,10.0\n'
                              "25017,Birch,Beta,12.5,3.5,6.0\n",
    "SVI_2018_US_county_draft.csv": "FIPS,STATE,COUNTY,EP_POV\n01001,X,Y,1.0\n",
}
CROSSWALK = "ZIP,COUNTY,RES_RATIO\n501,25017,0.3\n501,1001,0.7\n2139,1001,\n2139,25017,0.5\n2139,1003,0.5\n"
BUNDLES = {
    "b1.json": """{"entry": [
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}, "period": {"start": "2015-12-31T22:00:00-05:00"},
   "reasonCode": [{"coding": [{"code": "1", "display": "Asthma"}, {"code": "9", "display": "Ignored"}]}]}},
 {"resource": {"resourceType": "Location", "address": {"city": "Elsewhere"}}},
 {"resource": {"resourceType": "Patient", "id": "p1",
   "address": [{"city": "Aton", "state": "AA", "postalCode": "00501"}, {"postalCode": "02139"}]}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}, "period": {"start": "2015-03-01"},
   "reasonCode": [{"coding": [{"code": "1", "display": "Asthma"}]}]}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}, "period": {"start": "1987-01-01"},
   "reasonCode": [{"coding": [{"code": "2", "display": "Asthma"}]}]}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}, "period": {"start": "2019-05-01"}, "reasonCode": []}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "AMB"}, "period": {"start": "2019-06-01"}}}
]}""",
    "b2.json": """{"entry": [
 {"resource": {"resourceType": "Patient", "id": "p2", "address": [{"city": "Bton", "state": "BB", "postalCode": "02139"}]}},
 {"resource": {"resourceType": "Patient", "id": "ignored", "address": [{"postalCode": "00501"}]}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}, "period": {"start": "2024-01-01"},
   "reasonCode": [{"coding": [{"code": "3"}]}]}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"},
   "reasonCode": [{"coding": [{"code": "4", "display": "Sepsis (unspec.)"}]}]}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}, "period": {"start": "2016-01-01"},
   "reasonCode": [{"coding": [{"code": "1", "display": "Asthma"}]}]}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}, "period": {"start": "2022-01-01"},
   "reasonCode": [{"coding": [{"code": "5", "display": null}]}]}}
]}""",
    "b3.json": """{"entry": [{}, {"resource": {"resourceType": "Patient", "id": "p3"}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}, "period": {"start": "2018-01-01"},
   "reasonCode": [{"coding": [{"code": "6", "display": "Burn"}]}]}}]}""",
    "b4.json": """{"entry": [{"resource": {"resourceType": "Patient", "id": "p4", "address": [{"state": "BB", "postalCode": "02139-1234"}]}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}, "period": {"start": "2014"}}}]}""",
    "b5.json": """{"entry": [{"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}, "period": {"start": "2018-01-01"}}}]}""",
    "b6.json": """{"entry": [{"resource": {"resourceType": "Patient", "id": "p6"}},
 {"resource": {"resourceType": "Encounter", "class": {"code": "EMER"}}}, {"resource":""",
    "empty.json": "",
    "notes.txt": "not a bundle",
}

PANEL = [
    ("01001", "ALPHA", "Ash", 10.5, 6.0, 12.0, "2014"),
    ("25017", "BETA", "Birch", 8.0, 5.5, 7.5, "2014"),
    ("01001", "ALPHA", "Ash", 9.5, 4.5, None, "2018"),
    ("01001", "Alpha", "Ash, East", 15.0, 4.0, 10.0, "2022"),
    ("25017", "Beta", "Birch", 12.5, 3.5, 6.0, "2022"),
]
BURDEN = [
    ("Unknown", "BB", "Bton", "02139", "4", "Sepsis (unspec.)", 1),
    ("2024", "BB", "Bton", "02139", "3", "Unknown Reason", 1),
    ("2019", "AA", "Aton", "00501", "No Code", "Unknown Reason", 1),
    ("2018", "Unknown", "Unknown", "Unknown", "6", "Burn", 1),
    ("2016", "BB", "Bton", "02139", "1", "Asthma", 1),
    ("2015", "AA", "Aton", "00501", "1", "Asthma", 2),
    ("2014", "BB", "Unknown", "02139-1234", "No Code", "Unknown Reason", 1),
    ("1987", "AA", "Aton", "00501", "2", "Asthma", 1),
]
FINAL = [
    ("01001", "ALPHA", "Ash", 10.5, 6.0, 12.0, "2014", 3, 0, 0, 3),
    ("01001", "ALPHA", "Ash", 9.5, 4.5, None, "2018", 0, 0, 1, 1),
    ("25017", "Beta", "Birch", 12.5, 3.5, 6.0, "2022", 0, 0, 1, 1),
]


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)


PANEL_SCHEMA = ("`FIPS Code` string, State string, County string, `Poverty Percentage` double, "
                "`Unemployment Percentage` double, `No High School Diploma Percentage` double, Year string")


def test_csv_round_trip_keeps_quotes_spaces_and_empty_text(spark, tmp_path):
    from countyhealth.sinks import write_csv
    rows = [(' a "quoted", text ', ""), (None, "x")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, str(tmp_path / "rt"))
    back = read_csv(spark, str(tmp_path / "rt"), "a string, b string")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_panel_csv_round_trip_is_exact(spark, folder):
    from collections import Counter

    from countyhealth import jobs
    back = jobs.write_csv(spark, folder)
    assert Counter(tuple(r) for r in back.collect()) == Counter(
        tuple(r) for r in jobs.indicator_panel(spark, folder).collect())
