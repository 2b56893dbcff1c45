"""Reports on emergency use against plain Python over the collected visits, and on small bundles made up for the tests."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean, stdev

import pytest

from countyhealth import jobs
from countyhealth.plans import county_year as C
from countyhealth.plans import visits as V
from countyhealth.sources import tables as T


def bucket(year):
    if not year.isdigit():
        return "Unknown"
    return next((b for last, b in ((2015, "2014"), (2017, "2016"), (2019, "2018"), (2021, "2020")) if int(year) <= last), "2022")


@pytest.fixture(scope="module")
def mapped(spark, folder):
    """Every emergency visit with its county, as dictionaries."""
    county = {r.ZipCode: r.FIPS_Code for r in C.lookup(T.zip_county(spark, folder)).collect()}
    visits = [r.asDict() for r in V.visit_rows(T.bundle_files(spark, folder)).collect()]
    return [v | {"county": county.get((v["ZipCode"] or "").rjust(5, "0") if v["ZipCode"] is not None else None)} for v in visits]


def test_monthly_alerts(spark, folder, mapped):
    counts = defaultdict(Counter)
    for v in mapped:
        month = (v["start"] or "")[:7]
        if v["county"] and len(month) == 7 and month[4] == "-" and month[:4].isdigit() and month[5:] in {f"{m:02}" for m in range(1, 13)}:
            counts[v["county"][:2]][int(month[:4]) * 12 + int(month[5:]) - 1] += 1
    want = Counter()
    for state, by_month in counts.items():
        first = min(by_month)
        for m in range(first, max(by_month) + 1):
            before = [by_month[k] for k in range(m - 12, m)] if m - 12 >= first else None
            base = (mean(before), stdev(before)) if before else (None, None)
            alert = by_month[m] > base[0] + 3 * base[1] + 0.000001 if before else None
            want[(state, f"{m // 12:04}-{m % 12 + 1:02}", by_month[m], *[None if b is None else round(float(b), 6) for b in base], alert)] += 1
    got = Counter((r[0], r[1], r[2], *[None if b is None else round(b, 6) for b in r[3:5]], r[5]) for r in jobs.monthly_er_alerts(spark, folder).collect())
    assert got == want


def test_return_visits(spark, folder, mapped):
    once = {}
    for v in sorted(mapped, key=lambda v: (v["received_at"], v["path"], v["position"])):
        if v["encounter_id"] is not None:
            once.setdefault((v["Patient_ID"], v["encounter_id"]), v)
    starts = defaultdict(list)
    for v in once.values():
        try:
            v["at"] = datetime.fromisoformat(v["start"] or "")
        except ValueError:
            continue
        if v["at"].tzinfo is not None and len(v["start"]) > 19:
            starts[v["Patient_ID"]].append(v)
    want = defaultdict(lambda: [0, 0])
    for visits in starts.values():
        for v in visits:
            if v["county"]:
                sums = want[v["county"], bucket(v["start"][:4])]
                sums[0] += 1
                sums[1] += any(timedelta(0) < w["at"] - v["at"] <= timedelta(days=30) for w in visits)
    got = {(r.FIPS_Code, r.SVI_Year): [r.visits, r.returned] for r in jobs.er_return_visits(spark, folder).collect()}
    assert got == dict(want)


def test_filled_panel(spark, folder):
    first = {}
    lines = C.P.panel_lines(T.svi_files(spark, folder), T.svi_rows(spark, folder)).collect()
    for r in sorted(lines, key=lambda r: (r.line_no, r.file_name)):
        if r.FIPS_Code is not None and r.Year.isdigit():
            first.setdefault((r.FIPS_Code, r.Year), (r.Poverty_Percentage, r.Unemployment_Percentage, r.No_High_School_Diploma_Percentage))
    years = {y for _, y in first}
    want = set()
    for code in {c for c, _ in first}:
        for year in years:
            found = []
            for k in range(3):
                usable = [(abs(int(y) - int(year)), int(y), y, rates[k]) for (c, y), rates in first.items()
                          if c == code and rates[k] is not None and math.isfinite(rates[k]) and rates[k] != -999]
                found.append(min(usable)[2:] if usable else (None, None))
            want.add((code, year, *[v for _, v in found], *[y for y, _ in found]))
    assert {tuple(r) for r in jobs.filled_indicator_panel(spark, folder).collect()} == want


def bundle(spark, *entries, path="fhir/a.json"):
    return spark.createDataFrame([(path, "x", datetime(2024, 1, 1), json.dumps({"entry": list(entries)}))],
                                 "path string, sender string, received_at timestamp, body string")


def encounter(url, start="2020-03-01T00:00:00Z", reason=None):
    more = {"reasonCode": [{"coding": [{"code": "1", "display": reason}]}]} if reason else {}
    return {"fullUrl": url, "resource": {"resourceType": "Encounter", "id": url, "class": {"code": "EMER"}, "period": {"start": start}} | more}


def condition(url, display):
    return {"resource": {"resourceType": "Condition", "encounter": {"reference": url}, "code": {"coding": [{"display": display}]}}}
