"""Bundle flattening checked against a plain-Python reading of the same files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from countyhealth.plans import visits as V
from countyhealth.sources import tables as T
from tests import bundle_oracle as O


@pytest.fixture(scope="module")
def listing(spark, folder):
    files = T.bundle_files(spark, folder)
    return files, files.collect()


def test_er_visits_match_plain_python(listing):
    files, rows = listing
    got = Counter(tuple(r) for r in V.er_visits(files).collect())
    assert got == Counter(O.er_visits(rows))


def test_regional_burden_counts_and_order(listing):
    files, rows = listing
    burden = V.regional_burden(files).collect()
    want = Counter(v for v in O.er_visits(rows) if all(x is not None for x in v[1:]))
    want = Counter({(k[1], k[3], k[2], k[4], k[5], k[6]): 0 for k in want}) + Counter(
        (k[1], k[3], k[2], k[4], k[5], k[6]) for k in O.er_visits(rows) if all(x is not None for x in k[1:]))
    assert {tuple(r[:6]): r[6] for r in burden} == dict(want)
    keys = [(r["Year"], r["ZipCode"], r["Total_ER_Visits"]) for r in burden]
    for a, b in zip(keys, keys[1:]):
        assert a[0] > b[0] or (a[0] == b[0] and (a[1] < b[1] or (a[1] == b[1] and a[2] >= b[2])))


def test_encounters_match_plain_python(listing):
    files, rows = listing
    want = O.encounters(rows)
    got = {(r["path"], r["position"]): r.asDict() for r in V.encounters(files).collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        for col in ("encounter_id", "patient_id", "class_code", "start", "reason_code", "reason_text"):
            assert row[col] == want[key][col], (key, col)


def test_first_patient_and_patients(listing):
    files, rows = listing
    readable = O.readable_files(rows)
    got = {r["path"]: r for r in V.first_patient(files).collect()}
    assert set(got) == set(readable)
    for path, (_, doc) in readable.items():
        (pos, pat), n = O.first_patient(doc)
        assert got[path]["position"] == pos and got[path]["patients"] == n
        assert got[path]["patient_id"] == O.patient_id(pat)
    usable = {p for p, (_, d) in readable.items() if O.patient_id(O.first_patient(d)[0][1])}
    pats = {r["path"]: r for r in V.patients(files).collect()}
    assert set(pats) == usable
    for path in usable:
        doc = readable[path][1]
        pat = O.first_patient(doc)[0][1]
        assert pats[path]["zip"] == O.address_field(pat, "postalCode")
        assert pats[path]["n_encounters"] == sum(O.rtype(r) == "Encounter" for r in O.resources(doc))


def test_explode_resources_counts(listing):
    files, rows = listing
    got = V.explode_resources(files).groupBy().count().collect()[0][0]
    want = sum(len(O.resources(doc)) for _, doc in O.readable_files(rows).values())
    assert got == want


def test_visit_rows_do_not_depend_on_partitioning(spark, listing):
    files, _ = listing
    base = Counter(tuple(r) for r in V.er_visits(files).collect())
    spread = Counter(tuple(r) for r in V.er_visits(files.repartition(7)).collect())
    assert base == spread


def test_no_python_udf_in_visit_plan(listing):
    files, _ = listing
    plan = V.regional_burden(files)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
