"""Column helpers and small operators on rows built here (all values made up for the test)."""

import math

from pyspark.sql import functions as F

from countyhealth.functions import bucket_year, pad_code, strip_float_suffix, year_prefix
from countyhealth.operators import crosswalk as X
from countyhealth.operators import reshape as R


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_pad_code_never_cuts(spark):
    assert one_col(spark, ["501", "25017", "Unknown", "02139-1234", None, ""], pad_code) == \
        ["00501", "25017", "Unknown", "02139-1234", None, "00000"]


def test_strip_float_suffix_is_literal(spark):
    assert one_col(spark, ["1001.0", "25001", "10.01", None], strip_float_suffix) == ["1001", "25001", "101", None]


def test_year_prefix_slices_text(spark):
    assert one_col(spark, ["2018-07-04", "2018", "201", None, "abcd-01", "2015-12-31T22:00:00-05:00"], year_prefix) == \
        ["2018", "2018", "Unknown", "Unknown", "abcd", "2015"]


def test_bucket_year(spark):
    years = ["1950", "2015", "2016", "2017", "2019", "2021", "2022", "2099", "Unknown", "abcd", None, "+201"]
    assert one_col(spark, years, bucket_year) == \
        ["2014", "2014", "2016", "2016", "2018", "2020", "2022", "2022", "Unknown", "Unknown", "Unknown", "2014"]


def crosswalk(spark, rows):
    df = spark.createDataFrame(rows, "line_no long, zip string, county string, res_ratio double")
    return X.padded_crosswalk(df)


def test_dominant_county_ranking(spark):
    rows = [(1, "1", "A", 0.35), (2, "1", "B", 0.4), (3, "1", "C", 0.25),
            (4, "2", "D", None), (5, "2", "E", None),
            (6, "3", "F", float("nan")), (7, "3", "G", 0.1),
            (8, "4", "H", 0.5), (9, "4", "I", 0.5)]
    got = {r["zip"]: (r["county"], r["line_no"]) for r in X.dominant_county(crosswalk(spark, rows)).collect()}
    assert got == {"00001": ("0000B", 2), "00002": ("0000D", 4), "00003": ("0000G", 7), "00004": ("0000H", 8)}


def test_apportion_shares_sum_to_one(spark):
    rows = [(1, "1", "A", 0.6), (2, "1", "B", 0.2), (3, "1", "A", 0.9), (4, "2", "C", None), (5, "2", "D", 0.0)]
    shares = {(r["zip"], r["county"]): r["share"] for r in X.apportion_shares(crosswalk(spark, rows)).collect()}
    assert math.isclose(shares[("00001", "0000A")], 0.75) and math.isclose(shares[("00001", "0000B")], 0.25)
    assert shares[("00002", "0000C")] == 0.5 and shares[("00002", "0000D")] == 0.5


def test_pivot_keeps_case_and_dots_apart(spark):
    rollup = spark.createDataFrame(
        [("01001", "2014", "Asthma", 2), ("01001", "2014", "asthma", 3), ("25017", "2016", "a.b", 1)],
        "FIPS_Code string, SVI_Year string, ER_Reason_Text string, visits long")
    labels = R.reason_labels(rollup)
    assert labels == ["Asthma", "a.b", "asthma"]
    wide = R.prefix_columns(R.pivot_positions(rollup, labels), labels)
    assert wide.columns == ["FIPS_Code", "SVI_Year", "ER Visits: Asthma", "ER Visits: a.b", "ER Visits: asthma",
                            "Total_ER_Visits"]
    assert sorted(tuple(r) for r in wide.collect()) == [("01001", "2014", 2, 0, 3, 5), ("25017", "2016", 0, 1, 0, 1)]


def test_pivot_with_given_labels_leaves_others_out(spark):
    rollup = spark.createDataFrame([("1", "2014", "X", 2), ("1", "2014", "Y", 3)],
                                   "FIPS_Code string, SVI_Year string, ER_Reason_Text string, visits long")
    wide = R.pivot_positions(rollup, ["Y", "Z"])
    assert [tuple(r) for r in wide.collect()] == [("1", "2014", 3, 0, 3)]
