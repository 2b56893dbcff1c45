"""CSV records with quoted line breaks, read in small splits; all texts are made up for the test."""

import csv
import random

import pytest

from countyhealth.sources.csv_records import read_csv_records
from countyhealth.sources.releases import read_release_csvs


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    for key, value in zip(before, ("2000", "0", "7")):
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_records_survive_any_split(spark, small_splits, tmp_path):
    draw = random.Random(1)
    cell = lambda: draw.choice(["", "plain", "a, b", 'say ""so""'.replace('""', '"'), "two\nlines", "\n\n", 'ends with "\n', " é ", "x" * draw.choice([1, 9, 5000]) + "\n" * draw.choice([0, 3])])
    written = {}
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n"), ("c.csv", "\n")):
        rows = [["K", "V", "W"], *[[str(k), cell(), cell()] for k in range(400 if name != "c.csv" else 0)]]
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator=end).writerows(rows)
            out.write(end * 2)
        written |= {(name, k): row for k, row in enumerate(rows)}
    (tmp_path / "note.txt").write_text("ignored")
    records = read_csv_records(spark, str(tmp_path))
    assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 10
    got = records.collect()
    assert len(got) == len(written)
    assert {(r.file_name, r.record_no): next(csv.reader([r.record])) if "\n" not in r.record else next(csv.reader(r.record.splitlines(True))) for r in got} == written


def test_releases_keep_line_breaks_and_their_own_headers(spark, tmp_path):
    (tmp_path / "SVI_2014_US_county.csv").write_text('FIPS,Location,LOCATION,EP_POV\n 01,x,"Ash,\nAlpha",""\n01,,"say ""hi""",5\n')
    (tmp_path / "SVI_2016_US_county.csv").write_text("EP_POV,FIPS\n7,0002\n")
    (tmp_path / "SVI_2016_US_county_draft.csv").write_text("FIPS\n9\n")
    rows = read_release_csvs(spark, str(tmp_path)).select("Year", "line_no", "fips", "location", "ep_pov").collect()
    assert sorted(map(tuple, rows)) == [("2014", 1, " 01", "Ash,\nAlpha", None), ("2014", 2, "01", 'say "hi"', "5"), ("2016", 1, "0002", None, "7")]
    with pytest.raises(FileNotFoundError):
        read_release_csvs(spark, str(tmp_path), "none*.csv")
