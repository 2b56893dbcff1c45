"""Jobs that estimate or fit, checked against exact answers worked out independently."""

import math

import numpy as np

from countyhealth import jobs
from countyhealth.sources import tables as T


def test_trend_forecast_equals_per_county_line_fit(spark, folder):
    from countyhealth.plans import county_year as C
    b, z = T.bundle_files(spark, folder), T.zip_county(spark, folder)
    points = {}
    for row in C.county_totals(b, z).where("SVI_Year <> 'Unknown'").collect():
        points.setdefault(row["FIPS_Code"], []).append((float(row["SVI_Year"]), float(row["Total_ER_Visits"])))
    got = {row["FIPS_Code"]: row for row in jobs.visit_trend_forecast(spark, folder).collect()}
    assert set(got) == set(points)
    for county, pts in points.items():
        xs, ys = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
        slope = np.polyfit(xs, ys, 1)[0] if len(set(xs)) > 1 else 0.0
        nxt = xs.max() + 2
        forecast = max(ys.mean() + slope * (nxt - xs.mean()), 0.0)
        row = got[county]
        assert row["points"] == len(pts)
        assert row["next_year"] == str(int(nxt))
        assert math.isclose(row["slope"], slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(row["forecast_visits"], forecast, rel_tol=1e-6, abs_tol=1e-6)
