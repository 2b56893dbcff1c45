"""Jobs with a reference SQL statement return exactly what DuckDB computes from the same tables."""

import pytest

from countyhealth import jobs
from countyhealth.plans import sql as reference_sql
from tests.compare import columns_of_duck, duck, rows_of_duck, rows_of_spark

NAMES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, name):
    sql = reference_sql.query(name)
    con = duck(folder)
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == columns_of_duck(con, sql)
    assert rows_of_spark(df) == rows_of_duck(con, sql)
