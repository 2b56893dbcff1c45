"""Visit years and the indicator release each one is compared with."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release years of the indicator files and the last visit year each one covers:
# up to 2015 -> 2014, 2016-2017 -> 2016, 2018-2019 -> 2018, 2020-2021 -> 2020, later -> 2022.
RELEASE_BUCKETS = ((2015, "2014"), (2017, "2016"), (2019, "2018"), (2021, "2020"))
LAST_RELEASE = "2022"
UNKNOWN = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_prefix(start) -> Column:
    """First four characters of an ISO start time, or 'Unknown' when shorter or missing.

    The text is sliced, not parsed: parsing would move a visit late on
    31 December with a negative offset into the next year.
    """
    start = _col(start)
    return F.when(F.length(start) >= 4, F.substring(start, 1, 4)).otherwise(F.lit(UNKNOWN))


def bucket_year(year, buckets=RELEASE_BUCKETS, last: str = LAST_RELEASE) -> Column:
    """Map a visit year to its release bucket; text that is not a whole number gives 'Unknown'.

    ``try_cast`` keeps ANSI mode from failing on 'Unknown', and the null test
    comes first so unparseable years do not fall through to the last release.
    """
    y = _col(year).try_cast("bigint")
    expr = F.when(y.isNull(), F.lit(UNKNOWN))
    for upper, label in buckets:
        expr = expr.when(y <= upper, F.lit(label))
    return expr.otherwise(F.lit(last))


def cast_key(c) -> Column:
    """Cast a year key to text so that it compares with bucket labels."""
    return _col(c).cast("string")


def utc_day(moment: Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))
