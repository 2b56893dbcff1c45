"""Repairs for geographic codes that lost leading zeros or gained a float suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c, width: int = 5) -> Column:
    """Left-pad a code with '0' to ``width`` characters, never cutting a longer value.

    ``lpad`` alone truncates ('Unknown' would become 'Unkno', a ZIP+4 would lose
    its suffix and silently match a five-digit ZIP), so values at or above the
    width pass through untouched.  Null stays null.
    """
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def strip_float_suffix(c) -> Column:
    """Remove every literal '.0' (a code written as float text, e.g. '1001.0').

    A literal replace, not a regular expression: the pattern '.0' as a regex
    would also eat the '50' inside '25001'.
    """
    return F.replace(_col(c), F.lit(".0"), F.lit(""))


def nan_to_null(c) -> Column:
    """Treat NaN as missing so that it neither outranks numbers nor sums."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
