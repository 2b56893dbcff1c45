"""Column-to-column helpers built from Spark's own expressions."""

from countyhealth.functions.codes import pad_code, strip_float_suffix, nan_to_null
from countyhealth.functions.years import year_prefix, bucket_year, cast_key, utc_day, RELEASE_BUCKETS
from countyhealth.functions.json import json_text_or_default, json_text

__all__ = [
    "pad_code", "strip_float_suffix", "nan_to_null", "year_prefix", "bucket_year", "cast_key", "utc_day",
    "RELEASE_BUCKETS", "json_text_or_default", "json_text",
]
