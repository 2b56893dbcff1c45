"""Reading leaves of semi-structured (VARIANT) fields.

A VARIANT tells an absent key (SQL NULL from the path lookup) from an explicit
JSON null (a variant null, which casts to SQL NULL).  Bundle fields default
only when the key is absent, so both cases must stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_text(v: Column, path: str) -> Column:
    """Text of the value at ``path``; NULL when absent, JSON null or not a scalar."""
    return F.try_variant_get(v, path, "string")


def json_text_or_default(v: Column, path: str, default: str) -> Column:
    """Text at ``path``; ``default`` when the path is absent, NULL for an explicit JSON null."""
    found = F.try_variant_get(v, path, "variant")
    return F.when(found.isNull(), F.lit(default)).otherwise(found.try_cast("string"))
