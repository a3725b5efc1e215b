"""Stable surrogate keys for history versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_key(natural_key: Column | str, valid_from: Column | str) -> Column:
    """Lower-case hex MD5 of ``<natural key>|<valid_from as yyyy-MM-dd>``.

    Unlike a global row number it needs no single-partition sort, and unlike a
    generated id it does not change with partitioning or reruns.
    """
    k = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    v = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat(k.cast("string"), F.lit("|"), F.date_format(v, "yyyy-MM-dd")))
