"""Descriptive attributes derived from a numeric id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def cycle(key: Column | str, labels: Sequence[str]) -> Column:
    """``labels[key mod n]`` with a non-negative remainder, so negative ids never fall off the list."""
    k = F.col(key) if isinstance(key, str) else key
    index = F.pmod(k, F.lit(len(labels))) + F.lit(1)
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index.cast("int"))


def template(*parts: Column | str) -> Column:
    """Concatenate literal strings and columns; plain ``str`` parts are literals, NULL if any column is NULL."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])
