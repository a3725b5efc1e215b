"""Calendar and plain (non-versioned) dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.calendar import calendar_columns


def date_spine(df: DataFrame, date: str, alias: str = "date") -> DataFrame:
    """Every calendar day from the smallest to the largest non-NULL ``date``,
    both included, without gaps; empty when there is no date.

    The bounds are a global aggregate (partial per task, one row at the end);
    the days are generated from that single row, so nothing is collected.
    """
    bounds = df.agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    days = F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 DAY")))
    return bounds.where(F.col("_lo").isNotNull()).select(days.alias(alias))


def calendar_dimension(df: DataFrame, date: str, alias: str = "date") -> DataFrame:
    """The date spine of ``df[date]`` with year, month, day, quarter, weekday name and weekend flag."""
    spine = date_spine(df, date, alias)
    cols = calendar_columns(alias)
    return spine.select(alias, *[c.alias(n) for n, c in cols.items()])


def members(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key``; NULL is not a member."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def dimension(df: DataFrame, key: str, attributes: Mapping[str, Column]) -> DataFrame:
    """One row per distinct non-NULL ``key`` with ``attributes`` computed from it."""
    return members(df, key).select(key, *[c.alias(n) for n, c in attributes.items()])
