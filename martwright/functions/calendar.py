"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_name(d: Column | str) -> Column:
    """English three-letter weekday name: Mon ... Sun."""
    return F.date_format(_col(d), "EEE")


def is_weekend(d: Column | str) -> Column:
    """1 for Saturday and Sunday, else 0 (NULL for a NULL date)."""
    return F.dayofweek(_col(d)).isin(1, 7).cast("int")


def month_start(d: Column | str) -> Column:
    """The first day of the month of ``d``."""
    return F.trunc(_col(d), "month")


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """year, month, day, quarter, day_of_week and is_weekend of a date, as named columns."""
    date = _col(d)
    return {
        "year": F.year(date).cast("int"),
        "month": F.month(date).cast("int"),
        "day": F.dayofmonth(date).cast("int"),
        "quarter": F.quarter(date).cast("int"),
        "day_of_week": day_name(date),
        "is_weekend": is_weekend(date),
    }
