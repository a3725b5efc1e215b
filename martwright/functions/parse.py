"""Strict, never-failing parsers for text landed from CSV.

Each parser accepts only one well-defined text form (after removing surrounding
white space) and gives NULL for anything else, whether or not ANSI mode is on.
A value that looks right but does not fit the target type is also NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# Optional sign, digits with at most one point before, among or after them, optional exponent.
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# Exactly four, two and two digits.
ISO_DATE_PATTERN = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"
# Empty, or made only of white space (spaces, tabs, line breaks).
BLANK_PATTERN = r"^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matched(c: Column | str, pattern: str) -> Column:
    """The first group of ``pattern`` in ``c``; empty text when it does not match,
    which every cast below turns into NULL. One regex evaluation per value."""
    return F.regexp_extract(_col(c), pattern, 1)


def strict_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Signed decimal digits as ``type_name`` (int or bigint); NULL if malformed or out of range."""
    return _matched(c, INTEGER_PATTERN).try_cast(type_name)


def strict_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """A plain or scientific decimal number rounded half up to ``scale`` digits; NULL otherwise.

    An exponent far beyond the text's own digits is settled without computing
    the number: it is 0, or too large and so NULL.
    """
    text = _matched(c, DECIMAL_PATTERN)
    exponent = F.regexp_extract(text, "[eE][+-]?0*([0-9]*)$", 1)
    far = (F.length(exponent) > 9) | (exponent.try_cast("bigint") > F.length(text) + 50)
    tiny = text.rlike("[eE]-") | ~text.rlike("^[+-]?[0.]*[1-9]")
    settled = F.when(text.rlike("[eE]") & F.coalesce(far, F.lit(False)), F.when(tiny, F.lit("0"))).otherwise(text)
    return settled.try_cast(f"decimal({precision},{scale})")


def strict_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text naming a real calendar date; NULL otherwise."""
    return F.try_to_date(_matched(c, ISO_DATE_PATTERN), "yyyy-MM-dd")


def is_blank(c: Column | str) -> Column:
    """True for text that is not NULL but empty or only white space."""
    text = _col(c)
    return text.isNotNull() & text.rlike(BLANK_PATTERN)
