"""Column expressions built only from Spark's built-in functions (JVM-side, code-generated)."""

from martwright.functions.calendar import calendar_columns, day_name, is_weekend, month_start
from martwright.functions.keys import version_key
from martwright.functions.labels import cycle, template
from martwright.functions.parse import (
    is_blank,
    strict_date,
    strict_decimal,
    strict_integer,
)

__all__ = [
    "calendar_columns",
    "cycle",
    "day_name",
    "is_blank",
    "is_weekend",
    "month_start",
    "strict_date",
    "strict_decimal",
    "strict_integer",
    "template",
    "version_key",
]
