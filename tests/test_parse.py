import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.functions.parse import is_blank, strict_date, strict_decimal, strict_integer


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strict_integer(spark):
    values = ["12", " 12 ", "+7", "-3", "0012", "12.0", "1.5", "abc", "", " ", None, "99999999999", "S12", "3 "]
    got = _one(spark, values, lambda c: strict_integer(c, "int"))
    assert got == [12, 12, 7, -3, 12, None, None, None, None, None, None, None, None, 3]


def test_strict_integer_bigint_range(spark):
    got = _one(spark, ["99999999999", "9223372036854775808"], lambda c: strict_integer(c, "bigint"))
    assert got == [99999999999, None]


def test_strict_decimal(spark):
    values = ["12.5", "12.345", "-0.125", "1e3", "$5", "12,50", "N/A", "", "free", " 4.42", "1.", ".5", "2.5E-1", ".", "-.5e1", "1.2.3", "1e"]
    got = _one(spark, values, lambda c: strict_decimal(c, 12, 2))
    assert got == [
        Decimal("12.50"),
        Decimal("12.35"),
        Decimal("-0.13"),
        Decimal("1000.00"),
        None,
        None,
        None,
        None,
        None,
        Decimal("4.42"),
        Decimal("1.00"),
        Decimal("0.50"),
        Decimal("0.25"),
        None,
        Decimal("-5.00"),
        None,
        None,
    ]


def test_strict_date(spark):
    values = ["2025-01-04", " 2025-01-04 ", "2025-02-30", "2025-1-4", "2025/01/04", "01/04/2025", "2025-01-04 10:00", "soon", None]
    got = _one(spark, values, strict_date)
    assert got == [dt.date(2025, 1, 4), dt.date(2025, 1, 4), None, None, None, None, None, None, None]


def test_blank(spark):
    got = _one(spark, ["", " ", "\t\n", "a", " a ", None], is_blank)
    assert got == [True, True, True, False, False, False]


def test_extreme_exponents_are_settled_at_once(spark):
    values = ["1e-999999999", "1e999999999", "0e999999999", "-0.00e99999999999999999999", "1e-99999999999999999999", "12e-1", "0.0000001e9", "5e-000000000001"]
    got = _one(spark, values, lambda c: strict_decimal(c, 12, 2))
    zero = Decimal("0.00")
    assert got == [zero, None, zero, zero, zero, Decimal("1.20"), Decimal("100.00"), Decimal("0.50")]
