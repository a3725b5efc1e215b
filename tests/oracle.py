"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ["order_lines", "products", "landing_files", "delivery_notes", "catalog_additions"]


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """None when equal as multisets with the same columns, else a short description."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    if list(scols) != list(dcols):
        return f"columns differ: spark={scols} duckdb={dcols}"
    if srows != drows:
        only_s = list((srows - drows).elements())[:3]
        only_d = list((drows - srows).elements())[:3]
        return (
            f"rows differ: spark={sum(srows.values())} duckdb={sum(drows.values())}; "
            f"only spark {only_s}; only duckdb {only_d}"
        )
    return None
