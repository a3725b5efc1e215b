"""Whole-table reads and writes in Parquet or headed CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.session import scratch_path

# CSV options under which every text value survives a round trip: no trimming on
# either side, RFC 4180 quote doubling, and empty text written as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "enforceSchema": "false",
}


def _normalise(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
            break
    return "/" + p.strip("/")


def ensure_disjoint(outputs: Iterable[str], inputs: Iterable[str]) -> None:
    """Refuse to write where a job reads: Spark would delete the input before
    reading it. Paths overlap if one equals or contains the other."""
    ins = [_normalise(p) for p in inputs]
    for out in outputs:
        o = _normalise(out)
        for i in ins:
            if o == i or o.startswith(i + "/") or i.startswith(o + "/"):
                raise ValueError(f"output path {out} overlaps input path {i}")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a whole table. CSV is always read with the declared schema."""
    if fmt == "csv":
        if schema is None:
            raise ValueError("CSV tables are read with a declared schema")
        return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.format(fmt).load(path)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", inputs: Iterable[str] = ()) -> None:
    """Replace the table at ``path`` completely, after checking it is not an input.

    Parquet is packed with Zstandard, which halves ids and keys made of hexadecimal digits.
    """
    ensure_disjoint([path], inputs)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "enforceSchema")})
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    writer.save(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder that all executors share and return it as read back,
    so that later steps compute nothing twice and a lost executor costs only its running tasks."""
    path = scratch_path(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_split(
    passed: DataFrame,
    failed: DataFrame,
    passed_path: str,
    failed_path: str,
    inputs: Iterable[str] = (),
) -> None:
    """Replace both sides of a split, each even when it has no rows, so an
    earlier run's rows never survive next to this run's."""
    ensure_disjoint([passed_path, failed_path], inputs)
    write_table(passed, passed_path)
    write_table(failed, failed_path)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, from one job.

    The counts are stacked as single-row aggregates, so each table is scanned
    once and no table's rows pass through Spark's driver.
    """
    if not tables:
        raise ValueError("row_counts needs at least one table")
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
