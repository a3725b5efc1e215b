import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.schema import CONFORMED_SCHEMA, LINE_COLUMNS
from martwright.sources.publish import publish_tables, read_published
from martwright.sources.tables import ensure_disjoint, read_table, write_table

# Made-up awkward text: commas, quotes, padding, accents in two Unicode forms, a long value.
AWKWARD = ["a,b", 'say "hi"', "  padded  ", "Café", "Café", "x" * 12000, "", None, "\t", "'", "back\\slash"]
AWKWARD += ["two\nlines", "\n\n", "a\r\nb\r", '"\n"', "\u0001", "order_id"]


def _landing_frame(spark, values):
    rows = []
    for i, v in enumerate(values):
        row = [f"id{i}"] + [v] * 9 + ["2025-01-0%d" % (1 + i % 2), "online" if i % 3 else "in-store"]
        rows.append(tuple(row))
    schema = ", ".join(f"{c} string" for c in LINE_COLUMNS) + ", folder_date string, folder_channel string"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_table_round_trip(spark, workdir, fmt):
    rows = [
        ("o1", 1, 2, "Café, \"big\"", "Toys", 3, "online", 2, Decimal("10.50"), dt.date(2025, 1, 1), Decimal("21.00")),
        ("o1", 1, 2, "Café, \"big\"", "Toys", 3, "online", 2, Decimal("10.50"), dt.date(2025, 1, 1), Decimal("21.00")),
        (None, None, None, None, None, None, None, None, None, None, None),
        ("o2", 99999999999, 7, " pad ", "", -1, "in store", -3, Decimal("-0.25"), dt.date(2024, 2, 29), Decimal("0.75")),
    ]
    df = spark.createDataFrame(rows, CONFORMED_SCHEMA)
    path = f"{workdir}/t"
    write_table(df.limit(1), path, fmt)
    write_table(df, path, fmt)
    back = read_table(spark, path, CONFORMED_SCHEMA, fmt)
    assert back.schema == CONFORMED_SCHEMA
    expected = [tuple(None if (fmt == "csv" and v == "") else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_overlapping_paths_are_refused(workdir):
    with pytest.raises(ValueError):
        ensure_disjoint([f"{workdir}/in/sub"], [f"{workdir}/in"])
    with pytest.raises(ValueError):
        ensure_disjoint([f"file:{workdir}/in"], [f"{workdir}/in/order_lines.parquet"])
    ensure_disjoint([f"{workdir}/out"], [f"{workdir}/in"])


def test_publication_shows_one_complete_version(spark, workdir):
    root = f"{workdir}/star"
    one = spark.range(3).withColumnRenamed("id", "v")
    two = spark.range(5).withColumnRenamed("id", "v")
    v1, _ = publish_tables(spark, {"a": one, "b": one}, root)
    assert {n: df.count() for n, df in read_published(spark, root).items()} == {"a": 3, "b": 3}
    v2, counts = publish_tables(spark, {"a": two, "b": lambda paths: read_table(spark, paths["a"])}, root)
    assert v2 > v1 and counts == {"a": 5, "b": 5}
    assert {n: df.count() for n, df in read_published(spark, root).items()} == {"a": 5, "b": 5}


def test_stopped_publication_leaves_the_old_version(spark, workdir):
    root = f"{workdir}/star"
    old = spark.range(3).withColumnRenamed("id", "v")
    publish_tables(spark, {"a": old, "b": old}, root)
    new = spark.range(5).withColumnRenamed("id", "v")
    broken = new.select(F.raise_error(F.lit("stopped halfway")).cast("bigint").alias("v"))
    with pytest.raises(Exception, match="stopped halfway"):
        publish_tables(spark, {"a": new, "b": broken}, root)
    assert {n: df.count() for n, df in read_published(spark, root).items()} == {"a": 3, "b": 3}


def test_csv_publication_reads_back_with_its_types(spark, workdir):
    rows = [(1, 'say "hi", twice', Decimal("10.50"), dt.date(2025, 1, 1)), (2, "two\nlines", None, None)]
    df = spark.createDataFrame(rows, "id bigint, name string, price decimal(12,2), day date")
    publish_tables(spark, {"full": df, "empty": df.where("id > 2")}, f"{workdir}/star", fmt="csv")
    back = read_published(spark, f"{workdir}/star")
    assert back["full"].schema == df.schema and back["empty"].schema == df.schema
    assert sorted(map(tuple, back["full"].collect())) == rows
    assert back["empty"].count() == 0


def test_row_counts(spark):
    from martwright.sources.tables import row_counts

    got = {r["table_name"]: r["row_count"] for r in row_counts({"a": spark.range(3), "b": spark.range(0)}).collect()}
    assert got == {"a": 3, "b": 0}
