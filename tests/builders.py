"""Small input tables built by the tests themselves. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.schema import RAW_LINE_SCHEMA


def raw_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw order lines; missing keys are NULL, and source_file defaults to one landing file."""
    full = []
    for r in rows:
        row = {f.name: r.get(f.name) for f in RAW_LINE_SCHEMA.fields}
        if row["source_file"] is None and "source_file" not in r:
            row["source_file"] = "landing/date=2025-01-01/channel=online/orders_000.csv"
        full.append(tuple(row[f.name] for f in RAW_LINE_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_LINE_SCHEMA)


def catalog(spark: SparkSession, ids) -> DataFrame:
    return spark.createDataFrame(
        [(int(i), f"Product {i}", "Toys", None, None) for i in ids],
        "product_id bigint, product_name string, category string, list_price decimal(12,2), launched_on date",
    )


def staged(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Staged text lines from (order_id, customer_id, product_id, store_id, quantity, unit_price, order_date)."""
    out = []
    for order_id, customer_id, product_id, store_id, quantity, unit_price, order_date in rows:
        out.append((order_id, customer_id, product_id, "Thing", "Toys", store_id, "online", quantity, unit_price, order_date))
    from martwright.schema import LINE_SCHEMA

    return spark.createDataFrame(out, LINE_SCHEMA)
