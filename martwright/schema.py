"""Declared schemas of the retail warehouse. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of an order line, in landing-file order.
LINE_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "store_id",
    "channel",
    "quantity",
    "unit_price",
    "order_date",
]

LINE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LINE_COLUMNS])

RAW_LINE_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])

MONEY = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(18, 2)

CONFORMED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("order_date", T.DateType()),
        T.StructField("total_amount", AMOUNT),
    ]
)

LANDING_FOLDERS = ["folder_date", "folder_channel"]
