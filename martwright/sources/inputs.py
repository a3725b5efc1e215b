"""The warehouse's input tables as delivered: raw order lines, the landing-file
listing, the product catalog and its later additions, and the senders' delivery
notes, each a Parquet table under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.schema import RAW_LINE_SCHEMA


class RetailInputs:
    """Lazy readers for ``<root>/order_lines.parquet``, ``products.parquet``,
    ``landing_files.parquet``, ``delivery_notes.parquet`` and
    ``catalog_additions.parquet``. Only the columns a plan uses are read (Spark
    prunes the Parquet scan)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def order_lines(self) -> DataFrame:
        df = self.spark.read.parquet(self.path("order_lines"))
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RAW_LINE_SCHEMA.fields])

    def products(self) -> DataFrame:
        return self.spark.read.parquet(self.path("products"))

    def landing_files(self) -> DataFrame:
        return self.spark.read.parquet(self.path("landing_files"))

    def delivery_notes(self) -> DataFrame:
        return self.spark.read.parquet(self.path("delivery_notes"))

    def catalog_additions(self) -> DataFrame:
        return self.spark.read.parquet(self.path("catalog_additions"))

    def input_paths(self) -> list[str]:
        return [self.path(n) for n in ("order_lines", "products", "landing_files", "delivery_notes", "catalog_additions")]
