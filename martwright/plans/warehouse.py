"""One warehouse over an input root, with each stage built once per object.

``Warehouse(spark, root)`` exposes the stages as lazy DataFrames computed from
the raw lines; each property is built on first use and reused by later ones,
so a report that needs the fact table and a dimension shares one plan for both.

``Warehouse.over_published(spark, root, star_root)`` serves the same stages
from a star published by the star build instead: facts, dimensions and the
conformed lines are read from storage (column-pruned Parquet), and only the
reports about raw lines still read ``root``. That is how reports run at scale,
after the nightly build, without recomputing histories per report.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import left_lookup
from martwright.plans import retail
from martwright.sources.inputs import RetailInputs
from martwright.sources.publish import read_published


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, star: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.inputs = RetailInputs(spark, root)
        self.star = dict(star or {})

    @classmethod
    def over_published(cls, spark: SparkSession, root: str, star_root: str) -> Warehouse:
        """Stages read from the newest complete star published under ``star_root``."""
        return cls(spark, root, read_published(spark, star_root))

    @cached_property
    def lines(self) -> DataFrame:
        return self.inputs.order_lines()

    @cached_property
    def products(self) -> DataFrame:
        return self.inputs.products()

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.inputs.landing_files()

    @cached_property
    def delivery_notes(self) -> DataFrame:
        return self.inputs.delivery_notes()

    @cached_property
    def catalog_additions(self) -> DataFrame:
        return self.inputs.catalog_additions()

    @cached_property
    def flagged(self) -> DataFrame:
        return retail.flag_lines(self.lines, self.products)

    @cached_property
    def staged(self) -> DataFrame:
        return retail.staged_lines(self.flagged)

    @cached_property
    def quarantined(self) -> DataFrame:
        return retail.quarantined_lines(self.flagged)

    @cached_property
    def conformed(self) -> DataFrame:
        if "conformed_lines" in self.star:
            return self.star["conformed_lines"]
        return retail.conform(self.staged)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.star["dim_product"] if "dim_product" in self.star else retail.product_dimension(self.conformed)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.star["dim_customer"] if "dim_customer" in self.star else retail.customer_dimension(self.conformed)

    @cached_property
    def dim_store(self) -> DataFrame:
        return self.star["dim_store"] if "dim_store" in self.star else retail.store_dimension(self.conformed)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.star["dim_date"] if "dim_date" in self.star else retail.date_dimension(self.conformed)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.star["fact_sales"] if "fact_sales" in self.star else retail.fact_sales(self.conformed)

    def fact_with(self, *extra: str) -> DataFrame:
        """The fact table plus version columns ``version_price`` and/or ``tier``.

        Over a published star these come from the dimensions, matched on the
        fact's version keys.
        """
        if "fact_sales" not in self.star:
            return retail.fact_sales(self.conformed, extra=extra)
        fact = self.star["fact_sales"]
        if "version_price" in extra:
            prices = self.dim_product.select("product_key", F.col("unit_price").alias("version_price"))
            fact = left_lookup(fact, prices, ["product_key"], spread_by=["order_id"])
        if "tier" in extra:
            fact = left_lookup(fact, self.dim_customer.select("customer_key", "tier"), ["customer_key"], spread_by=["order_id"])
        return fact.select(*retail.FACT_COLUMNS, *extra)
