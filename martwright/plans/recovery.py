"""Quarantined lines that can be taken into the warehouse after all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import left_lookup
from martwright.plans import retail
from martwright.plans.retail import warehouse_sql
from martwright.plans.warehouse import Warehouse
from martwright.schema import LINE_COLUMNS

# Decimal digits, perhaps with a point and a zero behind them, between spaces.
PRODUCT_NUMBER = r"^\s*([0-9]+)(\.0)?\s*$"
ORIGIN = ["source_file", "recovered_by"]


def recoverable_lines(quarantined: DataFrame, products: DataFrame, additions: DataFrame) -> DataFrame:
    """Quarantined lines whose only fault is a product id that can be read as a known number.

    Their ``product_id`` is replaced by that number. ``recovered_by`` says what it took:
    a ``repair`` of the text, a later load of the ``catalog``, or ``both``.
    """
    known = products.select(F.col("product_id").alias("_number"), F.lit(True).alias("_old")).unionByName(
        additions.select(F.col("product_id").alias("_number"), F.lit(False).alias("_old"))
    )
    known = known.groupBy("_number").agg(F.max("_old").alias("_old"))
    alone = quarantined.where(F.col("failed_rules") == "product_id_unknown")
    numbered = alone.withColumn("_number", F.regexp_extract("product_id", PRODUCT_NUMBER, 1).try_cast("bigint"))
    found = left_lookup(numbered, known, ["_number"], spread_by=["order_id"]).where("_old is not null")
    text = F.col("_number").cast("string")
    cause = F.when(F.col("_old"), "repair").when(F.col("product_id") == text, "catalog").otherwise("both")
    return found.withColumn("recovered_by", cause).withColumn("product_id", text).select(*LINE_COLUMNS, *ORIGIN)


def quarantine_recovery(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The fact rows that recoverable lines would add to a star built with them, and where they came from."""
    w = warehouse or Warehouse(spark, root)
    recovered = recoverable_lines(w.quarantined, w.products, w.catalog_additions)
    lines = w.staged.unionByName(recovered, allowMissingColumns=True)
    fact = retail.fact_sales(retail.conform(lines, keep=tuple(ORIGIN)), extra=tuple(ORIGIN))
    return fact.where(F.col("recovered_by").isNotNull()).select(*ORIGIN, *retail.FACT_COLUMNS)


# The channel carries a recovered line's origin through the fact table.
_WITH_RECOVERED = rf"""
SELECT order_id, customer_id, coalesce(CAST(number AS VARCHAR), product_id) AS product_id, product_name, category, store_id,
       CASE WHEN number IS NULL THEN channel ELSE CAST(to_json([channel, source_file,
         CASE WHEN number IN (SELECT product_id FROM products) THEN 'repair'
              WHEN product_id = CAST(number AS VARCHAR) THEN 'catalog' ELSE 'both' END]) AS VARCHAR) END AS channel,
       quantity, unit_price, order_date, source_file
FROM (
  SELECT *, CASE WHEN product_id NOT IN (SELECT CAST(product_id AS VARCHAR) FROM products)
                 THEN TRY_CAST(regexp_extract(product_id, '{PRODUCT_NUMBER}', 1) AS BIGINT) END AS number
  FROM order_lines)
WHERE number IS NULL AND product_id IN (SELECT CAST(product_id AS VARCHAR) FROM products)
   OR number IN (SELECT product_id FROM products UNION ALL SELECT product_id FROM catalog_additions)
"""
QUARANTINE_RECOVERY_SQL = (
    warehouse_sql(_WITH_RECOVERED).replace("FROM products),", "FROM (FROM products UNION ALL FROM catalog_additions)),", 1)
    + """
SELECT channel->>'$[1]' AS source_file, channel->>'$[2]' AS recovered_by, * REPLACE (channel->>'$[0]' AS channel)
FROM fact_sales WHERE channel LIKE '[%'
"""
)
