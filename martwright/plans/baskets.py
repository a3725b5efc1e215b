"""Products that are bought together.

A basket is what one customer bought on one day. Baskets with the same products are
counted once, with their number. A basket's pairs are made a block of products at a
time, and the blocks are dealt over all tasks, so a huge basket is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.retail import WAREHOUSE_SQL
from martwright.plans.warehouse import Warehouse

# Products of a basket that one task pairs with all that follow them.
BLOCK_PRODUCTS = 128


def pair_counts(items: DataFrame, basket: list[str], item: str, least: int = 1, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """``item_a, item_b, baskets, baskets_a, baskets_b`` for each pair of different items, the
    smaller first, that at least ``least`` baskets hold; and the baskets that hold each of them.

    ``items`` has a row for each item of each basket, in any order and number.
    Only items that enough baskets hold are paired.
    """
    held = items.select(*basket, item).distinct()
    common = held.groupBy(item).agg(F.count(F.lit(1)).alias("_held")).where(F.col("_held") >= least)
    own = F.sort_array(F.collect_list(item)).alias("_own")
    contents = held.join(common.select(item), item, "left_semi").groupBy(*basket).agg(own).where(F.size("_own") > 1)
    counted = contents.groupBy("_own").agg(F.count(F.lit(1)).alias("_times"))
    first = F.explode(F.sequence(F.lit(1), F.size("_own") - 1, F.lit(block))).alias("_first")
    dealt = counted.select("_own", "_times", first).repartition("_own", "_first")
    at = F.explode(F.sequence(F.col("_first"), F.least(F.col("_first") + block, F.size("_own")) - 1)).alias("_at")
    placed = dealt.select("_own", "_times", at)
    pairs = placed.select(
        F.element_at("_own", F.col("_at")).alias("item_a"), F.explode(F.slice("_own", F.col("_at") + 1, F.size("_own"))).alias("item_b"), "_times"
    )
    together = pairs.groupBy("item_a", "item_b").agg(F.sum("_times").alias("baskets")).where(F.col("baskets") >= least)
    for side in ("a", "b"):
        together = together.join(common.select(F.col(item).alias(f"item_{side}"), F.col("_held").alias(f"baskets_{side}")), f"item_{side}")
    return together.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")


def products_bought_together(spark: SparkSession, root: str, min_baskets: int = 2, warehouse: Warehouse | None = None) -> DataFrame:
    """Product pairs that at least ``min_baskets`` baskets hold, and how much more often than by chance (``lift``)."""
    bought = (warehouse or Warehouse(spark, root)).conformed.where(
        "customer_id is not null and order_date is not null and product_id is not null and total_amount > 0"
    )
    basket = ["customer_id", "order_date"]
    pairs = pair_counts(bought, basket, "product_id", min_baskets)
    total = bought.select(*basket).distinct().agg(F.count(F.lit(1)).alias("n"))
    lift = F.col("baskets") * total.scalar() / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = WAREHOUSE_SQL + """,
items AS (
  SELECT DISTINCT customer_id, order_date, product_id FROM fact_sales
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL AND total_amount > 0),
held AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, baskets, ha.n AS baskets_a, hb.n AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, order_date FROM items))
         / (CAST(ha.n AS DOUBLE) * hb.n) AS lift
FROM pairs JOIN held ha ON ha.product_id = product_a JOIN held hb ON hb.product_id = product_b
"""
