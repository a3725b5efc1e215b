"""Business reports on the star schema: snapshots at a date, tier movements,
revenue cuts, rankings and approximate aggregates.

Joins to the small dimensions are skipped where the attribute is a function of
a column the fact already has (a date's year or weekday, a store's region). Rankings rank pre-aggregated rows,
never raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.calendar import day_name, is_weekend, month_start
from martwright.operators.history import band, running_total
from martwright.operators.joins import left_lookup
from martwright.plans import retail
from martwright.plans.retail import WAREHOUSE_SQL
from martwright.plans.warehouse import Warehouse
from martwright.schema import AMOUNT

DEFAULT_SNAPSHOT_DATE = "2025-06-30"


def _revenue(c: str = "total_amount") -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).try_cast(AMOUNT)


def valid_on(versions: DataFrame, day: str | dt.date) -> DataFrame:
    """Versions whose ``[valid_from, valid_to]`` holds ``day`` (NULL ``valid_to`` is open)."""
    d = F.lit(day).cast("date")
    return versions.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d)))


def price_snapshot_at_date(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_SNAPSHOT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Each product's price version valid on ``day``."""
    dim = (warehouse or Warehouse(spark, root)).dim_product
    return valid_on(dim, day).select("product_id", "product_sk", "unit_price", "valid_from")


PRICE_SNAPSHOT_AT_DATE_SQL = WAREHOUSE_SQL + f"""
SELECT product_id, product_sk, unit_price, valid_from FROM dim_product
WHERE valid_from <= DATE '{DEFAULT_SNAPSHOT_DATE}' AND (valid_to IS NULL OR valid_to >= DATE '{DEFAULT_SNAPSHOT_DATE}')
"""


def tier_snapshot_at_date(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_SNAPSHOT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Customers per tier held on ``day``."""
    dim = (warehouse or Warehouse(spark, root)).dim_customer
    return valid_on(dim, day).groupBy("tier").agg(F.count(F.lit(1)).alias("customers"))


TIER_SNAPSHOT_AT_DATE_SQL = WAREHOUSE_SQL + f"""
SELECT tier, count(*) AS customers FROM dim_customer
WHERE valid_from <= DATE '{DEFAULT_SNAPSHOT_DATE}' AND (valid_to IS NULL OR valid_to >= DATE '{DEFAULT_SNAPSHOT_DATE}')
GROUP BY tier
"""


def tier_transitions(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly counts of customers entering the programme or changing tier."""
    dim = (warehouse or Warehouse(spark, root)).dim_customer
    w = Window.partitionBy("customer_id").orderBy("customer_sk")
    moves = dim.select(
        month_start("valid_from").alias("month"),
        F.lag("tier").over(w).alias("from_tier"),
        F.col("tier").alias("to_tier"),
    )
    return moves.groupBy("month", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("transitions"))


TIER_TRANSITIONS_SQL = WAREHOUSE_SQL + """
SELECT month, from_tier, to_tier, count(*) AS transitions FROM (
  SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month,
         lag(tier) OVER (PARTITION BY customer_id ORDER BY customer_sk) AS from_tier, tier AS to_tier
  FROM dim_customer) GROUP BY 1, 2, 3
"""


def days_to_tier(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """First purchase and the first days a customer reached Silver-or-better and Gold."""
    tiers = retail.loyalty_tiers((warehouse or Warehouse(spark, root)).conformed)
    out = tiers.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.min(F.when(F.col("tier").isin("Silver", "Gold"), F.col("order_date"))).alias("silver_date"),
        F.min(F.when(F.col("tier") == "Gold", F.col("order_date"))).alias("gold_date"),
    )
    return out.select(
        "customer_id",
        "first_order_date",
        "silver_date",
        "gold_date",
        F.datediff("silver_date", "first_order_date").cast("int").alias("days_to_silver"),
        F.datediff("gold_date", "first_order_date").cast("int").alias("days_to_gold"),
    )


DAYS_TO_TIER_SQL = WAREHOUSE_SQL + """
SELECT customer_id, first_order_date, silver_date, gold_date,
       CAST(silver_date - first_order_date AS INTEGER) AS days_to_silver,
       CAST(gold_date - first_order_date AS INTEGER) AS days_to_gold
FROM (SELECT customer_id, min(order_date) AS first_order_date,
             min(order_date) FILTER (WHERE tier IN ('Silver', 'Gold')) AS silver_date,
             min(order_date) FILTER (WHERE tier = 'Gold') AS gold_date
      FROM tiers GROUP BY customer_id)
"""


def revenue_by_region_month(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines, revenue and distinct buying customers per store region and month."""
    w = (warehouse or Warehouse(spark, root))
    fact = w.fact_sales.where(F.col("order_date").isNotNull()).select("store_id", "order_date", "customer_id", "total_amount")
    dated = fact.select(
        retail.store_place()["region"].alias("region"),
        F.year("order_date").cast("int").alias("year"),
        F.month("order_date").cast("int").alias("month"),
        "customer_id",
        "total_amount",
    )
    return dated.groupBy("region", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue"), F.count_distinct("customer_id").alias("customers")
    )


REVENUE_BY_REGION_MONTH_SQL = WAREHOUSE_SQL + """
SELECT s.region, CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
       count(*) AS lines, CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT f.customer_id) AS customers
FROM fact_sales f LEFT JOIN dim_store s ON f.store_id = s.store_id
WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3
"""


def revenue_by_channel_weekday(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines and revenue per line channel and weekday."""
    fact = (warehouse or Warehouse(spark, root)).fact_sales.where(F.col("order_date").isNotNull())
    return (
        fact.select("channel", day_name("order_date").alias("day_of_week"), is_weekend("order_date").alias("is_weekend"), "total_amount")
        .groupBy("channel", "day_of_week")
        .agg(F.max("is_weekend").alias("is_weekend"), F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue"))
    )


REVENUE_BY_CHANNEL_WEEKDAY_SQL = WAREHOUSE_SQL + """
SELECT channel, strftime(order_date, '%a') AS day_of_week,
       max(CASE WHEN dayofweek(order_date) IN (0, 6) THEN 1 ELSE 0 END) AS is_weekend,
       count(*) AS lines, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def revenue_by_product_version(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines, units and revenue per product price version."""
    fact = (warehouse or Warehouse(spark, root)).fact_sales.where(F.col("product_key").isNotNull())
    return fact.groupBy("product_id", "product_sk").agg(
        F.max("product_key").alias("product_key"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        _revenue().alias("revenue"),
    )


REVENUE_BY_PRODUCT_VERSION_SQL = WAREHOUSE_SQL + """
SELECT product_id, product_sk, max(product_key) AS product_key, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1, 2
"""


def lifetime_values(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer: first and last purchase, lines, lifetime spend and current tier."""
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).try_cast(AMOUNT).alias("lifetime_spend"),
        )
    )
    current = dim_customer.where(F.col("is_current") == 1).select("customer_id", F.col("tier").alias("current_tier"))
    return left_lookup(per_customer, current, ["customer_id"])


def customer_lifetime_value(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per customer: first and last purchase, lines, lifetime spend and current loyalty tier."""
    w = (warehouse or Warehouse(spark, root))
    return lifetime_values(w.fact_sales, w.dim_customer)


CUSTOMER_LIFETIME_VALUE_SQL = WAREHOUSE_SQL + """
SELECT f.customer_id, min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date, count(*) AS lines,
       CAST(sum(coalesce(f.total_amount, 0)) AS DECIMAL(18,2)) AS lifetime_spend,
       (SELECT tier FROM dim_customer d WHERE d.customer_id = f.customer_id AND d.is_current = 1) AS current_tier
FROM fact_sales f WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id
"""


def product_version_counts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Versions per product, first sale day, current price and since when."""
    dim = (warehouse or Warehouse(spark, root)).dim_product
    current = F.col("is_current") == 1
    return dim.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max(F.when(current, F.col("unit_price"))).alias("current_price"),
        F.max(F.when(current, F.col("valid_from"))).alias("current_since"),
    )


PRODUCT_VERSION_COUNTS_SQL = WAREHOUSE_SQL + """
SELECT product_id, count(*) AS versions, min(valid_from) AS first_valid_from,
       max(unit_price) FILTER (WHERE is_current = 1) AS current_price,
       max(valid_from) FILTER (WHERE is_current = 1) AS current_since
FROM dim_product GROUP BY product_id
"""

def top_products_by_quarter(
    spark: SparkSession,
    root: str,
    k: int = 10,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """The ``k`` best-selling products by revenue per calendar quarter (ties: smaller id first).

    Revenue is aggregated per quarter and product first. The ranking filter
    ``rank <= k`` lets Spark plan a partial top-k in every task before the
    shuffle by quarter (``WindowGroupLimit``), so a quarter's final ranking
    sees at most ``k`` rows per task, never all of its products.
    """
    fact = (warehouse or Warehouse(spark, root)).fact_sales.where(F.col("order_date").isNotNull())
    sales = (
        fact.select(F.year("order_date").cast("int").alias("year"), F.quarter("order_date").cast("int").alias("quarter"), "product_id", "total_amount")
        .groupBy("year", "quarter", "product_id")
        .agg(_revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    order = Window.partitionBy("year", "quarter").orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last())
    ranked = sales.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("year", "quarter", F.col("rank").cast("int"), "product_id", "revenue", "lines")


TOP_PRODUCTS_BY_QUARTER_SQL = WAREHOUSE_SQL + """
SELECT year, quarter, rank, product_id, revenue, lines FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY revenue DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter, product_id,
               CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS lines
        FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10
"""


def _buying_months(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", month_start("order_date").alias("month")
    )


def monthly_active_customers(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Distinct buying customers per month, and how many bought for the first time."""
    months = _buying_months((warehouse or Warehouse(spark, root)).fact_sales).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return months.withColumn("first_month", first).groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("month") == F.col("first_month")).cast("bigint").alias("new_customers"),
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = WAREHOUSE_SQL + """
, months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales
             WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS month FROM months GROUP BY 1)
SELECT m.month, count(*) AS active_customers,
       CAST((SELECT count(*) FROM firsts f WHERE f.month = m.month) AS BIGINT) AS new_customers
FROM months m GROUP BY m.month
"""


def store_revenue_ranking(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stores ranked within region by yearly revenue; ties share a rank."""
    w = (warehouse or Warehouse(spark, root))
    fact = w.fact_sales.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
    yearly = fact.groupBy(F.year("order_date").cast("int").alias("year"), "store_id").agg(_revenue().alias("revenue"))
    with_region = yearly.withColumn("region", retail.store_place()["region"])
    rank = F.rank().over(Window.partitionBy("year", "region").orderBy(F.col("revenue").desc()))
    return with_region.select("year", "store_id", "region", "revenue", rank.cast("int").alias("rank"))


STORE_REVENUE_RANKING_SQL = WAREHOUSE_SQL + """
SELECT year, store_id, region, revenue,
       CAST(rank() OVER (PARTITION BY year, region ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT CAST(year(f.order_date) AS INTEGER) AS year, f.store_id, s.region,
             CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(18,2)) AS revenue
      FROM fact_sales f LEFT JOIN dim_store s ON f.store_id = s.store_id
      WHERE f.store_id IS NOT NULL AND f.order_date IS NOT NULL GROUP BY 1, 2, 3)
"""

# Relative standard deviation of the distinct-count sketch; 5% error is five standard deviations.
DISTINCT_RSD = 0.01


def approx_monthly_customers(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Exact lines and HyperLogLog++ estimated distinct customers per month.

    Sketches merge map-side, so each task ships a few kilobytes per month
    whatever the data size, and the estimate does not depend on row order.
    """
    fact = (warehouse or Warehouse(spark, root)).fact_sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return fact.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).cast("double").alias("estimated_customers"),
    )


# Sketch accuracy of the percentile estimate: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_spend_percentiles(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lifetime spend per current tier."""
    w = (warehouse or Warehouse(spark, root))
    clv = lifetime_values(w.fact_sales, w.dim_customer).where(F.col("current_tier").isNotNull())
    q = F.percentile_approx("lifetime_spend", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = clv.groupBy(F.col("current_tier").alias("tier")).agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
    return out.select("tier", "customers", *[F.col("_q")[i].cast(AMOUNT).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def late_revenue_restatement(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per business day: revenue known by the end of the next day versus final revenue."""
    w = (warehouse or Warehouse(spark, root))
    passing = w.flagged.where(~F.col("dq_failed"))
    lines = retail.conform(passing, keep=("source_file",)).where(F.col("order_date").isNotNull())
    files = w.landing_files.select(F.col("file_path").alias("source_file"), "landed_at")
    landed = left_lookup(lines.select("source_file", "order_date", "total_amount"), files, ["source_file"])
    deadline = F.timestamp_seconds(F.unix_date(F.date_add("order_date", 2)).cast("bigint") * 86400)
    early = F.coalesce(F.col("landed_at") < deadline, F.lit(False))
    out = landed.groupBy("order_date").agg(
        F.count_if(early).cast("bigint").alias("early_lines"),
        F.coalesce(F.sum(F.when(early, F.col("total_amount"))), F.lit(0)).try_cast(AMOUNT).alias("early_revenue"),
        F.count(F.lit(1)).alias("final_lines"),
        _revenue().alias("final_revenue"),
    )
    return out.withColumn("restated_revenue", (F.col("final_revenue") - F.col("early_revenue")).try_cast(AMOUNT))


LATE_REVENUE_RESTATEMENT_SQL = WAREHOUSE_SQL.replace(
    "staged AS (\n  SELECT order_id,", "staged AS (\n  SELECT source_file, order_id,"
).replace("typed AS (\n  SELECT order_id,", "typed AS (\n  SELECT source_file, order_id,") + """
, counted AS (
  SELECT c.order_date, c.total_amount,
         coalesce(f.landed_at < CAST(c.order_date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC', false) AS early
  FROM conformed c LEFT JOIN landing_files f ON c.source_file = f.file_path
  WHERE c.order_date IS NOT NULL)
SELECT order_date, count(*) FILTER (WHERE early) AS early_lines,
       CAST(coalesce(sum(total_amount) FILTER (WHERE early), 0) AS DECIMAL(18,2)) AS early_revenue,
       count(*) AS final_lines, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS final_revenue,
       CAST(coalesce(sum(total_amount), 0) - coalesce(sum(total_amount) FILTER (WHERE early), 0) AS DECIMAL(18,2))
         AS restated_revenue
FROM counted GROUP BY order_date
"""


def repeat_line_impact(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per tier on the day of purchase: fact lines, lines that repeat an identical
    earlier line, and the amount those repeats add."""
    fact = (warehouse or Warehouse(spark, root)).fact_with("tier")
    copies = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeats = F.col("_n") - F.lit(1)
    return copies.groupBy("tier").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum(repeats).cast("bigint").alias("repeat_lines"),
        F.coalesce(F.sum(F.when(F.col("total_amount").isNotNull(), F.col("total_amount") * repeats)), F.lit(0)).try_cast(AMOUNT).alias("repeat_amount"),
    )


REPEAT_LINE_IMPACT_SQL = WAREHOUSE_SQL + """
SELECT tier, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n - 1) AS BIGINT) AS repeat_lines,
       CAST(coalesce(sum(total_amount * (n - 1)), 0) AS DECIMAL(18,2)) AS repeat_amount
FROM (SELECT *, count(*) AS n FROM fact_full GROUP BY ALL) GROUP BY tier
"""


def tier_revenue_by_month(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per month and tier held on the day of purchase: lines, revenue and buying customers.

    Like ``revenue_by_tier``, computed from one per-customer-day aggregate whose
    lines and revenue ride along the running spend.
    """
    conformed = (warehouse or Warehouse(spark, root)).conformed
    per_day = conformed.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0).cast(AMOUNT))).try_cast(AMOUNT).alias("daily_spend"),
    )
    spend = running_total(per_day, ["customer_id"], "order_date", "daily_spend", "cumulative_spend")
    tier = band(F.col("cumulative_spend").try_cast(AMOUNT), retail.TIER_BOUNDS, retail.TIER_LABELS)
    # One row for each customer, month and tier, made where the customer's days already are.
    per_customer = spend.groupBy("customer_id", month_start("order_date").alias("month"), tier.alias("tier")).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    return per_customer.groupBy("month", "tier").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).try_cast(AMOUNT).alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    )


TIER_REVENUE_BY_MONTH_SQL = WAREHOUSE_SQL + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, tier, count(*) AS lines,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue, count(DISTINCT customer_id) AS customers
FROM fact_full WHERE tier IS NOT NULL GROUP BY 1, 2
"""


def price_version_lengths(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """How long each product's prices last: versions, closed versions, and the
    shortest, longest and mean length in days of its closed versions."""
    dim = (warehouse or Warehouse(spark, root)).dim_product
    days = F.datediff("valid_to", "valid_from") + F.lit(1)
    return dim.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count("valid_to").alias("closed_versions"),
        F.min(days).cast("int").alias("min_days"),
        F.max(days).cast("int").alias("max_days"),
        F.avg(days).cast("double").alias("mean_days"),
    )


PRICE_VERSION_LENGTHS_SQL = WAREHOUSE_SQL + """
SELECT product_id, count(*) AS versions, count(valid_to) AS closed_versions,
       CAST(min(valid_to - valid_from + 1) AS INTEGER) AS min_days,
       CAST(max(valid_to - valid_from + 1) AS INTEGER) AS max_days,
       CAST(avg(valid_to - valid_from + 1) AS DOUBLE) AS mean_days
FROM dim_product GROUP BY product_id
"""
