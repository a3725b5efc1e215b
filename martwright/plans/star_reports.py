"""The warehouse's staged and dimensional tables as queryable reports, and
checks that tie them together.

Each function takes a session and the input root and returns a lazy DataFrame
built from the raw lines through the stages of ``Warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.calendar import calendar_columns
from martwright.operators.history import check_history, scd2, snapshot
from martwright.plans import retail
from martwright.plans.retail import WAREHOUSE_SQL
from martwright.plans.warehouse import Warehouse
from martwright.schema import AMOUNT, MONEY


def conformed_orders(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Staged lines with typed ids, quantity, price, date and line amount."""
    return (warehouse or Warehouse(spark, root)).conformed


CONFORMED_ORDERS_SQL = WAREHOUSE_SQL + "SELECT * FROM conformed"


def daily_min_price(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lowest price per product and day sold."""
    return retail.daily_min_price((warehouse or Warehouse(spark, root)).conformed)


DAILY_MIN_PRICE_SQL = WAREHOUSE_SQL + "SELECT * FROM daily_price"


def daily_spend(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Spend per customer and day bought."""
    return retail.daily_spend((warehouse or Warehouse(spark, root)).conformed)


DAILY_SPEND_SQL = WAREHOUSE_SQL + "SELECT * FROM daily_spend"


def running_spend(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lifetime spend per customer up to and including each day bought."""
    return retail.running_spend((warehouse or Warehouse(spark, root)).conformed)


RUNNING_SPEND_SQL = WAREHOUSE_SQL + "SELECT * FROM running_spend"


def loyalty_tier(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Tier held at the end of each day bought."""
    return retail.loyalty_tiers((warehouse or Warehouse(spark, root)).conformed)


LOYALTY_TIER_SQL = WAREHOUSE_SQL + "SELECT * FROM tiers"


def price_changes(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Days that start a new price version, with the previous observed price."""
    return retail.price_changes((warehouse or Warehouse(spark, root)).conformed)


PRICE_CHANGES_SQL = WAREHOUSE_SQL + "SELECT * FROM price_starts"


STORE_KEYS = ["product_id", "store_id"]


def store_daily_prices(conformed: DataFrame) -> DataFrame:
    """Lowest price per product, store and day sold."""
    return snapshot(conformed, STORE_KEYS, "order_date", [F.min("unit_price").cast(MONEY).alias("unit_price")])


def store_price_versions(daily: DataFrame) -> DataFrame:
    """Versions of each product and store's price from its daily snapshot."""
    versions = scd2(daily, STORE_KEYS, "order_date", ["unit_price"], "version")
    return versions.select(*STORE_KEYS, F.col("version").cast("int"), "unit_price", "valid_from", "valid_to", "is_current")


def store_price_history(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Type 2 price history per product and store: the history builder on a composite key."""
    return store_price_versions(store_daily_prices((warehouse or Warehouse(spark, root)).conformed))


STORE_PRICE_HISTORY_SQL = WAREHOUSE_SQL + """
, sp_daily AS (
  SELECT product_id, store_id, order_date, min(unit_price) AS unit_price FROM conformed
  WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3),
sp_lag AS (
  SELECT *, lag(unit_price) OVER w AS prev, row_number() OVER w AS day_no
  FROM sp_daily WINDOW w AS (PARTITION BY product_id, store_id ORDER BY order_date)),
sp_starts AS (SELECT product_id, store_id, order_date AS valid_from, unit_price FROM sp_lag
              WHERE day_no = 1 OR unit_price IS DISTINCT FROM prev)
SELECT product_id, store_id, CAST(row_number() OVER w AS INTEGER) AS version, unit_price, valid_from,
       CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to,
       CASE WHEN lead(valid_from) OVER w IS NULL THEN 1 ELSE 0 END AS is_current
FROM sp_starts WINDOW w AS (PARTITION BY product_id, store_id ORDER BY valid_from)
"""


def date_spine(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every day from the first to the last order date."""
    return retail.order_date_spine((warehouse or Warehouse(spark, root)).conformed)


DATE_SPINE_SQL = WAREHOUSE_SQL + "SELECT * FROM date_spine"


def dim_date(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The calendar dimension: every day from the first to the last order date, with its attributes."""
    return (warehouse or Warehouse(spark, root)).dim_date


DIM_DATE_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_date"


def dim_store(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The store dimension: one row per store id seen, with placeholder name, city and region."""
    return (warehouse or Warehouse(spark, root)).dim_store


DIM_STORE_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_store"


def dim_product(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The product dimension: type 2 history of each product's daily lowest price."""
    return (warehouse or Warehouse(spark, root)).dim_product


DIM_PRODUCT_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_product"


def dim_customer(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The customer dimension: type 2 history of each customer's loyalty tier."""
    return (warehouse or Warehouse(spark, root)).dim_customer


DIM_CUSTOMER_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_customer"


def as_of_product(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each staged line with the price version valid on its date (carry-forward strategy)."""
    w = (warehouse or Warehouse(spark, root))
    out = retail.as_of_product(w.conformed, w.dim_product)
    return out.select("order_id", "product_id", "order_date", "product_sk", "product_key", "version_price")


AS_OF_PRODUCT_SQL = WAREHOUSE_SQL + "SELECT order_id, product_id, order_date, product_sk, product_key, version_price FROM fact_full"


def as_of_customer(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each staged line with the tier version valid on its date (carry-forward strategy)."""
    w = (warehouse or Warehouse(spark, root))
    out = retail.as_of_customer(w.conformed, w.dim_customer, strategy="carry")
    return out.select("order_id", "customer_id", "order_date", "customer_sk", "customer_key", "tier")


AS_OF_CUSTOMER_SQL = WAREHOUSE_SQL + "SELECT order_id, customer_id, order_date, customer_sk, customer_key, tier FROM fact_full"


def dimension_lookup(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each staged line with its store's city and region and its date's calendar attributes."""
    w = (warehouse or Warehouse(spark, root))
    # All attributes follow from the line's own store and date, so nothing is joined.
    attributes = {n: c.alias(n) for n, c in (retail.store_place() | calendar_columns("order_date")).items()}
    columns = ["order_id", "store_id", "city", "region", "order_date", "year", "quarter", "month", "day_of_week", "is_weekend"]
    return w.conformed.select(*[attributes.get(c, c) for c in columns])


DIMENSION_LOOKUP_SQL = WAREHOUSE_SQL + """
SELECT c.order_id, c.store_id, s.city, s.region, c.order_date, d.year, d.quarter, d.month, d.day_of_week, d.is_weekend
FROM conformed c LEFT JOIN dim_store s ON c.store_id = s.store_id LEFT JOIN dim_date d ON c.order_date = d.date
"""


def fact_sales(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The sales fact: one row per staged line with measures, natural ids and the versions valid on its date."""
    return (warehouse or Warehouse(spark, root)).fact_sales


FACT_SALES_SQL = WAREHOUSE_SQL + "SELECT * FROM fact_sales"


def revenue_by_tier(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines and revenue per loyalty tier held on the day of purchase."""
    return retail.revenue_by_tier((warehouse or Warehouse(spark, root)).conformed)


REVENUE_BY_TIER_SQL = WAREHOUSE_SQL + """
SELECT tier, count(*) AS order_lines, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM fact_full WHERE tier IS NOT NULL GROUP BY tier
"""


def fact_reconciliation(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One row reconciling raw, staged, quarantined and fact lines in counts and money."""
    w = (warehouse or Warehouse(spark, root))
    raw = w.flagged.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(~F.col("dq_failed")).cast("bigint").alias("staged_lines"),
        F.count_if(F.col("dq_failed")).cast("bigint").alias("quarantined_lines"),
    )
    staged_amount = w.conformed.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).try_cast(AMOUNT).alias("staged_amount"))
    fact = w.fact_sales.agg(
        F.count(F.lit(1)).alias("fact_lines"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).try_cast(AMOUNT).alias("fact_amount"),
        F.count_if(F.col("product_key").isNull()).cast("bigint").alias("lines_without_product_version"),
        F.count_if(F.col("customer_key").isNull()).cast("bigint").alias("lines_without_customer_version"),
    )
    # Three single-row aggregates stacked and folded into one row.
    stacked = raw.unionByName(staged_amount, allowMissingColumns=True).unionByName(fact, allowMissingColumns=True)
    merged = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return merged.select(
        "raw_lines",
        "staged_lines",
        "quarantined_lines",
        "fact_lines",
        "staged_amount",
        "fact_amount",
        "lines_without_product_version",
        "lines_without_customer_version",
    )


FACT_RECONCILIATION_SQL = WAREHOUSE_SQL + """
SELECT (SELECT count(*) FROM flagged) AS raw_lines,
       (SELECT count(*) FROM staged) AS staged_lines,
       (SELECT count(*) FROM quarantined) AS quarantined_lines,
       (SELECT count(*) FROM fact_sales) AS fact_lines,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) FROM conformed) AS staged_amount,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) FROM fact_sales) AS fact_amount,
       (SELECT count(*) FROM fact_sales WHERE product_key IS NULL) AS lines_without_product_version,
       (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL) AS lines_without_customer_version
"""


def _integrity(name: str, dim: DataFrame, key: str, tracked: str, version: str, surrogate: str) -> DataFrame:
    per_key = check_history(dim, [key], [tracked], version, surrogate)
    counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_v"), F.count_if(F.col("is_current") == 1).alias("_c"))
    joined = counts.join(per_key, key)
    return joined.agg(
        F.lit(name).alias("dimension"),
        F.count(F.lit(1)).alias("natural_keys"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("versions"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("current_versions"),
        F.count_if(F.col("violation")).cast("bigint").alias("violations"),
    )


def scd2_integrity(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Natural keys, versions, current versions and keys breaking a type 2 invariant, per history dimension."""
    w = (warehouse or Warehouse(spark, root))
    return _integrity("dim_product", w.dim_product, "product_id", "unit_price", "product_sk", "product_key").unionByName(
        _integrity("dim_customer", w.dim_customer, "customer_id", "tier", "customer_sk", "customer_key")
    )


SCD2_INTEGRITY_SQL = WAREHOUSE_SQL + """
SELECT 'dim_product' AS dimension, count(DISTINCT product_id) AS natural_keys, count(*) AS versions,
       count(*) FILTER (WHERE is_current = 1) AS current_versions, CAST(0 AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'dim_customer', count(DISTINCT customer_id), count(*), count(*) FILTER (WHERE is_current = 1), 0 FROM dim_customer
"""


def unresolved_fact_rows(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fact lines with missing parts, per combination of what is missing."""
    fact = (warehouse or Warehouse(spark, root)).fact_sales
    flags = {
        "no_customer": F.col("customer_id").isNull(),
        "no_store": F.col("store_id").isNull(),
        "no_date": F.col("order_date").isNull(),
        "no_quantity": F.col("quantity").isNull(),
        "no_price": F.col("unit_price").isNull(),
    }
    any_missing = F.lit(False)
    for f in flags.values():
        any_missing = any_missing | f
    return (
        fact.where(any_missing)
        .select(*[c.alias(n) for n, c in flags.items()], "total_amount")
        .groupBy(*flags)
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).try_cast(AMOUNT).alias("amount_kept"),
        )
    )


UNRESOLVED_FACT_ROWS_SQL = WAREHOUSE_SQL + """
SELECT customer_id IS NULL AS no_customer, store_id IS NULL AS no_store, order_date IS NULL AS no_date,
       quantity IS NULL AS no_quantity, unit_price IS NULL AS no_price, count(*) AS line_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS amount_kept
FROM fact_sales
WHERE customer_id IS NULL OR store_id IS NULL OR order_date IS NULL OR quantity IS NULL OR unit_price IS NULL
GROUP BY 1, 2, 3, 4, 5
"""


def price_paid_vs_dimension(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per product: lines, lines paying exactly the version price, and the largest gap above it."""
    fact = (warehouse or Warehouse(spark, root)).fact_with("version_price")
    both = fact.where(F.col("unit_price").isNotNull() & F.col("version_price").isNotNull())
    return both.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("unit_price") == F.col("version_price")).cast("bigint").alias("lines_at_version_price"),
        F.max(F.col("unit_price") - F.col("version_price")).cast("decimal(13,2)").alias("max_gap"),
    )


PRICE_PAID_VS_DIMENSION_SQL = WAREHOUSE_SQL + """
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE unit_price = version_price) AS lines_at_version_price,
       CAST(max(unit_price - version_price) AS DECIMAL(13,2)) AS max_gap
FROM fact_full WHERE unit_price IS NOT NULL AND version_price IS NOT NULL GROUP BY product_id
"""
