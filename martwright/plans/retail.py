"""The retail warehouse: quality rules, conformed lines, dimensions and the sales fact.

Everything here is a lazy ``DataFrame`` plan over the raw order lines and the
product catalog. The jobs in ``martwright.plans.jobs`` write these plans out.

Grain and semantics, in short:

* A raw line passes when it breaks none of five rules (four required ids and a
  known product id, compared as exact text with the catalog's decimal ids).
* Conforming turns every malformed value into NULL and never fails.
* ``dim_product`` versions a product's daily lowest price; ``dim_customer``
  versions a customer's loyalty tier at the end of each day they bought.
  A version starts on a key's first day and whenever the value changes
  NULL-safely from the previous observed day.
* ``fact_sales`` keeps one row per staged line and points at the versions valid
  on its order date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.keys import version_key
from martwright.functions.labels import cycle, template
from martwright.functions.parse import strict_date, strict_decimal, strict_integer
from martwright.operators.dimensions import calendar_dimension, date_spine, dimension
from martwright.operators.history import band, changes, running_total, scd2, snapshot, version_days
from martwright.operators.joins import as_of_join, left_lookup
from martwright.operators.quality import Rule, flag, not_null, references
from martwright.schema import AMOUNT, LINE_COLUMNS, MONEY

# Placeholder product names, chosen by product_id mod 3 (0, 1, 2).
PRODUCT_NAMES = ["Widget", "Gadget", "Doohickey"]
# Placeholder product categories, chosen by product_id mod 2 (0, 1).
PRODUCT_CATEGORIES = ["Electronics", "Accessories"]
# Store city and region, both chosen by store_id mod 5 (0 to 4).
STORE_CITIES = ["New York", "Los Angeles", "Chicago", "Houston", "Phoenix"]
STORE_REGIONS = ["East", "West", "Midwest", "South", "Southwest"]
# Customer city, chosen by customer_id mod 4 (0 to 3).
CUSTOMER_CITIES = ["New York", "Los Angeles", "Chicago", "Houston"]
# Loyalty tiers by lifetime spend: below 100, from 100 below 500, from 500 up.
TIER_BOUNDS = [100, 500]
TIER_LABELS = ["Bronze", "Silver", "Gold"]

# The five quality rules, in reporting order.
RULE_NAMES = ["order_id_null", "customer_id_null", "product_id_null", "store_id_null", "product_id_unknown"]
REQUIRED_COLUMNS = ["order_id", "customer_id", "product_id", "store_id"]
_UNKNOWN_FLAG = "_product_unknown"

PRODUCT_VERSION_COLUMNS = ["product_sk", "product_key"]
CUSTOMER_VERSION_COLUMNS = ["customer_sk", "customer_key"]


# ----------------------------------------------------------------- quality


def quality_rules() -> list[Rule]:
    """The five rules. ``product_id_unknown`` reads the flag added by ``flag_lines``."""
    return [not_null(c) for c in REQUIRED_COLUMNS] + [Rule("product_id_unknown", F.col(_UNKNOWN_FLAG))]


def quality_rules_on_flags() -> list[Rule]:
    """The five rules restated over flagged lines, whose ``failed_rules`` names them."""
    return [Rule(n, F.array_contains(F.split("failed_rules", ","), F.lit(n))) for n in RULE_NAMES]


def flag_lines(lines: DataFrame, products: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Every raw line, unchanged, plus ``dq_failed`` and ``failed_rules``.

    ``extra_rules`` are checked after the five standard rules, for example to
    quarantine lines whose quantity does not parse.
    """
    with_known = references(
        lines, "product_id", products, F.col("product_id").cast("string"), _UNKNOWN_FLAG, spread_by=REQUIRED_COLUMNS
    )
    return flag(with_known, quality_rules() + list(extra_rules)).drop(_UNKNOWN_FLAG)


def staged_lines(flagged: DataFrame) -> DataFrame:
    """Passing lines: the ten line columns, unchanged text, no lineage."""
    return flagged.where(~F.col("dq_failed")).select(*LINE_COLUMNS)


def quarantined_lines(flagged: DataFrame) -> DataFrame:
    """Failing lines with their source file and the names of the rules broken."""
    return flagged.where(F.col("dq_failed")).select(*LINE_COLUMNS, "source_file", "failed_rules")


def conform(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed lines: ids and quantity as integers, price as decimal(12,2), the
    date, and ``total_amount``. Malformed values become NULL; nothing fails.
    Columns named in ``keep`` (such as ``source_file``) are carried along."""
    quantity = strict_integer("quantity", "int")
    price = strict_decimal("unit_price", 12, 2)
    typed = staged.select(
        F.col("order_id"),
        strict_integer("customer_id", "bigint").alias("customer_id"),
        strict_integer("product_id", "bigint").alias("product_id"),
        F.col("product_name"),
        F.col("category"),
        strict_integer("store_id", "int").alias("store_id"),
        F.col("channel"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
        strict_date("order_date").alias("order_date"),
        *keep,
    )
    return with_amount(typed, "quantity", "unit_price")


def with_amount(df: DataFrame, quantity: str, price: str, alias: str = "total_amount") -> DataFrame:
    """Add the exact line amount ``quantity * price`` as decimal(18,2), NULL if either is NULL or it overflows."""
    return df.withColumn(alias, (F.col(quantity) * F.col(price)).try_cast(AMOUNT))


# ------------------------------------------------------------ price history


def daily_min_price(conformed: DataFrame) -> DataFrame:
    """Lowest non-NULL price per product and day sold (NULL if all are NULL)."""
    return snapshot(conformed, ["product_id"], "order_date", [F.min("unit_price").cast(MONEY).alias("unit_price")])


def price_changes(conformed: DataFrame) -> DataFrame:
    """Days on which a product's daily price starts a new version, with the previous observed price."""
    starts = changes(daily_min_price(conformed), ["product_id"], "order_date", ["unit_price"])
    return starts.select(
        "product_id", F.col("order_date").alias("valid_from"), "unit_price", F.col("prev_unit_price").alias("prev_price")
    )


def product_dimension(conformed: DataFrame) -> DataFrame:
    """Type 2 history of each product's daily lowest price."""
    return product_versions(daily_min_price(conformed))


def product_versions(daily: DataFrame) -> DataFrame:
    """``dim_product`` from a daily lowest-price snapshot (product_id, order_date, unit_price)."""
    versions = scd2(daily, ["product_id"], "order_date", ["unit_price"], "product_sk")
    return versions.select(
        version_key("product_id", "valid_from").alias("product_key"),
        F.col("product_sk").cast("int"),
        "product_id",
        cycle("product_id", PRODUCT_NAMES).alias("product_name"),
        cycle("product_id", PRODUCT_CATEGORIES).alias("category"),
        "unit_price",
        "valid_from",
        "valid_to",
        "is_current",
    )


# ------------------------------------------------------------ tier history


def daily_spend(conformed: DataFrame) -> DataFrame:
    """Each customer's spend per day bought; NULL amounts count as 0, exact decimals.

    A day whose sum exceeds the type has NULL, and so has lifetime spend from that day
    on; its tier is then the highest.
    """
    amount = F.coalesce(F.col("total_amount"), F.lit(0).cast(AMOUNT))
    return snapshot(conformed, ["customer_id"], "order_date", [F.sum(amount).try_cast(AMOUNT).alias("daily_spend")])


def running_spend(conformed: DataFrame) -> DataFrame:
    """Lifetime spend up to and including each day bought."""
    out = running_total(daily_spend(conformed), ["customer_id"], "order_date", "daily_spend", "cumulative_spend")
    return out.withColumn("cumulative_spend", F.col("cumulative_spend").try_cast(AMOUNT))


def loyalty_tiers(conformed: DataFrame) -> DataFrame:
    """The tier held at the end of each day bought."""
    return tiers_from_daily(daily_spend(conformed))


def tiers_from_daily(daily: DataFrame) -> DataFrame:
    """Tiers from a daily spend snapshot (customer_id, order_date, daily_spend)."""
    spend = running_total(daily, ["customer_id"], "order_date", "daily_spend", "cumulative_spend")
    spend = spend.withColumn("cumulative_spend", F.col("cumulative_spend").try_cast(AMOUNT))
    return spend.select(
        "customer_id", "order_date", "cumulative_spend", band("cumulative_spend", TIER_BOUNDS, TIER_LABELS).alias("tier")
    )


def customer_dimension(conformed: DataFrame) -> DataFrame:
    """Type 2 history of each customer's loyalty tier."""
    return customer_versions(daily_spend(conformed))


def customer_versions(daily: DataFrame) -> DataFrame:
    """``dim_customer`` from a daily spend snapshot (customer_id, order_date, daily_spend)."""
    versions = scd2(tiers_from_daily(daily), ["customer_id"], "order_date", ["tier"], "customer_sk")
    name = template("Customer ", F.col("customer_id"))
    return versions.select(
        version_key("customer_id", "valid_from").alias("customer_key"),
        F.col("customer_sk").cast("int"),
        "customer_id",
        name.alias("customer_name"),
        F.concat(name, F.lit("@example.com")).alias("email"),
        cycle("customer_id", CUSTOMER_CITIES).alias("city"),
        "tier",
        "valid_from",
        "valid_to",
        "is_current",
    )


# ------------------------------------------------------- plain dimensions


def store_dimension(conformed: DataFrame) -> DataFrame:
    """One row per store id seen, with placeholder name, city and region."""
    return dimension(conformed, "store_id", {"store_name": template("Store ", F.col("store_id"))} | store_place())


def store_place(store_id: str = "store_id") -> dict[str, Column]:
    """City and region of a store. Both follow from its id, so lines need no join to know theirs."""
    known = F.col(store_id).isNotNull()
    return {"city": F.when(known, cycle(store_id, STORE_CITIES)), "region": F.when(known, cycle(store_id, STORE_REGIONS))}


def order_date_spine(conformed: DataFrame) -> DataFrame:
    return date_spine(conformed, "order_date", "date")


def date_dimension(conformed: DataFrame) -> DataFrame:
    """The calendar of every day from the first to the last order date."""
    return calendar_dimension(conformed, "order_date", "date")


# ------------------------------------------------------------------ facts


def as_of_product(conformed: DataFrame, dim_product: DataFrame, strategy: str = "carry") -> DataFrame:
    """Each line with the product version valid on its order date."""
    versions = dim_product.select("product_id", "valid_from", "valid_to", "product_sk", "product_key", F.col("unit_price").alias("version_price"))
    columns = ["product_sk", "product_key", "version_price"]
    return as_of_join(conformed, versions, ["product_id"], "order_date", columns, strategy=strategy, spread_by=["order_id"])


def as_of_customer(conformed: DataFrame, dim_customer: DataFrame, strategy: str = "carry") -> DataFrame:
    """Each line with the customer tier version valid on its order date."""
    versions = dim_customer.select("customer_id", "valid_from", "valid_to", "customer_sk", "customer_key", "tier")
    columns = ["customer_sk", "customer_key", "tier"]
    return as_of_join(conformed, versions, ["customer_id"], "order_date", columns, strategy=strategy, spread_by=["order_id"])


FACT_COLUMNS = [
    "order_id",
    "product_id",
    "customer_id",
    "product_sk",
    "customer_sk",
    "product_key",
    "customer_key",
    "store_id",
    "order_date",
    "quantity",
    "unit_price",
    "total_amount",
    "channel",
]


def product_days(daily: DataFrame) -> DataFrame:
    """(product_id, order_date) -> product_sk, product_from (the version's first day) and version_price
    for every day of a lowest-price snapshot."""
    days = version_days(daily, ["product_id"], "order_date", ["unit_price"], "product_sk")
    return days.select(
        "product_id", "order_date", "product_sk", F.col("valid_from").alias("product_from"), F.col("unit_price").alias("version_price")
    )


def customer_days(daily: DataFrame) -> DataFrame:
    """(customer_id, order_date) -> customer_sk, customer_from (the version's first day) and tier
    for every day of a spend snapshot."""
    days = version_days(tiers_from_daily(daily), ["customer_id"], "order_date", ["tier"], "customer_sk")
    return days.select("customer_id", "order_date", "customer_sk", F.col("valid_from").alias("customer_from"), "tier")


def fact_sales(
    conformed: DataFrame, extra: tuple[str, ...] = (), daily_price: DataFrame | None = None, spend: DataFrame | None = None
) -> DataFrame:
    """One row per conformed line with the product and customer versions valid on
    its date. ``extra`` keeps more version columns (``version_price``, ``tier``).
    The daily snapshots of price and spend are taken from the lines if not given.

    The versions come from the same snapshots as the two history dimensions,
    mapped per (key, day): an equi-join that a size-aware planner can broadcast
    and that spreads a best-selling key over its days. Lines with a NULL key or
    date get NULL versions. Version keys are long texts that don't compress, so the
    joins carry each version's first day, and the keys are made from it afterwards.
    """
    with_product = left_lookup(conformed, product_days(daily_price or daily_min_price(conformed)), ["product_id", "order_date"], spread_by=["order_id"])
    with_both = left_lookup(with_product, customer_days(spend or daily_spend(conformed)), ["customer_id", "order_date"], spread_by=["order_id"])
    keyed = with_both.withColumns(
        {"product_key": version_key("product_id", "product_from"), "customer_key": version_key("customer_id", "customer_from")}
    )
    return keyed.select(*FACT_COLUMNS, *extra)


def fact_from_dimensions(
    conformed: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """The fact table from already-built history dimensions, by point-in-time join."""
    with_product = as_of_product(conformed, dim_product)
    with_both = as_of_customer(with_product, dim_customer, strategy="range")
    return with_both.select(*FACT_COLUMNS, *extra)


def revenue_by_tier(conformed: DataFrame) -> DataFrame:
    """Lines and revenue per tier held on the day of purchase.

    Equal to grouping the fact table by its customer version's tier, but
    computed from one per-customer-day aggregate: the lines and revenue of a
    customer's day ride along with that day's spend through the running total,
    so raw lines are scanned once and never joined.
    """
    per_day = snapshot(
        conformed,
        ["customer_id"],
        "order_date",
        [
            F.count(F.lit(1)).alias("lines"),
            F.sum("total_amount").alias("revenue"),
            F.sum(F.coalesce(F.col("total_amount"), F.lit(0).cast(AMOUNT))).try_cast(AMOUNT).alias("daily_spend"),
        ],
    )
    spend = running_total(per_day, ["customer_id"], "order_date", "daily_spend", "cumulative_spend")
    tiered = spend.withColumn("tier", band("cumulative_spend", TIER_BOUNDS, TIER_LABELS))
    return tiered.groupBy("tier").agg(F.sum("lines").cast("bigint").alias("order_lines"), F.sum("revenue").try_cast(AMOUNT).alias("revenue"))


def build_star(conformed: DataFrame) -> dict[str, DataFrame]:
    """The five star tables from one conformed input."""
    dim_product = product_dimension(conformed)
    dim_customer = customer_dimension(conformed)
    return {
        "dim_date": date_dimension(conformed),
        "dim_store": store_dimension(conformed),
        "dim_product": dim_product,
        "dim_customer": dim_customer,
        "fact_sales": fact_sales(conformed),
    }


# ----------------------------------------------------- reference SQL (DuckDB)
#
# The same warehouse stated in DuckDB SQL over views named order_lines,
# products and landing_files. It is written independently of the DataFrame
# plans above (an ASOF join instead of interval matching, SQL windows instead
# of DataFrame windows) and is used by the tests to check them. Each report's
# SQL appends one SELECT to these common table expressions.

WAREHOUSE_SQL = r"""
WITH
catalog AS (SELECT DISTINCT CAST(product_id AS VARCHAR) AS pid FROM products),
rule_checks AS (
  SELECT l.*,
         l.order_id IS NULL AS r_order, l.customer_id IS NULL AS r_customer,
         l.product_id IS NULL AS r_product, l.store_id IS NULL AS r_store,
         (l.product_id IS NOT NULL AND c.pid IS NULL) AS r_unknown
  FROM order_lines l LEFT JOIN catalog c ON l.product_id = c.pid),
flagged AS (
  SELECT order_id, customer_id, product_id, product_name, category, store_id, channel, quantity,
         unit_price, order_date, source_file,
         (r_order OR r_customer OR r_product OR r_store OR r_unknown) AS dq_failed,
         concat_ws(',', CASE WHEN r_order THEN 'order_id_null' END,
                        CASE WHEN r_customer THEN 'customer_id_null' END,
                        CASE WHEN r_product THEN 'product_id_null' END,
                        CASE WHEN r_store THEN 'store_id_null' END,
                        CASE WHEN r_unknown THEN 'product_id_unknown' END) AS failed_rules
  FROM rule_checks),
staged AS (
  SELECT order_id, customer_id, product_id, product_name, category, store_id, channel, quantity,
         unit_price, order_date
  FROM flagged WHERE NOT dq_failed),
quarantined AS (
  SELECT order_id, customer_id, product_id, product_name, category, store_id, channel, quantity,
         unit_price, order_date, source_file, failed_rules
  FROM flagged WHERE dq_failed),
typed AS (
  SELECT order_id,
         TRY_CAST(regexp_extract(customer_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS customer_id,
         TRY_CAST(regexp_extract(product_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS product_id,
         product_name, category,
         TRY_CAST(regexp_extract(store_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS store_id,
         channel,
         TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS quantity,
         TRY_CAST(regexp_extract(unit_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1)
                  AS DECIMAL(12,2)) AS unit_price,
         CAST(try_strptime(regexp_extract(order_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$', 1), '%Y-%m-%d')
              AS DATE) AS order_date
  FROM staged),
conformed AS (
  SELECT *, TRY_CAST(quantity * unit_price AS DECIMAL(18,2)) AS total_amount FROM typed),
daily_price AS (
  SELECT product_id, order_date, min(unit_price) AS unit_price
  FROM conformed WHERE product_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY product_id, order_date),
price_lag AS (
  SELECT *, lag(unit_price) OVER w AS prev_price, row_number() OVER w AS day_no
  FROM daily_price WINDOW w AS (PARTITION BY product_id ORDER BY order_date)),
price_starts AS (
  SELECT product_id, order_date AS valid_from, unit_price, CASE WHEN day_no > 1 THEN prev_price END AS prev_price
  FROM price_lag WHERE day_no = 1 OR unit_price IS DISTINCT FROM prev_price),
dim_product AS (
  SELECT md5(CAST(product_id AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d')) AS product_key,
         CAST(row_number() OVER w AS INTEGER) AS product_sk,
         product_id,
         CASE ((product_id % 3) + 3) % 3 WHEN 0 THEN 'Widget' WHEN 1 THEN 'Gadget' ELSE 'Doohickey' END AS product_name,
         CASE ((product_id % 2) + 2) % 2 WHEN 0 THEN 'Electronics' ELSE 'Accessories' END AS category,
         unit_price, valid_from,
         CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to,
         CASE WHEN lead(valid_from) OVER w IS NULL THEN 1 ELSE 0 END AS is_current
  FROM price_starts WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)),
daily_spend AS (
  SELECT customer_id, order_date, CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(18,2)) AS daily_spend
  FROM conformed WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_id, order_date),
running_spend AS (
  SELECT *, CAST(sum(daily_spend) OVER (PARTITION BY customer_id ORDER BY order_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
            AS cumulative_spend
  FROM daily_spend),
tiers AS (
  SELECT customer_id, order_date, cumulative_spend,
         CASE WHEN cumulative_spend < 100 THEN 'Bronze' WHEN cumulative_spend < 500 THEN 'Silver' ELSE 'Gold' END AS tier
  FROM running_spend),
tier_lag AS (
  SELECT *, lag(tier) OVER w AS prev_tier, row_number() OVER w AS day_no
  FROM tiers WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
tier_starts AS (
  SELECT customer_id, order_date AS valid_from, tier FROM tier_lag WHERE day_no = 1 OR tier <> prev_tier),
dim_customer AS (
  SELECT md5(CAST(customer_id AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d')) AS customer_key,
         CAST(row_number() OVER w AS INTEGER) AS customer_sk,
         customer_id,
         'Customer ' || CAST(customer_id AS VARCHAR) AS customer_name,
         'Customer ' || CAST(customer_id AS VARCHAR) || '@example.com' AS email,
         CASE ((customer_id % 4) + 4) % 4 WHEN 0 THEN 'New York' WHEN 1 THEN 'Los Angeles'
              WHEN 2 THEN 'Chicago' ELSE 'Houston' END AS city,
         tier, valid_from,
         CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to,
         CASE WHEN lead(valid_from) OVER w IS NULL THEN 1 ELSE 0 END AS is_current
  FROM tier_starts WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)),
dim_store AS (
  SELECT store_id, 'Store ' || CAST(store_id AS VARCHAR) AS store_name,
         ['New York', 'Los Angeles', 'Chicago', 'Houston', 'Phoenix'][((store_id % 5) + 5) % 5 + 1] AS city,
         ['East', 'West', 'Midwest', 'South', 'Southwest'][((store_id % 5) + 5) % 5 + 1] AS region
  FROM (SELECT DISTINCT store_id FROM conformed WHERE store_id IS NOT NULL)),
date_spine AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM conformed) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL),
dim_date AS (
  SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
         strftime(date, '%a') AS day_of_week,
         CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM date_spine),
fact_full AS (
  SELECT c.order_id, c.product_id, c.customer_id, p.product_sk, cu.customer_sk, p.product_key, cu.customer_key,
         c.store_id, c.order_date, c.quantity, c.unit_price, c.total_amount, c.channel,
         p.unit_price AS version_price, cu.tier
  FROM conformed c
  ASOF LEFT JOIN dim_product p ON c.product_id = p.product_id AND c.order_date >= p.valid_from
  ASOF LEFT JOIN dim_customer cu ON c.customer_id = cu.customer_id AND c.order_date >= cu.valid_from),
fact_sales AS (
  SELECT order_id, product_id, customer_id, product_sk, customer_sk, product_key, customer_key, store_id,
         order_date, quantity, unit_price, total_amount, channel
  FROM fact_full)
"""


def warehouse_sql(lines: str) -> str:
    """``WAREHOUSE_SQL`` over the order lines that the query ``lines`` returns."""
    return f"WITH given_lines AS ({lines})," + WAREHOUSE_SQL.replace("order_lines", "given_lines").strip().removeprefix("WITH") + "\n"
