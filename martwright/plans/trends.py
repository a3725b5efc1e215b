"""Daily sales over time: days that break with what came before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.plans.retail import WAREHOUSE_SQL
from martwright.plans.warehouse import Warehouse
from martwright.schema import AMOUNT


def fill_days(daily: DataFrame, keys: list[str], date: str, values: dict[str, Column], last: Column) -> DataFrame:
    """``daily`` with a row for every day from each key's first one to ``last``; ``values`` fill the days that were added."""
    spans = daily.groupBy(*keys).agg(F.min(date).alias("_first"))
    days = spans.select(*keys, F.explode(F.sequence("_first", last)).alias(date))
    return days.join(daily, [*keys, date], "left").select(*keys, date, *[F.coalesce(c, v).alias(c) for c, v in values.items()])


def _squares_apart(value: str, window: WindowSpec, days: int, kind: str) -> tuple[Column, Column, Column]:
    """The past total, and the squares of how far a day is from the mean and of the spread.
    Both are in hundredths and ``days`` times as large as the plain figures, so that all stay
    whole. NULL where ``kind`` can't hold a number on the way."""

    def product(a: Column, b: Column) -> Column:
        return F.try_multiply(a, b).try_cast(kind)

    own, n = (F.col(value) * 100).cast(kind), F.lit(days).cast(kind)
    total, square = F.try_sum(own).over(window).try_cast(kind), product(own, own)
    squares = F.when(F.count(square).over(window) == days, F.try_sum(square).over(window).try_cast(kind))
    away = F.try_subtract(product(n, own), total).try_cast(kind)
    return total, product(away, away), F.try_subtract(product(n, squares), product(total, total)).try_cast(kind)


def breaks(daily: DataFrame, keys: list[str], date: str, value: str, days: int = 28, times: int = 3) -> DataFrame:
    """Days whose ``value`` differs from the mean of the ``days`` rows before by more than ``times`` their spread.

    ``value`` is a decimal with two places, and ``daily`` has a row for every day. The
    comparison is made in whole numbers, so it is exact; only where those exceed 38
    digits is it made in floating point. ``expected`` and ``spread`` are the mean and
    the population standard deviation.
    """
    w = Window.partitionBy(*keys).orderBy(date).rowsBetween(-days, -1)
    total, away, spread = _squares_apart(value, w, days, "decimal(38,0)")
    rough_total, rough_away, rough_spread = _squares_apart(value, w, days, "double")
    limit = F.lit(times * times)
    compared = daily.select(
        *keys,
        date,
        value,
        F.count(F.lit(1)).over(w).alias("_days"),
        F.coalesce(away > F.try_multiply(spread, limit.cast("decimal(4,0)")), rough_away > rough_spread * limit).alias("_breaks"),
        (F.coalesce(total.cast("double"), rough_total) / (100 * days)).alias("expected"),
        (F.sqrt(F.greatest(F.coalesce(spread.cast("double"), rough_spread), F.lit(0.0))) / (100 * days)).alias("spread"),
    )
    return compared.where((F.col("_days") == days) & F.col("_breaks")).drop("_days", "_breaks")


def store_sales_alerts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Days on which a store's revenue breaks from its previous four weeks, days without sales included."""
    lines = (warehouse or Warehouse(spark, root)).conformed.where("store_id is not null and order_date is not null")
    revenue = F.coalesce(F.sum("total_amount"), F.lit(0)).try_cast(AMOUNT).alias("revenue")
    daily = lines.groupBy("store_id", "order_date").agg(revenue)
    last = daily.agg(F.max("order_date")).scalar()
    filled = fill_days(daily, ["store_id"], "order_date", {"revenue": F.lit(0).cast(AMOUNT)}, last)
    return breaks(filled, ["store_id"], "order_date", "revenue")


STORE_SALES_ALERTS_SQL = WAREHOUSE_SQL + """,
daily AS (
  SELECT store_id, order_date, sum(coalesce(total_amount, 0)) AS revenue FROM fact_sales
  WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
spans AS (SELECT store_id, min(order_date) AS lo, (SELECT max(order_date) FROM daily) AS hi FROM daily GROUP BY store_id),
days AS (
  SELECT store_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS order_date
  FROM spans),
filled AS (
  SELECT store_id, order_date, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(revenue, 0) * 100 AS HUGEINT) AS cents
  FROM days LEFT JOIN daily USING (store_id, order_date)),
past AS (
  SELECT *, count(*) OVER w AS n, CAST(sum(cents) OVER w AS HUGEINT) AS total, CAST(sum(cents * cents) OVER w AS HUGEINT) AS squares
  FROM filled WINDOW w AS (PARTITION BY store_id ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT store_id, order_date, revenue, CAST(total AS DOUBLE) / 2800 AS expected,
       sqrt(CAST(28 * squares - total * total AS DOUBLE)) / 2800 AS spread
FROM past WHERE n = 28 AND (28 * cents - total) * (28 * cents - total) > 9 * (28 * squares - total * total)
"""


def demand_forecast(spark: SparkSession, root: str, days: int = 28, warehouse: Warehouse | None = None) -> DataFrame:
    """Each product's daily units for the next ``days``, and the same for the last ``days`` as a
    backtest that knows nothing of them.

    A product's forecast is its level times the day's season. The season is shared by
    all products: how the weekday and the month compare with an average day. The level
    makes a product's forecasts of all known days add up to what it sold.
    """
    sold = (warehouse or Warehouse(spark, root)).conformed.where("product_id is not null and order_date is not null and quantity is not null")
    daily = sold.groupBy("product_id", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"))
    first, last = daily.agg(F.min("day")).scalar(), daily.agg(F.max("day")).scalar()
    before = F.date_sub(last, days)
    seasons = _seasons(daily, first, F.date_add(last, days), {"backtest": before, "future": last})
    products = daily.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("day") <= before, F.col("units"))), F.lit(0)).alias("_backtest_units"), F.sum("units").alias("_future_units")
    )
    asked = products.withColumn("day", F.explode(F.sequence(F.date_add(before, 1), F.date_add(last, days))))
    known = F.col("day") <= last
    level_and_season = {p: F.col(f"_{p}_units") * F.col(f"_{p}_season") for p in ("backtest", "future")}
    forecast = F.when(known, level_and_season["backtest"]).otherwise(level_and_season["future"])
    return (
        asked.join(seasons, "day")
        .join(daily, ["product_id", "day"], "left")
        .select(
            "product_id",
            "day",
            F.when(known, "backtest").otherwise("future").alias("period"),
            F.greatest(F.coalesce(forecast, F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
            F.when(known, F.coalesce("units", F.lit(0))).alias("actual_units"),
        )
    )


def _seasons(daily: DataFrame, first: Column, end: Column, known_until: dict[str, Column]) -> DataFrame:
    """Every ``day`` from ``first`` to ``end`` with its season for each name in ``known_until``, as a
    share of all known days together; only days up to the given one count as known."""
    spine = daily.sparkSession.range(1).select(F.explode(F.sequence(first, end)).alias("day"))
    units = daily.groupBy("day").agg(F.sum("units").alias("units"))
    calendar = spine.join(units, "day", "left").withColumn("units", F.coalesce("units", F.lit(0)))
    # A calendar has few days, so one task can compare them all.
    everywhere = Window.partitionBy(F.lit(0))
    for name, until in known_until.items():
        own = F.when(F.col("day") <= until, F.greatest("units", F.lit(0)))
        average = F.nullif(F.avg(own).over(everywhere), F.lit(0.0))
        season = F.lit(1.0)
        for part in (F.weekday("day"), F.month("day")):
            season = season * F.coalesce(F.avg(own).over(Window.partitionBy(part)) / average, F.lit(1.0))
        calendar = calendar.withColumn("_season", season)
        total = F.sum(F.when(F.col("day") <= until, F.col("_season"))).over(everywhere)
        calendar = calendar.withColumn(f"_{name}_season", F.col("_season") / F.nullif(total, F.lit(0.0)))
    return calendar.select("day", *[f"_{name}_season" for name in known_until])
