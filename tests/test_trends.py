import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.plans.trends import breaks, demand_forecast
from martwright.plans.warehouse import Warehouse
from tests.builders import catalog, raw_lines

START = dt.date(2025, 1, 1)


def flagged(spark, values):
    """Numbers of the days that break with the four before them, by more than twice their spread."""
    rows = [(1, START + dt.timedelta(days=i), Decimal(v)) for i, v in enumerate(values)]
    daily = spark.createDataFrame(rows, "store_id int, day date, revenue decimal(18,2)")
    return {(r["day"] - START).days: r for r in breaks(daily, ["store_id"], "day", "revenue", days=4, times=2).collect()}


def test_days_exactly_at_the_limit_are_not_flagged(spark):
    # The mean is 3 and the spread 1, so 1 and 5 are at the limit.
    past = ["2", "4", "2", "4"]
    assert flagged(spark, [*past, "5"]) == flagged(spark, [*past, "1"]) == {}
    (found,) = flagged(spark, [*past, "5.01"]).values()
    assert (found["expected"], found["spread"]) == (3.0, 1.0)
    assert list(flagged(spark, [*past, "0.99"])) == [4]


def test_without_spread_any_difference_is_flagged(spark):
    assert flagged(spark, ["7.10"] * 6) == {}
    assert list(flagged(spark, ["7.10"] * 4 + ["7.11"])) == [4]
    assert flagged(spark, ["1", "2", "3", "900"]) == {}


def test_amounts_that_are_too_large_to_square_exactly(spark):
    huge = "9000000000000000.00"
    assert list(flagged(spark, ["1", "2", "1", "2", huge])) == [4]
    assert flagged(spark, [huge, "0", huge, "0", "5"]) == {}


def _errors(forecast, first):
    """Summed squared errors of the backtest, and of each product's average before it."""
    rows = forecast.where("period = 'backtest'").collect()
    start = min(r["day"] for r in rows)
    return rows, start, sum((r["forecast_units"] - r["actual_units"]) ** 2 for r in rows), (start - first).days


def test_forecast_follows_weekdays_and_seasons(spark, workdir):
    # Made-up sales: twice as many on Sundays, three times as many in December, none of product 3 before it.
    lines = []
    for i in range(731):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        units = (2 if day.weekday() == 6 else 1) * (3 if day.month == 12 else 1)
        lines += [{"product_id": str(p), "quantity": str(p * units), "order_date": day.isoformat()} for p in (1, 2)]
    lines.append({"product_id": "3", "quantity": "5", "order_date": "2025-12-31"})
    rows = [{"order_id": "o", "customer_id": "1", "store_id": "1"} | line for line in lines]
    raw_lines(spark, rows).write.parquet(f"{workdir}/order_lines.parquet")
    catalog(spark, [1, 2, 3]).write.parquet(f"{workdir}/products.parquet")
    forecast = demand_forecast(spark, workdir).cache()
    assert forecast.count() == 3 * 56 and forecast.where("period = 'future'").agg({"day": "max"}).first()[0] == dt.date(2026, 1, 28)
    backtest, start, error, _ = _errors(forecast, dt.date(2024, 1, 1))
    assert start == dt.date(2025, 12, 4)
    assert all(r["forecast_units"] == 0 for r in backtest if r["product_id"] == 3)
    own = [r for r in backtest if r["product_id"] < 3]
    assert all(abs(r["forecast_units"] / r["actual_units"] - 1) < 0.1 for r in own)


def test_backtest_beats_the_average_on_given_sales(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    forecast = demand_forecast(spark, root).cache()
    assert forecast.where("forecast_units < 0 or isnan(forecast_units)").isEmpty()
    sold = Warehouse(spark, root).conformed.where("product_id is not null and order_date is not null and quantity is not null")
    first = sold.agg({"order_date": "min"}).first()[0]
    rows, start, error, days = _errors(forecast, first)
    before = sold.where(F.col("order_date") < F.lit(start)).groupBy("product_id").agg(F.sum("quantity").alias("units")).collect()
    average = {r["product_id"]: max(r["units"] / days, 0) for r in before}
    plain = sum((average.get(r["product_id"], 0) - r["actual_units"]) ** 2 for r in rows)
    assert error < 0.98 * plain
