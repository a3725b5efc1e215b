import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.operators.history import check_history
from martwright.plans import retail
from tests.builders import staged

D = dt.date

# Made-up staged lines: a daily minimum, an unchanged day, a returning price,
# a one-day version, spend of exactly 100 and 500, and a skipped tier.
GOLDEN = [
    ("o1", "1", "1", "1", "2", "10.00", "2025-03-28"),
    ("o2", "1", "1", "1", "1", "12.00", "2025-03-28"),
    ("o3", "2", "1", "5", "1", "10.00", "2025-03-29"),
    ("o4", "1", "1", "2", "4", "17.00", "2025-03-31"),
    ("o5", "3", "6", "5", "5", "120.00", "2025-04-01"),
    ("o6", "1", "6", "2", "5", "80.00", "2025-04-02"),
    ("o7", "2", "1", "5", "1", "10.00", "2025-04-02"),
]


def _star(spark, rows=GOLDEN):
    return retail.build_star(retail.conform(staged(spark, rows)))


def test_product_history(spark):
    dim = _star(spark)["dim_product"]
    got = sorted((r["product_id"], r["product_sk"], r["unit_price"], r["valid_from"], r["valid_to"], r["is_current"]) for r in dim.collect())
    assert got == [
        (1, 1, Decimal("10.00"), D(2025, 3, 28), D(2025, 3, 30), 0),
        (1, 2, Decimal("17.00"), D(2025, 3, 31), D(2025, 4, 1), 0),
        (1, 3, Decimal("10.00"), D(2025, 4, 2), None, 1),
        (6, 1, Decimal("120.00"), D(2025, 4, 1), D(2025, 4, 1), 0),
        (6, 2, Decimal("80.00"), D(2025, 4, 2), None, 1),
    ]
    labels = {r["product_id"]: (r["product_name"], r["category"]) for r in dim.collect()}
    assert labels == {1: ("Gadget", "Accessories"), 6: ("Widget", "Electronics")}


def test_customer_history(spark):
    dim = _star(spark)["dim_customer"]
    got = sorted((r["customer_id"], r["customer_sk"], r["tier"], r["valid_from"], r["valid_to"]) for r in dim.collect())
    assert got == [
        (1, 1, "Bronze", D(2025, 3, 28), D(2025, 3, 30)),
        (1, 2, "Silver", D(2025, 3, 31), D(2025, 4, 1)),
        (1, 3, "Gold", D(2025, 4, 2), None),
        (2, 1, "Bronze", D(2025, 3, 29), None),
        (3, 1, "Gold", D(2025, 4, 1), None),
    ]
    first = dim.where((F.col("customer_id") == 1) & (F.col("customer_sk") == 1)).collect()[0]
    assert first["email"] == "Customer 1@example.com" and first["city"] == "Los Angeles"


def test_fact_versions(spark):
    fact = _star(spark)["fact_sales"]
    got = sorted((r["order_id"], r["total_amount"], r["product_sk"], r["customer_sk"]) for r in fact.collect())
    assert got == [
        ("o1", Decimal("20.00"), 1, 1),
        ("o2", Decimal("12.00"), 1, 1),
        ("o3", Decimal("10.00"), 1, 1),
        ("o4", Decimal("68.00"), 2, 2),
        ("o5", Decimal("600.00"), 1, 1),
        ("o6", Decimal("400.00"), 2, 3),
        ("o7", Decimal("10.00"), 3, 1),
    ]


def test_version_keys_join_one_to_one(spark):
    star = _star(spark)
    fact, dim = star["fact_sales"], star["dim_product"]
    assert fact.join(dim, "product_key").count() == 7
    assert fact.join(dim.drop("product_id"), "product_sk").count() == 13


def test_calendar_and_stores(spark):
    star = _star(spark)
    days = {r["date"]: r for r in star["dim_date"].collect()}
    assert sorted(days) == [D(2025, 3, 28) + dt.timedelta(days=i) for i in range(6)]
    assert days[D(2025, 3, 28)]["day_of_week"] == "Fri" and days[D(2025, 4, 2)]["day_of_week"] == "Wed"
    assert [d for d, r in days.items() if r["is_weekend"] == 1] == [D(2025, 3, 29), D(2025, 3, 30)]
    assert days[D(2025, 4, 1)]["quarter"] == 2 and days[D(2025, 3, 31)]["quarter"] == 1
    stores = {r["store_id"]: (r["store_name"], r["city"], r["region"]) for r in star["dim_store"].collect()}
    assert stores == {1: ("Store 1", "Los Angeles", "West"), 2: ("Store 2", "Chicago", "Midwest"), 5: ("Store 5", "New York", "East")}


def _tiers(spark, rows):
    dim = retail.customer_dimension(retail.conform(staged(spark, rows)))
    return [r["tier"] for r in dim.orderBy("customer_id", "customer_sk").collect()]


def test_refund_demotes_and_null_spend_is_bronze(spark):
    assert _tiers(spark, [("a", "1", "1", "1", "1", "600", "2025-01-01"), ("b", "1", "1", "1", "1", "-550", "2025-01-02")]) == ["Gold", "Bronze"]
    assert _tiers(spark, [("a", "2", "1", "1", "abc", "5", "2025-01-01")]) == ["Bronze"]


def test_exact_money_reaches_silver(spark):
    rows = [
        ("a", "1", "1", "1", "1", "24.40", "2025-01-01"),
        ("b", "1", "1", "1", "1", "39.80", "2025-01-02"),
        ("c", "1", "1", "1", "1", "35.80", "2025-01-03"),
    ]
    assert _tiers(spark, rows) == ["Bronze", "Silver"]


def test_null_prices_are_values(spark):
    rows = [
        ("a", "1", "1", "1", "1", "10", "2025-01-01"),
        ("b", "1", "1", "1", "1", "N/A", "2025-01-02"),
        ("c", "1", "1", "1", "1", "free", "2025-01-03"),
        ("d", "1", "1", "1", "1", "10", "2025-01-04"),
    ]
    dim = retail.product_dimension(retail.conform(staged(spark, rows)))
    assert [r["unit_price"] for r in dim.orderBy("product_sk").collect()] == [Decimal("10.00"), None, Decimal("10.00")]


def test_null_date_keeps_fact_row_without_versions(spark):
    rows = GOLDEN + [("o8", "1", "1", "1", "1", "5.00", "2025-02-30")]
    star = _star(spark, rows)
    fact = star["fact_sales"]
    assert fact.count() == 8
    row = fact.where(F.col("order_id") == "o8").collect()[0]
    assert row["order_date"] is None and row["product_key"] is None and row["customer_key"] is None


def test_empty_input_gives_empty_typed_tables(spark):
    star = _star(spark, [])
    assert {n: df.count() for n, df in star.items()} == {n: 0 for n in star}
    assert dict(star["fact_sales"].dtypes)["total_amount"] == "decimal(18,2)"


def test_histories_pass_integrity_checks(spark):
    star = _star(spark)
    product = check_history(star["dim_product"], ["product_id"], ["unit_price"], "product_sk", "product_key")
    customer = check_history(star["dim_customer"], ["customer_id"], ["tier"], "customer_sk", "customer_key")
    assert product.where("violation").count() == 0 and customer.where("violation").count() == 0


def test_history_tracks_several_columns(spark):
    from martwright.operators.history import scd2

    # Made-up daily rows: a version starts when either tracked value changes.
    daily = spark.createDataFrame(
        [
            (1, D(2025, 1, 1), "A", 1),
            (1, D(2025, 1, 2), "A", 1),
            (1, D(2025, 1, 3), "A", 2),
            (1, D(2025, 1, 4), "B", 2),
            (1, D(2025, 1, 6), None, 2),
            (1, D(2025, 1, 7), None, 2),
            (2, D(2025, 1, 1), "A", None),
        ],
        "k int, day date, name string, size int",
    )
    got = [
        (r["k"], r["version"], r["name"], r["size"], r["valid_from"], r["valid_to"])
        for r in scd2(daily, ["k"], "day", ["name", "size"]).orderBy("k", "version").collect()
    ]
    assert got == [
        (1, 1, "A", 1, D(2025, 1, 1), D(2025, 1, 2)),
        (1, 2, "A", 2, D(2025, 1, 3), D(2025, 1, 3)),
        (1, 3, "B", 2, D(2025, 1, 4), D(2025, 1, 5)),
        (1, 4, None, 2, D(2025, 1, 6), None),
        (2, 1, "A", None, D(2025, 1, 1), None),
    ]


def test_spend_beyond_the_type_leaves_later_lifetime_spend_unknown(spark):
    # Made-up prices whose sum on one day exceeds decimal(18,2).
    rows = [(f"a{i}", "1", "1", "1", "1000000000", "9999999.99", "2025-01-02") for i in range(2)]
    conformed = retail.conform(staged(spark, [("b", "1", "1", "1", "1", "5", "2025-01-01"), *rows, ("c", "1", "1", "1", "1", "5", "2025-01-03")]))
    tiers = retail.loyalty_tiers(conformed).orderBy("order_date").collect()
    assert [(r["cumulative_spend"], r["tier"]) for r in tiers] == [(5, "Bronze"), (None, "Gold"), (None, "Gold")]
