from pyspark.sql import functions as F

from martwright.operators.quality import duplicate_keys, null_counts
from martwright.plans import retail
from martwright.plans.jobs import quality_counters
from martwright.schema import LINE_COLUMNS
from tests.builders import catalog, raw_lines

# Made-up order lines covering each rule's edges; the catalog holds ids 1 to 500.
GOLDEN = [
    ("a1", "1", "1", "1", False),
    ("a2", "1", "500", "50", False),
    ("a2", "2", "7", "3", False),
    ("a2", "2", "7", "3", False),
    (None, "3", "7", "3", True),
    (None, "3", "8", "3", True),
    ("a3", None, "7", "3", True),
    ("a4", "4", None, "3", True),
    ("a5", "4", "7", None, True),
    ("a6", "4", "501", "3", True),
    ("a7", "4", "007", "3", True),
    ("a8", None, "0", "3", True),
    ("a9", "9999", "7", "999", False),
]


def _golden(spark):
    rows = [{"order_id": o, "customer_id": c, "product_id": p, "store_id": s, "quantity": "1"} for o, c, p, s, _ in GOLDEN]
    return raw_lines(spark, rows), catalog(spark, range(1, 501))


def test_golden_flags(spark):
    lines, products = _golden(spark)
    flagged = retail.flag_lines(lines, products).select("order_id", "product_id", "dq_failed", "failed_rules").collect()
    assert sorted((r["order_id"] or "", r["product_id"] or "", r["dq_failed"]) for r in flagged) == sorted(
        (o or "", p or "", f) for o, _, p, _, f in GOLDEN
    )
    by_id = {r["order_id"]: r["failed_rules"] for r in flagged}
    assert by_id["a8"] == "customer_id_null,product_id_unknown"
    assert by_id["a1"] == ""
    assert by_id["a7"] == "product_id_unknown"


def test_golden_summary(spark):
    lines, products = _golden(spark)
    row = quality_counters(retail.flag_lines(lines, products)).collect()[0].asDict()
    assert row == {
        "total_rows": 13,
        "null_order_id": 2,
        "null_customer_id": 2,
        "null_product_id": 1,
        "null_store_id": 1,
        "duplicate_order_ids": 2,
        "invalid_product_ids": 3,
        "passed_rows": 5,
        "failed_rows": 8,
    }


def test_split_is_disjoint_and_complete(spark):
    lines, products = _golden(spark)
    flagged = retail.flag_lines(lines, products)
    staged = retail.staged_lines(flagged)
    quarantined = retail.quarantined_lines(flagged)
    assert staged.columns == LINE_COLUMNS
    assert quarantined.columns == LINE_COLUMNS + ["source_file", "failed_rules"]
    both = staged.unionByName(quarantined.select(*LINE_COLUMNS))
    assert sorted(map(tuple, both.collect()), key=str) == sorted(map(tuple, lines.select(*LINE_COLUMNS).collect()), key=str)
    assert quarantined.where(F.col("failed_rules") == "").count() == 0


def test_empty_input_gives_zero_counters(spark):
    lines = raw_lines(spark, [])
    row = quality_counters(retail.flag_lines(lines, catalog(spark, [1]))).collect()[0]
    assert all(v == 0 for v in row.asDict().values())
    profile = null_counts(lines, LINE_COLUMNS).collect()
    assert len(profile) == 10 and all(r["null_count"] == 0 and r["blank_count"] == 0 for r in profile)


def test_spaces_are_not_null_but_blank(spark):
    lines = raw_lines(spark, [{"order_id": "  ", "customer_id": "\t", "product_id": "1", "store_id": "1"}])
    flagged = retail.flag_lines(lines, catalog(spark, [1])).collect()[0]
    assert flagged["dq_failed"] is False
    profile = {r["column_name"]: (r["null_count"], r["blank_count"]) for r in null_counts(lines, LINE_COLUMNS).collect()}
    assert profile["order_id"] == (0, 1) and profile["customer_id"] == (0, 1) and profile["category"] == (1, 0)


def test_duplicate_variants(spark):
    rows = [
        {"order_id": "x", "customer_id": "1", "source_file": "f1"},
        {"order_id": "x", "customer_id": "1", "source_file": "f2"},
        {"order_id": "x", "customer_id": "2"},
        {"order_id": "X", "customer_id": "1"},
        {"order_id": None},
        {"order_id": None},
    ]
    out = {r["order_id"]: (r["line_count"], r["variant_count"]) for r in duplicate_keys(raw_lines(spark, rows), ["order_id"], LINE_COLUMNS).collect()}
    assert out == {"x": (3, 2), None: (2, 1)}


def test_extra_rules_quarantine_more_lines(spark):
    from martwright.functions.parse import strict_integer
    from martwright.operators.quality import Rule

    # Made-up lines: one with a quantity that does not parse.
    lines = raw_lines(
        spark,
        [
            {"order_id": "a", "customer_id": "1", "product_id": "1", "store_id": "1", "quantity": "2"},
            {"order_id": "b", "customer_id": "1", "product_id": "1", "store_id": "1", "quantity": "two"},
        ],
    )
    unparseable = Rule("quantity_unparseable", F.col("quantity").isNotNull() & strict_integer("quantity", "int").isNull())
    flagged = retail.flag_lines(lines, catalog(spark, [1]), [unparseable])
    got = {r["order_id"]: (r["dq_failed"], r["failed_rules"]) for r in flagged.collect()}
    assert got == {"a": (False, ""), "b": (True, "quantity_unparseable")}


def test_variants_that_differ_only_in_where_a_null_stands(spark):
    rows = [("a", "x", None), ("a", None, "x"), ("a", None, "x"), ("a", "", None), ("b", "x", None)]
    got = duplicate_keys(spark.createDataFrame(rows, "id string, p string, q string"), ["id"], ["id", "p", "q"]).collect()
    assert [tuple(r) for r in got] == [("a", 4, 3)]
