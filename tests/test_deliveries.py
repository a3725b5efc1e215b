from pyspark.sql import functions as F

from martwright.plans.deliveries import without_superseded


def test_only_later_corrections_replace_lines(spark):
    # Made-up lines: key, landing time, whether the line corrects, and whether it should stay.
    rows = [
        ("a", 1, False, False),
        ("a", None, False, False),
        ("a", None, True, False),
        ("a", 2, True, False),
        ("a", 3, True, True),
        ("a", 3, True, True),
        ("a", 3, False, True),
        ("a", 4, False, True),
        ("A", 1, False, True),
        ("b", 1, False, True),
        ("b", 2, False, True),
        ("c", None, True, True),
        ("c", None, False, True),
        (" ", 1, False, True),
        (" ", 2, True, True),
        (None, 1, False, True),
        (None, 2, True, True),
    ]
    df = spark.createDataFrame(rows, "order_id string, at int, correcting boolean, stays boolean")
    kept = without_superseded(df, "order_id", "at", "correcting")
    assert kept.columns == df.columns
    assert kept.exceptAll(df.where("stays")).isEmpty() and kept.count() == df.where("stays").count()


def test_a_key_corrected_many_times_is_compared_once(spark):
    df = spark.range(5000).select(F.lit("k").alias("order_id"), F.col("id").alias("at"), (F.col("id") % 2 == 0).alias("correcting"))
    assert [r["at"] for r in without_superseded(df, "order_id", "at", "correcting").orderBy("at").collect()] == [4998, 4999]
